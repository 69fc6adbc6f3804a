"""Field handling that follows the source files' conventions.

Raw tables keep every field as text. A record is rebuilt as one ';' line (a
null column becomes empty text), split the way Java's ``String.split`` does
(trailing empty fields dropped) and each field trimmed the way ``String.trim``
does (every character from U+0000 to U+0020 removed at both ends).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTROL_OR_BLANK = "".join(map(chr, range(0x21)))
"""Characters removed by trimming: U+0000 to U+0020."""

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
"""A base-10 integer with an optional sign, ASCII digits only."""

DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
"""A decimal number with '.' as decimal point, optional sign and exponent."""


def col_or_name(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def joined_line(*cols: Column | str, sep: str = ";") -> Column:
    """Join fields with ``sep``, writing a null field as empty text."""
    parts = [F.coalesce(col_or_name(c), F.lit("")) for c in cols]
    return F.concat_ws(sep, *parts)


def trim_blank(c: Column | str) -> Column:
    """Trim U+0000..U+0020 at both ends, like Java's ``String.trim``."""
    return F.btrim(col_or_name(c), F.lit(CONTROL_OR_BLANK))


def split_fields(line: Column | str, sep: str = ";") -> Column:
    """Split on ``sep``, drop trailing empty fields, then trim every field."""
    stripped = F.rtrim(col_or_name(line), F.lit(sep))
    return F.transform(F.split(stripped, sep, -1), trim_blank)


def parse_int(text: Column) -> Column:
    """32-bit integer from text, or null when it is not a plain base-10 integer."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def parse_decimal(text: Column) -> Column:
    """Double from decimal text with a '.' point, or null for anything else."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def csv_field(c: Column | str, sep: str = ",", quote: str = '"') -> Column:
    """Render one value as a CSV field, quoting only when it holds sep, quote or a line break."""
    value = F.coalesce(col_or_name(c).cast("string"), F.lit(""))
    needs_quotes = value.rlike(f"[{sep}{quote}\r\n]")
    quoted = F.concat(F.lit(quote), F.replace(value, F.lit(quote), F.lit(quote * 2)), F.lit(quote))
    return F.when(needs_quotes, quoted).otherwise(value)


def computed_once(c: Column | str) -> Column:
    """Evaluate an expensive per-row expression exactly once.

    Catalyst substitutes a projected expression into every filter or projection
    that references it; a parse referenced by many checks would be repeated for
    each. Exploding a one-element array makes the value a generator output,
    which is neither substituted nor pushed through, so it is computed once.
    """
    return F.explode(F.array(col_or_name(c)))
