"""Find personal data in texts: fixed formats first, then what stands where they stand.

E-mail and IP addresses, card and phone numbers are found by their format, and
so are access keys: long hexadecimal values given to a name. They
are the seeds of a bootstrap: the word before a seed is a lexical pattern, such
as ``tel:``, with or without a blank after it, or ``token =``; quotes don't matter. A pattern is trusted by the share of all its uses in the corpus
that introduce a known entity. Other number-like strings behind trusted patterns
become known entities, which may lend trust to further patterns in the next
round. Strings behind finally trusted patterns are reported as ``other``.

Everything runs as DataFrame operations on whole texts. Offsets count code
points from 0; ends are exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import ASCII_SPACE, WORD, id_key, text_key, written

#: Patterns that look only once at each character: runs start at their first
#: character (or where the last match ended) and never give characters back.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: A long hexadecimal value behind a colon or equals sign, quoted or not.
KEY = r"(?<=[\x20\"':=])(?<=[:=]\x20?[\"']?)[0-9A-Fa-f]{32,}+(?![0-9A-Za-z])"
#: A further group of digits behind a digit or bracket, after a blank or a sign between blanks.
GROUP = rf"(?<=[0-9)])\x20(?:[/-]\x20)?\(?[0-9](?:[().-]*+[0-9])*+\)?(?![^{ASCII_SPACE}.,;:!?)])"
#: A word with a digit and the groups of digits behind it: what a pattern may introduce.
CANDIDATE = rf"(?<![^{ASCII_SPACE}:=])[^0-9{ASCII_SPACE}:=]*+[0-9][^{ASCII_SPACE}]*+(?:{GROUP})*+"
#: A pattern joined to what it introduces, as in ``tel:123``.
JOINED = rf"[^{ASCII_SPACE}:=]++[:=]"
#: A name and a sign that stands apart from it and from the value, as in ``token = 123``.
APART = rf"[^{ASCII_SPACE}:=]++\x20[:=](?![^{ASCII_SPACE}])"

FORMATS = ("email", "ip", "card", "phone")
KINDS = (*FORMATS, "key", "other")
ROUNDS = 3
TRUST = 0.5
#: Different entities that a pattern must introduce.
SUPPORT = 5
LEAST_DIGITS = 4


def matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches: an array of (start, end, value, cue), cue being the word before."""
    both = F.array(F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("values"), F.split(text, pattern, -1).alias("gaps")))
    return F.transform(both, lambda found: _placed(found["values"], F.slice(found["gaps"], F.lit(1), F.size(found["values"]))))[0]


def _placed(values: Column, gaps: Column) -> Column:
    """Where the matches lie, given their ``values`` and the text before each of them."""
    ends = running_sums(F.zip_with(gaps, values, lambda gap, value: (F.length(gap) + F.length(value)).cast("long")))

    def one(gap: Column, match: Column) -> Column:
        gap = F.rtrim(gap, F.lit("\"'"))
        words = F.rtrim(F.translate(gap, "\t\n\x0b\f\r", " " * 5))
        last = F.substring_index(words, " ", -1)
        before = F.when(last.isin(":", "="), F.substring_index(words, " ", -2)).otherwise(last)
        apart = F.right(gap, F.lit(1)).rlike(rf"[{ASCII_SPACE}]")
        cue = F.lower(F.when(apart, before).otherwise(F.regexp_extract(before, rf"(?<![^:=])({JOINED})\z", 1)))
        start = match["end"] - F.length(match["value"])
        return F.struct(start.alias("start"), match["end"].alias("end"), match["value"].alias("value"), cue.alias("cue"))

    return F.zip_with(gaps, F.zip_with(values, ends, lambda value, end: F.struct(value.alias("value"), end.alias("end"))), one)


def _passes(size: Column) -> Column:
    """1, 2, 4 and so on, as many as ``size`` has binary digits."""
    return F.slice(F.lit([1 << i for i in range(31)]), F.lit(1), F.when(size > 0, F.length(F.bin(size))).otherwise(0))


def running_sums(numbers: Column) -> Column:
    """For each number of an array the sum of all up to it; a pass adds sums of twice as many numbers as the one before."""
    earlier = lambda sums, at: F.when(at >= 0, F.get(sums, at)).otherwise(F.lit(0).cast("long"))
    return F.aggregate(_passes(F.size(numbers)), numbers, lambda sums, step: F.transform(sums, lambda total, at: total + earlier(sums, at - step)))


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether a string of digits has a right check digit."""
    places = F.sequence(F.lit(1), F.length(number))

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(number, F.length(number) - place + 1, F.lit(1)).cast("int")
        twice = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return total + F.when(place % 2 == 0, twice).otherwise(digit)

    return F.aggregate(places, F.lit(0), add) % 10 == 0


def _formats(text: Column) -> dict[str, Column]:
    size = lambda m: F.length(digits(m["value"]))
    small = lambda m: F.forall(F.split(m["value"], r"\."), lambda part: F.length(F.ltrim(part, F.lit("0"))) <= 3) & F.forall(
        F.split(m["value"], r"\."), lambda part: F.coalesce(F.right(part, F.lit(9)).cast("int") <= 255, F.lit(False))
    )
    return {
        "email": matches(text, EMAIL),
        "ip": F.filter(matches(text, IP), small),
        "card": F.filter(matches(text, CARD), lambda m: size(m).between(16, 19) & passes_luhn(digits(m["value"]))),
        "phone": F.filter(matches(text, PHONE), lambda m: size(m).between(8, 15)),
        "key": matches(text, KEY),
    }


def first_behind(spans: Column, place: Column) -> Column:
    """Index of the first span that ends behind ``place``; the number of spans if none does."""
    def halve(range_: Column, _: Column) -> Column:
        middle = F.floor((range_["low"] + range_["high"]) / 2).cast("int")
        before = (range_["low"] < range_["high"]) & (F.get(spans, middle)["end"] <= place)
        low = F.when(before, middle + 1).otherwise(range_["low"])
        return F.struct(low.alias("low"), F.when(before, range_["high"]).otherwise(middle).alias("high"))

    return F.aggregate(_passes(F.size(spans)), F.struct(F.lit(0).alias("low"), F.size(spans).alias("high")), halve)["low"]


def entities(docs: DataFrame) -> DataFrame:
    """Per row of ``docs(doc_id, text)`` its key, the entities by format, and other words with digits."""
    rows = docs.select("doc_id", id_key().alias("id_key"), text_key().alias("text_key"), F.coalesce("text", F.lit("")).alias("text"))
    found = rows.select("doc_id", "id_key", "text_key", *[c.alias(k) for k, c in _formats(F.col("text")).items()], matches(F.col("text"), CANDIDATE).alias("candidate"))
    long_enough = lambda c: F.length(digits(c["value"])) >= LEAST_DIGITS

    # Entities of one kind lie apart and in order, so the first that ends behind a candidate's start is found by halving.
    first = lambda c: F.least(*[F.get(kind, first_behind(F.col(kind), c["start"]))["start"] for kind in KINDS[:-1]])

    def before_known(found: Column) -> Column:
        """The groups of a candidate before the first known entity in it; empty if that is in its first word."""
        c = found["c"]
        head = F.regexp_extract(F.left(c["value"], (found["first"] - c["start"]).cast("int")), r"^(.*[^\x20(/-])\x20[\x20(/-]*$", 1)
        value = F.when(found["first"] < c["end"], head).otherwise(c["value"])
        return F.struct(c["start"].alias("start"), (c["start"] + F.length(value)).alias("end"), value.alias("value"), c["cue"].alias("cue"))

    candidates = F.transform(F.filter("candidate", long_enough), lambda c: F.struct(c.alias("c"), first(c).alias("first")))
    return found.withColumn("candidate", F.filter(F.transform(candidates, before_known), long_enough))


def trusted_cues(found: DataFrame, docs: DataFrame, rounds: int = ROUNDS, trust: float = TRUST, support: int = SUPPORT) -> DataFrame:
    """The words (``cue``) that mostly introduce personal data, learned from all ``docs``."""
    seeds = found.select(F.explode(F.concat(*KINDS[:-1])).alias("m")).select("m.cue", "m.value", F.lit(1.0).alias("known"))
    others = found.select(F.explode("candidate").alias("m")).select("m.cue", "m.value", F.lit(0.0).alias("known"))
    graph = seeds.unionByName(others).where("cue <> ''").groupBy("cue", "value").agg(F.count("*").alias("n"), F.max("known").alias("known"))
    cues = graph.select("cue").distinct()
    patterns = (WORD, rf"{JOINED}(?=[^{ASCII_SPACE}])", APART)
    found_words = [F.regexp_extract_all(F.lower("text"), F.lit(p), F.lit(0)) for p in patterns]
    words = docs.where("text is not null").select(F.explode(F.concat(*found_words)).alias("cue"))
    uses = words.groupBy("cue").agg(F.count("*").alias("uses")).join(cues, "cue")
    graph = written(graph.join(uses, "cue"), "cue-graph")
    trusted = None
    for _ in range(rounds):
        known = graph
        if trusted is not None:
            grown = graph.join(trusted, "cue").select("value").distinct().withColumn("grown", F.lit(1.0))
            known = graph.join(grown, "value", "left").withColumn("known", F.greatest("known", F.coalesce("grown", F.lit(0.0))))
        score = F.sum(F.col("n") * F.col("known")) / F.max("uses")
        scored = known.groupBy("cue").agg(score.alias("score"), F.sum("known").alias("support"))
        trusted = written(scored.where((F.col("score") >= trust) & (F.col("support") >= support)).select("cue"), "trusted-cues")
    return trusted


def personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every text of ``docs(doc_id, text)``.

    One row per row of ``docs`` with arrays of (start, end, value, cue) named
    ``email``, ``ip``, ``card``, ``phone``, ``key`` and ``other``. Null texts have none.
    """
    found = written(entities(docs), "entities")
    trusted = trusted_cues(found, docs)
    keys = ["id_key", "text_key"]
    free = found.select(*keys, F.explode("candidate").alias("m")).select(*keys, "m", F.col("m.cue").alias("cue"))
    other = free.join(trusted, "cue").groupBy(*keys).agg(F.sort_array(F.collect_set("m")).alias("other"))
    joined = found.drop("candidate").join(other, keys, "left")
    return joined.select("doc_id", *KINDS[:-1], F.coalesce("other", F.slice("email", 1, 0)).alias("other"))


def span_list(kinds: tuple[str, ...] = KINDS) -> Column:
    """All spans as ``kind:start:end``, by kind and start, joined by commas."""

    def named(kind: str) -> Column:
        return F.transform(kind, lambda m: F.concat_ws(":", F.lit(kind), m["start"].cast("string"), m["end"].cast("string")))

    return F.array_join(F.flatten(F.array(*map(named, kinds))), ",")
