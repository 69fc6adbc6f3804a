"""Event dates: repair of stray separators, lenient timestamps and the weekly grid.

Event dates arrive as ``dd/MM/yyyy-HH:mm:ss.SSS`` local wall-clock text, but
collectors sometimes write other separators (``16-03-/2026``, ``16032026``).
A date is repaired by position: the day is its first two digits, the year the
four digits right before ``-HH``, and the month the rightmost digit pair in
between. Timestamps are zoneless (TIMESTAMP_NTZ): no daylight-saving shift.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from activity_segments.functions.text import col_or_name, trim_blank

CANONICAL_LINE = r"\A[0-9]{7}[A-Z];[0-9]{2}/[0-9]{2}/[0-9]{4}-[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3};A[0-9]{2}\z"
"""An event line already in canonical form: client id (7 digits and a capital), date, antenna id ('A' and 2 digits)."""

YEAR_AND_TIME = r"\A[0-9]{4}-[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}\z"
"""How every repairable date ends, 17 characters."""


def canonical_event_line(line: Column | str) -> Column:
    """``0123456Q;16/03/2026-09:30:00.000;A07`` for an event line that matches or can be repaired, else null.

    Most lines are canonical already and are recognised by one pattern. In the
    rest the client id, once trimmed, is at the start and the antenna id at the
    end, and the date between them is repaired. However long a malformed line
    is, it is read a fixed number of times.
    """
    c = col_or_name(line)
    trimmed = trim_blank(c)
    client, antenna = F.left(trimmed, F.lit(9)), F.right(trimmed, F.lit(4))
    framed = client.rlike(r"\A[0-9]{7}[A-Z];\z") & antenna.rlike(r"\A;A[0-9]{2}\z")
    date = repaired_date(F.substring(trimmed, F.lit(10), F.greatest(F.length(trimmed) - 13, F.lit(0))))
    return F.when(c.rlike(CANONICAL_LINE), c).when(framed, F.concat(client, date, antenna))


def repaired_date(raw: Column | str) -> Column:
    """Canonical ``dd/MM/yyyy-HH:mm:ss.SSS`` for a repairable date text, else null.

    No range checks: ``31/02`` stays ``31/02``.
    """
    c = col_or_name(raw)
    day, tail = F.left(c, F.lit(2)), F.right(c, F.lit(17))
    between = F.substring(c, F.lit(3), F.greatest(F.length(c) - 19, F.lit(0)))
    # A greedy start finds the last digit pair without looking at any character twice.
    month = F.nullif(F.regexp_extract(between, r"(?s)\A.*([0-9]{2})", 1), F.lit(""))
    return F.when(
        day.rlike(r"\A[0-9]{2}\z") & tail.rlike(YEAR_AND_TIME), F.concat(day, F.lit("/"), month, F.lit("/"), tail)
    )


def canonical_date_parts(canonical: Column | str) -> list[Column]:
    """Integer parts [day, month, year, hour, minute, second, milli] of a canonical date."""
    c = col_or_name(canonical)
    spans = [(1, 2), (4, 2), (7, 4), (12, 2), (15, 2), (18, 2), (21, 3)]
    return [F.substring(c, pos, length).cast("int") for pos, length in spans]


def lenient_timestamp(
    day: Column, month: Column, year: Column, hour: Column, minute: Column, second: Column, milli: Column
) -> Column:
    """Zoneless timestamp under the source's lenient calendar, or null when it cannot exist.

    Month 1-12, day 1-31 with a day past the month's end moved to its last day,
    minute and second 0-59, hour 0-23, and exactly 24:00:00.000 as midnight of
    the next day.
    """
    exists = (
        month.between(1, 12)
        & day.between(1, 31)
        & minute.between(0, 59)
        & second.between(0, 59)
        & (hour.between(0, 23) | ((hour == 24) & (minute == 0) & (second == 0) & (milli == 0)))
    )
    first_of_month = F.make_date(year, month, F.lit(1))
    day_of_month = F.least(day, F.dayofmonth(F.last_day(first_of_month)))
    midnight = F.date_add(first_of_month, day_of_month - 1).cast("timestamp_ntz")
    millis = ((hour * 60 + minute) * 60 + second) * 1000 + milli
    return F.when(exists, midnight + F.lit(dt.timedelta(milliseconds=1)) * millis)


def hour_of_week(ts: Column | str) -> Column:
    """Slot 0 (Monday 00h) to 167 (Sunday 23h); every week folds onto the same grid."""
    c = col_or_name(ts)
    return (F.weekday(c) * 24 + F.hour(c)).cast("int")


def day_hour_label(ts: Column | str) -> Column:
    """'#<ISO weekday>;<hour>', e.g. '#1;9' for Monday 09h."""
    c = col_or_name(ts)
    return F.format_string("#%d;%d", F.weekday(c) + 1, F.hour(c))


def week_start(ts: Column | str) -> Column:
    """Monday of the ISO week holding ``ts``."""
    c = col_or_name(ts).cast("date")
    return F.date_sub(c, F.weekday(c))


def file_date(file_name: Column | str) -> Column:
    """Delivery date from a landing name ending in ``-dd_MM_yyyy.csv``, else null."""
    c = col_or_name(file_name)
    text = F.regexp_extract(c, r"([0-9]{2}_[0-9]{2}_(?!0000)[0-9]{4})\.[A-Za-z]+\z", 1)
    return F.concat_ws("-", F.substring(text, 7, 4), F.substring(text, 4, 2), F.substring(text, 1, 2)).try_cast("date")
