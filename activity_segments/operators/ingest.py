"""Validation of raw rows into typed tables, with a quarantine of what fails.

Every raw table is checked line by line, as delivered: a record is rebuilt as
its ';' line and must match the file format as a whole. Each ``classify_*``
function keeps every input row and adds ``reason`` (null when the row is
accepted), so accepted plus rejected rows always equal the input. Everything is
a narrow, per-row projection: no shuffle, and one regular-expression pass per
event line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from activity_segments.functions.dates import (
    canonical_date_parts,
    canonical_event_line,
    lenient_timestamp,
    repaired_date,
)
from activity_segments.functions.text import (
    computed_once,
    joined_line,
    parse_decimal,
    parse_int,
    split_fields,
    trim_blank,
)
from activity_segments.sources.tables import ANTENNA_FIELDS, CITY_FIELDS, CLIENT_FIELDS, EVENT_FIELDS

EVENT_COLUMNS = ("client_id", "date", "antenna_id", "ts", "file_name")
CLIENT_COLUMNS = ("client_id", "age", "gender", "nationality", "civil_status", "socioeconomic_level")
ANTENNA_COLUMNS = ("antenna_id", "intensity", "lng", "lat")
CITY_COLUMNS = ("city_name", "population", "boundary")

def _raw(fields: tuple[str, ...]) -> list[Column]:
    return [F.col(f).alias(f"raw_{f}") for f in fields]


def classify_events(raw: DataFrame) -> DataFrame:
    """Parse event rows (client_id, date, antenna_id, file_name, all text).

    Output keeps the raw fields as ``raw_*`` and adds the parsed ``client_id``,
    canonical ``date``, ``antenna_id``, ``ts`` and ``reason``. The canonical
    date is the matched parts without range correction; ``ts`` applies the
    lenient calendar and is null when the time cannot exist.
    """
    raw_fields = [f"raw_{f}" for f in EVENT_FIELDS]
    # Each value is worked out in a projection, where parts used several times are evaluated once, and held fast in the
    # next step. Inside the generator every use of a part would evaluate it again.
    lines = raw.select(*_raw(EVENT_FIELDS), "file_name", canonical_event_line(joined_line(*EVENT_FIELDS)).alias("_line"))
    stage = lines.select(*raw_fields, "file_name", computed_once("_line").alias("_line"))
    date = F.substring("_line", 10, 23)
    record = F.struct(
        F.substring("_line", 1, 8).alias("client_id"),
        date.alias("date"),
        F.substring("_line", 34, 3).alias("antenna_id"),
        lenient_timestamp(*canonical_date_parts(date)).alias("ts"),
    )
    parsed = stage.select(*raw_fields, "file_name", record.alias("_r")).select(*raw_fields, "file_name", computed_once("_r").alias("_r"))
    reason = (
        F.when(F.col("_r.client_id").isNull(), F.lit("line does not match client;date;antenna"))
        .when(F.col("_r.ts").isNull(), F.lit("date does not exist"))
    )
    return parsed.select(*raw_fields, "file_name", "_r.*", reason.alias("reason"))


def accepted(classified: DataFrame, columns: tuple[str, ...], on_error: str = "drop") -> DataFrame:
    """Accepted rows of a ``classify_*`` result.

    ``on_error="drop"`` leaves rejects to the quarantine; ``"fail"`` stops the
    job at the first rejected row, naming its reason.
    """
    if on_error == "fail":
        check = F.when(F.col("reason").isNotNull(), F.raise_error(F.concat(F.lit("rejected row: "), F.col("reason"))))
        classified = classified.filter(check.isNull())
    elif on_error != "drop":
        raise ValueError(f"on_error must be 'drop' or 'fail', not {on_error!r}")
    return classified.filter(F.col("reason").isNull()).select(*columns)


def rejected(classified: DataFrame, fields: tuple[str, ...], extra: tuple[str, ...] = ()) -> DataFrame:
    """Rejected rows with their raw fields unchanged and the reason."""
    raw = [F.col(f"raw_{f}").alias(f) for f in fields]
    return classified.filter(F.col("reason").isNotNull()).select(*raw, *extra, "reason")


def ingest_events(raw: DataFrame, on_error: str = "drop") -> DataFrame:
    """Accepted events: client_id, canonical date, antenna_id, ts, file_name."""
    return accepted(classify_events(raw), EVENT_COLUMNS, on_error)


def event_rejects(raw: DataFrame) -> DataFrame:
    """Quarantine of event rows: raw client_id, date, antenna_id, file_name and reason."""
    return rejected(classify_events(raw), EVENT_FIELDS, ("file_name",))


def repair_event_dates(raw: DataFrame) -> DataFrame:
    """Each distinct non-null raw date with its canonical rewrite (null when unrepairable)."""
    dates = raw.select("date").where(F.col("date").isNotNull()).distinct()
    return dates.select("date", repaired_date("date").alias("repaired"))


def event_timestamps(raw: DataFrame) -> DataFrame:
    """Each distinct repairable raw date with its lenient zoneless timestamp (null if impossible)."""
    repaired = repair_event_dates(raw).where(F.col("repaired").isNotNull())
    parts = canonical_date_parts("repaired")
    return repaired.select("date", lenient_timestamp(*parts).alias("ts"))


def classify_clients(raw: DataFrame) -> DataFrame:
    """Parse subscriber rows: exactly six trimmed fields and an integer age."""
    stage = raw.select(*_raw(CLIENT_FIELDS), computed_once(split_fields(joined_line(*CLIENT_FIELDS))).alias("_f"))
    f = F.col("_f")
    n = F.size(f)
    age = parse_int(F.get(f, 1))
    reason = (
        F.when(n != 6, F.format_string("expected 6 fields, found %d", n))
        .when(age.isNull(), F.lit("age is not a 32-bit integer"))
    )
    typed = [F.when(n == 6, F.get(f, i)).alias(c) for i, c in enumerate(CLIENT_COLUMNS) if c != "age"]
    return stage.select(*(F.col(f"raw_{c}") for c in CLIENT_FIELDS), *typed, age.alias("age"), reason.alias("reason"))


def ingest_clients(raw: DataFrame, on_error: str = "drop") -> DataFrame:
    """Typed subscribers; repeated rows and repeated ids all stay."""
    return accepted(classify_clients(raw), CLIENT_COLUMNS, on_error)


def client_rejects(raw: DataFrame) -> DataFrame:
    return rejected(classify_clients(raw), CLIENT_FIELDS)


def classify_antennas(raw: DataFrame) -> DataFrame:
    """Parse antenna rows: four trimmed fields, integer intensity, decimal x (lng) and y (lat)."""
    stage = raw.select(*_raw(ANTENNA_FIELDS), computed_once(split_fields(joined_line(*ANTENNA_FIELDS))).alias("_f"))
    f = F.col("_f")
    n = F.size(f)
    intensity = parse_int(F.get(f, 1))
    lng = parse_decimal(F.get(f, 2))
    lat = parse_decimal(F.get(f, 3))
    reason = (
        F.when(n != 4, F.format_string("expected 4 fields, found %d", n))
        .when(intensity.isNull(), F.lit("intensity is not a 32-bit integer"))
        .when(lng.isNull() | lat.isNull(), F.lit("coordinate is not a decimal number"))
    )
    return stage.select(
        *(F.col(f"raw_{c}") for c in ANTENNA_FIELDS),
        F.when(n == 4, F.get(f, 0)).alias("antenna_id"),
        intensity.alias("intensity"),
        lng.alias("lng"),
        lat.alias("lat"),
        reason.alias("reason"),
    )


def ingest_antennas(raw: DataFrame, on_error: str = "drop") -> DataFrame:
    """Typed antennas; repeated rows and ids with two positions all stay."""
    return accepted(classify_antennas(raw), ANTENNA_COLUMNS, on_error)


def antenna_rejects(raw: DataFrame) -> DataFrame:
    return rejected(classify_antennas(raw), ANTENNA_FIELDS)


def _vertex(text: Column) -> Column:
    """(lng, lat) from 'lng,lat[,more]'; null unless the first two parts are decimals."""
    parts = F.split(text, ",", -1)
    lng = parse_decimal(trim_blank(F.get(parts, 0)))
    lat = parse_decimal(trim_blank(F.get(parts, 1)))
    return F.when(lng.isNotNull() & lat.isNotNull(), F.struct(lng.alias("lng"), lat.alias("lat")))


def classify_cities(raw: DataFrame) -> DataFrame:
    """Parse city rows: name, integer population and five ordered vertices."""
    stage = raw.select(*_raw(CITY_FIELDS), computed_once(split_fields(joined_line(*CITY_FIELDS))).alias("_f"))
    f = F.col("_f")
    n = F.size(f)
    population = parse_int(F.get(f, 1))
    vertices = F.array(*(_vertex(F.get(f, i)) for i in range(2, 7)))
    complete = F.forall(vertices, lambda v: v.isNotNull())
    reason = (
        F.when(n != 7, F.format_string("expected 7 fields, found %d", n))
        .when(population.isNull(), F.lit("population is not a 32-bit integer"))
        .when(~complete, F.lit("vertex is not a pair of decimal numbers"))
    )
    return stage.select(
        *(F.col(f"raw_{c}") for c in CITY_FIELDS),
        F.when(n == 7, F.get(f, 0)).alias("city_name"),
        population.alias("population"),
        F.when((n == 7) & complete, vertices).alias("boundary"),
        reason.alias("reason"),
    )


def ingest_cities(raw: DataFrame, on_error: str = "drop") -> DataFrame:
    """Typed cities with boundary ARRAY<STRUCT<lng, lat>> in listed order; rings are not closed for you."""
    return accepted(classify_cities(raw), CITY_COLUMNS, on_error)


def city_rejects(raw: DataFrame) -> DataFrame:
    return rejected(classify_cities(raw), CITY_FIELDS)
