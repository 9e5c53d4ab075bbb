"""Flood event records: selection by country, date intervals, event days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climhaz.functions.columns import split_of

DEFAULT_COUNTRY = "Veridia"

# Interval embedded in an event id such as DFO_7_From_20030104_to_20030119.
INTERVAL_PATTERN = r"From_([0-9]{8})_to_([0-9]{8})"

CLEAN_EVENT_COLUMNS = [
    "event_id", "start_date", "end_date", "latitude", "longitude", "severity",
    "deaths", "displaced_people", "main_cause", "primary_country", "validation_type",
]


def mentions_country(country: str = DEFAULT_COUNTRY):
    """Case-sensitive substring match on primary_country or country, or the
    upper-cased name on gfd_country_name. NULL never matches."""
    name = F.lit(country)
    upper = F.lit(country.upper())
    return (
        F.coalesce(F.col("primary_country").contains(name), F.lit(False))
        | F.coalesce(F.col("country").contains(name), F.lit(False))
        | F.coalesce(F.col("gfd_country_name").contains(upper), F.lit(False))
    )


def extract_interval(df: DataFrame, col: str = "system_index") -> DataFrame:
    """Adds ``start_date`` and ``end_date`` parsed from ``..._From_<yyyyMMdd>_to_<yyyyMMdd>``.
    Without that form, or when either part is not a valid date, both are NULL."""
    start = F.try_to_date(F.regexp_extract(col, INTERVAL_PATTERN, 1), "yyyyMMdd")
    end = F.try_to_date(F.regexp_extract(col, INTERVAL_PATTERN, 2), "yyyyMMdd")
    both = start.isNotNull() & end.isNotNull()
    return df.withColumn("start_date", F.when(both, start)).withColumn("end_date", F.when(both, end))


def select_flood_events(events: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Distinct raw events that mention ``country``, with their interval; the
    clean event table's columns."""
    kept = events.dropDuplicates().filter(mentions_country(country))
    return extract_interval(kept).select(*CLEAN_EVENT_COLUMNS)


def event_days(clean_events: DataFrame) -> DataFrame:
    """One row per calendar day inside at least one valid interval (ends
    inclusive) with the number of distinct events covering it.

    Intervals with a NULL bound or ending before they start are skipped. The
    result has at most one row per calendar day, so its size is bounded by the
    span of the event history, not by the number of events.
    """
    valid = clean_events.filter(
        F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
        & (F.col("end_date") >= F.col("start_date"))
    )
    days = valid.select(
        "event_id", F.explode(F.sequence("start_date", "end_date")).alias("date")
    )
    return days.groupBy("date").agg(F.count_distinct("event_id").alias("events"))


def flood_event_days(clean_events: DataFrame) -> DataFrame:
    """Event days with their chronological split."""
    return event_days(clean_events).select(
        "date", "events", split_of("date").alias("split")
    )
