"""Incremental maintenance of the daily punctuality summary table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from trackside.functions.times import utc_midnight, on_dates, utc_date
from trackside.operators.upserts import deduplicate_writes, materialize_with_time_filter
from trackside.reports.punctuality import daily_punctuality
from trackside.schemas import BOARD_KEY, DATE, LONG, TEXT, make_struct
from trackside.sources.tables import KeyedTable

_SUMMARY_SCHEMA = make_struct(
    service_date=DATE, id=TEXT, arrivals=LONG, late=LONG, delay_sum_s=LONG
)
_REQUIRED_COLUMNS = (*BOARD_KEY, "timearr", "delayarr")


def daily_punctuality_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table that stores ``daily_punctuality`` output, partitioned by service date."""
    key_cols = ["service_date", "id"]
    return KeyedTable(
        spark, path, _SUMMARY_SCHEMA, key_cols, "day", utc_midnight("service_date")
    )


def refresh_daily_punctuality(
    summary: KeyedTable, existing: DataFrame, writes: DataFrame
) -> None:
    """Incrementally update the summary of ``existing`` rows for a pending upsert of ``writes``.

    Only the service dates of the writes and of the rows they replace are recomputed. Call this
    before upserting into the board table: afterwards the replaced rows are gone, so a retry could
    not determine their service dates.
    """
    key_cols = list(BOARD_KEY)
    existing = existing.filter(col("timearr").isNotNull()).select(*_REQUIRED_COLUMNS)
    updates, in_range = materialize_with_time_filter(
        deduplicate_writes(writes).select(*_REQUIRED_COLUMNS)
    )
    candidates = existing.filter(in_range)
    affected = updates.unionByName(candidates.join(updates, key_cols, "left_semi"))
    dates = summary.dates_of(
        affected.select(utc_date("timearr").alias("service_date")).dropna()
    )
    if not dates:
        return
    unchanged = existing.filter(~in_range).unionByName(
        candidates.join(updates, key_cols, "left_anti")
    )
    date_filter = on_dates(col("timearr"), dates)
    summary.replace_dates(
        dates, daily_punctuality(unchanged.unionByName(updates).filter(date_filter))
    )
