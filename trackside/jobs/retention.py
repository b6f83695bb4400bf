"""Compaction and retention for the board history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lag,
    lead,
    least,
    lit,
    rank,
    row_number,
    timestamp_micros,
    unix_micros,
)

from trackside.functions.times import HOUR_S, plus_seconds, utc_date, within_seconds
from trackside.operators.skew import spread
from trackside.operators.stops import stop_events
from trackside.schemas import BOARD_KEY
from trackside.scratch import stored_briefly
from trackside.session import (
    shuffle_partitions,
    small_task_settings,
    temporary_settings,
)
from trackside.sources.tables import KeyedTable

# Small enough for a single task to sort, even if every row is retained.
_ROWS_PER_PARTITION = 1_000_000


def unchanged_intervals(history: DataFrame, gap_s: int = 300) -> DataFrame:
    """Return one row per interval in which a board entry was unchanged and continuously observed.

    Only the first row of each interval is kept, and its end is derived from the next such row.
    The table key allows one row per stop and snapshot time, so window size is independent of
    traffic volume.
    """
    stop_key = ("id", "vehicle", "timearr", "timedep")
    window = Window.partitionBy(*stop_key).orderBy("timestamp")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    value_cols = ("platform", "idarr", "delayarr", "iddep", "delaydep")
    unchanged = least(
        *[lag(name).over(window).eqNullSafe(col(name)) for name in value_cols]
    )
    within_gap = col("seen_before").isNotNull() & within_seconds(
        "seen_before", "timestamp", gap_s
    )
    partitioned = spread(history.select(*stop_key, "timestamp", *value_cols), stop_key)
    interval_starts = partitioned.withColumns(
        {
            "unchanged": unchanged,
            "seen_before": lag("timestamp").over(window),
            "rows_before": row_number().over(window) - 1,
            "call_end": F.max("timestamp").over(full_window),
            "call_rows": count("*").over(full_window),
        }
    ).filter(~(col("unchanged") & within_gap))
    cumulative_rows = coalesce(lead("rows_before").over(window), "call_rows")
    return interval_starts.select(
        "id",
        "vehicle",
        col("timestamp").alias("first_seen"),
        coalesce(lead("seen_before").over(window), "call_end").alias("last_seen"),
        (cumulative_rows - col("rows_before")).alias("observations"),
        *("platform", "idarr", "delayarr", "timearr", "iddep", "delaydep", "timedep"),
    )


def expire_observations(table: KeyedTable, retention_s: int = 72 * HOUR_S) -> None:
    """Delete expired rows, retaining each stop's last observation.

    A row expires once it is more than ``retention_s`` older than the latest row. Last observations
    are retained because per-train statistics depend on them. Finding them requires scanning the
    keys and listed times of all rows, since any later row can supersede one. Only date partitions
    with rows to delete are fully read and rewritten. Run ``table.vacuum()`` afterwards to reclaim
    the space.
    """
    version, history = table.version(), table.read()
    cutoff = plus_seconds(F.max("timestamp"), -retention_s)
    stats = history.agg(unix_micros(cutoff), utc_date(cutoff), count("*"))
    cutoff_us, cutoff_date, row_count = stats.first()
    if cutoff_us is None:
        return
    spark = history.sparkSession
    num_partitions = max(shuffle_partitions(spark), row_count // _ROWS_PER_PARTITION)
    settings = {
        "spark.sql.shuffle.partitions": str(num_partitions),
        **small_task_settings(spark),
    }
    old_dates = [date for date in table.dates() if date <= cutoff_date.isoformat()]
    is_old = col("timestamp") < timestamp_micros(lit(cutoff_us))
    key_cols = list(BOARD_KEY)
    date_col = utc_date("timestamp").cast("string")
    latest = (
        stop_events(history).withColumnRenamed("last_seen", "timestamp").filter(is_old)
    )
    latest_keys = latest.select(*key_cols).distinct()
    with temporary_settings(spark, settings), stored_briefly(
        latest_keys
    ) as retained_keys:
        old_counts, retained_counts = (
            dict(df.groupBy(date_col).count().collect())
            for df in (table.read(old_dates).filter(is_old), retained_keys)
        )
        if affected_dates := [
            date for date, n in old_counts.items() if n > retained_counts.get(date, 0)
        ]:
            df = table.read(affected_dates)
            retained = _latest_per_stop(df.filter(is_old)).join(
                retained_keys, key_cols, "left_semi"
            )
            table.replace_dates(
                affected_dates, df.filter(~is_old).unionByName(retained), version
            )


def _latest_per_stop(df: DataFrame) -> DataFrame:
    """Return the candidates for each stop's last observation.

    Spark drops the other rows before the shuffle.
    """
    window = Window.partitionBy("id", "vehicle", "timearr", "timedep").orderBy(
        desc("timestamp")
    )
    return (
        df.withColumn("recency", rank().over(window))
        .filter("recency = 1")
        .drop("recency")
    )
