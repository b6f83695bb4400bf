"""Table maintenance plans: SQL access, data quality checks, retention and summaries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from trackside.jobs import cleaning, retention, serving, summaries
from trackside.operators import percentiles
from trackside.reports import table_health
from trackside.reports.punctuality import daily_punctuality
from trackside.scratch import materialize, scratch_folder, write_and_reload
from trackside.session import small_task_settings, temporary_settings
from trackside.sources.batch_log import BatchLog
from trackside.sources.datasets import HISTORY, MESSAGES, WRITES
from trackside.sources.tables import board_table, versioned_board_table
from trackside.streaming.board_job import start_table_sink
from trackside.streaming.runtime import running


def board_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored observations."""
    return table_health.board_count(HISTORY.read(spark, data_dir))


def board_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten stored rows in key order."""
    return table_health.board_preview(HISTORY.read(spark, data_dir))


def history_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report suspect values per day and station."""
    return table_health.history_quality(HISTORY.read(spark, data_dir))


def train_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inconsistent spellings of train ids, which split one train into several in reports."""
    return table_health.train_id_variants(HISTORY.read(spark, data_dir))


def load_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly ingestion latency for paired rows and half-rows."""
    return table_health.load_lag(HISTORY.read(spark, data_dir))


def reconcile_topic_with_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report differences between the stored table and the rows derived from retained messages."""
    messages = MESSAGES.read(spark, data_dir)
    history = HISTORY.read(spark, data_dir)
    return table_health.reconcile_topic_with_table(messages, history)


def board_sql_access(
    spark: SparkSession,
    data_dir: str,
    statement: str = serving.ROWS_SINCE_SQL,
    name: str = "station_boards",
) -> DataFrame:
    """Publish the history as a catalog table and query the last 24 hours with SQL."""
    serving.publish_table(
        HISTORY.read(spark, data_dir), name, scratch_folder(spark, "published")
    )
    return serving.query_recent(spark, name, statement)


def live_table_sql(
    spark: SparkSession,
    data_dir: str,
    statement: str = serving.STATION_TOTALS_SQL,
    name: str = "live_station_boards",
) -> DataFrame:
    """Run the same query on a catalog table before, midway through and after streaming writes."""
    scratch_dir = scratch_folder(spark, "named")
    writes = WRITES.read(spark, data_dir)
    versioned_table = versioned_board_table(spark, f"{scratch_dir}/table")
    versioned_table.upsert(
        HISTORY.read(spark, data_dir).withColumn("batch_id", lit(None).cast("long"))
    )
    table = serving.CatalogTable(spark, versioned_table, name)

    def run_query(label: str) -> DataFrame:
        result = spark.sql(statement, {"table": name})
        return materialize(result.select(lit(label).alias("reading"), "*"))

    batch_histogram = percentiles.build_histogram(
        writes.select("batch_id").distinct(), [], "batch_id"
    )
    (median_batch_id,) = batch_histogram.agg(
        percentiles.percentile("batch_id", 50)
    ).first()
    is_first_half = col("batch_id") <= lit(median_batch_id)
    batch_log = BatchLog(spark, f"{scratch_dir}/writes", WRITES.schema)
    results = [run_query("before")]
    sink = start_table_sink(
        batch_log.stream(), table, f"{scratch_dir}/rejects", f"{scratch_dir}/checkpoint"
    )
    with running(sink) as process_available:
        for label, batch_filter in [
            ("midway", is_first_half),
            ("after", ~is_first_half),
        ]:
            batch_log.write(writes.filter(batch_filter))
            process_available()
            results.append(run_query(label))
    return reduce(DataFrame.union, results)


def clean_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the history with spellings normalized and implausible values set to null."""
    return cleaning.clean_history(
        HISTORY.read(spark, data_dir), scratch_folder(spark, "cleaned")
    )


def compact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the intervals during which a train's board entry was unchanged."""
    with temporary_settings(spark, small_task_settings(spark)):
        intervals = retention.unchanged_intervals(HISTORY.read(spark, data_dir))
        return write_and_reload(intervals, scratch_folder(spark, "intervals"))


def expire_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a 72-hour retention policy to a copy of the history and return the remaining rows."""
    table = board_table(spark, scratch_folder(spark, "retained"))
    table.upsert(HISTORY.read(spark, data_dir))
    retention.expire_observations(table)
    table.vacuum()
    return table.read()


def refresh_daily_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily summary table from the history, refresh it with the writes, and return it."""
    history = HISTORY.read(spark, data_dir)
    summary = summaries.daily_punctuality_table(spark, scratch_folder(spark, "summary"))
    summary.upsert(daily_punctuality(history))
    summaries.refresh_daily_punctuality(summary, history, WRITES.read(spark, data_dir))
    return summary.read()
