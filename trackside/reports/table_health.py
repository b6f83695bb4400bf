"""Load latency, completeness and data quality reports for the stored table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    lit,
    lower,
    stack,
    struct,
    timestamp_micros,
    trim,
    unix_micros,
    unix_millis,
    when,
)

from trackside.functions.labels import is_assigned_platform
from trackside.functions.times import (
    DAY_S,
    HOUR_S,
    period_start,
    utc_date,
    within_seconds,
)
from trackside.operators import percentiles
from trackside.operators.pairing import board_rows
from trackside.operators.parsing import explode_board_entries
from trackside.operators.skew import SkewAwareLookup
from trackside.operators.upserts import materialize_with_time_filter
from trackside.schemas import BOARD_KEY, LOAD_TIME_COLUMNS
from trackside.scratch import materialize

PLAUSIBLE_DELAYS_S = (-600, 6 * HOUR_S)
_RECONCILED_COLUMNS = (
    "platform",
    "idarr",
    "delayarr",
    "timearr",
    "iddep",
    "delaydep",
    "timedep",
)


def board_count(history: DataFrame) -> DataFrame:
    """Return a single row with the number of stored observations."""
    return history.agg(count("id").alias("observations"))


def board_preview(history: DataFrame, num_rows: int = 10) -> DataFrame:
    """Return the first ``num_rows`` rows in key order.

    The cutoff is computed from the timestamp column alone. The other twenty columns are then read
    only from row groups with timestamps at or before that cutoff.
    """
    earliest = history.select("timestamp").orderBy("timestamp").limit(num_rows)
    cutoff_filter = col("timestamp") <= earliest.agg(F.max("timestamp")).scalar()
    return history.filter(cutoff_filter).orderBy(*BOARD_KEY).limit(num_rows)


def history_quality(history: DataFrame) -> DataFrame:
    """Count the rows that fail each data quality check, per snapshot date and station."""

    def is_null(name: str) -> Column:
        return col(name).isNull()

    def in_either_direction(predicate: Callable[[str, str], Column]) -> Column:
        return predicate("timearr", "delayarr") | predicate("timedep", "delaydep")

    defects = {
        "half_rows": is_null("timearr") != is_null("timedep"),
        "no_times": is_null("timearr") & is_null("timedep"),
        "no_platform": ~is_assigned_platform(trim("platform")),
        "no_delay": in_either_direction(
            lambda time, delay: ~is_null(time) & is_null(delay)
        ),
        "odd_delay": in_either_direction(
            lambda _, delay: ~col(delay).between(*PLAUSIBLE_DELAYS_S)
        ),
        "odd_time": in_either_direction(
            lambda time, _: ~within_seconds("timestamp", time, DAY_S)
        ),
        "no_location": is_null("locationx")
        | is_null("locationy")
        | ((col("locationx") == 0) & (col("locationy") == 0)),
        "no_name": is_null("name"),
    }
    return history.groupBy(utc_date("timestamp").alias("snapshot_date"), "id").agg(
        count("*").alias("observations"),
        *[count_if(condition).alias(name) for name, condition in defects.items()],
    )


def load_lag(history: DataFrame) -> DataFrame:
    """Compute hourly parse latency and end-to-end load latency for paired and unpaired rows."""

    def lag_ms(timestamp_col: str) -> Column:
        micros = unix_micros(timestamp_col) - unix_micros("timestamp")
        return unix_millis(timestamp_micros(micros))

    def get_metric(stage: str, name: str) -> Column:
        return F.max(when(col("stage") == stage, col(name)))

    keys = ["hour_start", "paired"]
    stages = (lit("parse"), lag_ms("loaded_at_df"), lit("total"), lag_ms("loaded_at"))
    lags = history.dropna(subset=LOAD_TIME_COLUMNS).select(
        period_start("timestamp", HOUR_S).alias("hour_start"),
        (col("timearr").isNotNull() & col("timedep").isNotNull()).alias("paired"),
        stack(lit(2), *stages).alias("stage", "lag_ms"),
    )
    return (
        percentiles.build_histogram(lags, [*keys, "stage"], "lag_ms")
        .groupBy(*keys, "stage")
        .agg(
            F.sum("n").alias("rows"),
            percentiles.count_where(col("lag_ms") < 0).alias("negative"),
            percentiles.percentile("lag_ms", 50).alias("p50_ms"),
            percentiles.percentile("lag_ms", 95).alias("p95_ms"),
            F.max("lag_ms").alias("max_ms"),
        )
        .groupBy(*keys)
        .agg(
            get_metric("parse", "rows").alias("observations"),
            get_metric("parse", "negative").alias("negative_lags"),
            *[
                get_metric("parse", name).alias(f"parse_{name}")
                for name in ("p50_ms", "p95_ms")
            ],
            *[
                get_metric("total", name).alias(f"total_{name}")
                for name in ("p50_ms", "p95_ms", "max_ms")
            ],
        )
    )


def reconcile_topic_with_table(messages: DataFrame, history: DataFrame) -> DataFrame:
    """Return the keys of missing, unexpected or mismatched rows in the messages' time range."""
    values = struct(*_RECONCILED_COLUMNS)
    replayed = board_rows(explode_board_entries(messages))
    expected, time_filter = materialize_with_time_filter(
        replayed.select(*BOARD_KEY, values.alias("expected"))
    )
    stored = history.filter(time_filter)
    column_diffs = [
        when(~col(f"expected.{name}").eqNullSafe(col(f"stored.{name}")), name)
        for name in _RECONCILED_COLUMNS
    ]
    finding = (
        when(col("stored").isNull(), "missing")
        .when(col("expected").isNull(), "unexplained")
        .when(col("expected") != col("stored"), "differs")
    )
    mismatched_cols = F.filter(
        array(*column_diffs), lambda name: name.isNotNull() & (finding == "differs")
    )
    return (
        expected.join(
            stored.select(*BOARD_KEY, values.alias("stored")), list(BOARD_KEY), "full"
        )
        .select(
            *BOARD_KEY, finding.alias("finding"), mismatched_cols.alias("differing")
        )
        .filter(col("finding").isNotNull())
    )


def train_id_variants(history: DataFrame) -> DataFrame:
    """Find train ids that differ from their most frequent spelling only in case or padding.

    Keys are compared exactly, so every report counts each variant as a separate train.
    """
    spellings = materialize(
        history.groupBy("vehicle")
        .agg(
            count("*").alias("observations"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
        .withColumn("folded", lower(trim("vehicle")))
    )
    most_frequent = F.min(struct(-col("observations"), "vehicle"))["vehicle"]
    canonical_ids = (
        spellings.groupBy("folded")
        .agg(most_frequent.alias("usual_vehicle"), count("*").alias("spellings"))
        .filter(col("spellings") > 1)
    )
    return (
        SkewAwareLookup(canonical_ids, ["folded"])
        .join_to(spellings)
        .filter(col("vehicle") != col("usual_vehicle"))
        .select("vehicle", "usual_vehicle", "observations", "first_seen", "last_seen")
    )
