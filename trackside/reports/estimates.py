"""Approximate aggregations over all observations, using fixed-size, mergeable sketches."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    unix_date,
    xxhash64,
)

from trackside.functions.times import utc_date
from trackside.operators.stops import is_late


def approx_delay_percentiles(
    history: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate percentiles of all announced arrival delays, per station and overall (null id)."""
    percents = (50, 90, 99)
    quantiles = [percent / 100 for percent in percents]
    estimates = percentile_approx("delayarr", quantiles, ceil(1 / rank_error))
    return (
        history.filter(col("delayarr").isNotNull())
        .rollup("id")
        .agg(
            count("*").alias("observations"),
            *[
                estimates[i].alias(f"p{percent}_delay_s")
                for i, percent in enumerate(percents)
            ],
        )
    )


def daily_train_sketches(history: DataFrame, precision_bits: int = 12) -> DataFrame:
    """Count rows and build a HyperLogLog sketch of trains per station and snapshot date."""
    # Hash the ids first, because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("vehicle"), precision_bits)
    by_station_date = history.groupBy(
        "id", utc_date("timestamp").alias("snapshot_date")
    )
    return by_station_date.agg(count("*").alias("observations"), sketch.alias("trains"))


def distinct_trains(sketches: DataFrame) -> DataFrame:
    """Estimate distinct trains per day and trailing week, using only ``daily_train_sketches``."""
    trailing_week = (
        Window.partitionBy("id").orderBy(unix_date("snapshot_date")).rangeBetween(-6, 0)
    )
    return sketches.select(
        "id",
        "snapshot_date",
        "observations",
        hll_sketch_estimate("trains").alias("trains_day"),
        hll_sketch_estimate(hll_union_agg("trains").over(trailing_week)).alias(
            "trains_week"
        ),
    )


def approx_late_hotspots(history: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find stations with at least ``min_share`` of all late departure observations, in one pass.

    Stations below half that share are never returned. A frequent-items sketch with k counters has
    an error of at most about 4/k of the total; k is chosen to make that a tenth of ``min_share``.
    """
    num_counters = ceil(40 / min_share)
    num_candidates = ceil(2 / min_share)
    frequent_items = call_function(
        "approx_top_k", col("id"), lit(num_candidates), lit(num_counters)
    )
    return (
        history.filter(is_late("delaydep"))
        .agg(frequent_items.alias("frequent"), count("*").alias("total_late"))
        .select(inline("frequent").alias("id", "late_estimate"), "total_late")
        .filter(col("late_estimate") >= 0.75 * min_share * col("total_late"))
    )
