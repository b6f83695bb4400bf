"""Build arrival examples for the delay models and split them into train and test sets by time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, max_by, min_by

from trackside.functions.times import HOUR_S, plus_seconds
from trackside.scratch import materialize

MAX_DELAY_S = HOUR_S


def clamp_delay(delay: Column) -> Column:
    """Clamp the delay between 0 and ``MAX_DELAY_S`` so that outliers do not distort training."""
    return least(greatest(delay, lit(0)), lit(MAX_DELAY_S))


def build_arrival_examples(history: DataFrame) -> DataFrame:
    """Return one row per arrival, with the time and delay of its first and last observation."""
    delay = clamp_delay(col("delayarr"))
    return (
        history.dropna(subset=["timearr", "delayarr"])
        .groupBy("id", "vehicle", "timearr")
        .agg(
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
            min_by(delay, "timestamp").alias("first_delay_s"),
            max_by(delay, "timestamp").alias("final_delay_s"),
        )
    )


def split_by_time(
    history: DataFrame, holdout_s: int = 48 * HOUR_S
) -> tuple[DataFrame, DataFrame]:
    """Split arrivals into train and test sets, holding out the last ``holdout_s`` seconds.

    Arrivals observed on both sides of the cutoff are excluded from both sets.
    """
    cutoff = history.agg(plus_seconds(F.max("timestamp"), -holdout_s)).scalar()
    examples = materialize(build_arrival_examples(history).withColumn("cutoff", cutoff))
    return (
        examples.filter(col("last_seen") < col("cutoff")).drop("cutoff"),
        examples.filter(col("first_seen") >= col("cutoff")).drop("cutoff"),
    )
