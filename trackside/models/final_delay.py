"""Predict an arrival's final delay at the moment it first appears on the board.

Boards underestimate delays, and the error grows with the reported delay and the lead time. The
model is the median delay increase per delay and lead time bucket, since the median minimises the
absolute error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
)

from trackside.functions.times import MINUTE_S, seconds_between
from trackside.models.examples import clamp_delay
from trackside.operators import percentiles

_LEAD_BUCKET_S = 5 * MINUTE_S
_MAX_LEAD_BUCKET = 12
_FEATURE_COLUMNS = ["delay_minutes", "lead_step"]


def _with_features(arrivals: DataFrame) -> DataFrame:
    lead_bucket = floor(seconds_between("first_seen", "timearr") / _LEAD_BUCKET_S)
    return arrivals.withColumns(
        {
            "delay_minutes": floor(col("first_delay_s") / MINUTE_S),
            "lead_step": least(greatest(lead_bucket, lit(-1)), lit(_MAX_LEAD_BUCKET)),
        }
    )


def train(examples: DataFrame, min_examples: int = 10) -> DataFrame:
    """Fit the model as a lookup table. Rows with a null ``lead_step`` cover all lead times."""
    delay_increase = (col("final_delay_s") - col("first_delay_s")).alias("growth_s")
    lead_with_fallback = explode(array("lead_step", lit(None))).alias("lead_step")
    observations = _with_features(examples).select(
        "delay_minutes", lead_with_fallback, delay_increase
    )
    return (
        percentiles.build_histogram(observations, _FEATURE_COLUMNS, "growth_s")
        .groupBy(*_FEATURE_COLUMNS)
        .agg(
            percentiles.percentile("growth_s", 50).alias("growth_s"),
            F.sum("n").alias("examples"),
        )
        .filter(col("examples") >= min_examples)
    )


def predict(model: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Add ``predicted_delay_s``, using only ``timearr``, ``first_seen`` and ``first_delay_s``.

    If the model has no matching row, the prediction defaults to the first reported delay.
    """
    fallback_df = model.filter(col("lead_step").isNull())
    # Safe to broadcast: at most 61 delay buckets x 15 lead buckets, regardless of training data.
    exact_lookup = broadcast(
        model.select(*_FEATURE_COLUMNS, col("growth_s").alias("specific_s"))
    )
    fallback_lookup = broadcast(
        fallback_df.select("delay_minutes", col("growth_s").alias("general_s"))
    )
    delay_increase = coalesce("specific_s", "general_s", lit(0))
    predicted_delay = clamp_delay(col("first_delay_s") + delay_increase).cast("double")
    return (
        _with_features(arrivals)
        .join(exact_lookup, _FEATURE_COLUMNS, "left")
        .join(fallback_lookup, "delay_minutes", "left")
        .select(*arrivals.columns, predicted_delay.alias("predicted_delay_s"))
    )
