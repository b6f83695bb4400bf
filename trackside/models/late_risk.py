"""Estimate, days in advance, the probability that a scheduled arrival will be late.

The log-odds of being late are a network-wide intercept plus one effect each for the train, the
station and the hour. Every train and station has its own effect, so the model is stored as a
table: a coefficient vector would have to fit on one machine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    exp,
    inline,
    lit,
    log,
    struct,
    trim,
    upper,
)

from trackside.functions.times import utc_hour
from trackside.operators.skew import SkewAwareLookup
from trackside.operators.stops import is_late

_NETWORK = "network"
# Smoothing: the number of arrivals at which a level's rate and the network's have equal weight.
_PRIOR_WEIGHTS = {"train": 20, "station": 150, "hour": 1500}


def _categorical_features() -> dict[str, Column]:
    return {
        "train": upper(trim("vehicle")),
        "station": col("id"),
        "hour": utc_hour("timearr").cast("string"),
    }


def _log_odds(rate: Column) -> Column:
    return log(rate / (1 - rate))


def train(examples: DataFrame) -> DataFrame:
    """Fit the model and return it as ``(factor, level, effect)`` rows."""
    late_count = count_if(is_late("final_delay_s"))
    global_rate_df = examples.agg(((late_count + 1) / (count("*") + 2)).alias("rate"))
    factor_structs = [
        struct(lit(factor), level.alias("level"), lit(_PRIOR_WEIGHTS[factor]))
        for factor, level in _categorical_features().items()
    ]
    global_rate = col("overall")
    prior_weight = col("prior")
    smoothed_rate = (col("late") + prior_weight * global_rate) / (
        col("arrivals") + prior_weight
    )
    effects = (
        examples.select(
            "*", inline(array(*factor_structs)).alias("factor", "level", "prior")
        )
        .groupBy("factor", "level", "prior")
        .agg(late_count.alias("late"), count("*").alias("arrivals"))
        .withColumn("overall", global_rate_df.scalar())
        .select(
            "factor",
            "level",
            (_log_odds(smoothed_rate) - _log_odds(global_rate)).alias("effect"),
        )
    )
    return effects.union(
        global_rate_df.select(lit(_NETWORK), lit(None), _log_odds(col("rate")))
    )


def predict(model: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Add ``late_risk`` from ``id``, ``vehicle`` and ``timearr``. Unseen levels have no effect."""
    log_odds = model.filter(col("factor") == _NETWORK).select("effect").scalar()
    scored_df = arrivals
    for factor, level in _categorical_features().items():
        effects = model.filter(col("factor") == factor)
        effect_lookup = SkewAwareLookup(
            effects.select("level", col("effect").alias(factor)), ["level"]
        )
        scored_df = effect_lookup.join_to(scored_df.withColumn("level", level), "left")
        log_odds += coalesce(factor, lit(0.0))
    return scored_df.select(
        *arrivals.columns, (1 / (1 + exp(-log_odds))).alias("late_risk")
    )
