"""Models trained on the history table. The last 48 hours are held out for prediction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackside.models import final_delay, late_risk
from trackside.models.examples import split_by_time
from trackside.models.station_clusters import cluster_stations
from trackside.operators.stops import is_late
from trackside.scratch import scratch_folder, write_and_reload
from trackside.sources.datasets import HISTORY


def predict_final_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload the final-delay model, then score the holdout set."""
    train_df, holdout_df = split_by_time(HISTORY.read(spark, data_dir))
    model = write_and_reload(
        final_delay.train(train_df), scratch_folder(spark, "final-delay-model")
    )
    return final_delay.predict(model, holdout_df).drop("first_seen", "last_seen")


def predict_late_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload the late-risk model, then score the holdout set."""
    train_df, holdout_df = split_by_time(HISTORY.read(spark, data_dir))
    model = write_and_reload(
        late_risk.train(train_df), scratch_folder(spark, "late-risk-model")
    )
    was_late = is_late("final_delay_s").alias("was_late")
    return late_risk.predict(
        model, holdout_df.select("id", "vehicle", "timearr", was_late)
    )


def station_delay_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into four clusters by the shape of their delay distribution."""
    return cluster_stations(HISTORY.read(spark, data_dir))
