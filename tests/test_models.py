"""Evaluate the models on held-out arrivals."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from tests.building import at, history, observation, values
from tests.comparing import assert_same_rows, connect_duckdb
from trackside.models import final_delay, late_risk
from trackside.models.examples import build_arrival_examples
from trackside.models.station_clusters import SHARE_COLUMNS, cluster_stations
from trackside.plans import forecasts
from trackside.sources.datasets import HISTORY

HOLDOUT_SQL = """
SELECT id, vehicle, timearr,
       least(greatest(arg_min(delayarr, timestamp), 0), 3600) AS first_delay_s,
       least(greatest(arg_max(delayarr, timestamp), 0), 3600) AS final_delay_s
FROM board_history WHERE timearr IS NOT NULL AND delayarr IS NOT NULL
GROUP BY id, vehicle, timearr
HAVING min(timestamp) >= (SELECT max(timestamp) FROM board_history) - INTERVAL 48 HOUR
"""


def test_every_held_out_arrival_gets_a_prediction_in_range(spark, data_dir):
    holdout = connect_duckdb(data_dir).sql(HOLDOUT_SQL)
    delays_df = forecasts.predict_final_delay(spark, data_dir)
    in_range_df = delays_df.where("predicted_delay_s BETWEEN 0 AND 3600")
    assert_same_rows(in_range_df.drop("predicted_delay_s"), holdout)
    risks_df = forecasts.predict_late_risk(spark, data_dir).where(
        "late_risk BETWEEN 0 AND 1"
    )
    expected_labels = holdout.project(
        "id, vehicle, timearr, final_delay_s >= 300 AS was_late"
    )
    assert_same_rows(risks_df.drop("late_risk"), expected_labels)


def test_final_delay_model_has_lower_mae_than_announced_delay_baseline(
    spark, sample_dir
):
    predictions = forecasts.predict_final_delay(spark, sample_dir).toPandas()
    mae = (predictions.predicted_delay_s - predictions.final_delay_s).abs().mean()
    assert (
        mae < 0.8 * (predictions.first_delay_s - predictions.final_delay_s).abs().mean()
    )


def test_final_delay_prediction_is_deterministic_and_ignores_later_observations(
    spark, sample_dir, tmp_path
):
    history_df = HISTORY.read(spark, sample_dir)
    arrival_window = Window.partitionBy("id", "vehicle", "timearr")
    first_seen = F.min(when(col("delayarr").isNotNull(), col("timestamp"))).over(
        arrival_window
    )
    cutoff = history_df.agg(expr("max(timestamp) - INTERVAL 48 HOURS")).scalar()
    is_later = (col("timestamp") > col("first_seen")) & (col("timestamp") >= cutoff)
    modified_df = history_df.withColumn("first_seen", first_seen).withColumn(
        "delayarr", when(is_later, 1234).otherwise(col("delayarr"))
    )
    modified_df.write.parquet(HISTORY.path(str(tmp_path)))
    baseline_df = forecasts.predict_final_delay(spark, sample_dir)
    rerun_df = forecasts.predict_final_delay(spark, str(tmp_path))
    assert not rerun_df.where("final_delay_s = 1234").isEmpty()
    assert_same_rows(baseline_df.drop("final_delay_s"), rerun_df.drop("final_delay_s"))


def test_late_risk_ranks_late_arrivals_higher_and_is_calibrated(spark, sample_dir):
    predictions = forecasts.predict_late_risk(spark, sample_dir).toPandas()
    risks = predictions.late_risk.to_numpy()
    was_late = predictions.was_late.to_numpy()
    margins = np.subtract.outer(risks[was_late], risks[~was_late])
    roc_auc = (np.sign(margins).mean() + 1) / 2
    assert roc_auc > 0.65
    assert predictions.late_risk.mean() == pytest.approx(
        predictions.was_late.mean(), abs=0.15
    )


def test_late_risk_has_no_holdout_leakage(spark, sample_dir, tmp_path):
    history_df = HISTORY.read(spark, sample_dir)
    cutoff = history_df.selectExpr("max(timestamp) - INTERVAL 48 HOURS").scalar()
    extra_delay = when(col("timestamp") >= cutoff, 500).otherwise(0)
    history_df.withColumn("delayarr", col("delayarr") + extra_delay).write.parquet(
        HISTORY.path(tmp_path)
    )
    assert_same_rows(
        forecasts.predict_late_risk(spark, str(tmp_path)).drop("was_late"),
        forecasts.predict_late_risk(spark, sample_dir).drop("was_late"),
    )


def test_models_return_fallback_predictions_for_empty_training_set(spark):
    examples_df = build_arrival_examples(
        history(spark, observation(0, timearr=at(60), delayarr=120))
    )
    delays_df = final_delay.predict(
        final_delay.train(examples_df.limit(0)), examples_df
    )
    assert values(delays_df, "predicted_delay_s") == [(120,)]
    risks_df = late_risk.predict(late_risk.train(examples_df.limit(0)), examples_df)
    assert values(risks_df, "late_risk") == [(0.5,)]


def test_clusters_have_low_variance_and_are_numbered_by_min_station_id(spark, data_dir):
    stations = (
        forecasts.station_delay_clusters(spark, data_dir).toPandas().sort_values("id")
    )
    assert list(stations.cluster_no.unique()) == [0, 1, 2, 3]
    profiles = stations[list(SHARE_COLUMNS)]
    assert profiles.sum(axis=1).tolist() == pytest.approx([1] * len(profiles))
    cluster_residuals = profiles - profiles.groupby(stations.cluster_no).transform(
        "mean"
    )
    global_residuals = profiles - profiles.mean()
    assert (cluster_residuals**2).to_numpy().sum() <= 0.55 * (
        global_residuals**2
    ).to_numpy().sum()


@pytest.mark.parametrize(
    ("delays", "clusters"),
    [([], []), ([0, 59], [0, 0]), ([900, 60, 299, 300, 0], [0, 1, 1, 2, 3])],
)
def test_cluster_count_does_not_exceed_distinct_profile_count(spark, delays, clusters):
    rows = [
        observation(0, id=str(index), timearr=at(0), delayarr=delay)
        for index, delay in enumerate(delays)
    ]
    assignments = values(cluster_stations(history(spark, *rows)), "id", "cluster_no")
    assert [cluster for _, cluster in assignments] == clusters
