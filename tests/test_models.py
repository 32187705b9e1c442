"""Models outperform their baselines on held-out rows, without target leakage."""

import numpy as np
import pytest
from pyspark.sql.functions import expr, log1p

from cityhum.models.buildings import impute_heights, predict_noise
from cityhum.models.forecasts import forecast_congestion, forecast_flow
from cityhum.models.road_types import cluster_road_types
from cityhum.operators.traffic import traffic_totals
from cityhum.plans.city import City
from cityhum.plans.definitions import expand_sql
from cityhum.plans.estimates import queries
from tests import wkb
from tests.support import (
    assert_same_rows,
    at,
    connect_tables,
    make_footprints_df,
    make_traffic_df,
)


def assert_known_columns(result_df, data_dir, sql):
    assert_same_rows(
        result_df.toArrow(),
        connect_tables(data_dir).sql(expand_sql(sql)).to_arrow_table(),
    )


def error_ratio(result_df, label_col):
    """Return the mean absolute error of the predictions divided by that of the baseline."""
    pdf = result_df.toPandas()
    assert np.isfinite(pdf.predicted).all()
    return (pdf[label_col] - pdf.predicted).abs().mean() / (
        pdf[label_col] - pdf.baseline
    ).abs().mean()


def test_flow_forecast_beats_road_mean_baseline(spark, sample_dir):
    result_df = queries.flow_forecast(spark, sample_dir)
    assert error_ratio(result_df, "vehicles") <= 0.9
    assert result_df.where("predicted < 0").isEmpty()


def test_flow_forecast_covers_all_totals_after_training_cutoff(spark, awkward_dir):
    result_df = queries.flow_forecast(spark, awkward_dir).where(
        "predicted BETWEEN 0 AND 1e9"
    )
    sql = """
        WITH training AS (SELECT * FROM regular_totals WHERE begin_at < '2026-05-14')
        SELECT road_id, begin_at, vehicles, coalesce(mean, (SELECT avg(vehicles) FROM training)) AS baseline
        FROM regular_totals LEFT JOIN (SELECT road_id, avg(vehicles) AS mean FROM training GROUP BY ALL) USING (road_id)
        WHERE begin_at >= '2026-05-14'
    """
    assert_known_columns(result_df.drop("predicted"), awkward_dir, sql)


def test_congestion_risk_covers_all_totals_after_training_cutoff(spark, data_dir):
    result_df = queries.congestion_risk(spark, data_dir)
    sql = """SELECT road_id, begin_at, round(speed_relative, 6) < 0.5 AS congested FROM regular_totals
             WHERE begin_at >= '2026-05-14' AND speed_relative IS NOT NULL"""
    assert_known_columns(
        result_df.where("risk BETWEEN 0 AND 1").drop("risk"), data_dir, sql
    )


def test_congestion_risk_meets_auc_threshold(spark, sample_dir):
    result_df = queries.congestion_risk(spark, sample_dir)
    pdf = result_df.toPandas()
    assert pdf.risk.between(0, 1).all()
    n_congested = pdf.congested.sum()
    n_uncongested = (~pdf.congested).sum()
    assert (
        pdf.risk.rank()[pdf.congested].mean() - (n_congested + 1) / 2
    ) / n_uncongested >= 0.7


@pytest.mark.parametrize(
    ("forecast", "output"),
    [(forecast_flow, "predicted"), (forecast_congestion, "risk")],
)
def test_forecasts_only_use_intervals_ended_at_least_15_minutes_earlier(
    spark, sample_dir, forecast, output
):
    totals_df = City(spark, sample_dir).regular_totals()
    condition = "begin_at >= '2026-05-14 08:00:00'"
    perturbed_df = totals_df.withColumns(
        {
            name: expr(f"if({condition}, {name} / 3, {name})")
            for name in ("vehicles", "speed_relative")
        }
    )
    before, after = (
        forecast(df, "2026-05-14").toPandas().set_index(["begin_at", "road_id"])[output]
        for df in (totals_df, perturbed_df)
    )
    differences = (before - after).abs()
    assert str(differences[differences > 1e-6].index.min()[0]) == "2026-05-14 08:20:00"


def test_forecasts_fall_back_without_training_data(spark, awkward_dir):
    totals_df = City(spark, awkward_dir).regular_totals()
    assert forecast_flow(totals_df, "1900-01-01").select(
        "baseline", "predicted"
    ).distinct().collect() == [(0, 0)]
    assert forecast_congestion(totals_df, "1900-01-01").select(
        "risk"
    ).distinct().collect() == [(0.5,)]


def test_noise_from_traffic_covers_all_held_out_rows(spark, data_dir):
    result_df = queries.noise_from_traffic(spark, data_dir)
    sql = """
        SELECT *, avg(laeq) FILTER (pk % 5 != 0) OVER () AS baseline
        FROM (SELECT pk, date_trunc('hour', begin_at) AS hour_start, energy_mean(laeq) AS laeq
              FROM usable_readings GROUP BY ALL)
        SEMI JOIN (SELECT pk, date_trunc('hour', begin_at) AS hour_start
                   FROM passing_roads JOIN regular_totals USING (road_id)) USING (pk, hour_start)
        QUALIFY pk % 5 = 0
    """
    assert_known_columns(result_df.drop("predicted"), data_dir, sql)


def test_noise_from_traffic_beats_mean_level_baseline(spark, sample_dir):
    result_df = queries.noise_from_traffic(spark, sample_dir)
    assert error_ratio(result_df, "laeq") <= 0.9


def test_noise_model_ignores_readings_of_held_out_buildings(spark, awkward_dir):
    city = City(spark, awkward_dir)
    readings_df = city.usable_readings()
    passing_roads_df = city.passing_roads()
    perturbed_df = readings_df.withColumn(
        "laeq", expr("if(pk % 5 = 0, laeq + 20, laeq)")
    )
    other_inputs = city.traffic(), passing_roads_df, city.current_buildings()
    assert_same_rows(
        *(
            predict_noise(df, *other_inputs).drop("laeq").toArrow()
            for df in (readings_df, perturbed_df)
        )
    )


def test_noise_model_learns_from_building_height(spark, sample_dir):
    city = City(spark, sample_dir)
    buildings_df = city.current_buildings().withColumn(
        "height", expr("1D + pmod(hash(pk), 50)")
    )
    readings_df = city.usable_readings().join(buildings_df.select("pk", "height"), "pk")
    readings_df = readings_df.withColumn("laeq", 80 - 10 * log1p("height")).drop(
        "height"
    )
    assert (
        error_ratio(
            predict_noise(
                readings_df, city.traffic(), city.passing_roads(), buildings_df
            ),
            "laeq",
        )
        <= 0.2
    )


def test_imputed_heights_cover_all_footprints_outside_training_set(spark, data_dir):
    result_df = queries.building_height_imputation(spark, data_dir)
    sql = """
        SELECT pk, known AS height, avg(known) FILTER (pk % 5 != 0) OVER () AS baseline
        FROM (SELECT pk, if(height > 0, height, NULL) AS known FROM footprints)
        QUALIFY known IS NULL OR pk % 5 = 0
    """
    assert_known_columns(
        result_df.where("predicted > 0").drop("predicted"), data_dir, sql
    )


def test_imputed_heights_beat_mean_height_baseline(spark, sample_dir):
    result_df = queries.building_height_imputation(spark, sample_dir)
    assert error_ratio(result_df, "height") <= 0.8


def test_height_model_ignores_heights_of_held_out_buildings(spark, awkward_dir):
    footprints_df = City(spark, awkward_dir).footprints()
    perturbed_df = footprints_df.withColumn(
        "height", expr("if(pk % 5 = 0, height * 9, height)")
    )
    assert_same_rows(
        *(
            impute_heights(df).drop("height").toArrow()
            for df in (footprints_df, perturbed_df)
        )
    )


def test_road_type_clusters_cover_all_roads_with_traffic(spark, data_dir):
    result_df = queries.road_type_clusters(spark, data_dir)
    sql = """SELECT road_id, ln(avg(vehicles)) AS log_flow, avg(speed) AS mean_speed,
                    avg(speed_relative) AS mean_relative
             FROM regular_totals WHERE vehicles > 0 GROUP BY road_id"""
    assert_known_columns(
        result_df.where("cluster_no BETWEEN 0 AND 3").drop("cluster_no"), data_dir, sql
    )


def test_road_type_clusters_are_compact_and_converged(spark, sample_dir):
    result_df = queries.road_type_clusters(spark, sample_dir)
    pdf = result_df.toPandas()
    features = pdf[["log_flow", "mean_speed", "mean_relative"]]
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(pdf.cluster_no).mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    sq_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(pdf)), pdf.cluster_no]
    assert assigned_sq_distances.sum() <= 0.5 * (scaled_features**2).sum().sum()
    assert (assigned_sq_distances == sq_distances.min(axis=1)).mean() >= 0.95


@pytest.mark.parametrize("n_kinds", [1, 2, 4])
def test_clustering_recovers_synthetic_road_types_despite_constant_feature(
    spark, n_kinds
):
    road_types = [(2.0, 5.0), (2.0, 30.0), (400.0, 5.0), (400.0, 30.0)][:n_kinds]
    interval = at("08:00"), at("08:05")
    rows = [
        (f"{type_id}/{i}", *interval, None, flow, flow, speed, 0.1)
        for type_id, (flow, speed) in enumerate(road_types)
        for i in range(10)
    ]
    rows += [
        ("idle", *interval, "bus", 0.0, 0.0, 9.0, 1.0),
        ("backwards", *interval, "bus", -4.0, 1.0, None, None),
    ]
    clustered = cluster_road_types(
        traffic_totals(make_traffic_df(spark, rows))
    ).collect()
    pairs = {(row.road_id.split("/")[0], row.cluster_no) for row in clustered}
    assert len(pairs) == len({cluster_no for _, cluster_no in pairs}) == n_kinds


def test_height_model_uses_population_density_and_handles_invalid_population(spark):
    shapes = [wkb.polygon(wkb.square(400 * i, 0, 10 + i % 3)) for i in range(200)]
    footprints_df = make_footprints_df(spark, shapes).withColumn(
        "height", expr("3D * (1 + pk % 7)")
    )
    population = expr(
        "CASE pk WHEN 0 THEN NULL WHEN 5 THEN -1 ELSE height * pow(10 + pk % 3, 2) / 90 END"
    )
    by_pk = {
        row.pk: row
        for row in impute_heights(footprints_df.withColumn("pop", population)).collect()
    }
    assert all(by_pk.pop(pk).predicted > 0 for pk in (0, 5))
    assert [row.predicted for row in by_pk.values()] == pytest.approx(
        [row.height for row in by_pk.values()], rel=0.01
    )
