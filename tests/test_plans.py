"""Physical plans have the structure required to scale to large inputs."""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from cityhum.operators.joins import join_dimension
from cityhum.operators.layers import join_roads, traffic_features
from cityhum.operators.noise import join_buildings, join_buildings_sorted
from cityhum.operators.rows import keep_last
from cityhum.operators.shapes import to_wgs84
from cityhum.operators.vehicle_classes import build_totals_by_class, aggregate_by_class
from cityhum.plans.city import City
from cityhum.sources import tables
from tests.support import get_physical_plan


def get_final_plan(df: DataFrame) -> str:
    """Execute the query and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return get_physical_plan(df).split("== Initial Plan ==")[0]


def test_vehicle_classes_are_partially_aggregated_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(aggregate_by_class(City(spark, sample_dir).traffic()))
    assert plan.count("FileScan") == 1 and "Python" not in plan
    assert "partial_sum" in plan.rpartition("Exchange")[2]


def test_readings_are_sorted_before_building_join(spark, awkward_dir):
    city = City(spark, awkward_dir)
    inputs = city.readings(), city.current_buildings()
    layer_df = join_buildings_sorted(*inputs)
    expected_df = join_buildings(*inputs).orderBy("pk", "begin_at", "end_at")
    assert layer_df.collect() == expected_df.select(layer_df.columns).collect()
    assert "Join" not in get_final_plan(layer_df).partition("Union")[0]


def test_geometry_is_decoded_once_per_road_and_not_per_total(spark, sample_dir):
    city = City(spark, sample_dir)
    totals_df, classes = build_totals_by_class(aggregate_by_class(city.traffic()))
    plan = get_physical_plan(
        traffic_features(join_roads(totals_df, to_wgs84(city.roads())), classes)
    )
    _, udf_subplan = plan.split("ArrowEvalPython")
    assert "vclass" not in udf_subplan


def test_readings_prune_columns_and_parse_each_timestamp_once(spark, awkward_dir):
    plan = get_physical_plan(City(spark, awkward_dir).readings().select("pk", "laeq"))
    scanned_columns = re.search(r"FileScan parquet \[(.*?)\]", plan)[1]
    assert re.findall(r"(\w+)#", scanned_columns) == [
        "row_no",
        "pk",
        "begin_text",
        "end_text",
        "laeq",
    ]
    assert plan.count("RLIKE") == 2
    assert "partial_max_by" in plan and "Window" not in plan


def test_hot_key_uses_skew_join_when_dimension_is_too_large_to_broadcast(
    spark, override
):
    override(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    fact_df = spark.range(0, 100_000, 1, 8).selectExpr(
        "if(id % 50 = 0, id, 7) AS pk", "id"
    )
    dimension_df = keep_last(
        spark.range(100_000).selectExpr("id AS pk", "id AS row_no"), ["pk"]
    )
    assert "skew=true" in get_final_plan(
        join_dimension(fact_df, dimension_df, "pk").agg(F.sum("id"), F.sum("row_no"))
    )


def test_only_small_inputs_are_repartitioned_for_parallelism(
    spark, sample_dir, monkeypatch
):
    city = City(spark, sample_dir)
    assert "Exchange" in get_physical_plan(city.unparsed("noise_readings"))
    monkeypatch.setattr(tables, "_SPREAD_BYTES", (0, 1_000))
    assert "Exchange" not in get_physical_plan(city.unparsed("noise_readings"))
