"""Queries that return estimates from mergeable sketches or trained models."""

from pyspark.sql import DataFrame, SparkSession

from cityhum.models import buildings, forecasts, road_types
from cityhum.plans.city import City
from cityhum.sources.outputs import publish_parquet

# By default, forecast models are trained on traffic before this date.
DEFAULT_CUTOFF = "2026-05-14"


def flow_forecast(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Train a model to forecast each road's five-minute flow 15 minutes ahead."""
    return forecasts.forecast_flow(City(spark, data_dir).regular_totals(), cutoff)


def congestion_risk(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Train a model to predict the probability that a road will be congested 15 minutes ahead."""
    return forecasts.forecast_congestion(City(spark, data_dir).regular_totals(), cutoff)


def noise_from_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model to predict hourly building noise from nearby traffic, and apply it to held-out buildings."""
    city = City(spark, data_dir)
    inputs = (
        city.usable_readings(),
        city.traffic(),
        city.passing_roads(),
        city.current_buildings(),
    )
    return buildings.predict_noise(*inputs)


def building_height_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing heights from footprint and population, so a 3D map does not have to default to ten metres."""
    return buildings.impute_heights(City(spark, data_dir).footprints())


def road_type_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster measured roads into four types by traffic volume and speed."""
    return road_types.cluster_road_types(City(spark, data_dir).regular_totals())
