"""Graph queries on the road network."""

from pyspark.sql import DataFrame, SparkSession

from cityhum.operators import network
from cityhum.plans.city import City


def road_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the road network's connected components to find isolated subnetworks and gaps in the geometry."""
    return network.road_components(City(spark, data_dir).lines())


def congestion_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group congested roads into connected clusters for each five-minute step."""
    city = City(spark, data_dir)
    return network.congestion_clusters(city.regular_totals(), city.lines())


def travel_time_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the roads reachable from each busy road within two minutes at measured speeds."""
    city = City(spark, data_dir)
    return network.find_reachable_roads(city.regular_totals(), city.lines())


def speed_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute daily relative speed for unmeasured roads from the nearest measured ones, so the map has no gaps."""
    city = City(spark, data_dir)
    return network.impute_missing_speeds(city.regular_totals(), city.lines())
