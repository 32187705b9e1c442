"""Queries for the map's timeline, slices, legends and colours."""

from pyspark.sql import DataFrame, SparkSession

from cityhum.operators import variables
from cityhum.operators.noise import join_buildings
from cityhum.plans.city import City

# Default time window and bounding box (west, south, east, north) for slices.
DEFAULT_START = "2026-05-12 08:00:00"
DEFAULT_END = "2026-05-12 09:00:00"
DEFAULT_VIEW = (7.563, 43.9, 8.2, 44.4)


def request_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the slice size and variable range for all logged map requests in one batch."""
    city = City(spark, data_dir)
    return variables.evaluate_map_requests(city.table("map_requests"), city.traffic())


def global_value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the all-time range of each traffic layer variable, including per-class variables."""
    return variables.global_ranges(City(spark, data_dir).traffic())
