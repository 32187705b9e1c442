"""Spatial queries: geometry metrics, intersections, nearby traffic, proximity, grids and tiles."""

from pyspark.sql import DataFrame, SparkSession

from cityhum.operators import (
    collisions,
    passing_traffic,
    proximity,
    shapes,
    tiles,
    traffic_maps,
)
from cityhum.plans.city import City
from cityhum.sources.outputs import publish_parquet


def footprint_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each building's footprint area, perimeter, centroid, volume and residents per square metre."""
    return shapes.measure_footprints(City(spark, data_dir).footprints())


def footprint_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intersecting building footprints, which are rendered twice and may double-count residents."""
    return collisions.find_intersecting_footprints(City(spark, data_dir).footprints())


def road_simplification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify road geometry for low zoom levels with a 5 m tolerance."""
    return shapes.simplify_lines(City(spark, data_dir).lines())


def nearest_road(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each building to its nearest road, linking the noise layer to the traffic layer."""
    city = City(spark, data_dir)
    return proximity.find_nearest_roads(city.footprints(), city.lines())


def building_traffic_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly traffic and heavy vehicle share on the roads near each building."""
    city = City(spark, data_dir)
    return passing_traffic.traffic_at_buildings(city.traffic(), city.passing_roads())


def vehicle_kilometres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance and time travelled on the network per day and vehicle class."""
    city = City(spark, data_dir)
    return traffic_maps.distance_travelled(city.traffic(), city.lines())


def traffic_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate road length and vehicle distance on a 250 m grid for heat maps and noise studies."""
    city = City(spark, data_dir)
    return traffic_maps.density_grid(city.traffic(), city.lines())


def traffic_tile_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly traffic per web map tile at zooms 12 to 16, so zoomed-out views need not load every road."""
    city = City(spark, data_dir)
    return traffic_maps.tile_pyramid(city.regular_totals(), city.lines())


def vector_tile_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish roads, buildings, traffic and noise as vector tiles, and return each tile's metadata and size."""
    city = City(spark, data_dir)
    features = tiles.build_map_features(
        city.lines(), city.footprints(), city.traffic(), city.usable_readings()
    )
    published_df = publish_parquet(
        tiles.build_tiles(features), f"{city.output(output_dir)}/tiles.parquet"
    )
    return published_df.selectExpr("* EXCEPT (tile)", "length(tile) AS n_bytes")
