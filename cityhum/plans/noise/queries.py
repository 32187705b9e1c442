"""Queries for noise levels and population exposure."""

from pyspark.sql import DataFrame, SparkSession
from cityhum.operators import exposure
from cityhum.operators.passing_traffic import correlate_with_traffic
from cityhum.operators.traffic import INTERVAL, dated
from cityhum.plans.city import City


def noise_day_evening_night(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the day, evening, night and combined (Lden) noise levels per building and day."""
    return exposure.compute_day_evening_night_levels(
        City(spark, data_dir).usable_readings()
    )


def population_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the buildings and residents in each 5 dB noise band."""
    city = City(spark, data_dir)
    return exposure.exposure_bands(city.readings(), city.current_buildings())


def noise_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize noise readings, their range and the exposed residents for each frame of the traffic timeline."""
    city = City(spark, data_dir)
    frames = dated(city.traffic()).select(INTERVAL).distinct()
    return exposure.noise_per_frame(frames, city.readings(), city.current_buildings())


def noise_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate building noise by hour on a 250 m grid."""
    city = City(spark, data_dir)
    return exposure.hourly_grid(city.usable_readings(), city.footprints())


def noise_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate noise levels for buildings without readings from measured buildings within 150 m."""
    city = City(spark, data_dir)
    return exposure.interpolate_levels(city.usable_readings(), city.footprints())


def noise_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster nearby high-noise buildings into hotspots and count the residents of each."""
    city = City(spark, data_dir)
    return exposure.find_hotspots(city.usable_readings(), city.footprints())


def traffic_noise_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each building's noise levels with the traffic on nearby roads."""
    city = City(spark, data_dir)
    return correlate_with_traffic(
        city.usable_readings(), city.regular_totals(), city.passing_roads()
    )
