"""Queries for traffic by vehicle class, hour and road."""

from pyspark.sql import DataFrame, SparkSession

from cityhum.operators import traffic_patterns as patterns
from cityhum.operators import vehicle_classes as classes
from cityhum.plans.city import City


def vehicle_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the traffic layer's vehicle classes and the amount of data for each."""
    return classes.summarize_classes(City(spark, data_dir).traffic())


def class_flow_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute flow and flow-weighted speed per road, interval and vehicle class, in long format."""
    return classes.compute_class_flows(City(spark, data_dir).traffic())


def modal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the flow, speed and share of each vehicle class per hour, per day and overall."""
    return classes.compute_modal_split(City(spark, data_dir).traffic())


def traffic_hourly_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample traffic to clock hours, prorating intervals of any length across the hours they overlap."""
    return patterns.resample_hourly(City(spark, data_dir).totals())


def road_typical_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each road's daily profile: typical flow, flow variability and median speed by hour of day."""
    return patterns.compute_daily_profile(City(spark, data_dir).regular_totals())


def road_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peak 60-minute window per road and day."""
    return patterns.find_peak_hours(City(spark, data_dir).regular_totals())


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous periods in which the speed on a road was below half its speed limit."""
    return patterns.find_congestion_episodes(City(spark, data_dir).regular_totals())


def flow_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the running balance of vehicles entering and exiting each road, to reveal queues and counter drift."""
    return patterns.flow_balance(City(spark, data_dir).traffic())


def speed_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect intervals whose speed is an outlier for the road, whether due to incidents or faulty sensors."""
    return patterns.detect_speed_anomalies(City(spark, data_dir).regular_totals())


def speed_flow_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit speed against flow for each road to estimate its free-flow speed and sensitivity to load."""
    return patterns.fit_speed_to_flow(City(spark, data_dir).regular_totals())
