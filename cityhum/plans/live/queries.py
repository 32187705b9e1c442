"""Queries that replay stored tables through a streaming job and return its final output."""

from pyspark.sql import DataFrame, SparkSession

from cityhum.plans.city import City
from cityhum.session import new_scratch_path
from cityhum.streaming.job import LiveJob
from cityhum.streaming.noise import (
    LiveNoiseAlerts,
    LiveNoiseLayer,
    LiveNoiseTrafficMatch,
)
from cityhum.streaming.replay import replay
from cityhum.streaming.traffic import (
    LiveRoadState,
    LiveSlidingFlow,
    LiveTimeline,
    LiveTrafficLayer,
)


def _run_replay(
    spark: SparkSession,
    data_dir: str,
    job_cls: type[LiveJob],
    *static_inputs: DataFrame
) -> DataFrame:
    return replay(
        job_cls(spark, new_scratch_path(spark, "live"), *static_inputs), data_dir
    ).result()


def stream_traffic_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the traffic layer from raw measurements, including late-arriving data."""
    return _run_replay(spark, data_dir, LiveTrafficLayer, City(spark, data_dir).roads())


def stream_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the timeline and each interval's legend range as traffic data arrives."""
    return _run_replay(spark, data_dir, LiveTimeline)


def stream_sliding_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute flow and speed per road over a 15-minute window that slides every five minutes."""
    return _run_replay(spark, data_dir, LiveSlidingFlow)


def stream_road_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each road's latest measured state and trend for a live map."""
    return _run_replay(spark, data_dir, LiveRoadState)


def stream_noise_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming readings and revisions into the noise layer, keeping the latest per building and interval."""
    return _run_replay(
        spark, data_dir, LiveNoiseLayer, City(spark, data_dir).buildings()
    )


def stream_noise_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per contiguous period in which a building's reported noise level is at least 70 dB."""
    return _run_replay(spark, data_dir, LiveNoiseAlerts)


def stream_noise_traffic_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join incoming loud readings to concurrent traffic on roads near the building."""
    return _run_replay(
        spark, data_dir, LiveNoiseTrafficMatch, City(spark, data_dir).passing_roads()
    )
