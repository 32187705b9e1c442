"""Queries that work directly on stored GeoJSON layers from other exporters."""

from pyspark.sql import DataFrame, SparkSession
from cityhum.plans.city import City
from cityhum.plans.playback.queries import DEFAULT_END, DEFAULT_START
from cityhum.session import checkpoint, run_in_parallel, materialize
