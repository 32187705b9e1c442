"""Queries that publish a layer, a full map or a single large file, then compute results from that output only."""

from pyspark.sql import DataFrame, SparkSession
from cityhum.operators.noise import LEVELS, READING_KEY, clean_noise, current_readings
from cityhum.operators.traffic import TOTAL_KEY
from cityhum.operators.variables import DEFAULT_VARIABLE
from cityhum.plans.city import City
from cityhum.plans.playback.queries import DEFAULT_END, DEFAULT_START
from cityhum.sources.csv import write_csv_file

_NOISE_COLUMNS = {"key": "pk", "begin": "begin_text", "end": "end_text"}
