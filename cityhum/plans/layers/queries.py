"""Queries that prepare, publish and export map layers."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from cityhum.jobs.recovery import recover_times
from cityhum.operators.layers import class_columns, describe_buildings
from cityhum.operators.noise import LEVELS, READING_KEY
from cityhum.operators.resurvey import compare_with_stored
from cityhum.operators.shapes import explode_vertices, to_wgs84
from cityhum.operators.traffic import (
    TOTAL_KEY,
    clean_traffic,
    clean_traffic_with_diagnostics,
)
from cityhum.operators.vehicle_classes import TotalsByClass, with_class_columns
from cityhum.plans.city import City
from cityhum.session import checkpoint, run_in_parallel
from cityhum.sources.csv import read_csv, write_csv

# The classes that `traffic_layer` returns as columns. The stored layer includes every class in the data.
COMMON_CLASSES = (
    "bicycle",
    "bus",
    "delivery",
    "motorcycle",
    "passenger",
    "tram",
    "truck",
)
# Fallback timestamp formats that `time_layout_recovery` tries, in order, when ISO parsing fails.
COMMON_TIME_LAYOUTS = ("MM/DD/YYYY hh:mm", "DD/MM/YYYY hh:mm", "YYYYMMDDThhmmss")


def time_layout_recovery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    time_formats: Sequence[str] = COMMON_TIME_LAYOUTS,
) -> DataFrame:
    """Parse non-ISO traffic and noise timestamps with fallback formats, and quarantine rows that still fail."""
    city = City(spark, data_dir)
    output_dir = city.output(output_dir)

    def recover_table(name: str) -> DataFrame:
        report = recover_times(city.unparsed(name), time_formats, output_dir, name)
        return report.select(lit(name).alias("table_name"), "*")

    return DataFrame.union(
        *run_in_parallel(
            spark,
            partial(recover_table, "traffic_uploads"),
            partial(recover_table, "noise_readings"),
        )
    )


def traffic_upload_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast uploaded traffic from strings to typed columns, estimate flow, and count unparseable values."""
    return clean_traffic_with_diagnostics(
        City(spark, data_dir).table("traffic_uploads"), ["row_no"]
    ).drop("relative_flow")


def traffic_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the raw traffic as CSV for spreadsheets, and return it as read back from the files."""
    city = City(spark, data_dir)
    counts = city.table("traffic_counts")
    path = f"{city.output(output_dir)}/traffic.csv"
    write_csv(counts, path)
    return read_csv(spark, path, counts.schema)
