"""Data quality queries that profile the inputs, report invalid data and expose issues not visible in the layers."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cityhum.jobs.profiles import profile_tables
from cityhum.operators import noise, noise_files
from cityhum.plans.city import City


def _union_with_label(label_col: str, tables: dict[str, DataFrame]) -> DataFrame:
    return reduce(
        DataFrame.union,
        (
            table.select(lit(name).alias(label_col), "*")
            for name, table in tables.items()
        ),
    )


def table_profiles(
    spark: SparkSession,
    data_dir: str,
    names: tuple[str, ...] = ("roads", "buildings", "traffic_counts", "absent"),
) -> DataFrame:
    """Profile the size, columns and first rows of each named table, without failing on unreadable tables."""
    city = City(spark, data_dir)
    return profile_tables(spark, {name: city.path(name) for name in names})


def noise_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile a noise run: rows dropped, replaced and kept, buildings covered and the time span."""
    city = City(spark, data_dir)
    return noise.reconcile_row_counts(city.noise(), city.table("buildings"))


def noise_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the revisions hidden by deduplication: readings that were resent, changed or overwritten with null."""
    return noise.summarize_revisions(City(spark, data_dir).noise())


def noise_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the format, required columns and timestamps of every incoming noise file."""
    return noise_files.validate_files(
        noise_files.parse_records(City(spark, data_dir).unparsed("noise_files"))
    )
