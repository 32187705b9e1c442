"""Queries that build a stored layer, apply incremental batches to it, and return the stored result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from cityhum.jobs import maintenance
from cityhum.jobs.maintenance import INITIAL_LOAD, upsert_outcome
from cityhum.operators.noise import LEVELS, READING_KEY
from cityhum.operators.noise_files import deduplicate_readings, parse_records
from cityhum.operators.shapes import outline
from cityhum.operators.traffic import clean_traffic, finalize_totals
from cityhum.plans.city import City
from cityhum.sources.partitioned import BatchId


def traffic_late_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge late-arriving uploads into the stored totals in two batches, replaying the first to exercise idempotency."""
    city = City(spark, data_dir)
    table = maintenance.sums_table(spark, f"{city.output(output_dir)}/totals")
    maintenance.merge_traffic(table, city.traffic(), INITIAL_LOAD)

    uploads = clean_traffic(city.table("traffic_uploads"), ["row_no"])
    in_first_batch = xxhash64("row_no") < 0
    batches = {
        "first uploads": uploads.filter(in_first_batch),
        "second uploads": uploads.filter(~in_first_batch),
    }
    for name in (*batches, "first uploads"):
        maintenance.merge_traffic(table, batches[name], BatchId(name), uploaded=True)
    return finalize_totals(table.read()).selectExpr(
        "* EXCEPT (n_rows)", "n_rows = upload_rows AS is_new"
    )


def traffic_daily_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill totals by day, stopping early and resuming in a second run, then summarise each stored day."""
    city = City(spark, data_dir)
    table = maintenance.daily_table(spark, f"{city.output(output_dir)}/daily_totals")
    traffic_df = city.traffic()
    maintenance.backfill_days(
        table,
        traffic_df,
        days_per_commit=3,
        should_stop=lambda pending: len(pending) <= 3,
    )
    maintenance.backfill_days(table, traffic_df)
    return maintenance.summarize_days(table.read())


def noise_layer_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert revised and new readings from the incoming noise files into the stored noise layer."""
    city = City(spark, data_dir)
    table = maintenance.reading_table(spark, f"{city.output(output_dir)}/readings")
    maintenance.load_readings(table, city.readings())
    updates = deduplicate_readings(parse_records(city.unparsed("noise_files")))
    maintenance.upsert_readings(table, updates, BatchId("noise files"))
    return table.read().select(
        *READING_KEY, *LEVELS, upsert_outcome("file_id").alias("outcome"), "file_id"
    )


def building_layer_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert revised and new footprints from multiple coordinate systems into the stored WGS84 building layer."""
    city = City(spark, data_dir)
    output_dir = city.output(output_dir)
    table = maintenance.building_table(spark, f"{output_dir}/buildings")
    maintenance.load_buildings(table, city.buildings())
    maintenance.upsert_buildings(
        table,
        city.building_updates(),
        BatchId("building updates"),
        f"{output_dir}/quarantine",
    )
    outcome = upsert_outcome("update_row").alias("outcome")
    return table.read().select(
        "pk", outcome, "update_row", "height", "pop", *outline("shape")
    )
