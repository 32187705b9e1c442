"""Parse and validate sound level CSV files (`file_id`, `file_path`, `file_text`) using each file's own header."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    arrays_overlap,
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    lit,
    lower,
    posexplode_outer,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from cityhum.functions.csv_text import field_value, split_fields, split_records
from cityhum.functions.numbers import parse_number
from cityhum.functions.times import parse_time
from cityhum.operators.noise import READING_KEY, current_readings
from cityhum.operators.rows import compute_once
from cityhum.operators.traffic import INTERVAL, IS_DATED

# Mappings from output column to required CSV header. Headers must match exactly.
KEY_HEADERS = {"pk": "PK", "begin_at": "begin", "end_at": "end"}
LEVEL_HEADERS = {"lden": "Lden", "laeq": "LAeq"}
_HEADERS = KEY_HEADERS | LEVEL_HEADERS


def _explode_records(files: DataFrame) -> DataFrame:
    """Return one row per data record, with the file's validation result and required header positions (`places`)."""
    is_csv = lower("file_path").endswith(".csv")
    files = compute_once(files, {"records": when(is_csv, split_records("file_text"))})
    header = transform(split_fields(coalesce(get("records", 0), lit(""))), field_value)
    files = compute_once(files, {"header": header})

    missing_headers = array_except(lit(list(_HEADERS.values())), "header")
    rejection_reason = (
        when(~is_csv, "unsupported_format")
        .when(col("records").isNull(), "absent")
        .when(
            arrays_overlap(missing_headers, lit(list(KEY_HEADERS.values()))),
            "missing_columns",
        )
        .when(size(missing_headers) > 0, "missing_measures")
    )
    validated = files.select(
        "file_id",
        "records",
        rejection_reason.alias("refusal"),
        when(
            rejection_reason.startswith("missing"), array_join(missing_headers, ",")
        ).alias("lacking"),
        array(
            *(array_position("header", name).cast("int") for name in _HEADERS.values())
        ).alias("places"),
    )
    data_records = expr("if(refusal IS NULL, slice(records, 2, size(records)), NULL)")
    return validated.select(
        "*", posexplode_outer(data_records).alias("record_no", "record")
    ).drop("records")


def parse_records(files: DataFrame) -> DataFrame:
    """Parse accepted files into one typed row per record. Invalid timestamps and numbers become null.

    A file that is rejected or has no records produces one row with a null `record_no`. For rejected files,
    `refusal` holds the reason and `lacking` lists any missing headers.
    """
    records = _explode_records(files).withColumn("fields", split_fields(col("record")))
    string_cols = {
        name: field_value(try_element_at("fields", col("places")[index]))
        for index, name in enumerate(_HEADERS)
    }
    typed_cols = {name: parse_time(name).cast("timestamp") for name in INTERVAL}
    typed_cols |= {name: parse_number(name) for name in LEVEL_HEADERS}
    parsed = compute_once(records.withColumns(string_cols), typed_cols)
    return parsed.select("file_id", "refusal", "lacking", "record_no", *_HEADERS)


def validate_files(records: DataFrame) -> DataFrame:
    """Aggregate parsed records into each file's `status`, missing headers (`lacking`) and record counts."""
    record_counts = records.groupBy("file_id", "refusal", "lacking").agg(
        count("record_no").alias("n_records"),
        count_if(expr(IS_DATED)).alias("valid_records"),
    )
    return record_counts.selectExpr(
        "file_id",
        "coalesce(refusal, if(valid_records > 0, 'ok', 'no_valid_rows')) AS status",
        "lacking",
        *(
            f"if(refusal IS NULL, {name}, NULL) AS {name}"
            for name in ("n_records", "valid_records")
        ),
    )


def deduplicate_readings(records: DataFrame) -> DataFrame:
    """Deduplicate parsed records by string key and interval, keeping the last record from the latest file."""
    with_sort_key = records.select(
        *READING_KEY,
        "file_id",
        *LEVEL_HEADERS,
        struct("file_id", "record_no").alias("row_no"),
    )
    return current_readings(with_sort_key).drop("row_no")
