"""General-purpose DataFrame utilities."""

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    inline,
    lit,
    max_by,
    struct,
    transform,
    transform_values,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    LongType,
    MapType,
    StringType,
    StructType,
)

from cityhum.functions.numbers import finite_or_null, parse_number
from cityhum.functions.times import from_micros, parse_layout, parse_time


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def require_columns(
    rows: DataFrame, required_cols: Iterable[str], table_name: str
) -> DataFrame:
    """Return `rows`, or raise a ValueError listing all missing columns. Matching is case-insensitive, as in Spark."""
    existing_cols = {name.lower() for name in rows.columns}
    missing_cols = [name for name in required_cols if name.lower() not in existing_cols]
    if missing_cols:
        raise ValueError(
            f"{table_name} lacks the columns {missing_cols}; it has {rows.columns}"
        )
    return rows


def compute_once(rows: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add columns like `withColumns`, but evaluate each expensive expression only once.

    Catalyst pushes a filter through a projection by inlining the projected expression, so a parsed
    or decoded column that is then filtered on would be computed twice. It does not push down filters
    on a generator's output, while other filters and column pruning still reach the scan.
    """
    other_cols = [column(name) for name in rows.columns if name not in columns]
    return rows.select(
        *other_cols,
        inline(array(struct(*(expr.alias(name) for name, expr in columns.items())))),
    )


def _get_column_type(rows: DataFrame, name: str) -> DataType:
    return next(
        field.dataType for field in rows.schema if field.name.lower() == name.lower()
    )


def is_string_column(rows: DataFrame, name: str) -> bool:
    """Return whether the named column has string type."""
    return isinstance(_get_column_type(rows, name), StringType)


def read_time(rows: DataFrame, name: str, formats: Sequence[str] = ()) -> Column:
    """Convert a timestamp, string or epoch-nanosecond column to a UTC `timestamp_ntz`.

    Strings are parsed as ISO, falling back to the first match in `formats` (see `parse_layout`).
    Unparseable strings become null.
    """
    value = column(name)
    if isinstance(_get_column_type(rows, name), LongType):
        return from_micros(call_function("div", value, lit(1_000)))
    if not is_string_column(rows, name):
        return value.cast("timestamp_ntz")
    return coalesce(parse_time(value), *(parse_layout(value, fmt) for fmt in formats))


def read_number(rows: DataFrame, name: str) -> Column:
    """Convert a numeric or string column to double. Unparseable strings, NaN and infinities become null."""
    return (
        parse_number(column(name))
        if is_string_column(rows, name)
        else finite_or_null(column(name).cast("double"))
    )


def keep_last(rows: DataFrame, keys: Sequence[str], order: str = "row_no") -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest `order`, which must be unique.

    Null is treated as an ordinary key value. Using an aggregate instead of a window means each task
    shuffles only one candidate per key, regardless of the number of duplicates.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    return rows.groupBy(*keys).agg(
        *(max_by(column(name), order).alias(name) for name in value_cols)
    )


def partial_sum_batches(
    rows: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Compute partial sums of the double `value_cols` and a `row_count` per key, which need a final aggregation.

    Spark's own partial aggregation holds every key that a task reads, and a task reads at least one Parquet row
    group, however large. This holds only one Arrow batch at a time and still reduces the rows of a skewed key.
    """
    agg_specs = [*((name, "sum") for name in value_cols), ([], "count_all")]

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = (
                pa.Table.from_batches([batch])
                .group_by(keys, use_threads=False)
                .aggregate(agg_specs)
            )
            yield from sums.rename_columns(
                [*keys, *value_cols, "row_count"]
            ).to_batches()

    projected = rows.select(*keys, *value_cols)
    return projected.mapInArrow(
        aggregate_batches, projected.schema.toNullable().add("row_count", "long")
    )


def with_global_aggregates(
    rows: DataFrame, *aggregates: Column, source: DataFrame | None = None
) -> DataFrame:
    """Add named global aggregates of `source` (default: `rows`) to every row using a scalar subquery."""
    subquery = (rows if source is None else source).agg(struct(*aggregates)).scalar()
    return rows.withColumn("overall", subquery).select("*", "overall.*").drop("overall")


def nullify_non_finite(rows: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null in every column, including nested structs, arrays and map values."""

    def sanitize(value: Column, data_type: DataType) -> Column:
        if isinstance(data_type, (DoubleType, FloatType)):
            return finite_or_null(value)
        if isinstance(data_type, ArrayType):
            return transform(
                value, lambda element: sanitize(element, data_type.elementType)
            )
        if isinstance(data_type, MapType):
            return transform_values(
                value, lambda _, map_value: sanitize(map_value, data_type.valueType)
            )
        if isinstance(data_type, StructType):
            fields = (
                sanitize(value[field.name], field.dataType).alias(field.name)
                for field in data_type
            )
            return when(value.isNotNull(), struct(*fields))
        return value

    return rows.select(
        *(
            sanitize(column(field.name), field.dataType).alias(field.name)
            for field in rows.schema
        )
    )
