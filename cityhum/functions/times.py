"""Timestamp parsing, formatting and bucketing. The session time zone must be UTC."""

import re
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_format,
    date_trunc,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    pmod,
    regexp_extract,
    sequence,
    struct,
    substring,
    timestamp_micros,
    trim,
    try_make_timestamp_ntz,
    try_to_timestamp,
    unix_micros,
    when,
)

from cityhum.functions.numbers import as_column

# Durations in microseconds. STEP is the typical length of a traffic interval.
SECOND = 1_000_000
STEP = 300 * SECOND
HOUR = 3_600 * SECOND
DAY = 24 * HOUR
# A time window bound: a timestamp string, a timestamp literal, or None if unbounded.
Bound = str | Column | None

_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_CLOCK = "(?:[01][0-9]|2[0-3]):[0-5][0-9]"
# Group 1 captures the local timestamp. A UTC offset is only allowed after a time of day, not after a date alone.
_TIME = rf"({_DATE}(?:[T ]{_CLOCK}(?::[0-5][0-9](?:\.[0-9]{{1,6}})?)?|(?![Z+-])))(?:Z|[+-]{_CLOCK})?"
# Regex for each token in a custom timestamp layout. The first three tokens are required.
_LAYOUT_FIELDS = {
    "YYYY": "(?!0000)[0-9]{4}",
    "MM": "[0-9]{2}",
    "DD": "[0-9]{2}",
    "hh": "(?:[01][0-9]|2[0-3])",
    "mm": "[0-5][0-9]",
    "ss": "[0-5][0-9]",
}
# Long intervals are first split into chunks of this many periods to keep array sizes bounded.
_PERIODS_PER_CHUNK = 4096


def parse_time(text: Column | str, padded: bool = True) -> Column:
    """Parse an ISO 8601 string as a UTC `timestamp_ntz`, or null if it is invalid.

    Accepts a valid `YYYY-MM-DD` date, optionally followed by `T` or a space, `hh:mm`, optional
    seconds with up to six decimals, and an optional `Z` or `+hh:mm`. Spark's parser alone is both too
    lenient (it accepts `2026` and `08:00:00`) and too strict (it rejects an offset after `hh:mm`).
    """
    text = trim(text) if padded else as_column(text)
    has_offset = (substring(text, -3, 1) == ":") & substring(text, -6, 1).isin("+", "-")
    offset = (
        when(has_offset, substring(text, -6, 6))
        .otherwise("00:00")
        .cast("interval hour to minute")
    )
    fallback = try_to_timestamp(regexp_extract(text, _TIME, 1)) - offset
    return when(
        text.rlike(rf"\A{_TIME}\z"), coalesce(try_to_timestamp(text), fallback)
    ).cast("timestamp_ntz")


def parse_layout(text: Column | str, layout: str) -> Column:
    """Parse a timestamp string using a layout such as `DD/MM/YYYY hh:mm`.

    Return null unless the whole string matches and is a valid timestamp. Leading and trailing spaces
    are ignored, and UTC is assumed. Raise ValueError if the layout lacks `YYYY`, `MM` or `DD`.
    """
    tokens = re.split(f"({'|'.join(_LAYOUT_FIELDS)})", layout)
    if not {"YYYY", "MM", "DD"} <= set(tokens):
        raise ValueError(f"The time layout {layout!r} needs YYYY, MM and DD")
    text = trim(text)
    pattern = "".join(_LAYOUT_FIELDS.get(token) or re.escape(token) for token in tokens)
    fields = (
        (
            substring(text, layout.index(name) + 1, len(name)).try_cast("int")
            if name in tokens
            else lit(0)
        )
        for name in _LAYOUT_FIELDS
    )
    return when(text.rlike(rf"\A{pattern}\z"), try_make_timestamp_ntz(*fields))


def parse_with_layouts(text: Column, layouts: Sequence[str]) -> Column:
    """Return the first successful parse as `struct<time, layout>`, or null if none succeeds.

    ISO 8601 is tried first (layout index 0), followed by each of `layouts` in order.
    """
    candidates = [parse_time(text), *(parse_layout(text, layout) for layout in layouts)]
    results = (
        struct(ts.alias("time"), lit(index).alias("layout"))
        for index, ts in enumerate(candidates)
    )
    return get(F.filter(array(*results), lambda result: result["time"].isNotNull()), 0)


def parse_date(text: Column | str) -> Column:
    """Parse a strict `YYYY-MM-DD` string as a `timestamp_ntz` at midnight, or null if it is invalid."""
    text = as_column(text)
    return when(text.rlike(rf"\A{_DATE}\z"), text.try_cast("timestamp_ntz"))


def time_literal(bound: Bound) -> Column | None:
    """Convert a timestamp string to a literal for predicate pushdown. Return None if it is missing or invalid."""
    if isinstance(bound, Column):
        return bound
    bound = (bound or "").strip(" ")
    if not re.fullmatch(_TIME, bound):
        return None
    try:
        ts = datetime.fromisoformat(bound)
        ts = ts.astimezone(UTC).replace(tzinfo=None) if ts.tzinfo else ts
    except (ValueError, OverflowError):
        return None
    return lit(ts.isoformat()).cast("timestamp_ntz")


def iso_seconds(ts: Column | str) -> Column:
    """Format a timestamp as `YYYY-MM-DDThh:mm:ss` in UTC, omitting the offset and truncating fractional seconds."""
    return date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")


def to_micros(ts: Column | str) -> Column:
    """Convert a `timestamp` or `timestamp_ntz` to epoch microseconds."""
    return unix_micros(as_column(ts).cast("timestamp"))


def from_micros(micros: Column | str) -> Column:
    """Convert epoch microseconds to a `timestamp_ntz`."""
    return timestamp_micros(micros).cast("timestamp_ntz")


def floor_to(micros: Column | str, width: int) -> Column:
    """Round microseconds down to a multiple of `width`."""
    return as_column(micros) - pmod(micros, lit(width))


def truncate_to_second(ts: Column | str) -> Column:
    """Truncate a timestamp to the second, as `timestamp_ntz`."""
    return date_trunc("second", ts).cast("timestamp_ntz")


def hour_start(ts: Column | str) -> Column:
    """Truncate a timestamp to the hour, as `timestamp_ntz`."""
    return date_trunc("hour", ts).cast("timestamp_ntz")


def day_start(ts: Column | str) -> Column:
    """Truncate a timestamp to the day, as `timestamp_ntz`."""
    return as_column(ts).cast("date").cast("timestamp_ntz")


def step_duration(num_steps: int) -> Column:
    """Return an interval of `num_steps` five-minute steps."""
    return expr(f"INTERVAL {num_steps * STEP // SECOND} SECONDS")


def periods_covered(begin: Column | str, end: Column | str, width: int) -> Column:
    """Return the start of each period of length `width` that overlaps `[begin, end)`, all in microseconds."""
    return sequence(floor_to(begin, width), as_column(end) - 1, lit(width))


def explode_periods(rows: DataFrame, width: int, name: str) -> DataFrame:
    """Explode each row into one row per period overlapping `[begin, end)`, chunking to support long intervals."""
    chunk_width = width * _PERIODS_PER_CHUNK
    chunks_df = rows.withColumn(
        name, explode(periods_covered("begin", "end", chunk_width))
    )
    chunk_periods = periods_covered(
        greatest("begin", name), least("end", col(name) + chunk_width), width
    )
    return chunks_df.withColumn(name, explode(chunk_periods))


def overlaps_window(
    begin: Column, end: Column, start: Column | None, stop: Column | None
) -> Column:
    """Return whether an interval overlaps a window. Bounds are inclusive, and None means unbounded."""
    after_start = lit(True) if start is None else end >= start
    return after_start if stop is None else after_start & (begin <= stop)


def time_bounds() -> list[Column]:
    """Return aggregates for the earliest `begin_at` (`min_begin`) and the latest `end_at` (`max_end`)."""
    return [F.min("begin_at").alias("min_begin"), F.max("end_at").alias("max_end")]
