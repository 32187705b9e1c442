"""Publishing traffic keeps shuffle volume and intermediate storage low."""

import gzip

import pyarrow.parquet as pq
import pytest
from cityhum.operators.vehicle_classes import (
    repartition_by_total_key,
    aggregate_by_class,
)
from tests.support import at, list_published_files, collect_sorted_rows, make_traffic_df


def read_compression_codecs(folder) -> set[str]:
    footers = (pq.read_metadata(file) for file in list_published_files(folder))
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def test_hot_keys_are_preaggregated_before_repartitioning(spark):
    bus_row = ("a", at("08:00"), at("08:05"), "bus", 1.0, 3.0, 10.0, 0.5)
    null_row = (None,) * 8
    repartitioned_df = repartition_by_total_key(
        make_traffic_df(spark, [bus_row, null_row] * 500).coalesce(1)
    )
    assert repartitioned_df.count() == 2
    totals = collect_sorted_rows(
        aggregate_by_class(repartitioned_df),
        "road_id",
        "vehicles",
        "speed",
        "classes.bus.flow",
        "row_count",
    )
    assert totals == [(None, 0.0, None, None, 500), ("a", 1000.0, 10.0, 1000.0, 500)]
