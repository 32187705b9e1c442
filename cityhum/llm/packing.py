"""Pack tokenised documents into as few fixed-length training sequences as possible, without unnecessary splits."""

from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    arrow_udf,
    col,
    collect_list,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode_outer,
    row_number,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from cityhum.llm.arrays import lengths_to_offsets
from cityhum.llm.packing_plan import PackingPattern, plan_sequences
from cityhum.llm.texts import unpack_result, wrap
from cityhum.llm.tokenization import ID_BYTES
from cityhum.session import materialize

CAPACITY = 2048

_BUCKETS_PER_PARTITION = 4


def split_into_pieces(
    tokenized: DataFrame, capacity: int = CAPACITY, keep: Sequence[str] = ()
) -> DataFrame:
    """Split each document's binary `ids` into pieces of `capacity` tokens; only the last piece may be shorter.

    Returns `doc_id`, `piece` (0-based), `start` (token offset in the document), `length`, `ids` and the `keep` columns.
    """
    piece_bytes = capacity * ID_BYTES
    exploded_ids = posexplode_outer(
        expr(
            f"transform(sequence(1, length(ids), {piece_bytes}), at -> substring(ids, at, {piece_bytes}))"
        )
    )
    pieces = tokenized.filter("length(ids) > 0").select(
        "doc_id", *keep, exploded_ids.alias("piece", "ids")
    )
    span_exprs = (
        f"bigint(piece) * {capacity} AS start",
        f"length(ids) div {ID_BYTES} AS length",
    )
    return pieces.selectExpr("doc_id", "piece", *span_exprs, "ids", *keep)


def _lookup(values: list[int], index: Column) -> Column:
    return expr(f"array({', '.join(f'{value}L' for value in values)})")[
        index.cast("int")
    ]


def _with_ranks(pieces: DataFrame, counts: dict[int, int]) -> DataFrame:
    """Add a global 0-based `rank` ordered by `kind`. Each kind gets buckets in proportion to its piece count."""
    n_buckets = _BUCKETS_PER_PARTITION * int(
        pieces.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    total = max(1, sum(counts.values()))
    buckets_per_kind = [
        1 + counts.get(kind, 0) * n_buckets // total
        for kind in range(max(counts, default=0) + 1)
    ]
    kind = col("kind")
    bucket = _lookup([*accumulate(buckets_per_kind, initial=0)], kind) + pmod(
        "draw", _lookup(buckets_per_kind, kind)
    )
    bucketed = pieces.withColumn("bucket", bucket)
    bucket_sizes = dict(bucketed.groupBy("bucket").count().collect())
    bucket_offsets = [
        *accumulate(
            (bucket_sizes.get(i, 0) for i in range(sum(buckets_per_kind))), initial=0
        )
    ]
    rank_in_bucket = row_number().over(Window.partitionBy("bucket").orderBy("draw")) - 1
    return bucketed.withColumn(
        "rank", _lookup(bucket_offsets, col("bucket")) + rank_in_bucket
    )


def _slot(plans: list[list[PackingPattern]], rank: Column) -> Column:
    """Map each piece's rank to its `sequence_id` and `offset` using the per-pool packing plans."""
    patterns = [(pool, pattern) for pool, plan in enumerate(plans) for pattern in plan]
    first_sequence_ids = accumulate(
        (pattern.repeats for _, pattern in patterns), initial=0
    )
    slots = sorted(
        (pool, length, first_sequence_id, offset, pattern.repeats)
        for (pool, pattern), first_sequence_id in zip(patterns, first_sequence_ids)
        for length, offset in zip(
            pattern.lengths, accumulate(pattern.lengths, initial=0)
        )
    )
    *_, sequence_ids, offsets, repeats = np.array(slots, np.int64).reshape(-1, 5).T
    first_ranks = lengths_to_offsets(repeats)

    def lookup_slots(ranks: pa.Array) -> pa.Array:
        ranks = ranks.to_numpy()
        slot_idx = np.searchsorted(first_ranks, ranks, side="right") - 1
        columns = {
            "sequence_id": sequence_ids[slot_idx] + ranks - first_ranks[slot_idx],
            "offset": offsets[slot_idx],
        }
        return pa.record_batch(columns).to_struct_array()

    return arrow_udf(lookup_slots, "sequence_id bigint, offset bigint")(rank)


def pack_pieces(
    pieces: DataFrame, capacity: int = CAPACITY, epochs: int = 1
) -> DataFrame:
    """Assign each piece a 0-based `sequence_id` and an `offset` in that sequence, with no gaps between pieces.

    Planning collects only a histogram of `length`. Slots are then assigned by rank, so duplicate rows get separate
    slots and ties are broken by hash. Existing result columns are overwritten; other columns pass through,
    including nulls. Empty input gives empty output. Raises ValueError if a length is null, below 1 or above
    `capacity`. With multiple `epochs`, pieces share a sequence only if their `epoch` (0 if null) is equal
    modulo `epochs`, which keeps repeats of a document out of the same sequence.
    """
    pool = pmod(zeroifnull("epoch"), lit(epochs)) if epochs > 1 else lit(0)
    pool_length_key = when(
        col("length").between(1, capacity), pool * capacity + col("length") - 1
    )
    keyed_pieces = materialize(
        wrap(pieces, kind=pool_length_key, draw=xxhash64(monotonically_increasing_id()))
    )
    counts = dict(keyed_pieces.groupBy("kind").count().collect())
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces have no length between 1 and {capacity}"
        )
    pool_histograms = [{} for _ in range(epochs)]
    for key, count in counts.items():
        pool_histograms[key // capacity][key % capacity + 1] = count
    slot = _slot(
        [plan_sequences(histogram, capacity) for histogram in pool_histograms],
        col("rank"),
    )
    return unpack_result(_with_ranks(keyed_pieces, counts), slot)


def reading_order() -> Column:
    """Return a pseudorandom sort key for training. Sequence ids are unsuitable as they correlate with piece length."""
    return xxhash64("sequence_id").alias("reading_order")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its binary `ids`, plus its pieces' `doc_ids` and `offsets` for attention masks."""
    pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"), F.sum("length").alias("n_tokens"))
        .selectExpr(
            "sequence_id",
            "n_tokens",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
            "aggregate(pieces.ids, binary(''), (joined, ids) -> concat(joined, ids)) AS ids",
        )
    )
