"""Measure vocabulary divergence between the sources of a language to detect templated, spammy or mislabelled ones.

A language's *vocabulary* is the V terms that meet a minimum document frequency. For each source, and for the language
as a whole, a term's *share* is its smoothed relative frequency in parts per billion,
1 + floor(1e9 * (count + 1) / (N + V)), where N is the total term count. The divergence of a share p from a share q is
floor((p - q) ** 2 / q), one summand of the chi-squared divergence. All calculations use integer arithmetic, so
results are independent of partitioning and summation order.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    expr,
    first,
    lit,
    pmod,
    row_number,
    xxhash64,
    zeroifnull,
)

from cityhum.llm.term_counts import GROUP_KEY, SHARD_BYTES, count_terms
from cityhum.llm.texts import sanitize_text
from cityhum.operators.joins import join_dimension
from cityhum.session import materialize

MIN_DOCUMENTS = 3
TOP_TERMS = 200
SCALE = 10**9
# Each tile compares two strips of at most SOURCES_PER_STRIP sources, with about SHARES_PER_TILE shares per strip.
SOURCES_PER_STRIP = 128
SHARES_PER_TILE = 2**19

_TILE_KEY = ["lang", "bucket", "own_strip", "other_strip"]
_PARTIAL_RESULT_SCHEMA = "lang string, source string, item string, value bigint"


def share(count: str, total: str) -> Column:
    """Return the smoothed share of `count` in `total`, or 1 if the vocabulary is empty.

    `total` must already include the smoothing term.
    """
    decimal_expr = (
        f"(CAST({count} AS decimal(20)) + 1) * {SCALE} div nullif({total}, 0)"
    )
    return expr(
        f"1 + coalesce(try_multiply({count} + 1L, {SCALE}) div nullif({total}, 0), {decimal_expr}, 0)"
    )


def _compute_tile_divergence(
    key: tuple, entries: pa.Table, sources: pa.Table
) -> pa.Table:
    """Compute one term bucket's contribution to the pairwise divergences between two strips of sources.

    The first bucket adds a baseline that assumes neither source uses any vocabulary term, and each bucket
    corrects it for the terms it contains. Terms absent from both strips therefore need not be shuffled.
    """
    _, bucket, own_strip, other_strip = (part.as_py() for part in key)
    source_names = sources["source"].combine_chunks()
    unused_shares = sources["unused_share"].to_numpy()
    terms = entries["term"].combine_chunks().dictionary_encode()
    shares = np.repeat(unused_shares[:, None], len(terms.dictionary), axis=1)
    shares[
        pc.index_in(entries["source"], source_names).to_numpy(),
        terms.indices.to_numpy(),
    ] = entries["share"].to_numpy()

    left, right = (
        np.flatnonzero(sources["strip"].to_numpy() == strip)
        for strip in (own_strip, other_strip)
    )
    baseline_weight = (0 if bucket else sources["n_terms"][0].as_py()) - len(
        terms.dictionary
    )
    divergences = baseline_weight * (
        (unused_shares[left, None] - unused_shares[right]) ** 2 // unused_shares[right]
    )
    right_shares = shares[right]
    divergences += [
        ((left_shares - right_shares) ** 2 // right_shares).sum(axis=1)
        for left_shares in shares[left]
    ]
    rows, columns = np.nonzero(left[:, None] != right)
    pairs = (
        sources.select(GROUP_KEY)
        .take(left[rows])
        .append_column("item", source_names.take(right[columns]))
    )
    return pairs.append_column("value", pa.array(divergences[rows, columns]))


def _group_by_tile(df: DataFrame) -> GroupedData:
    """Replicate each row to every tile in its `bucket` that involves its `strip`, then group by tile."""
    tiles_expr = (
        "explode(array_distinct(array(array(strip, partner), array(partner, strip))))"
    )
    replicated = (
        df.withColumn("partner", expr("explode(sequence(0L, last_strip))"))
        .withColumn("tile", expr(tiles_expr))
        .selectExpr(
            "* EXCEPT (last_strip, partner, tile)",
            "tile[0] AS own_strip",
            "tile[1] AS other_strip",
        )
    )
    # An explicit partition count prevents AQE from coalescing tiles, which are compute-heavy for their size.
    return replicated.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *_TILE_KEY
    ).groupBy(*_TILE_KEY)


def _rank_items(df: DataFrame, part: str) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy(GROUP_KEY).orderBy(desc("value"), "item")
    )
    return df.select(
        *GROUP_KEY, lit(part).alias("part"), "item", "value", rank.alias("rank")
    )


class SourceDivergence:
    """Compare how each `source` uses the vocabulary of its `lang`. Texts are read once, without truncation.

    A term must occur in at least `min_documents` documents of its language. Null `text`, `lang` and `source` values
    are treated as empty strings, and other columns are ignored. Duplicate rows count as separate documents. Sources
    with no terms are included with uniform shares, and empty input produces empty reports.

    Reports have the columns `lang`, `source`, `part`, `item`, `value` and `rank`. Ranks start at 1 per source and
    part, ordered by descending value with ties broken by item in UTF-8 byte order.
    """

    def __init__(
        self,
        docs: DataFrame,
        min_documents: int = MIN_DOCUMENTS,
        shard_bytes: int = SHARD_BYTES,
    ):
        term_window = Window.partitionBy("lang", "term")
        counts = count_terms(docs, shard_bytes).select(
            *GROUP_KEY,
            "term",
            "occurrences",
            F.sum("occurrences").over(term_window).alias("lang_occurrences"),
            F.sum("documents").over(term_window).alias("lang_documents"),
            (col("source") == first("source").over(term_window)).alias("leads"),
        )
        self._counts = materialize(
            counts.filter(col("lang_documents") >= min_documents).drop("lang_documents")
        )

        source_keys = docs.select(
            *(sanitize_text(name).alias(name) for name in GROUP_KEY)
        )
        source_totals = (
            self._counts.unionByName(source_keys, allowMissingColumns=True)
            .groupBy(GROUP_KEY)
            .agg(
                zeroifnull(F.sum("occurrences")).alias("occurrences"),
                count_if("leads").alias("led_terms"),
            )
        )
        lang_window = Window.partitionBy("lang")
        n_terms = F.sum("led_terms").over(lang_window)
        self._sources = materialize(
            source_totals.select(
                *GROUP_KEY,
                (row_number().over(lang_window.orderBy("source")) - 1).alias(
                    "source_no"
                ),
                F.count("*").over(lang_window).alias("n_sources"),
                n_terms.alias("n_terms"),
                (col("occurrences") + n_terms).alias("total"),
                (F.sum("occurrences").over(lang_window) + n_terms).alias("lang_total"),
            )
        )

    def overused_terms(self, top: int = TOP_TERMS) -> DataFrame:
        """Return the `term` part of the report: each source's `top` most overrepresented terms for its language."""
        shares = join_dimension(self._counts, self._sources, GROUP_KEY, "inner").select(
            *GROUP_KEY,
            col("term").alias("item"),
            share("occurrences", "total").alias("p"),
            share("lang_occurrences", "lang_total").alias("q"),
        )
        overused = shares.filter("p > q").withColumn(
            "value", expr("(p - q) * (p - q) div q")
        )
        return _rank_items(overused, "term").filter(col("rank") <= top)

    def pairs(
        self, strip_sources: int = SOURCES_PER_STRIP, tile_shares: int = SHARES_PER_TILE
    ) -> DataFrame:
        """Return the `pair` part of the report: each source's divergence from every other source of its language.

        The sum over the vocabulary is split into tiles of bounded size, regardless of the number of terms and sources.
        """
        sources = self._sources.withColumns(
            {
                "strip": expr(f"source_no div {strip_sources}"),
                "last_strip": expr(f"(n_sources - 1) div {strip_sources}"),
                "n_buckets": expr(
                    f"n_terms * least(n_sources, {strip_sources}) div {tile_shares} + 1"
                ),
            }
        )
        term_shares = join_dimension(self._counts, sources, GROUP_KEY, "inner").select(
            *GROUP_KEY,
            "strip",
            "last_strip",
            pmod(xxhash64("term"), "n_buckets").alias("bucket"),
            "term",
            share("occurrences", "total").alias("share"),
        )
        bucket_sources = sources.select(
            *(
                col(name).alias(name)
                for name in (*GROUP_KEY, "strip", "last_strip", "n_terms")
            ),
            expr("explode(sequence(0L, n_buckets - 1))").alias("bucket"),
            share("0", "total").alias("unused_share"),
        )
        partial_sums = (
            _group_by_tile(term_shares)
            .cogroup(_group_by_tile(bucket_sources))
            .applyInArrow(_compute_tile_divergence, _PARTIAL_RESULT_SCHEMA)
        )
        return _rank_items(
            partial_sums.groupBy(*GROUP_KEY, "item").agg(F.sum("value").alias("value")),
            "pair",
        )

    def report(self, top: int = TOP_TERMS) -> DataFrame:
        """Return the union of the pairwise divergences and the overused terms."""
        return self.pairs().union(self.overused_terms(top))
