"""Temperature sampling: resample a corpus to reduce the size imbalance between its sources.

A source with a share s of all tokens gets a weight proportional to s ** exponent. An exponent of 1 keeps the
original distribution and 0 makes it uniform. Uses only the DataFrame API and scales to any number of sources.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    log,
    pmod,
    regexp_count,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from cityhum.llm.texts import unpack_result, wrap
from cityhum.operators.joins import join_dimension
from cityhum.session import materialize

# Each pass over the sources evaluates every midpoint reachable in this many bisection steps.
_BISECTIONS_PER_PASS = 7
_PASSES = 3


@dataclass(frozen=True)
class MixTarget:
    """Target distribution and size of the data mixture.

    `entropy` is the target entropy of the weights, relative to a uniform distribution. `max_epochs` caps how
    many times a source is read and takes precedence over `entropy`. `budget` is the size of the mixture as a
    multiple of the corpus token count.
    """

    entropy: float = 0.98
    max_epochs: float = 4.0
    budget: float = 1.0

    def __post_init__(self):
        if not (0 <= self.entropy <= 1 and 0 <= self.budget <= self.max_epochs):
            raise ValueError(
                f"The entropy must lie in [0, 1] and the budget in [0, max_epochs]: {self}"
            )


def count_words(text: Column) -> Column:
    """Count words separated by ASCII whitespace as a proxy for tokens. Null text counts as 0."""
    return coalesce(regexp_count(text, lit(r"\S+")), lit(0))


def find_exponent(sources: DataFrame, target: MixTarget) -> float:
    """Use bisection to find the exponent that reaches the target entropy, subject to the epoch limit.

    Entropy and repetition both increase as the exponent decreases. Each source must have a positive `share`.
    """
    low = 0.0
    high = 1.0
    n_steps = 2**_BISECTIONS_PER_PASS
    exceeds_max_epochs = False
    for _ in range(_PASSES):
        exponent = low + (high - low) * col("step") / n_steps
        raw_weight = F.pow("share", exponent)
        entropy = log(F.sum(raw_weight)) - F.sum(raw_weight * log(raw_weight)) / F.sum(
            raw_weight
        )
        epochs = target.budget * F.max(raw_weight / col("share")) / F.sum(raw_weight)
        candidates = (
            sources.withColumn("step", explode(sequence(lit(0), lit(n_steps))))
            .groupBy("step")
            .agg(
                (entropy >= target.entropy * log(count("*"))).alias("is_even"),
                (epochs > target.max_epochs).alias("repeats_too_often"),
            )
        )
        boundary = candidates.filter("is_even OR repeats_too_often").agg(
            F.max(struct("step", "repeats_too_often"))
        )
        step, exceeds_max_epochs = boundary.first()[0] or (0, False)
        if step == n_steps:
            return high
        low, high = (
            low + (high - low) * step / n_steps,
            low + (high - low) * (step + 1) / n_steps,
        )
    return high if exceeds_max_epochs else low


def weigh_sources(sources: DataFrame, target: MixTarget = MixTarget()) -> DataFrame:
    """Add `share`, `exponent`, `weight` and `quota` (tokens to sample) to each source based on its `n_tokens`.

    Sources with no tokens are dropped.
    """
    sources = sources.filter("n_tokens > 0")
    total_tokens = sources.agg(F.sum("n_tokens")).first()[0] or 1
    sources = sources.withColumn("share", col("n_tokens") / total_tokens)
    exponent = find_exponent(sources, target)
    raw_weight = F.pow("share", exponent)
    weight = raw_weight / (sources.agg(F.sum(raw_weight)).first()[0] or 1)
    quota = F.round(weight * target.budget * total_tokens).cast("bigint")
    return sources.withColumns(
        {"exponent": lit(exponent), "weight": weight, "quota": quota}
    )


def _block_sort_key(epoch_col: str) -> Column:
    """Return the sort key of a document's block, which permutes the source's blocks anew in each epoch."""
    return xxhash64("source", col(epoch_col).cast("bigint"), pmod("draw", "n_blocks"))


def _tokens_before(order: str) -> Column:
    preceding_window = (
        Window.partitionBy("source")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return zeroifnull(F.sum("tokens").over(preceding_window))


def _find_epoch_cutoffs(doc_stats: DataFrame, epochs: DataFrame) -> DataFrame:
    """Find the inclusive cutoff of each source's partial epoch: block key `last_turn` and document hash `last_draw`."""
    keyed_docs = join_dimension(
        doc_stats, epochs.filter("rest > 0"), "source", "inner"
    ).withColumn("turn", _block_sort_key("whole_epochs"))
    last_blocks = (
        keyed_docs.groupBy("source", "turn", "rest")
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn("room", col("rest") - _tokens_before("turn"))
        .filter("room > 0 AND room <= tokens")
        .select("source", "turn", "room")
    )
    return (
        join_dimension(
            keyed_docs, materialize(last_blocks), ["source", "turn"], "inner"
        )
        .groupBy("source", "turn", "room", "draw")
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn("fits", _tokens_before("draw") + col("tokens") / 2 <= col("room"))
        .groupBy("source")
        .agg(
            F.max("turn").alias("last_turn"),
            F.max(when(col("fits"), col("draw"))).alias("last_draw"),
        )
    )


def mix_sources(
    docs: DataFrame,
    target: MixTarget = MixTarget(),
    tokens: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Resample the corpus into one row per document and `epoch` that includes it, with a `block_order` sort key.

    A source's n documents are hashed into about sqrt(n) blocks, which keeps both block size and block count
    small even when sources are skewed. Full epochs read every block. The final partial epoch reads blocks
    in a permuted order until the source's quota is met to within half a document.

    `tokens` is the token count per document and defaults to the word count; null and negative counts become 0.
    A null `source` is treated as a separate source, and sources with no tokens are dropped. Rows with the same
    `doc_id` and `text` are sampled together. The result is deterministic for a given seed, regardless of row order
    or partitioning. Documents are never truncated, existing result columns are overwritten, and empty input gives
    empty output.
    """
    tokens = count_words(col("text")) if tokens is None else greatest(tokens, lit(0))
    doc_hash = xxhash64(lit(seed), "doc_id", "text")
    wrapped = wrap(
        docs, source=struct("source"), draw=doc_hash, tokens=tokens.cast("bigint")
    )
    doc_stats = materialize(wrapped.drop("row"))
    size_aggs = F.sum("tokens").alias("n_tokens"), ceil(sqrt(count("*"))).alias(
        "n_blocks"
    )
    epochs = weigh_sources(
        materialize(doc_stats.groupBy("source").agg(*size_aggs)), target
    ).selectExpr(
        "source",
        "n_blocks",
        "quota div n_tokens AS whole_epochs",
        "quota % n_tokens AS rest",
    )
    sampling_plan = materialize(
        epochs.join(_find_epoch_cutoffs(doc_stats, epochs), "source", "left")
    )

    block_key = _block_sort_key("whole_epochs")
    cutoff_key = col("last_turn")
    in_partial_epoch = (block_key < cutoff_key) | (block_key == cutoff_key) & (
        col("draw") <= col("last_draw")
    )
    n_epochs = col("whole_epochs") + when(in_partial_epoch, 1).otherwise(0)
    epoch_ids = when(n_epochs > 0, sequence(lit(0), n_epochs.cast("int") - 1))
    mixed = join_dimension(wrapped, sampling_plan, "source", "inner").withColumn(
        "epoch", explode(epoch_ids)
    )
    return unpack_result(
        mixed, struct("epoch", _block_sort_key("epoch").alias("block_order"))
    )
