"""Represent documents as sets of hashed word shingles, annotated with corpus-wide document frequencies.

The hashes define a global order of shingles, and a fragment is a range partition of that order. Shingles are never
shuffled as individual rows: a block of documents sends one packed request to each fragment and receives one packed
response. In a large corpus, each block sends requests to only a few coarse fragments, where relays merge the requests
of an equal number of blocks and forward them to finer fragments. This bounds the fan-out of every stage, so its row
count grows only linearly with the corpus size.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, octet_length, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from cityhum.llm.arrays import from_binary, is_run_start, lengths_to_offsets, to_binary
from cityhum.llm.texts import release_memory, split_words

# Target text size per block of documents. The number of blocks and counting fragments scales with the corpus.
BLOCK_BYTES = 4 * 2**20
# Maximum number of requests sent by a block or relay.
FAN_OUT = 1_024

# Frequencies are quantized to log-scale levels: 0 for a single document, plus this many per doubling.
_LEVELS_PER_DOUBLING = 4
_REQUEST_SCHEMA = "block bigint, fragment bigint, keys binary, counts binary"
_RESPONSE_SCHEMA = "block bigint, fragment bigint, levels binary"
_SHINGLE_SET_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "n_shingles": pa.int64(),
        "fingerprint": pa.binary(),
        "centrality": pa.int64(),
        "rarest": pa.list_(pa.int64()),
        "segments": pa.list_(pa.binary()),
    }
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Two documents match if their sets of `words`-word shingles have a Jaccard similarity of at least `percent`%."""

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                f"Shingles need a word, and the percentage must lie in (0, 100]: {self}"
            )


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text, and the per-text offsets.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text with at least one word but fewer
    than `width` yields a single shingle.
    """
    release_memory()
    words = split_words(pc.ascii_lower(texts))
    vocabulary = words.distinct.cast(pa.binary()).to_pylist()
    hashes = np.fromiter(
        map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    ).take(words.indices)
    # Zero-pad each text so that a short text fills a shingle without including words from the next text.
    padded = np.insert(hashes, np.repeat(words.offsets[1:], width - 1), 0)
    window_hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for position in range(width):
        window_hashes += padded[position : position + len(window_hashes)] * np.uint64(
            xxh3_64_intdigest(bytes(position)) | 1
        )

    shingle_sets = []
    for text_index, (start, stop) in enumerate(pairwise(words.offsets.tolist())):
        padded_start = start + text_index * (width - 1)
        shingles = np.sort(
            window_hashes[
                padded_start : padded_start
                + max(stop - start - width + 1, stop > start)
            ]
        )
        shingle_sets.append(shingles[is_run_start(shingles)])
    return np.concatenate(shingle_sets), lengths_to_offsets(
        [len(shingles) for shingles in shingle_sets]
    )


def _assign_fragments(shingles: np.ndarray, n_fragments: int) -> np.ndarray:
    """Assign each shingle to one of `n_fragments` equal-width hash ranges."""
    return ((shingles >> 32) * np.uint64(n_fragments) >> 32).astype(np.int64)


def _build_requests(
    sender_id: int,
    shingles: np.ndarray,
    counts: np.ndarray,
    n_fragments: int,
    is_last: bool,
) -> pa.Table:
    """Build one request per fragment, containing its sorted distinct shingles and their document counts.

    The last stage keys shingles by their low 32 bits. A collision can only overestimate a shingle's frequency.
    """
    fragments = _assign_fragments(shingles, n_fragments)
    starts = np.flatnonzero(is_run_start(fragments))
    offsets = np.append(starts, len(shingles))
    return pa.table(
        {
            "block": np.full(len(starts), sender_id),
            "fragment": fragments[starts],
            "keys": to_binary(
                shingles.astype(np.uint32 if is_last else np.uint64), offsets
            ),
            "counts": to_binary(np.minimum(counts, 255).astype(np.uint8), offsets),
        }
    )


def _request_frequencies(block: pa.Table, width: int, **target) -> pa.Table:
    shingles, counts = np.unique(
        hash_shingles(block["text"].combine_chunks(), width)[0], return_counts=True
    )
    return _build_requests(block["block"][0].as_py(), shingles, counts, **target)


def _relay_requests(requests: pa.Table, **target) -> pa.Table:
    shingles, inverse = np.unique(
        from_binary(requests["keys"], np.uint64)[0], return_inverse=True
    )
    counts = np.bincount(inverse, from_binary(requests["counts"], np.uint8)[0])
    return _build_requests(requests["relay"][0].as_py(), shingles, counts, **target)


def _lookup_frequency_levels(shingles: np.ndarray, answers: pa.Table) -> np.ndarray:
    """Look up each shingle's frequency level in the responses, which hold one level per distinct shingle."""
    levels = from_binary(answers.sort_by("fragment")["levels"], np.uint8)[0]
    return levels[np.unique(shingles, return_inverse=True)[1]]


def _relay_responses(requests: pa.Table, answers: pa.Table) -> pa.Table:
    shingles, offsets = from_binary(requests["keys"], np.uint64)
    levels = to_binary(_lookup_frequency_levels(shingles, answers), offsets)
    return requests.select(["block", "fragment"]).append_column("levels", levels)


def _build_frequency_responses(requests: pa.Table) -> pa.Table:
    keys, offsets = from_binary(requests["keys"], np.uint32)
    inverse = np.unique(keys, return_inverse=True)[1]
    frequencies = np.bincount(inverse, from_binary(requests["counts"], np.uint8)[0])
    levels = np.ceil(_LEVELS_PER_DOUBLING * np.log2(frequencies)).astype(np.uint8)
    return requests.select(["block", "fragment"]).append_column(
        "levels", to_binary(levels[inverse], offsets)
    )


def _exchange_frequencies(
    senders: GroupedData,
    request_fn: Callable,
    fan_out: int,
    n_fragments: int,
    n_blocks: int,
) -> DataFrame:
    """Send each group's requests to `n_fragments` fragments and return the responses.

    Relay stages are added recursively until there is at least one fragment per block.
    """
    is_last = n_fragments >= n_blocks
    requests = senders.applyInArrow(
        lambda group: request_fn(group, n_fragments=n_fragments, is_last=is_last),
        _REQUEST_SCHEMA,
    )
    if is_last:
        return requests.groupBy("fragment").applyInArrow(
            _build_frequency_responses, _RESPONSE_SCHEMA
        )
    relays = requests.withColumn("relay", expr(f"block div {fan_out}")).groupBy(
        "relay", "fragment"
    )
    responses = _exchange_frequencies(
        relays, _relay_requests, fan_out, n_fragments * fan_out, n_blocks
    )
    grouped_responses = responses.withColumn(
        "coarse", expr(f"fragment div {fan_out}")
    ).groupBy("block", "coarse")
    return relays.cogroup(grouped_responses).applyInArrow(
        _relay_responses, _RESPONSE_SCHEMA
    )


def _summarize_set(
    shingles: np.ndarray, levels: np.ndarray, percent: int, n_segments: int
) -> dict:
    """Summarize a shingle set for the similarity join.

    Returns only the set size if too many shingles are unique to the document for it to match another.
    """
    is_shared = levels > 0
    shared = shingles[is_shared]
    prefix_length = len(shared) - -(-len(shingles) * percent // 100) + 1
    if not len(shared) or prefix_length < 1:
        return {"n_shingles": len(shingles)}
    fingerprint = xxh3_128_digest(shingles)
    split_points = np.searchsorted(
        _assign_fragments(shared, n_segments), np.arange(1, n_segments)
    )
    return {
        "n_shingles": len(shingles),
        "fingerprint": fingerprint,
        "centrality": int(levels.mean() * 2**14) << 40
        | int.from_bytes(fingerprint[:5]),
        "rarest": shared[
            np.argsort(levels[is_shared], kind="stable")[:prefix_length]
        ].view(np.int64),
        "segments": [segment.tobytes() for segment in np.split(shared, split_points)],
    }


def _summarize_block(
    block: pa.Table, answers: pa.Table, similarity: SimilarityConfig, n_segments: int
) -> pa.Table:
    shingles, offsets = hash_shingles(block["text"].combine_chunks(), similarity.words)
    levels = _lookup_frequency_levels(shingles, answers)
    rows = [
        key
        | _summarize_set(
            shingles[start:stop], levels[start:stop], similarity.percent, n_segments
        )
        for key, (start, stop) in zip(
            block.select(["doc_id", "text_hash"]).to_pylist(),
            pairwise(offsets.tolist()),
        )
    ]
    return pa.Table.from_pylist(rows, _SHINGLE_SET_SCHEMA)


def build_shingle_sets(
    docs: DataFrame,
    similarity: SimilarityConfig,
    n_segments: int,
    block_bytes: int = BLOCK_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return one row per document with its `doc_id`, `text_hash` and `n_shingles`. Match candidates also have:

    - `fingerprint`: a 128-bit hash of the shingle set;
    - `segments`: the shingles shared with other documents, split by hash range;
    - `rarest`: the prefix filter, with enough of the rarest shared shingles that any two matching sets overlap in it;
    - `centrality`: a score that is highest for the text from which its near-duplicates deviate.

    Texts are shuffled once. Even a shingle that occurs in most documents costs only one entry per block.
    """
    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id",
        "xxhash64(text) AS text_hash",
        "coalesce(text, '') AS text",
    )
    n_bytes = texts.agg(F.sum(octet_length("text") + 8)).first()[0] or 0
    n_blocks = max(
        docs.sparkSession.sparkContext.defaultParallelism, -(-n_bytes // block_bytes)
    )
    n_stages = next(
        stages for stages in count(1) if max(2, fan_out) ** stages >= n_blocks
    )
    fan_out = next(width for width in count(1) if width**n_stages >= n_blocks)
    request_fn = partial(_request_frequencies, width=similarity.words)
    summarize = partial(_summarize_block, similarity=similarity, n_segments=n_segments)

    blocks = texts.withColumn(
        "block", pmod(xxhash64("doc_id", "text_hash"), lit(n_blocks))
    ).groupBy("block")
    grouped_responses = _exchange_frequencies(
        blocks, request_fn, fan_out, fan_out, n_blocks
    ).groupBy("block")
    return blocks.cogroup(grouped_responses).applyInArrow(
        lambda block, responses: summarize(block, responses),
        from_arrow_schema(_SHINGLE_SET_SCHEMA),
    )
