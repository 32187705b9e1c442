"""Detect credentials and distinguish real secrets from widely copied examples.

Regex matches are classified by corpus frequency: each candidate value is hashed, and its distinct repositories and
owners are counted across all documents. Its `verdict` is the first of these that applies:

- `example`: used by many owners, or by several owners across many repositories, as with keys from tutorials;
- `placeholder`: does not look randomly generated;
- `shared`: used by a few owners, as after a fork or a leak;
- `live`: used by a single owner, in any number of repositories.

Matches of the `DETECTORS` are always reported. Any other opaque token is reported with kind `owned` if it is
`live` or `shared`. This detects keys from unknown vendors without flagging well-known identifiers.

Only the DataFrame API is used. Texts are scanned once, and no text or secret value is shuffled or stored.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    get,
    length,
    lit,
    log2,
    monotonically_increasing_id,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    zeroifnull,
    zip_with,
)

from cityhum.llm.texts import sanitize_text
from cityhum.operators.joins import join_dimension
from cityhum.operators.rows import column, compute_once
from cityhum.session import materialize


class SecretDetector(NamedTuple):
    """A regex whose leftmost matches count if the value in capture `group` has at least `min_length` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


class ExampleThresholds(NamedTuple):
    """Minimum number of owners, or of repositories across multiple owners, to classify a value as an example."""

    owners: int = 3
    repositories: int = 10


DETECTORS = (
    SecretDetector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretDetector("access", "AKIA[A-Z0-9]{16,}"),
    SecretDetector("hex", "[0-9a-f]{24,}"),
)
OWNED = "owned"

# Matches a whole token of 16 or more base64 or base64url characters that contains a digit.
_OPAQUE_TOKEN_DETECTOR = SecretDetector(
    OWNED, r"(?<![\w+/-])(?=[\w+/-]{16})[A-Za-z_+/-]*+[0-9][\w+/-]*+={0,2}"
)
_ALL_DETECTORS = (*DETECTORS, _OPAQUE_TOKEN_DETECTOR)
# Keywords that mark a value as a placeholder.
_PLACEHOLDER = "(?i)example|sample|dummy|placeholder|change_?me|your[_-]|xxxxx"
_UUID_OR_DATE = (
    r"\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}|[12]\d{3}[/_-][01]\d[/_-][0-3]\d"
)
# Identifiers and paths have few of these segments, while random tokens have one every two or three characters.
_WORD_PART = "[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+"
_PARTS_PER_CHARACTER = 0.3
# Minimum entropy in bits per character for `DETECTORS` matches and for opaque tokens, respectively.
_VOUCHED_BITS, _OPAQUE_BITS = 2.2, 3.0


def _entropy(value: Column) -> Column:
    """Compute the Shannon entropy of a string, in bits per character."""
    distinct_chars = array_distinct(split(value, ""))
    probabilities = transform(
        distinct_chars, lambda char: 1 - length(replace(value, char)) / length(value)
    )
    return aggregate(probabilities, lit(0.0), lambda acc, p: acc - p * log2(p))


def _looks_random(value: Column, detector: SecretDetector) -> Column:
    """Check that a value has enough entropy and is not a placeholder or word. Opaque tokens get stricter checks."""
    if detector.kind != OWNED:
        return ~value.rlike(rf"{_PLACEHOLDER}|\A[a-z]{{1,15}}\z") & (
            _entropy(value) >= _VOUCHED_BITS
        )
    has_many_parts = regexp_count(
        value, lit(_WORD_PART)
    ) >= _PARTS_PER_CHARACTER * length(value)
    has_letters = value.rlike(r"\A(?:[^A-Za-z]*+[A-Za-z]){4}")
    is_allowlisted = value.rlike(f"{_PLACEHOLDER}|{_UUID_OR_DATE}")
    return (
        has_many_parts
        & has_letters
        & ~is_allowlisted
        & (_entropy(value) >= _OPAQUE_BITS)
    )


def _candidates(detector: SecretDetector) -> Column:
    """Return each match with its `length` and `advance`, the distance from the previous match's end to its own end.

    A cumulative sum of `advance` gives all offsets in one pass over the text. Matches that are too short have a
    null `digest`.
    """
    matches = col(detector.kind)
    gaps = when(size(matches) > 0, split("text", detector.pattern)).otherwise(matches)

    def parse_match(match: Column, gap: Column) -> Column:
        value = (
            regexp_extract(match, detector.pattern, detector.group)
            if detector.group
            else match
        )
        return struct(
            value.alias("value"),
            length(match).alias("length"),
            length(gap).alias("gap"),
        )

    def to_hashed_candidate(match: Column) -> Column:
        value = match["value"]
        return struct(
            lit(_ALL_DETECTORS.index(detector)).alias("kind_no"),
            (match["gap"] + match["length"]).alias("advance"),
            match["length"].alias("length"),
            when(length(value) >= detector.min_length, unhex(sha2(value, 256))).alias(
                "digest"
            ),
            _looks_random(value, detector).alias("looks_generated"),
        )

    return transform(
        zip_with(matches, F.slice(gaps, 1, size(matches)), parse_match),
        to_hashed_candidate,
    )


class SecretScan:
    """Scan the full `text` of each document for credentials. `repository` and `owner` are column names.

    Null text is treated as empty. A null owner or repository counts as a regular value, and repositories with the
    same name but different owners are distinct. Each row gets its own result, even with a null or duplicate `doc_id`,
    but duplicates do not affect the distinct counts. Empty input gives empty results. Other columns are ignored.
    """

    def __init__(
        self,
        docs: DataFrame,
        repository: str,
        owner: str,
        thresholds: ExampleThresholds = ExampleThresholds(),
    ):
        self._spread = thresholds
        ownership_cols = column(repository).alias("repository"), column(owner).alias(
            "owner"
        )
        texts = compute_once(
            docs.select("doc_id", *ownership_cols, "text"),
            {"text": sanitize_text("text")},
        )
        matches = {
            detector.kind: regexp_extract_all("text", lit(detector.pattern), 0)
            for detector in _ALL_DETECTORS
        }
        candidates = concat(*map(_candidates, _ALL_DETECTORS)).alias("candidates")
        scanned = compute_once(texts, matches).select(
            "doc_id", "repository", "owner", candidates
        )
        self._scanned = materialize(
            scanned.withColumn("row", monotonically_increasing_id())
        )
        exploded = self._scanned.select(
            "row", "repository", "owner", posexplode("candidates")
        )
        self._candidates = exploded.select("*", "col.*").drop("col")

    def ownership(self) -> DataFrame:
        """Return one row per candidate value: SHA-256 `digest`, `n_uses`, `n_repositories`, `n_owners` and `verdict`.

        Each step pre-aggregates before the shuffle, so even a value in a third of all documents causes no skew.
        """
        common_aggs = F.sum("n_uses").alias("n_uses"), bool_or("looks_generated").alias(
            "looks_generated"
        )
        usage_counts = (
            self._candidates.filter("digest IS NOT NULL")
            .withColumn("n_uses", lit(1))
            .groupBy("digest", "owner", "repository")
            .agg(*common_aggs)
            .groupBy("digest", "owner")
            .agg(*common_aggs, count("*").alias("n_repositories"))
            .groupBy("digest")
            .agg(
                *common_aggs,
                F.sum("n_repositories").alias("n_repositories"),
                count("*").alias("n_owners"),
            )
        )
        verdict_sql = f"""CASE
            WHEN n_owners >= {self._spread.owners} THEN 'example'
            WHEN n_owners > 1 AND n_repositories >= {self._spread.repositories} THEN 'example'
            WHEN NOT looks_generated THEN 'placeholder'
            WHEN n_owners > 1 THEN 'shared'
            ELSE 'live' END"""
        return usage_counts.withColumn("verdict", expr(verdict_sql)).drop(
            "looks_generated"
        )

    def findings(self) -> DataFrame:
        """Return one row per document with its `doc_id` and `secrets`, sorted by start and then by detector order.

        Each secret has a `kind`, the `start` and exclusive `end` of the full match in code points, and its value's
        `verdict`, `n_repositories` and `n_owners`. Kinds may overlap, but `owned` tokens contained in another match
        are dropped.
        """
        cumulative_window = (
            Window.partitionBy("row", "kind_no")
            .orderBy("pos")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        preceding_window = (
            Window.partitionBy("row")
            .orderBy("start", "kind_no")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        secret = struct(
            "kind", "start", "end", "verdict", "n_repositories", "n_owners"
        ).alias("secret")
        secrets_by_row = (
            join_dimension(self._candidates, self.ownership(), "digest")
            .withColumn(
                "kind",
                get(lit([detector.kind for detector in _ALL_DETECTORS]), "kind_no"),
            )
            .repartition("row")
            .withColumn("end", F.sum("advance").over(cumulative_window))
            .withColumn("start", col("end") - col("length"))
            .filter("verdict IS NOT NULL")
            .withColumn(
                "is_covered",
                zeroifnull(F.max("end").over(preceding_window)) >= col("end"),
            )
            .filter(
                f"kind != '{OWNED}' OR (verdict IN ('live', 'shared') AND NOT is_covered)"
            )
            .groupBy("row")
            .agg(
                sort_array(collect_list(struct("start", "kind_no", secret)))[
                    "secret"
                ].alias("secrets")
            )
        )
        documents = self._scanned.select("row", "doc_id").join(
            secrets_by_row, "row", "left"
        )
        return documents.select("doc_id", coalesce("secrets", array()).alias("secrets"))
