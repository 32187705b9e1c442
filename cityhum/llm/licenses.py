"""Detect each file's licence from its own notice, falling back to the nearest licence file up the directory tree.

Passages are matched to templates by cosine similarity of sparse TF-IDF vectors over unigrams and bigrams.
Implemented entirely with the DataFrame API.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    get,
    greatest,
    inline,
    isnotnull,
    lit,
    log,
    lower,
    max_by,
    md5,
    monotonically_increasing_id,
    nullif,
    posexplode,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    sqrt,
    struct,
    try_element_at,
    unhex,
    when,
)

from cityhum.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    UNRECOGNISED,
    license_templates,
)
from cityhum.llm.texts import unpack_result
from cityhum.operators.joins import join_dimension
from cityhum.operators.rows import column, compute_once
from cityhum.session import materialize

# Minimum cosine similarity for a passage to match a template.
THRESHOLD = 0.7
# Limit the total size of the templates because they are broadcast.
MAX_TEMPLATE_CHARACTERS = 5_000_000

_LICENSE_FILE = (
    r"(?i)^(un)?(licen[cs]e|copying)([-_][^.]*(\.\d+)*)?(\.(txt|md|rst|lesser))?$"
)
_PARAGRAPH_BREAK = r"\n[^\p{L}\p{N}\n]*+\n"
_SENTENCE_BREAK = r"\n|[.!?]\s"
# Copyright years and holder names, which are not part of the licence text.
_COPYRIGHT_HOLDER = r"(?:copyright|©|\(c\))[ (c)©]*+[0-9]{4}[-0-9, ]*+[^,.;\n]*?(?=[,.;\n]|\z| (?:all rights|\w+ed under)\b)"
_IDENTIFIER = r"\(*+\w++(?:[.-]\w++)*+\+?\)*+"
_SPDX_TAG = rf"SPDX-License-Identifier:[ \t]*+({_IDENTIFIER}(?: ++(?:AND|OR|WITH) ++{_IDENTIFIER})*+)"
_GRANT = (
    r" under (?:(?<=licensed under )|(?<=(?:ed|available) under )[^\n]{0,80}?license)"
)
# SQL to tokenise `text` (version 2.1 is one token and 2.0 becomes 2) and build unigrams and bigrams from `words`.
_WORDS = (
    r"regexp_extract_all(text, r'(\p{L}++|\p{N}++(?:\.[1-9]\p{N}*+)*+)(?:\.0++)*+', 1)"
)
_TERMS = "concat(words, array_compact(zip_with(words, slice(words, 2, size(words)), (a, b) -> a || ' ' || b)))"
# Templates up to this length are treated as notices, where two licences may differ only by version number.
_NOTICE_CHARACTERS = 500


def _normalize_text(text_col: str) -> Column:
    return regexp_replace(
        replace(lower(text_col), lit("licence"), lit("license")), _COPYRIGHT_HOLDER, ""
    )


def _to_sql_list(terms: Iterable[str]) -> str:
    return ", ".join(f"'{term}'" for term in ["", *sorted(terms)])


class _CosinePrefilter:
    """Prune most text before scoring, with no false negatives, using two upper bounds on cosine similarity.

    The similarity is at most the fraction of either vector's norm that comes from shared terms. A matching text must
    therefore contain one of a few template keywords and cannot have too many out-of-vocabulary terms.
    """

    def __init__(self, index: DataFrame, threshold: float):
        self._least_share = max(threshold - 1e-6, 0) ** 2
        vectors = defaultdict(dict)
        keywords = set()
        for term, postings in index.select("term", "postings").collect():
            for posting in postings:
                vectors[posting.template][term] = posting.weight
        for _, vector in sorted(vectors.items()):
            # Prefer long words and numbers, which are the rarest in ordinary text.
            words = sorted(
                (max(len(t), 3 * t[0].isdigit()), w, t)
                for t, w in vector.items()
                if " " not in t
            )
            while (
                words
                and sum(
                    w**2 for t, w in vector.items() if keywords.isdisjoint(t.split())
                )
                >= self._least_share
            ):
                keywords.update(words.pop()[-1] for _ in range(len(words) // 20 + 1))
        self._keys = _to_sql_list(keywords)
        self._terms = _to_sql_list(set().union(*vectors.values()))

    def with_key_word(self, texts: str) -> str:
        """Return SQL that filters an array of texts to those containing a keyword."""
        return (
            f"filter({texts}, text -> exists({_WORDS}, word -> word IN ({self._keys})))"
        )

    def with_known_terms(self, texts: str) -> Column:
        """Filter an array of texts to those with enough terms from the template vocabulary.

        An unknown term weighs at least as much as a known one, and n repeats add at most 4n / e times that weight.
        """
        return expr(f"""filter({texts}, text -> exists(array({_WORDS}), words ->
            exists(array(filter({_TERMS}, term -> term NOT IN ({self._terms}))), unknown ->
                {4 / math.e * (1 - self._least_share)}D * (2 * size(words) - 1 - size(unknown))
                    >= {self._least_share}D * size(array_distinct(unknown)))))""")


def _term_frequencies(texts: DataFrame, key_col: str) -> DataFrame:
    """Return one row per key and unigram or bigram in `text`, with its sublinear term frequency `tf`."""
    terms = compute_once(texts, {"words": expr(_WORDS)}).selectExpr(
        key_col, f"explode({_TERMS}) AS term"
    )
    return terms.groupBy(key_col, "term").agg((1 + log(count("*"))).alias("tf"))


def _version(license_id: str, template_text: str) -> str:
    match = re.search(r"-([0-9]+(?:\.[1-9][0-9]*)*)", license_id)
    return match[1] if match and len(template_text) <= _NOTICE_CHARACTERS else ""


def _index_templates(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Build an inverted index of each `term` with its `idf` and `postings` (L2-normalised weights per template)."""
    template_texts = [text for _, text in templates]
    if sum(map(len, template_texts)) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"The templates have more than {MAX_TEMPLATE_CHARACTERS} characters"
        )
    templates_df = spark.range(0, 1, 1, 1).select(
        posexplode(lit(template_texts)).alias("template", "text")
    )
    doc_freq = count("*").over(Window.partitionBy("term"))
    template_window = Window.partitionBy("template")
    weight = col("tf") * col("idf")
    version = lit([_version(*pair) for pair in templates])[col("template")]
    return (
        _term_frequencies(
            templates_df.withColumn("text", _normalize_text("text")), "template"
        )
        .withColumn("idf", 1 + log((1 + len(template_texts)) / (1 + doc_freq)))
        .withColumn("weight", weight / sqrt(F.sum(weight**2).over(template_window)))
        .withColumn("is_version", col("term") == version)
        .withColumn(
            "settles_version",
            col("is_version") | ~bool_or("is_version").over(template_window),
        )
        .groupBy("term", "idf")
        .agg(
            collect_list(struct("template", "weight", "settles_version")).alias(
                "postings"
            )
        )
    )


def match_passages(
    passages: DataFrame, templates: Sequence[tuple[str, str]], threshold: float
) -> DataFrame:
    """Return the best `license`, `cosine` and `evidence` for each `passage` id whose lower-case `text` matches.

    Out-of-vocabulary terms get the highest IDF, so unrelated text lowers the similarity. A notice that includes its
    licence version only matches passages containing that number. `evidence` is the scalar projection of the passage
    vector onto the template vector, so longer matches score higher. Ties go to the greatest licence identifier.
    """
    index = broadcast(_index_templates(passages.sparkSession, templates))
    weight = col("tf") * coalesce("idf", 1 + log(lit(1 + len(templates))))
    # Add the passage itself as template -1 so the same aggregation also computes its squared norm.
    self_posting = struct(
        lit(-1).alias("template"),
        weight.alias("weight"),
        lit(False).alias("settles_version"),
    )
    postings = coalesce(concat("postings", array(self_posting)), array(self_posting))
    license_id = get(lit([identifier for identifier, _ in templates]), "template")
    candidate = struct(
        F.round("product", 9).alias("evidence"), license_id.alias("name")
    )
    return (
        _term_frequencies(passages, "passage")
        .join(index, "term", "left")
        .select("passage", weight.alias("own_weight"), inline(postings))
        .groupBy("passage", "template")
        .agg(
            expr("sum(own_weight * weight) AS product"),
            bool_or("settles_version").alias("fits"),
        )
        .groupBy("passage")
        .agg(
            F.max(when(col("fits"), candidate)).alias("best"),
            sqrt(F.max(when(col("template") < 0, col("product")))).alias("norm"),
        )
        .selectExpr(
            "passage",
            "best.name AS license",
            "round(best.evidence / norm, 6) AS cosine",
            "best.evidence",
        )
        .filter(col("cosine") >= threshold)
    )


def _extract_license_candidates(
    files: DataFrame, templates: Sequence[tuple[str, str]], threshold: float
) -> DataFrame:
    """Extract each file's `folder`, SPDX `tag`, `grants` flag and candidate `passages` in a single pass.

    Candidates are the prefiltered sentences and paragraphs, those paragraphs concatenated, and entire licence files.
    """
    prefilter = _CosinePrefilter(
        _index_templates(files.sparkSession, templates), threshold
    )
    path_parts = array_remove(array_remove(split("path", "/"), ""), ".")
    row = struct(*(column(name) for name in files.columns if name.lower() != "text"))
    texts = files.select(
        row.alias("row"), path_parts.alias("parts"), col("text").alias("whole")
    )
    for derived_cols in (
        {
            "tag": nullif(regexp_extract("whole", _SPDX_TAG, 1), lit("")),
            "whole": _normalize_text("whole"),
            "is_license_file": try_element_at("parts", lit(-1)).rlike(_LICENSE_FILE),
        },
        {"legal": array_join(expr(prefilter.with_key_word("array(whole)")), "")},
        {
            "sentences": split("legal", _SENTENCE_BREAK),
            "paragraphs": split("legal", _PARAGRAPH_BREAK),
        },
        # Skip the keyword filter for paragraphs, since one without a keyword may match when combined with others.
        {
            "sentences": prefilter.with_known_terms(
                prefilter.with_key_word("sentences")
            ),
            "paragraphs": prefilter.with_known_terms("paragraphs"),
        },
    ):
        texts = compute_once(texts, derived_cols)
    long_passages = array(
        array_join("paragraphs", "\n"), expr("if(is_license_file, whole, '')")
    )
    return texts.select(
        "row",
        monotonically_increasing_id().alias("file"),
        F.slice("parts", 1, greatest(size("parts") - 1, lit(0))).alias("folder"),
        "is_license_file",
        "tag",
        (
            col("whole").rlike(_GRANT)
            | col("is_license_file") & col("whole").contains("license")
        ).alias("grants"),
        array_remove(
            array_distinct(concat("sentences", "paragraphs", long_passages)), ""
        ).alias("passages"),
    )


def _match_file_licenses(
    files: DataFrame, templates: Sequence[tuple[str, str]], threshold: float
) -> DataFrame:
    """Return the best match for each `file` as `own`. Passages are deduplicated across files before scoring."""
    passages = files.select("file", explode("passages").alias("text")).withColumn(
        "passage", unhex(md5("text"))
    )
    matches = match_passages(
        passages.drop("file").dropDuplicates(["passage"]), templates, threshold
    )
    best_match = F.max(
        struct(col("license") != ALL_RIGHTS_RESERVED, "evidence", "license", "cosine")
    )
    own_license = struct(
        best_match["cosine"].alias("cosine"), best_match["license"].alias("license")
    )
    return (
        join_dimension(passages, matches, "passage", "inner")
        .groupBy("file")
        .agg(own_license.alias("own"))
    )


def _resolve_inherited_licenses(files: DataFrame) -> DataFrame:
    """Return each `folder`'s `inherited` licence from the nearest licence file in it or an ancestor, if any."""
    declared = (
        files.filter("is_license_file")
        .groupBy(col("folder").alias("above"))
        .agg(F.max("own").alias("own"))
    )
    depth = explode(sequence(lit(0), size("folder"))).alias("depth")
    ancestors = files.select("folder").distinct().select("folder", depth)
    ancestors = ancestors.withColumn("above", F.slice("folder", 1, col("depth")))
    nearest_license = max_by("own", "depth").alias("inherited")
    return (
        join_dimension(ancestors, declared, "above", "inner")
        .groupBy("folder")
        .agg(nearest_license)
    )


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Add `license`, `origin`, `license_path` and `similarity` to each file (`path`, `text`) and drop `text`.

    Notices are detected anywhere in a text of any length. An SPDX tag is used verbatim; otherwise the longest match
    is chosen, and any grant takes precedence over "all rights reserved". `origin` is `own`, `inherited` or `none`
    (the other result columns are then null). An unmatched grant or licence file (LICENSE, COPYING, etc.) is reported
    as NOASSERTION and still overrides licence files in ancestor folders. Multiple licence files in one folder are
    ranked by similarity, identifier and path, all descending. A null text has no notice, a null path inherits
    nothing, and duplicate rows are preserved. Existing result columns are overwritten. Empty input gives empty output.
    """
    templates = templates or license_templates()
    candidates = materialize(_extract_license_candidates(files, templates, threshold))
    own_license = expr(f"""CASE
        WHEN tag IS NOT NULL THEN struct(1D AS cosine, tag AS license)
        WHEN own.license != '{ALL_RIGHTS_RESERVED}' THEN own
        WHEN grants OR is_license_file AND own IS NULL THEN struct(0D AS cosine, '{UNRECOGNISED}' AS license)
        ELSE own END""").withField("path", col("row.path"))
    matched = candidates.join(
        _match_file_licenses(candidates, templates, threshold), "file", "left"
    )
    matched = materialize(
        matched.select("row", "folder", "is_license_file", own_license.alias("own"))
    )

    effective_license = coalesce("own", "inherited")
    origin = (
        when(isnotnull("own"), "own")
        .when(isnotnull("inherited"), "inherited")
        .otherwise("none")
    )
    result = struct(
        effective_license["license"].alias("license"),
        origin.alias("origin"),
        effective_license["path"].alias("license_path"),
        effective_license["cosine"].alias("similarity"),
    )
    return unpack_result(
        join_dimension(matched, _resolve_inherited_licenses(matched), "folder"), result
    )
