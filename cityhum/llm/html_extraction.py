"""Extract the main text of web pages using shallow text block features (based on Kohlschütter et al., 2010)."""

from collections.abc import Iterable
from functools import partial
from itertools import compress, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from cityhum.llm.decision_tree import Tree, fit_tree, predict
from cityhum.llm.html_blocks import FEATURES, describe_blocks
from cityhum.llm.html_examples import generate_example_pages
from cityhum.llm.texts import map_texts, sanitize_text, with_struct_fields

# Maximum number of labelled pages used to fit a tree, sampled by hash.
MAX_TRAINING_PAGES = 2_000
SEPARATOR = "\n\n"

_MAX_DEPTH = 16
_MIN_LEAF = 8


def fit_block_classifier(examples: Iterable[tuple[str, str]]) -> Tree:
    """Fit a tree on (HTML, main text) pairs. A block is labelled as content if it matches a block of the main text."""
    features = [np.zeros((0, len(FEATURES)))]
    labels = []
    for html, text in examples:
        blocks, page_features = describe_blocks(html)
        content_blocks = {" ".join(block.split()) for block in text.split(SEPARATOR)}
        features.append(page_features)
        labels.extend(block in content_blocks for block in blocks)
    return fit_tree(np.vstack(features), np.array(labels, bool), _MAX_DEPTH, _MIN_LEAF)


def train_block_classifier(
    labelled_df: DataFrame, max_pages: int = MAX_TRAINING_PAGES
) -> Tree:
    """Fit a tree on a DataFrame of `html` and its main `text`. With no training blocks, it always predicts content."""
    pages = labelled_df.select(
        sanitize_text("html").alias("html"), sanitize_text("text").alias("text")
    )
    return fit_block_classifier(pages.orderBy(xxhash64("html", "text")).take(max_pages))


def main_texts(pages: pa.Array, tree: Tree) -> pa.Array:
    """Return a struct array with each page's main `text` and its length, `n_chars`."""
    page_blocks, features = zip(*map(describe_blocks, pages.to_pylist()))
    predictions = iter(predict(tree, np.vstack(features)).tolist())
    texts = [
        SEPARATOR.join(compress(blocks, list(islice(predictions, len(blocks)))))
        for blocks in page_blocks
    ]
    return pa.record_batch(
        {"text": texts, "n_chars": [len(text) for text in texts]}
    ).to_struct_array()


def extract_main_text(pages: DataFrame, tree: Tree | None = None) -> DataFrame:
    """Add the main `text` extracted from each page's full `html`, and its length `n_chars`, without a shuffle.

    Content blocks are joined in document order, separated by blank lines. Entities are decoded and whitespace,
    including line breaks, is collapsed to a single space. Scripts, styles and hidden elements are always dropped.
    Menus, ads, comments and other boilerplate are classified by `tree`, which defaults to a tree fitted on the
    library's example pages. If containers tie for the highest score, the first is the main container.

    Null or empty pages, and pages without content, yield an empty string. Malformed HTML is parsed on a best-effort
    basis, with no limit on length or nesting depth. All rows are preserved, including duplicates, as are all other
    columns; an existing `text` or `n_chars` column is overwritten. Empty input returns an empty DataFrame.
    """
    tree = fit_block_classifier(generate_example_pages()) if tree is None else tree
    return with_struct_fields(
        pages,
        map_texts(
            partial(main_texts, tree=tree), "text string, n_chars bigint", "html"
        ),
    )
