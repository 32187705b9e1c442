"""Document-level statistics that distinguish prose from low-quality text in any space-delimited language."""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cityhum.llm.arrays import is_run_start, owners
from cityhum.llm.texts import CHUNK_CHARACTERS, map_characters, split_words

# Each statistic is a ratio. These approximate values for typical prose are the priors used to smooth short texts.
PROSE_RATIOS = {
    "capital_letters": 0.03,
    "digits": 0.002,
    "stops_and_commas": 0.025,
    "exclamations": 0.0,
    "symbols": 0.002,
    "spaces": 0.16,
    "line_breaks": 0.003,
    "short_words": 0.4,
    "long_words": 0.15,
    "overlong_words": 0.0,
    "commonest_word": 0.07,
    "doubled_words": 0.01,
    "repeated_words": 0.2,
    "repeated_triples": 0.01,
    "repeated_lines": 0.0,
    "unfinished_lines": 0.05,
}
N_STATISTICS = len(PROSE_RATIOS) + 1

# Pseudocounts of typical prose added to every text, so that very short texts do not produce extreme ratios.
_PRIOR_CHARACTERS = 180
_PRIOR_WORDS = 30
_PRIOR_LINES = 6
_CAPITAL, _LETTER, _DIGIT, _STOP, _EXCLAMATION, _SYMBOL, _SPACE, _BREAK = _KINDS = (
    range(8)
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_KEY_BITS = 40

Ratios = dict[str, tuple[np.ndarray, np.ndarray]]


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if character.isspace():
        return _BREAK if character == "\n" else _SPACE
    if category[0] in "LM":
        return _CAPITAL if category == "Lu" else _LETTER
    if category[0] == "N":
        return _DIGIT
    return (
        _STOP if character in ".,;:" else _EXCLAMATION if character in "!?" else _SYMBOL
    )


def _count_character_classes(texts: list[str]) -> np.ndarray:
    classes, offsets = map_characters(texts, _classify_character, np.uint8)
    flat_indices = owners(offsets) * len(_KINDS) + classes
    return (
        np.bincount(flat_indices, minlength=len(texts) * len(_KINDS))
        .reshape(len(texts), -1)
        .T
    )


def _character_ratios(texts: pa.Array) -> Ratios:
    strings = texts.to_pylist()
    starts = range(0, max(1, *map(len, strings)), CHUNK_CHARACTERS)
    counts = sum(
        _count_character_classes(
            [text[start : start + CHUNK_CHARACTERS] for text in strings]
        )
        for start in starts
    )
    total = counts.sum(axis=0)
    return {
        "capital_letters": (counts[_CAPITAL], counts[_CAPITAL] + counts[_LETTER]),
        "digits": (counts[_DIGIT], total),
        "stops_and_commas": (counts[_STOP], total),
        "exclamations": (counts[_EXCLAMATION], total),
        "symbols": (counts[_SYMBOL], total),
        "spaces": (counts[_SPACE], total),
        "line_breaks": (counts[_BREAK], total),
    }


def _count_repeats(
    texts: np.ndarray, keys: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's total duplicate count and maximum duplicate count per key, excluding first occurrences."""
    composite_keys = np.sort(texts << _KEY_BITS | keys.astype(np.int64))
    duplicates = composite_keys[~is_run_start(composite_keys)]
    starts = np.flatnonzero(is_run_start(duplicates))
    max_repeats = np.zeros(n_texts, np.int64)
    np.maximum.at(
        max_repeats,
        duplicates[starts] >> _KEY_BITS,
        np.diff(starts, append=len(duplicates)),
    )
    return np.bincount(duplicates >> _KEY_BITS, minlength=n_texts), max_repeats


def _word_ratios(texts: pa.Array) -> Ratios:
    words = split_words(texts)
    text_indices = owners(words.offsets)
    total = np.diff(words.offsets)
    word_ids = words.indices.astype(np.uint64)
    lengths = pc.utf8_length(words.distinct).to_numpy().take(words.indices)
    repeated_words, max_repeats = _count_repeats(text_indices, word_ids, len(texts))
    trigram_hashes = (
        (word_ids[:-2] * _HASH_MULTIPLIER + word_ids[1:-1]) * _HASH_MULTIPLIER
        + word_ids[2:]
    ) * _HASH_MULTIPLIER
    is_same_text = text_indices[:-2] == text_indices[2:]
    repeated_trigrams, _ = _count_repeats(
        text_indices[2:][is_same_text],
        trigram_hashes[is_same_text] >> (64 - _KEY_BITS),
        len(texts),
    )
    masks = {
        "short_words": lengths <= 3,
        "long_words": lengths >= 9,
        "overlong_words": lengths > 30,
        "doubled_words": ~is_run_start(word_ids) & ~is_run_start(text_indices),
    }
    counts = {
        name: np.bincount(text_indices[mask], minlength=len(texts))
        for name, mask in masks.items()
    }
    counts |= {
        "commonest_word": max_repeats,
        "repeated_words": repeated_words,
        "repeated_triples": repeated_trigrams,
    }
    return {name: (count, total) for name, count in counts.items()}


def _line_ratios(texts: pa.Array) -> Ratios:
    line_lists = pc.split_pattern(texts, "\n")
    lines = pc.ascii_trim_whitespace(line_lists.flatten())
    is_nonempty = pc.not_equal(lines, "")
    lines = lines.filter(is_nonempty)
    text_indices = pc.list_parent_indices(line_lists).filter(is_nonempty).to_numpy()
    has_end_punctuation = pc.is_in(
        pc.utf8_slice_codeunits(lines, -1), pa.array(list(".!?\"')”»。"))
    )
    total = np.bincount(text_indices, minlength=len(texts))
    punctuated_lines = np.bincount(
        text_indices[has_end_punctuation.to_numpy(zero_copy_only=False)],
        minlength=len(texts),
    )
    repeated_lines, _ = _count_repeats(
        text_indices, lines.dictionary_encode().indices.to_numpy(), len(texts)
    )
    return {
        "repeated_lines": (repeated_lines, total),
        "unfinished_lines": (total - punctuated_lines, total),
    }


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text: the smoothed ratios, followed by the log of the text length.

    Ratios are arcsine square root transformed to stabilize their variance.
    """
    features = {}
    feature_groups = (
        (_character_ratios, _PRIOR_CHARACTERS),
        (_word_ratios, _PRIOR_WORDS),
        (_line_ratios, _PRIOR_LINES),
    )
    for ratio_fn, prior in feature_groups:
        for name, (count, total) in ratio_fn(texts).items():
            features[name] = np.arcsin(
                np.sqrt((count + prior * PROSE_RATIOS[name]) / (total + prior))
            )
    log_length = np.log(pc.utf8_length(texts).to_numpy() + _PRIOR_CHARACTERS)
    return np.column_stack([*(features[name] for name in PROSE_RATIOS), log_length])
