"""Count-based text quality signals. Words are delimited by ASCII whitespace."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelrank.functions.arrays import find_runs
from reelrank.llm.kernels.texts import (
    Words,
    code_points,
    map_characters,
    parent_indices,
    split_words,
)

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
# Matches terminal punctuation, optionally followed by a closing quote or parenthesis.
SENTENCE_END = r"""[.!?…。！？।]["'”’»)]?$"""

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_letters",
    "n_capitals",
    "n_exclamations",
    "n_letter_words",
    "n_top_word",
    "n_lines",
    "n_finished_lines",
)

_N_CHAR_CLASSES = 6
_OTHER, _SPACE, _SYMBOL, _EXCLAMATION, _SMALL_LETTER, _CAPITAL = range(_N_CHAR_CLASSES)


def count_signals(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the ``COUNT_COLUMNS`` signals for each text.

    ``word_chars`` counts code points in words. ``n_dup_lines`` counts non-blank lines that duplicate
    an earlier line. ``n_repeat_words`` counts words in a trigram that occurs more than once.
    ``n_top_word`` is the frequency of the most common word, and ``n_letter_words`` counts words
    that contain a letter.
    """
    words = split_words(texts)
    return {**_character_counts(texts), **_word_counts(words), **_line_counts(texts)}


def _character_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    codepoints, offsets = code_points(texts)
    classes = map_characters(codepoints, _classify_character, np.uint8)
    counts = np.bincount(
        parent_indices(offsets) * _N_CHAR_CLASSES + classes,
        minlength=len(texts) * _N_CHAR_CLASSES,
    )
    counts = counts.reshape(-1, _N_CHAR_CLASSES).T
    # After filtering to letters and spaces, each word with a letter has one letter-to-space transition.
    positions = np.flatnonzero((classes == _SPACE) | (classes >= _SMALL_LETTER))
    is_space = classes[positions] == _SPACE
    last_letters = positions[:-1][is_space[1:] & ~is_space[:-1]]
    return {
        "word_chars": np.diff(offsets) - counts[_SPACE],
        "n_symbols": counts[_SYMBOL],
        "n_letters": counts[_SMALL_LETTER] + counts[_CAPITAL],
        "n_capitals": counts[_CAPITAL],
        "n_exclamations": counts[_EXCLAMATION],
        "n_letter_words": np.diff(np.searchsorted(last_letters, offsets)),
    }


def _word_counts(words: Words) -> dict[str, np.ndarray]:
    n_texts = len(words.bounds) - 1
    vocab_size = max(len(words.vocabulary), 1)
    rows = parent_indices(words.bounds)
    unigrams = rows * vocab_size + words.ids
    sorted_unigrams = np.sort(unigrams)
    run_starts, counts = find_runs(sorted_unigrams)
    top_word_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(top_word_counts, sorted_unigrams[run_starts] // vocab_size, counts)

    starts = np.flatnonzero(rows[:-2] == rows[2:])
    bigrams = _dictionary_encode(unigrams[starts] * vocab_size + words.ids[starts + 1])
    trigrams = _dictionary_encode(bigrams * vocab_size + words.ids[starts + 2])
    is_repeated = np.zeros(len(rows), bool)
    is_repeated[starts[np.bincount(trigrams)[trigrams] > 1, None] + np.arange(3)] = True
    return {
        "n_words": np.diff(words.bounds),
        "n_top_word": top_word_counts,
        "n_repeat_words": np.bincount(rows[is_repeated], minlength=n_texts),
    }


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = pc.list_flatten(lines_by_text)
    rows = np.asarray(pc.list_parent_indices(lines_by_text))
    trimmed = pc.ascii_rtrim(lines, SPACES)
    has_word = np.asarray(pc.binary_length(trimmed)) > 0
    suffixes = pc.binary_slice(trimmed.cast(pa.binary()), -8, 2**31 - 1).view(
        pa.string()
    )
    has_terminal_punct = pc.match_substring_regex(suffixes, SENTENCE_END).to_numpy(
        zero_copy_only=False
    )
    keys = rows * len(lines) + np.asarray(lines.dictionary_encode().indices)
    distinct_line_rows = np.unique(keys[has_word]) // max(len(lines), 1)
    n_lines = np.bincount(rows[has_word], minlength=len(texts))
    return {
        "n_lines": n_lines,
        "n_dup_lines": n_lines - np.bincount(distinct_line_rows, minlength=len(texts)),
        "n_finished_lines": np.bincount(rows[has_terminal_punct], minlength=len(texts)),
    }


def _dictionary_encode(values: np.ndarray) -> np.ndarray:
    """Map each distinct value to a dense integer id."""
    return np.asarray(pa.array(values).dictionary_encode().indices, np.int64)


def _classify_character(character: str) -> int:
    if character.isalpha():
        return _CAPITAL if character.isupper() else _SMALL_LETTER
    if character in SPACES:
        return _SPACE
    return (
        _SYMBOL
        if character in SYMBOLS
        else _EXCLAMATION if character == "!" else _OTHER
    )
