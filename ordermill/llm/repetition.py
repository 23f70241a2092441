"""Quality filters that reject short or repetitive documents, using a suffix array to detect repeats."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ordermill.llm.batches import with_kernel_columns, to_list_array, unique_column_name
from ordermill.llm.units import TextUnits, split_lines, split_words

SYMBOLS = "[#*$%&|<>]"

_OUTPUT_FIELDS = {
    "n_words": pa.int64(),
    "word_chars": pa.int64(),
    "n_symbols": pa.int64(),
    "n_dup_lines": pa.int64(),
    "n_repeat_words": pa.int64(),
    "base_failed": pa.bool_(),
    "kept": pa.bool_(),
    "longest_repeat_words": pa.int64(),
    "covered_fraction": pa.float64(),
    "repeated_spans": pa.list_(
        pa.struct([("start_word", pa.int64()), ("end_word", pa.int64())])
    ),
}
REPETITION_COLUMNS = list(_OUTPUT_FIELDS)


@dataclass(frozen=True)
class RepetitionRules:
    """Word-count thresholds for the base rule, followed by two limits on repeats of at least ``min_repeat_words``."""

    min_words: int = 20
    window_words: int = 8
    max_window_percent: int = 30
    min_repeat_words: int = 4
    max_covered_fraction: float = 0.4
    max_repeat_words: int = 500


def measure_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules(), text_col: str = "text"
) -> DataFrame:
    """Add repetition metrics and the filter result to each row of ``docs``.

    - ``n_words``, ``word_chars``, ``n_symbols``: counts of words, their code points, and ``SYMBOLS`` characters.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words in repeated n-grams of length ``window_words``, including overlapping ones.
    - ``base_failed``: whether the text has too few words, or too many in repeated n-grams.
    - ``repeated_spans``: the union of all maximal repeats, as end-exclusive word ranges.
    - ``covered_fraction``: the fraction of ``word_chars`` in those spans.
    - ``longest_repeat_words``: length of the longest word sequence that occurs at least twice.
    - ``kept``: whether the text passes the base rule and both limits.

    Each row is evaluated independently and without truncation, so duplicates get equal results and empty input
    returns no rows. Null or empty text has no words and is rejected. Other columns pass through, including
    nulls; existing columns with any of the names above are overwritten.
    """
    return with_kernel_columns(
        docs,
        [text_col],
        lambda: partial(_compute_repetition_metrics, rules),
        _OUTPUT_FIELDS,
    )


def drop_repetitive(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules(), text_col: str = "text"
) -> DataFrame:
    """Return the rows that ``measure_repetition`` marks as ``kept``, with the input columns unchanged."""
    keep_col = unique_column_name(docs, "kept")

    def compute_keep_flags(texts: pa.Array) -> dict:
        return {keep_col: _compute_repetition_metrics(rules, texts)["kept"]}

    return (
        with_kernel_columns(
            docs, [text_col], lambda: compute_keep_flags, {keep_col: pa.bool_()}
        )
        .filter(keep_col)
        .drop(keep_col)
    )


def compute_repeat_lengths(words: TextUnits) -> np.ndarray:
    """Return, for each word, the length of the longest sequence that starts there and is repeated in the same text.

    This is the value of the deepest longest-common-prefix (LCP) interval containing the word's suffix. A single
    suffix array covers the whole batch: each text uses a disjoint alphabet and ends with a unique sentinel.
    """
    n_texts = len(words.counts)
    alphabet_size = len(words.vocabulary) + 1
    symbols = np.repeat(np.arange(n_texts) * alphabet_size, words.counts + 1)
    word_positions = np.arange(len(words.codes)) + words.owner
    symbols[word_positions] += words.codes + 1
    suffix_array, ranks = _build_suffix_array(symbols)
    lcp = _build_lcp_array(suffix_array, ranks)
    max_lcp = np.empty(len(symbols), np.int64)
    max_lcp[suffix_array] = np.maximum(np.r_[0, lcp], np.r_[lcp, 0])
    return max_lcp[word_positions]


def _compute_repetition_metrics(rules: RepetitionRules, texts: pa.Array) -> dict:
    words = split_words(texts)
    lines = split_lines(texts)
    word_lengths = words.lengths()
    repeat_lengths = compute_repeat_lengths(words)
    word_chars = words.total(word_lengths)
    n_repeat_words = words.total(
        _mark_repeated_words(repeat_lengths, rules.window_words)
    )
    base_failed = (words.counts < rules.min_words) | (
        100 * n_repeat_words > rules.max_window_percent * words.counts
    )

    repeat_mask = _mark_repeated_words(repeat_lengths, rules.min_repeat_words)
    covered_fraction = words.total(word_lengths * repeat_mask) / np.maximum(
        word_chars, 1
    )
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, words.owner, repeat_lengths)
    return {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": words.total(words.matches(SYMBOLS)),
        "n_dup_lines": lines.counts - lines.distinct(),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed
        & (covered_fraction <= rules.max_covered_fraction)
        & (longest_repeat <= rules.max_repeat_words),
        "longest_repeat_words": longest_repeat,
        "covered_fraction": covered_fraction,
        "repeated_spans": _mask_to_spans(words, repeat_mask),
    }


def _build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the suffix array and, for each ``k``, the suffix ranks by their first ``2 ** k`` symbols.

    Uses prefix doubling. Each pass sorts only the suffixes that are still tied, a set that shrinks quickly for prose.
    """
    size = len(symbols)
    suffix_array = np.arange(size)
    tied_positions = np.arange(size)
    rank = np.zeros(size, np.int32)
    keys, ranks = symbols, []
    while len(tied_positions):
        sort_order = np.argsort(keys)
        suffixes = suffix_array[tied_positions] = suffix_array[
            tied_positions[sort_order]
        ]
        is_group_start = np.diff(keys[sort_order], prepend=-1) != 0
        rank[suffixes] = np.maximum.accumulate(tied_positions * is_group_start)
        is_tied = ~(is_group_start & np.r_[is_group_start[1:], True])
        tied_positions = tied_positions[is_tied]
        suffixes = suffixes[is_tied]
        keys = rank[suffixes].astype(np.int64) * size + rank[suffixes + 2 ** len(ranks)]
        ranks.append(rank.copy())
    return suffix_array, ranks


def _build_lcp_array(suffix_array: np.ndarray, ranks: list[np.ndarray]) -> np.ndarray:
    """Compute the LCP length of each pair of adjacent suffixes in ``suffix_array`` by binary lifting."""
    candidates = np.flatnonzero(np.diff(ranks[0][suffix_array]) == 0)
    left = suffix_array[candidates]
    right = suffix_array[candidates + 1]
    for level in reversed(range(len(ranks))):
        matching = np.flatnonzero(ranks[level][left] == ranks[level][right])
        left[matching] += 2**level
        right[matching] += 2**level
    lcp = np.zeros(len(suffix_array) - 1, np.int64)
    lcp[candidates] = left - suffix_array[candidates]
    return lcp


def _mark_repeated_words(repeat_lengths: np.ndarray, min_words: int) -> np.ndarray:
    """Return a mask of the words in repeats of at least ``min_words``. Only maximal repeats extend the coverage."""
    positions = np.arange(len(repeat_lengths))
    return (
        np.maximum.accumulate(
            (positions + repeat_lengths) * (repeat_lengths >= min_words)
        )
        > positions
    )


def _mask_to_spans(words: TextUnits, mask: np.ndarray) -> pa.Array:
    run_labels = mask * (words.owner + 1)
    first_word = np.flatnonzero(mask & (np.diff(run_labels, prepend=0) != 0))
    last_word = np.flatnonzero(mask & (np.diff(run_labels, append=0) != 0))
    text_indices = words.owner[first_word]
    offsets = words.starts[text_indices]
    spans = pa.StructArray.from_arrays(
        [first_word - offsets, last_word + 1 - offsets], ["start_word", "end_word"]
    )
    return to_list_array(spans, np.bincount(text_indices, minlength=len(words.counts)))
