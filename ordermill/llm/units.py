"""Split a batch of texts into words or lines, dictionary-encoded as flat integer arrays."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_WORD_CHARACTER = r"[^\x20\x09-\x0D]"


@dataclass(frozen=True)
class TextUnits:
    """A batch's words or lines, in order. Unit ``i`` is ``vocabulary[codes[i]]`` and belongs to text ``owner[i]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    owner: np.ndarray
    counts: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        """The offset of each text's first unit."""
        return np.cumsum(self.counts) - self.counts

    def lengths(self) -> np.ndarray:
        """Return the length of each unit in code points."""
        return pc.utf8_length(self.vocabulary).to_numpy()[self.codes]

    def matches(self, pattern: str) -> np.ndarray:
        """Count the regex matches in each unit. Each distinct unit is searched only once."""
        return pc.count_substring_regex(self.vocabulary, pattern).to_numpy()[self.codes]

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-unit integer or boolean values for each text."""
        prefix_sums = np.r_[0, np.cumsum(values, dtype=np.int64)]
        return prefix_sums[self.starts + self.counts] - prefix_sums[self.starts]

    def distinct(self, width: int = 1) -> np.ndarray:
        """Count the distinct unigrams (``width`` 1) or bigrams (``width`` 2) in each text."""
        vocab_size = max(len(self.vocabulary), 1)
        keys = self.owner * vocab_size + self.codes
        if width == 2:
            keys = (keys[:-1] * vocab_size + self.codes[1:])[
                self.owner[:-1] == self.owner[1:]
            ]
        keys.sort()
        return np.bincount(
            keys[np.diff(keys, prepend=-1) != 0] // vocab_size**width,
            minlength=len(self.counts),
        )


def split_words(texts: pa.Array) -> TextUnits:
    """Split texts into words on ASCII whitespace."""
    word_lists = pc.ascii_split_whitespace(texts)
    return _build_text_units(word_lists, pc.not_equal(word_lists.flatten(), ""))


def split_lines(texts: pa.Array) -> TextUnits:
    """Split texts on line feeds only, dropping blank lines."""
    line_lists = pc.split_pattern(texts, "\n")
    return _build_text_units(
        line_lists, pc.match_substring_regex(line_lists.flatten(), _WORD_CHARACTER)
    )


def _build_text_units(unit_lists: pa.Array, keep_mask: pa.Array) -> TextUnits:
    encoded = unit_lists.flatten().dictionary_encode()
    mask = keep_mask.to_numpy(zero_copy_only=False)
    text_indices = pc.list_parent_indices(unit_lists).to_numpy()[mask]
    return TextUnits(
        encoded.dictionary,
        encoded.indices.to_numpy()[mask],
        text_indices,
        np.bincount(text_indices, minlength=len(unit_lists)),
    )
