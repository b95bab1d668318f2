"""Words of whole texts as integer codes, one Arrow batch at a time.

A word is a maximal run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return.  Splitting and dictionary
encoding happen in Arrow's compute kernels, so a batch costs a few array
passes and no Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


@dataclass
class CodedWords:
    """Row ``i`` of a batch holds ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    offsets: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)


def whole(texts: pa.Array) -> pa.Array:
    """The texts in buffers of their own; Arrow's case kernels misread slices of larger ones."""
    return pc.fill_null(texts, "").take(pa.array(np.arange(len(texts)))).cast(pa.large_string())


def coded_words(texts: pa.Array, lower: bool = True) -> CodedWords:
    """Words of each text; a null text has none. ``lower`` folds A-Z only."""
    texts = whole(texts)
    if lower:
        texts = pc.ascii_lower(texts)
    lists = pc.ascii_split_whitespace(texts)
    encoded = pc.dictionary_encode(lists.flatten())
    offsets = np.asarray(lists.offsets, dtype=np.int64)
    offsets = offsets - offsets[0]
    codes = np.asarray(encoded.indices, dtype=np.int32)
    blank = pc.index(encoded.dictionary, pa.scalar("", encoded.dictionary.type)).as_py()
    if blank >= 0:  # white space at the ends of a text leaves empty strings
        real = codes != blank
        offsets = np.concatenate(([0], np.cumsum(real)))[offsets]
        codes = codes[real]
    return CodedWords(offsets, codes, encoded.dictionary)


def ragged_take(values: np.ndarray, offsets: np.ndarray, picks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The slices ``values[offsets[p]:offsets[p + 1]]`` for each pick, joined, and their lengths."""
    lengths = np.diff(offsets)[picks]
    ends = np.cumsum(lengths)
    shift = np.repeat(offsets[:-1][picks] - (ends - lengths), lengths)
    return values[shift + np.arange(len(shift))], lengths


def slices(texts: pa.Array, most_bytes: int) -> Iterator[tuple[int, int]]:
    """Bounds of consecutive rows with about ``most_bytes`` of text, one row at least."""
    reach = np.concatenate(([0], np.cumsum(np.asarray(pc.fill_null(pc.binary_length(texts), 0), np.int64))))
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(reach, reach[row] + most_bytes, "right")) - 1)
        yield row, end
        row = end


def word_hashes(vocabulary: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, the same on every machine."""
    digest = xxhash.xxh3_64_intdigest
    return np.fromiter((digest(w) for w in vocabulary.cast(pa.large_binary()).to_pylist()), np.uint64, len(vocabulary))


def mixed(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))
