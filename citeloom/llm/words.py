"""Split a batch of texts into words without allocating a Python object per word."""

import string
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import xxhash

from citeloom.llm.arrays import (
    lengths_to_bounds,
    bytes_isin,
    bytes_to_texts,
    texts_to_bytes,
    concat_ranges,
)

# Two alternative sets of word bytes. Both include all non-ASCII bytes.
NON_SPACE = frozenset(range(256)) - frozenset(string.whitespace.encode())
ALPHANUMERIC = frozenset(
    [*(string.ascii_letters + string.digits).encode(), *range(128, 256)]
)


class Words:
    """The words in a batch of texts, indexed consecutively across the batch.

    Word i is `data[starts[i]:ends[i]]`. Text t has `counts[t]` words, at indices
    `bounds[t]:bounds[t + 1]`, and spans bytes `byte_bounds[t]:byte_bounds[t + 1]`.
    """

    def __init__(self, texts: pa.Array, word_bytes: Iterable[int] = NON_SPACE):
        self.data, self.byte_bounds = texts_to_bytes(texts)
        self._inside = bytes_isin(self.data, word_bytes)
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self._inside[1:] & self._inside[:-1]
        continues_word[self.byte_bounds] = False
        self.starts = np.flatnonzero(self._inside & ~continues_word[:-1])
        self.ends = np.flatnonzero(self._inside & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)

    def coded(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning their indices and the batch vocabulary."""
        words = bytes_to_texts(
            self.data[self._inside], lengths_to_bounds(self.ends - self.starts)
        )
        encoded = words.dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        codes, vocabulary = self.coded()
        vocab_bytes = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64)[codes]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of `width` words that fits within one text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))
