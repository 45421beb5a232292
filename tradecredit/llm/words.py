"""Vectorized word tokenization of text batches, operating on UTF-8 bytes."""

import re
from functools import cached_property

import numpy as np
import pyarrow as pa

from tradecredit.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    flatten_bytes,
    owners,
    count_unique,
)


def byte_class(pattern: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table of the bytes that match a single-byte regex."""
    return np.array([bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256)])


NOT_WHITE_SPACE = byte_class(rb"[^\x20\x09-\x0D]")


def in_byte_class(data: np.ndarray, lookup_table: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that belong to a ``byte_class``."""
    return np.frombuffer(data.tobytes().translate(lookup_table.tobytes()), bool)


class TokenizedWords:
    """A batch of texts tokenized into maximal runs of ``word_bytes``.

    ``fold_case`` lowercases ASCII letters first. Word ``i`` is ``data[starts[i]:ends[i]]``, and
    text ``t`` has words ``bounds[t]:bounds[t + 1]``.
    """

    def __init__(
        self,
        texts: pa.Array,
        word_bytes: np.ndarray = NOT_WHITE_SPACE,
        fold_case: bool = False,
    ) -> None:
        data, self.byte_bounds = flatten_bytes(texts)
        self.data = (
            np.frombuffer(data.tobytes().lower(), np.uint8) if fold_case else data
        )
        self._inside = in_byte_class(self.data, word_bytes)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = self._inside[1:] & self._inside[:-1]
        continues_word[self.byte_bounds] = False
        self.starts = np.flatnonzero(self._inside & ~continues_word[:-1])
        self.ends = np.flatnonzero(self._inside & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)

    @property
    def per_text(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return owners(self.bounds)

    @property
    def vocabulary(self) -> pa.Array:
        """The batch's distinct words, as binary values."""
        return self._encoded.dictionary

    @cached_property
    def ids(self) -> np.ndarray:
        """Each word's index in ``vocabulary``."""
        return self._encoded.indices.to_numpy().astype(np.int64)

    def bags(
        self, selection: np.ndarray | slice = slice(None)
    ) -> tuple[np.ndarray, ...]:
        """Return each text's bag of words over ``selection``: distinct ids, counts and offsets."""
        keys, counts = count_unique((self.text_of << 32 | self.ids)[selection])
        return (
            keys & 0xFFFFFFFF,
            counts,
            np.searchsorted(keys, np.arange(len(self.bounds)) << 32),
        )

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        words = binary_array(
            self.data[self._inside], lengths_to_offsets(self.ends - self.starts)
        )
        return words.dictionary_encode()
