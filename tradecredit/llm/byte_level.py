"""Pre-tokenize batches of text into words that a standard byte-level BPE encodes independently.

Such a tokenizer splits text into runs of letters, digits, other visible characters and whitespace,
and attaches a leading space to the visible run after it. Only contractions and added tokens extend
past the end of a visible run, so splitting at any other such boundary preserves the token IDs.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.pre_tokenizers import ByteLevel

from tradecredit.llm.arrays import binary_array, flatten_bytes, row_sums
from tradecredit.llm.words import byte_class

_UNKNOWN, _BLANK, _LETTER, _DIGIT, _OTHER = range(5)
_CHAR_CLASS_EXAMPLES = {_LETTER: "a", _DIGIT: "0", _OTHER: "!"}
_NUM_CODE_POINTS = 0x110000
_ASCII_LIMIT = 0x80
# In the vocabulary, printable bytes map to themselves and the rest map to code points from 256.
_PRINTABLE = byte_class(rb"[\x21-\x7E\xA1-\xAC\xAE-\xFF]")
_BYTE_TO_UNICODE = np.where(
    _PRINTABLE, np.arange(256), 255 + np.cumsum(~_PRINTABLE)
).astype("<u2")


class PreTokenSplitter:
    """Splits text only where the tokenizer would. ``added_tokens`` must be whitespace-free ASCII."""

    def __init__(self, added_tokens: list[str]) -> None:
        encoded_tokens = [token.encode() for token in added_tokens]
        self._added = "|".join(
            "".join(rf"\x{byte:02x}" for byte in token) for token in encoded_tokens
        )
        self._joins = np.zeros((256, 256), bool)
        self._joins[ord("'")] = byte_class(rb"[a-z]")
        for token in encoded_tokens:
            self._joins[list(token[:-1]), list(token[1:])] = True
        self._kinds = np.full(_NUM_CODE_POINTS, _UNKNOWN, np.uint8)
        self._kinds[:_ASCII_LIMIT] = [
            _classify_char(chr(code_point)) for code_point in range(_ASCII_LIMIT)
        ]

    def cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split the texts losslessly into words, returning the words and per-text offsets."""
        data, offsets = flatten_bytes(texts)
        char_classes = self._kinds_by_byte(data)
        is_visible = char_classes != _BLANK
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_visible[:-1] & (char_classes[:-1] != char_classes[1:])
        # A single newline between visible characters is a word of its own.
        is_boundary[2:-1] |= (
            is_visible[:-2] & (data[1:-1] == ord("\n")) & is_visible[2:]
        )
        candidates = np.flatnonzero(is_boundary)
        is_boundary[candidates[self._joins[data[candidates - 1], data[candidates]]]] = (
            False
        )
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        return binary_array(data, word_offsets).cast(pa.binary()), np.searchsorted(
            word_offsets, offsets
        )

    def is_single_run(self, words: pa.Array) -> np.ndarray:
        """Return a mask of the words from ``cut`` that the tokenizer would not split further."""
        data, offsets = flatten_bytes(words)
        char_classes = self._kinds_by_byte(data)
        class_changes = np.zeros(len(data) + 1, bool)
        class_changes[1:-1] = char_classes[:-1] != char_classes[1:]
        starts = offsets[:-1]
        class_changes[starts] = class_changes[starts + (data[starts] == ord(" "))] = (
            False
        )
        is_single = row_sums(class_changes, offsets) == 0
        if self._added:
            is_single &= ~pc.match_substring_regex(words, self._added).to_numpy(False)
        return is_single

    def _kinds_by_byte(self, data: np.ndarray) -> np.ndarray:
        """Return, for each byte of UTF-8 text, the class of the character it belongs to."""
        non_ascii = np.flatnonzero(data >= _ASCII_LIMIT)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        for code_point in np.unique(code_points[self._kinds[code_points] == _UNKNOWN]):
            self._kinds[code_point] = _classify_char(chr(code_point))
        char_classes = self._kinds.take(data)
        char_classes[non_ascii] = np.repeat(
            self._kinds[code_points],
            2 + (code_points >= 0x800) + (code_points >= 0x10000),
        )
        return char_classes


def to_byte_level_strings(words: pa.Array) -> list[str]:
    """Convert words to their byte-level vocabulary form, with one character per byte."""
    data, offsets = flatten_bytes(words)
    text = _BYTE_TO_UNICODE[data].tobytes().decode("utf-16-le")
    return [text[start:end] for start, end in pairwise(offsets.tolist())]


def _classify_char(character: str) -> int:
    """Classify a character with the pre-tokenizer, whose Unicode version may differ from Python's."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    matches = (
        char_class
        for char_class, example in _CHAR_CLASS_EXAMPLES.items()
        if len(pre_tokenize(example + character)) == 1
    )
    return next(matches, _BLANK)
