"""Count byte-pair encoding (BPE) tokens without materializing them.

A text starts as a linked list with one symbol per character. Mergeable adjacent pairs go on a
min-heap ordered by rank, with ties broken leftmost first. Each merge removes one symbol, so the
token count is the number of initial symbols minus the number of merges, with no id lookups.

Texts are first split into segments (mostly words) at boundaries that no merge can cross. Each
worker caches segment counts to avoid merging the same segment again.
"""

import json
import re
from abc import ABC, abstractmethod
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tradecredit.llm.arrays import binary_array, flatten_bytes, row_sums
from tradecredit.llm.batches import Columns, with_computed_columns

_SPACE_MARKER = "▁"
_CONTINUATION_BYTES = slice(0x80, 0xC0)
_IS_VISIBLE = np.isin(np.arange(256), range(ord("!"), ord("~") + 1))
_IS_BLANK = np.isin(np.arange(256), list(b" \n"))
# A word-final symbol is shifted into this private-use plane so it remains a single character.
_WORD_END_CODEPOINT_OFFSET = 0xF0000
# Detects normalization or pre-tokenization rules that the counters do not support.
_NORMALIZATION_PROBE = " Ａ  ﬁ \U0010fffd "
# Together these limit each worker's segment cache to about 60 MB.
_MAX_CACHED_RUNS = 500_000
_MAX_CACHED_RUN_BYTES = 48


class TokenCounter(ABC):
    """Base token counter. Subclasses define segment boundaries and per-segment token counts."""

    def __init__(self) -> None:
        self._remembered: dict[bytes, int] = {}

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        data, offsets = self._bytes_of(texts)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._is_cut(data[:-1], data[1:])
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = binary_array(data, boundaries).dictionary_encode()
        get_cached = self._remembered.get
        counts = [
            get_cached(segment) or self._count_run(segment)
            for segment in segments.dictionary.to_numpy(False)
        ]
        segment_counts = np.array(counts, np.int64)[segments.indices.to_numpy()]
        return row_sums(segment_counts, np.searchsorted(boundaries, offsets))

    def _count_run(self, segment: bytes) -> int:
        count = self._tokens_of(segment.decode(errors="replace"))
        if len(self._remembered) >= _MAX_CACHED_RUNS:
            self._remembered.clear()
        if len(segment) <= _MAX_CACHED_RUN_BYTES:
            self._remembered[segment] = count
        return count

    def _bytes_of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return flatten_bytes(texts)

    @abstractmethod
    def _is_cut(self, prev_bytes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Return whether a segment boundary falls between each pair of adjacent bytes."""

    @abstractmethod
    def _tokens_of(self, segment: str) -> int:
        """Return a segment's token count: initial symbols minus merges."""


class SentencePieceCounter(TokenCounter):
    """Token counter that matches SentencePiece for a BPE model with byte fallback.

    Special token strings are treated as ordinary text. Models that normalize text or split it in
    any other way are rejected.
    """

    def __init__(self, model_file: str) -> None:
        super().__init__()
        model = SentencePieceProcessor(model_file=model_file)
        self._ranks = _build_piece_ranks(model)
        self._opens_with_space = model.normalize("a") == f"{_SPACE_MARKER}a"
        self._joins = _build_byte_adjacency(list(self._ranks))

        probes = [_NORMALIZATION_PROBE, *list(self._ranks)[:500]]
        if self.count(pa.array(probes)).tolist() != [
            len(model.encode(probe)) for probe in probes
        ]:
            raise ValueError(f"{model_file} is no plain merge model with byte fallback")

    def _bytes_of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_bytes(pc.replace_substring(texts, _SPACE_MARKER, " "))
        if self._opens_with_space:
            non_empty = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][non_empty], ord(" "))
            offsets = offsets + np.r_[0, np.cumsum(non_empty)]
        return data, offsets

    def _is_cut(self, prev_bytes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        return ~self._joins[prev_bytes, next_bytes]

    def _tokens_of(self, segment: str) -> int:
        # Out-of-vocabulary characters fall back to one symbol per byte, and those never merge.
        n_symbols = sum([char in self._ranks or len(char.encode()) for char in segment])
        return n_symbols - count_merges(segment, self._ranks)


class ByteLevelBpeCounter(TokenCounter):
    """Token counter that matches ``tokenizers`` for a byte-level BPE JSON file.

    Each segment goes through the file's normalizer and pre-tokenizer, and words get the end-of-word
    suffix if one is configured. An added token counts as one token. Truncation and padding are
    ignored. Other tokenizer types are rejected, as are tokenizers whose counts for a few probe
    texts change when the texts are split at whitespace.
    """

    def __init__(self, tokenizer_file: str) -> None:
        super().__init__()
        tokenizer = Tokenizer.from_file(tokenizer_file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        unsupported_error = ValueError(
            f"{tokenizer_file} is no plain list of byte-level merges"
        )
        config = json.loads(tokenizer.to_str())
        if not _is_plain_byte_level_bpe(config):
            raise unsupported_error
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._word_end = config["model"]["end_of_word_suffix"] or ""
        pairs = (self._marked(" ".join(pair)) for pair in config["model"]["merges"])
        self._ranks = {pair: rank for rank, pair in enumerate(pairs)}
        added_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._added = re.compile("|".join(map(re.escape, added_tokens)) or "(?!)")

        probes = [
            _NORMALIZATION_PROBE,
            "It's one of the\n1000 \n ways.",
            *(f"a{token} b" for token in added_tokens),
        ]
        expected = [
            len(tokenizer.encode(probe, add_special_tokens=False)) for probe in probes
        ]
        if self.count(pa.array(probes)).tolist() != expected:
            raise unsupported_error

    def _is_cut(self, prev_bytes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Split where whitespace follows visible ASCII; non-ASCII bytes may be whitespace too."""
        return _IS_VISIBLE[prev_bytes] & _IS_BLANK[next_bytes]

    def _tokens_of(self, segment: str) -> int:
        fragments = self._added.split(segment)
        n_tokens = len(fragments) - 1
        for fragment in filter(None, fragments):
            normalized = (
                self._normalizer.normalize_str(fragment)
                if self._normalizer
                else fragment
            )
            for word, _ in self._splitter.pre_tokenize_str(normalized):
                symbols = self._marked(word + self._word_end)
                n_tokens += len(symbols) - count_merges(symbols, self._ranks, joint=" ")
        return n_tokens

    def _marked(self, symbols: str) -> str:
        """Collapse a trailing end-of-word suffix and the preceding character into one character."""
        stem = symbols.removesuffix(self._word_end)
        return (
            symbols
            if stem == symbols
            else stem[:-1] + chr(_WORD_END_CODEPOINT_OFFSET + ord(stem[-1]))
        )


def load_counter(path: str) -> TokenCounter:
    """Load a token counter from a ``tokenizers`` JSON file or a SentencePiece model."""
    return (
        ByteLevelBpeCounter(path)
        if path.endswith(".json")
        else SentencePieceCounter(path)
    )


def with_token_counts(docs: DataFrame, counter: TokenCounter) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` for each full text, without a shuffle.

    Both are 0 for a null or empty text and overwrite existing columns of the same name. No BOS or
    EOS token is added. Duplicate rows are counted separately, and empty input yields empty output.
    A segment of n characters takes O(n log n) time, regardless of its length.
    """
    broadcast_counter = docs.sparkSession.sparkContext.broadcast(counter)

    def count_batch(texts: pa.Array) -> Columns:
        return {
            "n_bytes": np.diff(flatten_bytes(texts)[1]),
            "n_tokens": broadcast_counter.value.count(texts),
        }

    return with_computed_columns(
        docs, "n_bytes long, n_tokens long", count_batch, "text"
    )


def count_merges(segment: str, ranks: dict[str, int], joint: str = "") -> int:
    """Count the BPE merges applied to the characters of ``segment``, lowest rank first.

    A pair is looked up in ``ranks`` with ``joint`` as the separator between its two symbols. With
    no separator, any two symbols that concatenate to a vocabulary piece can merge.

    A symbol is identified by its start index, and its next pointer is also its end index. A heap
    entry is therefore stale exactly when following two pointers from its start misses its end.
    """
    size, get_rank = len(segment), ranks.get
    tombstone = size + 1
    prev_idx = list(range(-1, size))
    next_idx = [*range(1, size + 1), tombstone, tombstone]
    heap = [
        (rank, start, start + 2)
        for start, pair in enumerate(map(joint.join, pairwise(segment)))
        if (rank := get_rank(pair)) is not None
    ]
    heapify(heap)
    n_merges = 0
    while heap:
        _, start, end = heappop(heap)
        middle = next_idx[start]
        if next_idx[middle] != end:
            continue
        n_merges += 1
        next_idx[start], next_idx[middle], prev_idx[end] = end, tombstone, start
        merged = segment[start:end]
        if (
            start
            and (rank := get_rank(f"{segment[prev_idx[start] : start]}{joint}{merged}"))
            is not None
        ):
            heappush(heap, (rank, prev_idx[start], end))
        if (
            end < size
            and (rank := get_rank(f"{merged}{joint}{segment[end : next_idx[end]]}"))
            is not None
        ):
            heappush(heap, (rank, start, next_idx[end]))
    return n_merges


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Check for standard BPE with a full byte alphabet and literally matched added tokens."""
    model = config["model"]
    unsupported_options = map(
        model.get, ("dropout", "ignore_merges", "continuing_subword_prefix")
    )
    flags = ("single_word", "lstrip", "rstrip")
    if config["normalizer"]:
        flags += ("normalized",)
    return (
        model["type"] == "BPE"
        and config["pre_tokenizer"] is not None
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and not any(unsupported_options)
        and not any(token[flag] for token in config["added_tokens"] for flag in flags)
    )


def _build_piece_ranks(model: SentencePieceProcessor) -> dict[str, int]:
    """Rank the non-special pieces by descending score. Equal scores share a rank."""
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    ids = [
        id_
        for id_ in range(len(model))
        if not any(check(id_) for check in special_checks)
    ]
    ranks = np.unique([-model.get_score(id_) for id_ in ids], return_inverse=True)[1]
    pieces = (model.id_to_piece(id_).replace(_SPACE_MARKER, " ") for id_ in ids)
    return dict(zip(pieces, ranks.tolist()))


def _build_byte_adjacency(pieces: list[str]) -> np.ndarray:
    """Build a lookup table of the byte pairs that can be adjacent within a piece or character."""
    data, offsets = flatten_bytes(pa.array(pieces))
    inner_idx = np.setdiff1d(np.arange(len(data)), offsets)
    adjacency = np.zeros((256, 256), bool)
    adjacency[data[inner_idx - 1], data[inner_idx]] = adjacency[
        :, _CONTINUATION_BYTES
    ] = True
    return adjacency
