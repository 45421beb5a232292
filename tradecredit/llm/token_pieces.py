"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
import os
from collections.abc import Iterator
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tradecredit.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    flatten_bytes,
    owners,
)
from tradecredit.llm.batches import Columns, map_slices, iter_slices
from tradecredit.llm.byte_level import PreTokenSplitter, to_byte_level_strings

TOKEN_ID_DTYPE = np.dtype("<u4")

# Large enough that most words repeat within a batch.
_BYTES_PER_BATCH = 1 << 24
_BYTES_PER_CALL = 1 << 14


class DocumentEncoder:
    """Encoder that matches ``tokenizers`` output but encodes each distinct word once per batch.

    For a plain byte-level tokenizer, texts are split at the tokenizer's own pre-token boundaries.
    Most words can then go straight to the BPE model, and only the rest need the expensive
    pre-tokenizer. Any other tokenizer falls back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._definition = tokenizer_json
        config = json.loads(tokenizer_json)
        self._by_word = _is_plain_byte_level(config)
        self._added_tokens = [
            token["content"] for token in config.get("added_tokens") or ()
        ]

    def encode(self, chunks: list[pa.Array]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield token ids and per-text offsets for each chunk, without adding special tokens."""
        if not (
            self._by_word and any(len(flatten_bytes(chunk)[0]) for chunk in chunks)
        ):
            yield from map(self._encode_texts, chunks)
            return
        words, word_offsets = zip(*map(self._cutter.cut, chunks))
        dict_encoded = pa.chunked_array(words).dictionary_encode().combine_chunks()
        spans = iter_slices(dict_encoded.dictionary, _BYTES_PER_CALL)
        encoded = [self._encode_words(dict_encoded.dictionary[span]) for span in spans]
        ids_per_word = pa.chunked_array(encoded, pa.large_binary()).combine_chunks()
        start = 0
        for offsets in word_offsets:
            ids, id_offsets = flatten_bytes(
                ids_per_word.take(dict_encoded.indices.slice(start, offsets[-1]))
            )
            yield ids.view(TOKEN_ID_DTYPE), id_offsets[
                offsets
            ] // TOKEN_ID_DTYPE.itemsize
            start += offsets[-1]

    def _encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return _flatten_ids([self._ids(text or "") for text in texts.to_pylist()])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids packed into one binary value."""
        tokenize = self._tokenizer.model.tokenize
        single_run_mask = self._cutter.is_single_run(words).tolist()
        encoded = [
            (
                [token.id for token in tokenize(byte_level_word)]
                if is_single
                else self._ids(word.decode())
            )
            for word, byte_level_word, is_single in zip(
                words.to_numpy(False), to_byte_level_strings(words), single_run_mask
            )
        ]
        return binary_array(*_flatten_ids(encoded))

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _cutter(self) -> PreTokenSplitter:
        return PreTokenSplitter(self._added_tokens)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, max_tokens: int, eos_id: int
) -> DataFrame:
    """Return one row per piece: ``doc_id``, 0-based ``piece``, ``start``, ``length`` and ``ids``.

    ``eos_id`` is appended to every document, so a null or empty text yields only that id. Only
    documents longer than ``max_tokens`` are split; the first piece may be shorter and the rest are
    full length. ``ids`` holds little-endian unsigned 32-bit integers. Duplicate rows are encoded
    separately, and other columns are ignored. ``tokenizer_file`` is read on the driver.
    """
    if max_tokens < 1:
        raise ValueError("a piece holds at least one token")
    encoder = DocumentEncoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)

    def tokenize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            chunks = [batch[span] for span in iter_slices(batch["text"])]
            for chunk, encoded in zip(
                chunks,
                broadcast_encoder.value.encode([rows["text"] for rows in chunks]),
            ):
                yield _split_into_pieces(chunk["doc_id"], *encoded, max_tokens, eos_id)

    texts_df = docs.select("text", col("doc_id").cast("long").alias("doc_id"))
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_slices(texts_df, schema, tokenize_partition, _BYTES_PER_BATCH)


def _split_into_pieces(
    doc_ids: pa.Array,
    ids: np.ndarray,
    offsets: np.ndarray,
    max_tokens: int,
    eos_id: int,
) -> Columns:
    doc_lengths = np.diff(offsets) + 1
    piece_offsets = lengths_to_offsets(-(-doc_lengths // max_tokens))
    doc_idx = owners(piece_offsets)
    piece_idx = np.arange(len(doc_idx)) - piece_offsets[doc_idx]
    first_length = ((doc_lengths - 1) % max_tokens + 1)[doc_idx]
    length = np.where(piece_idx == 0, first_length, max_tokens)
    return {
        "doc_id": doc_ids.take(doc_idx),
        "piece": piece_idx,
        "start": first_length + piece_idx * max_tokens - length,
        "length": length,
        "ids": binary_array(
            np.insert(ids, offsets[1:], eos_id), lengths_to_offsets(length)
        ),
    }


def _flatten_ids(encoded: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    ids = np.fromiter(chain.from_iterable(encoded), TOKEN_ID_DTYPE)
    return ids, lengths_to_offsets(np.fromiter(map(len, encoded), np.int64))


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        not config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(map(_is_plain_added_token, config.get("added_tokens") or ()))
    )


def _is_plain_added_token(token: dict) -> bool:
    is_ascii_word = token["content"].isascii() and token["content"].split() == [
        token["content"]
    ]
    return is_ascii_word and not any(
        map(token.get, ("lstrip", "rstrip", "single_word"))
    )
