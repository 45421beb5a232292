import json
import random
import zlib
from collections import Counter, defaultdict
from itertools import product
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import table, values
from tradecredit.llm import queries
from tradecredit.llm.packing import assemble_sequences, best_fit_decreasing, pack_pieces
from tradecredit.llm.token_pieces import DocumentEncoder, tokenize_into_pieces

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    " ",
    "　",
    "a",
    "'s",
    "é",
    "—",
    "1",
    "<|endoftext|>",
    "😀",
]
# Synthetic test data: contractions, substrings of added tokens, and assorted rare characters.
EDGE_FRAGMENTS = [
    *("'", "re", "ll", "S", "<|", "endoftext", "|>", "ab", "b", "b1", "!", "?"),
    *"\t\r\x00\x1c\x85\u0301\u200b\u2028\ufeff²٣中я𝐀\U0010ffff",
]


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return queries.resolve_tokenizer_path(queries.PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def tokenizer(vocabulary) -> Tokenizer:
    return Tokenizer.from_file(vocabulary)


@pytest.fixture(scope="module")
def encoder(tokenizer) -> DocumentEncoder:
    return DocumentEncoder(tokenizer.to_str())


@pytest.fixture(
    scope="module", params=[[], ["<|endoftext|>", "ab", "b1!", "?"]], ids=len
)
def pairing(request) -> tuple[Tokenizer, DocumentEncoder]:
    """Return a tokenizer and encoder that merge any two bytes, so an extra or missing split changes the IDs."""
    alphabet = sorted(ByteLevel.alphabet())
    merges = list(product(alphabet, repeat=2))
    random.Random(0).shuffle(merges)
    tokens = [*alphabet, *map("".join, merges)]
    tokenizer = Tokenizer(BPE({token: id_ for id_, token in enumerate(tokens)}, merges))
    tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False)
    tokenizer.add_tokens(request.param)
    return tokenizer, DocumentEncoder(tokenizer.to_str())


def reference_best_fit_decreasing(lengths: list[int], capacity: int) -> list[int]:
    """Return the sorted sequence lengths produced by naive best-fit decreasing bin packing."""
    fill_lengths = []
    for length in sorted(lengths, reverse=True):
        candidates = [fill for fill in fill_lengths if fill + length <= capacity]
        if candidates:
            fill_lengths.remove(max(candidates))
        fill_lengths.append(max(candidates, default=0) + length)
    return sorted(fill_lengths)


def contiguous_fill_lengths(placements: list[tuple[int, int, int]]) -> list[int]:
    fill_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == fill_lengths[sequence_id]
        fill_lengths[sequence_id] += length
    return sorted(fill_lengths.values())


def encode_texts(encoder: DocumentEncoder, texts: list[str | None]) -> list[list[int]]:
    batches = [
        pa.array(texts[start : start + 2], pa.string())
        for start in range(0, len(texts), 2)
    ]
    encoded = encoder.encode(batches)
    return [
        text_ids.tolist()
        for ids, offsets in encoded
        for text_ids in np.split(ids, offsets[1:-1])
    ]


@given(st.lists(st.integers(1, 16), max_size=80), st.integers(16, 40))
def test_histogram_packing_matches_reference_best_fit_decreasing(lengths, capacity):
    placements = [
        (
            sequence_index + slots.first_sequence,
            slots.first_offset + slot_index * slots.length,
            slots.length,
        )
        for slots in best_fit_decreasing(Counter(lengths), capacity)
        for rank in range(slots.end_rank - slots.first_rank)
        for sequence_index, slot_index in [divmod(rank, slots.per_sequence)]
    ]
    assert sorted(length for *_, length in placements) == sorted(lengths)
    assert contiguous_fill_lengths(placements) == reference_best_fit_decreasing(
        lengths, capacity
    )


def test_packing_plan_stays_small_for_a_trillion_pieces():
    histogram = {length: 10**12 // (length + 300) for length in range(1, 2049)}
    assert len(list(best_fit_decreasing(histogram, 2048))) < 20_000


@settings(deadline=None)
@given(
    st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_per_word_encoding_matches_tokenizer_ids(tokenizer, encoder, texts):
    assert encode_texts(encoder, texts) == [
        tokenizer.encode(text or "").ids for text in texts
    ]


def test_pre_tokenization_boundaries_match_tokenizer(pairing):
    tokenizer, encoder = pairing
    fragments = FRAGMENTS + EDGE_FRAGMENTS
    rng = random.Random(0)
    texts = [*fragments, *map("".join, product(fragments, repeat=3))]
    texts += ["".join(rng.choices(fragments, k=30)) for _ in range(1000)]
    ((ids, offsets),) = encoder.encode([pa.array(texts)])
    for text, actual in zip(texts, np.split(ids, offsets[1:-1]), strict=True):
        assert actual.tolist() == tokenizer.encode(text).ids, text


def test_each_word_is_tokenized_once_regardless_of_trailing_punctuation_or_digits(
    tokenizer,
):
    words = [" vik", " laño", " дани"]
    suffixes = [",", ".", "?!", "…", "12"]
    text = "".join(f"{word}{suffix}\nHeim" for word, suffix in product(words, suffixes))
    encoder = DocumentEncoder(tokenizer.to_str())
    encoder._tokenizer = spy = Mock(wraps=tokenizer)
    assert encode_texts(encoder, [text]) == [tokenizer.encode(text).ids]
    spy.encode_batch_fast.assert_not_called()
    assert spy.model.tokenize.call_count == len([*words, *suffixes, "\n", "Heim"])


def test_falls_back_to_full_text_encoding_when_word_splitting_is_unsupported(tokenizer):
    tokenizer_json = json.dumps(
        {**json.loads(tokenizer.to_str()), "normalizer": {"type": "NFKD"}}
    )
    expected = Tokenizer.from_str(tokenizer_json).encode("ﬁ é").ids
    assert encode_texts(DocumentEncoder(tokenizer_json), ["ﬁ é", None]) == [
        expected,
        [],
    ]


def test_edge_case_and_long_documents_round_trip_through_packing(
    spark, vocabulary, tokenizer
):
    texts = [*EDGE_CASE_TEXTS, prose(1, 20_000), " a" * 63, " a" * 64]
    pieces_df = tokenize_into_pieces(
        with_conflicting_columns(documents(spark, texts), "length"), vocabulary, 64, 7
    )
    packed_df = pack_pieces(
        with_conflicting_columns(pieces_df, "offset", "rank", "row", "shard"), 64
    )
    ids_by_piece = {}
    for sequence in assemble_sequences(packed_df).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(ids) == sequence.n_tokens <= 64
        for piece in sequence.pieces:
            ids_by_piece[piece.doc_id, piece.piece] = ids[
                piece.offset : piece.offset + piece.length
            ]
    ids_by_doc = defaultdict(list)
    for (doc_id, piece), ids in sorted(ids_by_piece.items()):
        assert len(ids) == 64 or piece == 0
        ids_by_doc[doc_id] += ids
    assert ids_by_doc == {
        n: [*tokenizer.encode(text or "").ids, 7] for n, text in enumerate(texts)
    }


def test_duplicate_rows_and_null_ids_each_get_a_slot(spark):
    rows = [(1, 0, 3)] * 40 + [(None, 0, 7)] * 5 + [(n, 0, 3) for n in range(30)]
    packed_df = pack_pieces(
        table(spark, "doc_id bigint, piece int, length bigint", rows), 10
    )
    placements = values(packed_df, "sequence_id", "offset", "length")
    assert contiguous_fill_lengths(placements) == reference_best_fit_decreasing(
        [length for *_, length in rows], 10
    )


def test_rejects_oversized_and_null_length_pieces(spark):
    pieces_df = table(
        spark, "doc_id bigint, piece int, length bigint", [(1, 0, 11), (2, 0, None)]
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(pieces_df, 10)


def test_empty_input_returns_no_rows(spark):
    assert queries.build_packing_manifest(documents(spark, [])).collect() == []


def test_sample_packing_is_lossless_and_matches_best_fit_decreasing(
    spark, sample, tokenizer
):
    pieces = queries.packed_sequences(spark, sample).collect()
    docs = read_sample_rows(sample, "documents")
    ids_by_doc = {
        row["doc_id"]: np.array([*tokenizer.encode(row["text"]).ids, 0], "<u4")
        for row in docs
    }
    for piece in pieces:
        assert (
            zlib.crc32(ids_by_doc[piece.doc_id][piece.start :][: piece.length])
            == piece.ids_crc32
        )
    assert sum(piece.length for piece in pieces) == sum(map(len, ids_by_doc.values()))
    fill_lengths = contiguous_fill_lengths(
        [(piece.sequence_id, piece.offset, piece.length) for piece in pieces]
    )
    assert fill_lengths == reference_best_fit_decreasing(
        [piece.length for piece in pieces], 2048
    )
