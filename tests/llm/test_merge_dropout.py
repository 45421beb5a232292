import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import index_by_key, values
from tradecredit.llm import merge_dropout, queries
from tradecredit.llm.arrays import splitmix64_scalar
from tradecredit.llm.merge_dropout import (
    PieceVocabulary,
    with_decoded_text,
    with_piece_ids,
)

SENTENCE = (
    "The international understanding of representations is unbelievably complicated."
)
TEXTS = (
    st.text() | st.text("the ring\n é中", max_size=150) | st.text("ers", min_size=70)
)


@pytest.fixture(scope="module")
def vocabulary() -> PieceVocabulary:
    return PieceVocabulary(queries.resolve_tokenizer_path(queries.PIECE_MODEL))


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=queries.resolve_tokenizer_path(queries.PIECE_MODEL)
    )


def encode_with_dropout(vocabulary, texts, dropout) -> list[list[int]]:
    batch = pa.array(texts, pa.string())
    keys = (np.arange(len(texts)) - 1) * 10**15
    return merge_dropout._encode(vocabulary, batch, keys, dropout).to_pylist()


@settings(deadline=None)
@given(TEXTS.filter(lambda text: "▁" not in text))
def test_ids_match_sentencepiece_without_dropout(vocabulary, library, text):
    assert (
        encode_with_dropout(vocabulary, [text, text], 0) == [library.encode(text)] * 2
    )


@settings(deadline=None)
@given(TEXTS, st.floats(0, 1))
def test_sentencepiece_decodes_any_segmentation_to_original_text(
    vocabulary, library, text, dropout
):
    assert library.decode(encode_with_dropout(vocabulary, [text], dropout)[0]) == text


def test_sample_ids_match_sentencepiece(vocabulary, library, sample):
    texts = [row["text"] for row in read_sample_rows(sample, "documents")]
    assert encode_with_dropout(vocabulary, texts, 0) == library.encode(
        texts, num_threads=1
    )


def reference_encode(
    vocabulary, processor, text: str, key: int, dropout: float
) -> list[int]:
    """Encode by rescanning all adjacent pairs and merging the best one that survives hash-based dropout."""
    normalized = "▁" + text.replace(" ", "▁")
    symbols = dict(enumerate(normalized))
    while True:
        candidates = []
        for left, right in zip(symbols, list(symbols)[1:]):
            pair = symbols[left], symbols[right]
            if piece_id := processor.piece_to_id("".join(pair)):
                merge_id = vocabulary.merge_of[tuple(map(processor.piece_to_id, pair))][
                    1
                ]
                if splitmix64_scalar((key + left) ^ merge_id << 32) >> 32 >= int(
                    dropout * 2**32
                ):
                    candidates.append((-processor.get_score(piece_id), left, right))
        if not candidates:
            return [processor.piece_to_id(symbol) for symbol in symbols.values()]
        _, left, right = min(candidates)
        symbols[left] += symbols.pop(right)


@pytest.mark.parametrize("dropout", [0.1, 0.5])
def test_dropout_matches_reference_encoder(vocabulary, library, dropout):
    texts = [SENTENCE * 3, prose(1, 60, "south"), EDGE_CASE_TEXTS[-1]]
    assert encode_with_dropout(vocabulary, texts, dropout) == [
        reference_encode(vocabulary, library, text, (n - 1) * 10**15, dropout)
        for n, text in enumerate(texts)
    ]


def test_table_and_heap_merge_queues_drop_the_same_merges(vocabulary, monkeypatch):
    texts = [SENTENCE, prose(1, 500), *EDGE_CASE_TEXTS]
    table_ids = encode_with_dropout(vocabulary, texts, 0.3)
    monkeypatch.setattr(merge_dropout, "_TABLE_WIDTHS", (1,))
    assert encode_with_dropout(vocabulary, texts, 0.3) == table_ids


def test_merges_are_dropped_at_the_configured_rate(vocabulary):
    unmerged = [
        len(ids) == 2 for ids in encode_with_dropout(vocabulary, ["a"] * 4000, 0.25)
    ]
    assert np.mean(unmerged) == pytest.approx(0.25, abs=0.03)
    assert len(encode_with_dropout(vocabulary, [SENTENCE], 1)[0]) == len(SENTENCE) + 1


def test_segmentation_depends_on_seed_and_id_but_not_on_partitioning(spark, vocabulary):
    docs = documents(spark, [SENTENCE] * 4, [1, 1, 2, None])
    baseline = values(with_piece_ids(docs, vocabulary, 0.3), "doc_id", "ids")
    assert baseline[0][1] == baseline[1][1] != baseline[2][1]
    assert (
        values(with_piece_ids(docs.coalesce(1), vocabulary, 0.3), "doc_id", "ids")
        == baseline
    )
    assert (
        values(with_piece_ids(docs, vocabulary, 0.3, seed=1), "doc_id", "ids")
        != baseline
    )


def test_edge_case_and_very_long_texts_round_trip(spark, vocabulary):
    texts = [*EDGE_CASE_TEXTS, " leading", prose(1, 150_000), "ab" * 100_000]
    docs = with_conflicting_columns(documents(spark, texts), "ids", "decoded")
    decoded_df = with_decoded_text(with_piece_ids(docs, vocabulary), vocabulary)
    assert index_by_key(decoded_df, "doc_id", "decoded") == {
        n: text or "" for n, text in enumerate(texts)
    }


def test_decodes_id_sequences_the_encoder_never_produces(spark, vocabulary):
    ids_df = spark.sql(
        "VALUES (0, NULL), (1, array(1, 264, NULL, 2)), (2, array(258)) AS t(n, ids)"
    )
    assert index_by_key(with_decoded_text(ids_df, vocabulary), "n", "decoded") == {
        0: "",
        1: "a",
        2: "�",
    }


def test_empty_input_returns_no_rows(spark, vocabulary):
    encoded_docs = with_piece_ids(documents(spark, []), vocabulary)
    assert with_decoded_text(encoded_docs, vocabulary).collect() == []


def test_sample_encoding_is_lossless(spark, sample):
    assert values(queries.dropout_pieces(spark, sample), "lossless") == [True] * 1000
