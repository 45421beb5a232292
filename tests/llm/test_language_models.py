import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.support import (
    LAYOUTS,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_sample_rows,
    next_byte_scores,
    with_conflicting_columns,
    split_words,
)
from tests.support import index_by_key, get_shuffle_keys, values
from tradecredit.llm import queries
from tradecredit.llm.gram_model import ShardLayout
from tradecredit.llm.ppm import fit_context_trie, with_code_length
from tradecredit.llm.unigram import count_tokens, compute_unigram_scores

TRAINING_TEXTS = [*(prose(seed, 40) for seed in range(6)), "abracadabra", None]


def steps(text: str | None, depth: int) -> list[tuple[bytes, int]]:
    padded = b"\xfe" * depth + (text or "").encode() + b"\xff"
    return [(padded[n - depth : n], padded[n]) for n in range(depth, len(padded))]


def reference_ppm_bits(text: str | None, depth: int) -> float:
    """Compute the code length byte by byte, using PPM method D with an explicit exclusion set."""
    context_counts = defaultdict(Counter)
    for context, byte in (
        step for train_text in TRAINING_TEXTS for step in steps(train_text, depth)
    ):
        for start in range(depth + 1):
            context_counts[context[start:]][byte] += 1
    bits = 0.0
    for context, byte in steps(text, depth):
        excluded = set()
        for start in range(depth + 1):
            candidates = {
                b: n
                for b, n in context_counts[context[start:]].items()
                if b not in excluded
            }
            if byte in candidates:
                bits -= math.log2((candidates[byte] - 0.5) / sum(candidates.values()))
                break
            if candidates:
                bits -= math.log2(len(candidates) / 2 / sum(candidates.values()))
            excluded |= candidates.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def reference_unigram(training_texts: list[str | None]):
    counts = Counter(
        token for text in training_texts for token in [*split_words(text, True), ""]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)

    def score_text(text: str | None) -> tuple:
        token_counts = [counts[token] for token in [*split_words(text, True), ""]]
        score = sum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        return (
            len(token_counts),
            sum(map(bool, token_counts)),
            pytest.approx(score, rel=1e-9),
        )

    return score_text, counts.total()


@pytest.mark.parametrize("layout", LAYOUTS.values(), ids=LAYOUTS)
def test_code_lengths_match_reference_ppm(spark, layout):
    trie = fit_context_trie(
        documents(spark, TRAINING_TEXTS), max_context=3, layout=layout
    )
    assert 0 < len(trie.frequent_scores.value.hashes) <= layout.broadcast_grams
    texts = [prose(77, 40), "cadabra abrac", "cadabra abrac", *EDGE_CASE_TEXTS]
    scored_df = with_code_length(
        with_conflicting_columns(documents(spark, texts), "code_bits"), trie
    )
    actual = index_by_key(scored_df, "doc_id", "code_bits")
    assert list(actual.values()) == pytest.approx(
        [reference_ppm_bits(text, 3) for text in texts]
    )


@pytest.mark.parametrize("layout", LAYOUTS.values(), ids=LAYOUTS)
def test_next_byte_probabilities_sum_to_one(spark, layout):
    trie = fit_context_trie(documents(spark, TRAINING_TEXTS), 3, layout=layout)
    bits = np.array(
        next_byte_scores(trie, (b"abr", b"zbr", b" sk", b"zzz", b"\xfe\xfe\xfe"))
    )
    assert (2**-bits).sum(axis=1) == pytest.approx(1)


def test_scores_duplicate_rows_and_null_ids_independently_without_broadcast(spark):
    trie = fit_context_trie(
        documents(spark, TRAINING_TEXTS), 3, layout=ShardLayout(broadcast_grams=0)
    )
    texts = ["abra", "abra", "cadabra", None]
    ids = [1, 1, None, None]
    docs = documents(spark, texts, ids).withColumn("original", col("text"))
    rows = with_code_length(
        with_conflicting_columns(docs, "row", "corpus", "rare"), trie
    ).collect()
    assert Counter(row.original for row in rows) == Counter(texts)
    for row in rows:
        assert row.code_bits == pytest.approx(reference_ppm_bits(row.original, 3))
        assert row.row == row.corpus == row.rare == row["odd.name"] == "clash"


def test_untrained_trie_encodes_long_text_at_eight_bits_per_byte(spark):
    empty_df = documents(spark, [])
    trie = fit_context_trie(empty_df)
    scored_df = with_code_length(documents(spark, ["é" * 1_500_000, None]), trie)
    assert values(scored_df, "code_bits") == [8, 8 * 3_000_001]
    assert with_code_length(empty_df, trie).collect() == []


@pytest.mark.parametrize("broadcast_words", [0, 20, 10_000])
def test_unigram_scores_are_independent_of_broadcast_limit(spark, broadcast_words):
    eval_texts = [prose(50, 60), prose(50, 60), "ABRACADABRA unheard", *EDGE_CASE_TEXTS]
    ids = [*range(len(TRAINING_TEXTS)), *[None] * len(eval_texts)]
    docs = with_conflicting_columns(
        documents(spark, TRAINING_TEXTS + eval_texts, ids), "row", "word", "n_known"
    )
    docs = docs.withColumn("original", col("text"))
    counts = count_tokens(docs, col("doc_id") >= 0)
    rows = compute_unigram_scores(
        docs, counts, max_broadcast_words=broadcast_words
    ).collect()
    score_text, total_tokens = reference_unigram(TRAINING_TEXTS)
    assert len(rows) == len(ids)
    for row in rows:
        assert (row.n_tokens, row.n_known, row.unigram_score) == score_text(
            row.original
        )
        assert (row.train_tokens, row.word) == (total_tokens, "clash")


def test_frequent_out_of_vocabulary_word_uses_salted_join(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    counts = count_tokens(documents(spark, TRAINING_TEXTS), lit(True))
    scored_df = compute_unigram_scores(
        documents(spark, ["unheard abracadabra"] * 200), counts
    )
    assert "word, salt" in get_shuffle_keys(scored_df)
    expected = reference_unigram(TRAINING_TEXTS)[0]("unheard abracadabra")
    assert values(scored_df, "n_tokens", "n_known", "unigram_score") == [expected] * 200


def test_unigram_scoring_returns_no_rows_for_empty_input(spark):
    empty_df = documents(spark, [])
    assert (
        compute_unigram_scores(empty_df, count_tokens(empty_df, lit(True))).collect()
        == []
    )


def test_sample_scores_use_only_training_fold(spark, sample):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows(sample, "documents")
    }
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    score_text, total_tokens = reference_unigram(
        [texts[doc_id] for doc_id in texts.keys() - held_out_ids]
    )
    rows = queries.language_model_scores(spark, sample).collect()
    assert {row.doc_id for row in rows if row.held_out} == held_out_ids
    assert {row.train_tokens for row in rows} == {total_tokens}
    for row in rows:
        assert (row.n_tokens, row.n_known, row.base_score) == score_text(
            texts[row.doc_id]
        )
    assert np.median([row.bits_per_byte for row in rows if row.held_out]) < 2.5
