import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.support import (
    LAYOUTS,
    EDGE_CASE_TEXTS,
    assert_matches_reference_sql,
    documents,
    prose,
    read_sample_rows,
    next_byte_scores,
    with_conflicting_columns,
    split_words,
)
from tests.support import index_by_key, values
from tradecredit.llm import queries
from tradecredit.llm.gram_model import ShardLayout
from tradecredit.llm.kneser_ney import fit_kneser_ney, with_log_probability
from tradecredit.llm.quality_rules import QualityRules, apply_quality_rules
from tradecredit.llm.text_statistics import with_text_statistics


def padded_grams(text: str | None, order: int) -> list[bytes]:
    padded = b"\xfe" * (order - 1) + (text or "").encode() + b"\xff"
    return [padded[start : start + order] for start in range(len(padded) - order + 1)]


def reference_kneser_ney(texts: list[str | None], order: int):
    """Fit textbook interpolated modified Kneser-Ney using dicts and return a log10 scoring function."""
    raw_counts = Counter(
        g[start:]
        for t in texts
        for g in padded_grams(t, order)
        for start in range(order)
    )
    continuation_counts = Counter(gram[1:] for gram in raw_counts)
    adjusted_counts = {
        g: n if len(g) == order or g[0] == 0xFE else continuation_counts[g]
        for g, n in raw_counts.items()
    }
    count_of_counts = Counter(
        (len(gram), count) for gram, count in adjusted_counts.items()
    )
    counts_by_context = defaultdict(list)
    for gram, count in adjusted_counts.items():
        counts_by_context[gram[:-1]].append(count)

    def discount(width: int, count: int) -> float:
        k = min(count, 3)
        try:
            y = count_of_counts[width, 1] / (
                count_of_counts[width, 1] + 2 * count_of_counts[width, 2]
            )
            estimate = (
                k
                - (k + 1)
                * y
                * count_of_counts[width, k + 1]
                / count_of_counts[width, k]
            )
        except ZeroDivisionError:
            return k / 2
        return estimate if 0 < estimate < k else k / 2

    def probability(gram: bytes) -> float:
        lower_order_prob = probability(gram[1:]) if len(gram) > 1 else 1 / 256
        counts = counts_by_context[gram[:-1]]
        gram_count = adjusted_counts.get(gram, 0)
        if not counts:
            return lower_order_prob
        discount_mass = sum(discount(len(gram), count) for count in counts)
        return (
            gram_count
            - discount(len(gram), gram_count)
            + discount_mass * lower_order_prob
        ) / sum(counts)

    return lambda text: sum(
        math.log10(probability(g)) for g in padded_grams(text, order)
    )


def plain_counts(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        n + offset
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_match_reference_for_edge_case_and_very_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "a b", "c a b", "c", "a a a a", prose(1, 200_000)]
    stats_df = with_text_statistics(
        with_conflicting_columns(documents(spark, texts), "n_words")
    )
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert index_by_key(stats_df, "doc_id", *columns) == dict(
        enumerate(map(plain_counts, texts))
    )
    assert "odd.name" in stats_df.columns


@pytest.mark.parametrize("layout", LAYOUTS.values(), ids=LAYOUTS)
def test_per_language_models_match_reference_kneser_ney(spark, layout):
    north_texts = [prose(seed, 30) for seed in range(8)]
    null_lang_texts = EDGE_CASE_TEXTS
    langs = ["north"] * len(north_texts) + [None] * len(null_lang_texts)
    model = fit_kneser_ney(
        documents(spark, north_texts + null_lang_texts, langs=langs), 3, layout
    )
    texts = [prose(99, 20), prose(9, 9, "south"), *EDGE_CASE_TEXTS]
    cases = [(lang, text) for lang in ("north", None, "unseen") for text in texts]
    docs = documents(
        spark, [text for _, text in cases], langs=[lang for lang, _ in cases]
    )
    corpora = {"north": north_texts, None: null_lang_texts, "unseen": []}
    reference_models = {
        lang: reference_kneser_ney(corpus, 3) for lang, corpus in corpora.items()
    }
    actual = index_by_key(
        with_log_probability(docs, model), "doc_id", "log10_probability"
    )
    assert list(actual.values()) == pytest.approx(
        [reference_models[lang](t) for lang, t in cases], rel=1e-5
    )


def test_scores_match_reference_when_a_context_spans_shards(spark):
    train_texts = [prose(seed, 60) for seed in range(5)]
    test_texts = [prose(0, 60), prose(99, 60), None]
    model = fit_kneser_ney(
        documents(spark, train_texts), 5, ShardLayout(shard_rows=24, broadcast_grams=0)
    )
    scored_df = with_log_probability(documents(spark, test_texts), model)
    actual = index_by_key(scored_df, "doc_id", "log10_probability")
    expected = map(reference_kneser_ney(train_texts, 5), test_texts)
    assert list(actual.values()) == pytest.approx(list(expected), rel=1e-5)


def test_sharded_model_respects_broadcast_limit_and_probabilities_sum_to_one(spark):
    layout = ShardLayout(shard_rows=100, broadcast_grams=60)
    model = fit_kneser_ney(documents(spark, map(prose, range(10))), 3, layout)
    assert 30 < len(model.frequent_scores.value.hashes) <= 60
    scores = np.array(next_byte_scores(model, (b"sk", b"ka", b"zz", b"\xfe\xfe")))
    assert (10**scores).sum(axis=1) == pytest.approx(1, abs=1e-5)


def test_applies_upper_and_lower_perplexity_bounds_per_language(spark):
    inliers = [
        (prose(seed, 200, lang), lang)
        for lang in ("north", "east")
        for seed in range(30)
    ]
    low_perplexity_text = " ".join(
        word for word in split_words(prose(7, 900)) if len(word) < 5
    )[:260]
    outliers = {
        100: (prose(1, 200, "east"), "north"),
        101: (low_perplexity_text, "north"),
        102: (prose(2, 49), "north"),
        103: (prose(3, 26) + " x " + prose(3, 26) + " " + prose(4, 50), "north"),
        104: (None, None),
    }
    texts, langs = zip(*inliers, *outliers.values(), inliers[0])
    docs = documents(spark, texts, [*range(60), *outliers, 0], langs)
    model = fit_kneser_ney(docs.filter("doc_id < 100"), order=3)
    result_df = apply_quality_rules(
        with_conflicting_columns(docs, "kept", "language", "band_low"), model
    )
    actual = values(
        result_df, "doc_id", "kept", "base_failed", "log_perplexity > band_high"
    )
    assert [row[:2] for row in actual[:61]] == [(n, True) for n in (0, *range(60))]
    assert [row[1:3] for row in actual[61:]] == [(False, False)] * 2 + [
        (False, True)
    ] * 3
    assert [row[3] for row in actual[61:63]] == [True, False]


def test_duplicates_do_not_collapse_the_perplexity_band_and_bounds_are_inclusive(spark):
    docs = documents(spark, [*[prose(0, 200)] * 30, prose(1, 200), prose(2, 200)])
    model = fit_kneser_ney(docs, order=3)

    def evaluate_rules(rules: QualityRules) -> list[tuple]:
        result_df = apply_quality_rules(docs, model, rules)
        return values(
            result_df, "doc_id", "kept", "log_perplexity", "band_low", "band_high"
        )

    assert all(row[1] for row in evaluate_rules(QualityRules()))
    _, is_kept, log_perplexity, low, high = evaluate_rules(QualityRules(min_range=0.0))[
        -1
    ]
    assert low == high and not is_kept
    _, is_kept, log_perplexity, low, high = evaluate_rules(
        QualityRules(band_width=1.0, min_range=abs(log_perplexity - low))
    )[-1]
    assert log_perplexity in (low, high) and is_kept


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert apply_quality_rules(docs, fit_kneser_ney(docs, order=2)).collect() == []


def test_keeps_high_quality_and_drops_most_low_quality_sample_documents(spark, sample):
    result_df = queries.perplexity_rules(spark, sample)
    assert_matches_reference_sql("repetition_counts", result_df, sample)
    kept_by_id = index_by_key(result_df.filter("NOT base_failed"), "doc_id", "kept")
    labeled_rows = [
        row for row in read_sample_rows(sample, "labels") if row["doc_id"] in kept_by_id
    ]
    good_kept, bad_kept = (
        [kept_by_id[row["doc_id"]] for row in labeled_rows if row["quality"] == q]
        for q in (1, 0)
    )
    assert np.mean(good_kept) > 0.95
    assert np.mean(bad_kept) < 0.5
