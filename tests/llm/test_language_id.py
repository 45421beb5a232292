from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from tests.llm.support import (
    documents,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import values
from tradecredit.llm import queries
from tradecredit.llm.language_id import (
    MixturePenalty,
    fit_language_profiles,
    with_languages,
)

LANGUAGES = ("north", "south", "east", "west", "isles", "steppe")


@pytest.fixture(scope="module")
def profiles(spark):
    labelled_texts = [
        (prose(seed, 200, lang), lang) for lang in LANGUAGES for seed in range(5)
    ]
    texts, langs = zip(
        *labelled_texts, (prose(9), None), (None, "silent"), ("12 + 3", "figures")
    )
    return fit_language_profiles(documents(spark, texts, langs=langs))


def make_multilingual_text(**words: int) -> str:
    return " ".join(prose(50, count, language) for language, count in words.items())


def brute_force_language_shares(text: str, profiles) -> dict[str, float]:
    """Run EM on each language subset and return the shares with the best penalised likelihood."""
    words = text.split()
    likelihoods = np.exp(profiles.word_log_ratios(pa.array(words)))
    fits = []
    lang_indices = range(len(profiles.languages))
    for subset in (
        list(combo)
        for size in lang_indices
        for combo in combinations(lang_indices, size + 1)
    ):
        shares = np.full(len(subset), 1 / len(subset))
        for _ in range(100):
            shares = shares * (
                likelihoods[subset] / (shares @ likelihoods[subset])
            ).mean(axis=1)
        penalty = len(subset) * MixturePenalty().cost(len(words))
        fits.append(
            (np.log(shares @ likelihoods[subset]).sum() - penalty, subset, shares)
        )
    _, subset, shares = max(fits, key=lambda fit: fit[0])
    return {profiles.languages[index]: share for index, share in zip(subset, shares)}


def test_selected_languages_match_exhaustive_search(spark, profiles):
    word_counts = np.random.default_rng(5).choice(
        [0, 1, 3, 6, 20, 90], (40, len(LANGUAGES))
    )
    texts = [
        make_multilingual_text(**dict(zip(LANGUAGES, counts)))
        for counts in [*word_counts.tolist(), [50] * 6]
    ]
    rows = with_languages(documents(spark, texts), profiles).sort("doc_id").collect()
    for row in rows:
        expected = brute_force_language_shares(row.text, profiles)
        assert dict(row.languages) == pytest.approx(expected, abs=1e-3)
    assert {len(row.languages) for row in rows} >= {2, 3, 4, 5, 6}


def test_fit_ignores_null_labels_and_texts_without_letters(profiles):
    assert profiles.languages == tuple(sorted(LANGUAGES))


def test_recovers_language_shares_and_ignores_isolated_foreign_words(spark, profiles):
    expected = {
        make_multilingual_text(east=3): {"east": 1},
        make_multilingual_text(south=100).upper(): {"south": 1},
        make_multilingual_text(north=300, east=1): {"north": 1},
        make_multilingual_text(north=30, south=70): {"south": 0.7, "north": 0.3},
        make_multilingual_text(north=40) + " 1 ?" * 200: {"north": 1},
        make_multilingual_text(north=100, south=60, east=40): {
            "north": 0.5,
            "south": 0.3,
            "east": 0.2,
        },
        make_multilingual_text(west=440, north=200, isles=190, east=170): {
            "west": 0.44,
            "north": 0.2,
            "isles": 0.19,
            "east": 0.17,
        },
        make_multilingual_text(north=80_000, east=120_000): {"east": 0.6, "north": 0.4},
    }
    docs = with_conflicting_columns(
        documents(spark, expected), "languages", "lang_pred"
    )
    rows = with_languages(docs, profiles).sort("doc_id").collect()
    for row, shares in zip(rows, expected.values(), strict=True):
        assert [entry.lang for entry in row.languages] == list(shares)
        assert dict(row.languages) == pytest.approx(shares, abs=0.02)
        assert (row.lang_pred, row.lang_score) == pytest.approx(
            tuple(row.languages[0]), abs=1e-3
        )


def test_texts_without_letters_are_undetermined(spark, profiles):
    docs = documents(
        spark, [None, "", " \n", "12 € — 😀", "12 € — 😀"], [1, 2, None, 4, 4]
    )
    actual = values(
        with_languages(docs, profiles), "lang_pred", "lang_score", "languages"
    )
    assert actual == [("und", 0, [])] * 5


def test_ties_resolve_alphabetically_with_low_score(spark):
    docs = documents(spark, [prose(1)] * 3, langs=["c", "a", "b"])
    actual = values(
        with_languages(docs, fit_language_profiles(docs)), "lang_pred", "lang_score"
    )
    assert actual == [("a", pytest.approx(1 / 3))] * 3


def test_empty_training_set_predicts_undetermined(spark):
    empty_df = documents(spark, [])
    profiles = fit_language_profiles(empty_df)
    assert values(
        with_languages(documents(spark, ["word"]), profiles), "lang_pred"
    ) == ["und"]
    assert with_languages(empty_df, profiles).collect() == []


def test_fit_raises_if_profiles_exceed_max_cells(spark):
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_language_profiles(
            documents(spark, "abc", langs="abc"), buckets=64, max_cells=128
        )


def test_classifies_held_out_documents_without_label_leakage(spark, sample, tmp_path):
    true_langs = {
        row["doc_id"]: row["lang"] for row in read_sample_rows(sample, "documents")
    }
    rows = queries.document_languages(spark, sample).collect()
    assert len(rows) == len(true_langs) and all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean(
            [row.lang_pred == true_langs[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )

    docs = queries.read_table(spark, sample, "documents")
    mislabelled_df = docs.withColumn(
        "lang", when(queries.held_out(3), "xx").otherwise(col("lang"))
    )
    mislabelled_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(queries.document_languages(spark, str(tmp_path)).collect()) == sorted(
        rows
    )
