import math

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import index_by_key, table, values
from tradecredit.llm import queries
from tradecredit.llm.lasso import fit_lasso_logistic
from tradecredit.llm.rule_ensemble import (
    FEATURES,
    Condition,
    RuleEnsemble,
    fit_rule_ensemble,
    extract_tree_rules,
    with_quality_score,
)

LABELS_SCHEMA = "doc_id bigint, quality int"
TREE_DEBUG_STRING = """DecisionTreeClassificationModel: depth=2, numNodes=5
  If (feature 0 <= 50.5)
   If (feature 0 <= 1.0E1)
    Predict: 0.0
   Else (feature 0 > 1.0E1)
    Predict: 1.0
  Else (feature 0 > 50.5)
   Predict: 1.0
"""


def reference_score(model: RuleEnsemble, statistics: dict) -> float:
    """Compute a document's quality score by evaluating every feature and rule in Python."""
    functions = {"greatest": max, "ln": math.log}
    log_odds = model.intercept
    features = {
        name: eval(formula, functions, statistics) for name, formula in FEATURES.items()
    }
    for rule, weight in model.weights.items():
        log_odds += weight * all(
            (features[name] > threshold) == is_above
            for name, is_above, threshold in rule
        )
    return 1 / (1 + math.exp(-log_odds))


def test_extracts_a_rule_for_the_path_to_each_node():
    assert [
        " and ".join(map(str, rule)) for rule in extract_tree_rules(TREE_DEBUG_STRING)
    ] == [
        "words <= 50.5",
        "words <= 10",
        "words <= 50.5 and words > 10",
        "words > 50.5",
    ]


def test_lasso_satisfies_kkt_conditions_and_drops_uninformative_rules():
    rng = np.random.default_rng(1)
    rule_matrix = rng.random((4000, 30)) < 0.4
    rule_matrix[:, 28], rule_matrix[:, 29] = rule_matrix[:, 0], False
    labels = rng.random(4000) < 1 / (
        1 + np.exp(1 - 3 * rule_matrix[:, 0] + 2 * rule_matrix[:, 1])
    )
    intercept, *weights = fit_lasso_logistic(rule_matrix, labels, 0.01)
    residuals = labels - 1 / (1 + np.exp(-intercept - rule_matrix @ weights))
    gradient = rule_matrix.T @ residuals / 4000
    assert np.flatnonzero(np.round(weights, 4)).tolist() in ([0, 1], [0, 1, 28])
    assert (residuals.mean(), *gradient[:2]) == pytest.approx(
        (0, 0.01, -0.01), abs=1e-5
    )
    assert abs(gradient).max() < 0.01 + 1e-5


def test_rules_compile_to_their_weighted_sum(spark):
    is_short = Condition("words", False, 2)
    is_mostly_upper = Condition("upper_share", True, 0.5)
    model = RuleEnsemble(1.0, {(is_short,): -0.5, (is_short, is_mostly_upper): -2.0})
    log_odds = {"a b c": 1.0, "a b": 0.5, "A B": -1.5, "A B C": 1.0, "": 0.5, None: 0.5}
    docs = with_conflicting_columns(
        documents(spark, log_odds), "words", "quality_score"
    )
    actual = index_by_key(with_quality_score(docs, model), "doc_id", "quality_score")
    expected = [1 / (1 + math.exp(-value)) for value in log_odds.values()]
    assert list(actual.values()) == pytest.approx(expected)
    assert str(model).splitlines()[1] == "-2.000 if words <= 2 and upper_share > 0.5"


def test_learns_a_conjunction_and_scores_unseen_and_edge_case_texts(spark):
    def make_text(seed: int) -> str:
        words = prose(seed, 60 + seed % 37)
        words = words.replace(" ", " # ") if seed % 2 else words
        return words.upper() if seed % 3 else words

    def is_good(seed: int) -> bool:
        return not (seed % 2 and seed % 3)

    train_labels = [(seed, int(is_good(seed))) for seed in range(240)]
    labels_df = table(
        spark,
        LABELS_SCHEMA,
        [*train_labels, train_labels[0], (None, 1), (241, None), (9999, 0)],
    )
    docs = documents(
        spark, [*map(make_text, range(300)), *EDGE_CASE_TEXTS, prose(1, 200_000)]
    )
    model = fit_rule_ensemble(
        with_conflicting_columns(docs, "label"), labels_df, max_examples=200, trees=8
    )
    rows = with_quality_score(docs, model).drop("text").collect()
    scores = {row.doc_id: row.quality_score for row in rows}
    assert scores == pytest.approx(
        {row.doc_id: reference_score(model, row.asDict()) for row in rows}
    )
    assert all((scores[seed] >= 0.5) == is_good(seed) for seed in range(240, 300))
    assert all(0 <= score <= 1 for score in scores.values())
    assert any(len(rule) > 1 for rule in model.weights)


def test_single_class_labels_give_a_constant_score_and_duplicates_count_once(spark):
    docs = documents(spark, ["a", "a", "b"], [1, 1, 2])
    model = fit_rule_ensemble(docs, table(spark, LABELS_SCHEMA, [(1, 1), (2, 1)]))
    assert values(with_quality_score(docs, model), "quality_score") == pytest.approx(
        [0.75] * 3
    )


def test_empty_input_returns_zero_log_odds_model_and_no_rows(spark):
    empty_df = documents(spark, [])
    model = fit_rule_ensemble(empty_df, table(spark, LABELS_SCHEMA, []))
    assert model == RuleEnsemble(0, {})
    assert with_quality_score(empty_df, model).collect() == []


def test_predicts_held_out_sample_labels_without_leakage(spark, sample, tmp_path):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_sample_rows(sample, "labels")
    }
    rows = queries.quality_scores(spark, sample).collect()
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in true_labels]
    assert len(rows) == 1000
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in held_out_rows
                    if true_labels[row.doc_id] == label
                ]
            )
            > 0.9
        )

    (tmp_path / "documents.parquet").symlink_to(f"{sample}/documents.parquet")
    flipped_quality = when(queries.held_out(3), 1 - col("quality")).otherwise(
        col("quality")
    )
    labels_df = queries.read_table(spark, sample, "labels").withColumn(
        "quality", flipped_quality
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    assert queries.quality_scores(spark, str(tmp_path)).collect() == rows
