"""Interpretable quality classifier using a sparse rule ensemble (Friedman and Popescu, 2008).

Shallow trees are trained on text statistics, and the path to each node becomes a rule: a
conjunction of threshold conditions. Lasso logistic regression weights the rules and drops most of
them. The rest compile to a single Spark column expression, so inference needs no model object.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, exp, expr, lit, xxhash64

from tradecredit.functions.sql import array_of
from tradecredit.llm.lasso import fit_lasso_logistic
from tradecredit.llm.text_statistics import with_text_statistics
from tradecredit.runtime import materialize

FEATURES = {
    "words": "n_words",
    "word_length": "word_chars / greatest(n_words, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
    "word_variety": "ln(n_distinct_words + 1) / ln(n_words + 2)",
    "top_word_share": "top_word_count / greatest(n_words, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "duplicate_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "upper_share": "n_upper / greatest(word_chars, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
    "stops_per_word": "n_stops / greatest(n_words, 1)",
    "exclamations_per_word": "n_exclamations / greatest(n_words, 1)",
}

# Matches a branch in a Spark tree's ``toDebugString``, which indents by one space per level.
_BRANCH_PATTERN = re.compile(
    r"^( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE
)


class Condition(NamedTuple):
    """The predicate ``feature > threshold`` if ``above``, otherwise ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"

    def holds(self, features: np.ndarray) -> np.ndarray:
        """Evaluate the condition on each row of a matrix with columns in ``FEATURES`` order."""
        return (
            features[:, list(FEATURES).index(self.feature)] > self.threshold
        ) == self.above

    def sql(self) -> str:
        return f"{FEATURES[self.feature]} {'>' if self.above else '<='} {self.threshold!r}D"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log odds of good quality as an intercept plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def __str__(self) -> str:
        ranked = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = (
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked
        )
        return "\n".join([f"{self.intercept:+.3f}", *lines])

    def probability(self) -> Column:
        """Return the predicted probability as an expression over ``with_text_statistics`` columns."""
        terms = (
            f"{weight!r}D * {_rule_indicator_sql(rule)}"
            for rule, weight in self.weights.items()
        )
        return 1 / (1 + exp(-expr(" + ".join([f"{self.intercept!r}D", *terms]))))


def fit_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    trees: int = 24,
    max_depth: int = 3,
    l1_penalty: float = 0.001,
    seed: int = 0,
) -> RuleEnsemble:
    """Train a model to predict ``labels.quality`` (1 good, 0 bad) from texts joined on ``doc_id``.

    Training uses up to ``max_examples`` labeled documents with the lowest id hashes, and only their
    features are collected to the driver. Null and other label values are ignored. A document with
    conflicting labels counts as bad, and duplicates count once. If either class is missing or the
    trees find no split, the model has no rules and predicts the smoothed positive rate.
    """
    examples = _sample_training_examples(docs, labels, max_examples, seed)
    sample = examples.toArrow()
    is_good = sample["label"].to_numpy()
    n_good, n_bad = is_good.sum(), (1 - is_good).sum()
    rules = (
        _generate_candidate_rules(examples, trees, max_depth, seed)
        if n_good and n_bad
        else []
    )
    if not rules:
        return RuleEnsemble(math.log((n_good + 1) / (n_bad + 1)), {})
    features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(sample), -1)
    )
    indicators = np.array(
        [np.all([cond.holds(features) for cond in rule], axis=0) for rule in rules]
    )
    intercept, *weights = (
        fit_lasso_logistic(indicators.T, is_good, l1_penalty).round(6).tolist()
    )
    return RuleEnsemble(
        intercept, {rule: weight for rule, weight in zip(rules, weights) if weight}
    )


def with_quality_score(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add the text statistics and ``quality_score``, the probability of good quality.

    Null or empty texts are scored normally, with all statistics equal to 0.
    """
    return with_text_statistics(docs).withColumn("quality_score", model.probability())


def extract_tree_rules(debug_string: str) -> Iterator[Rule]:
    """Yield the path to each tree node, keeping the deepest bound per feature and direction."""
    feature_names, path = list(FEATURES), {}
    for indent, feature_idx, op, threshold in _BRANCH_PATTERN.findall(debug_string):
        path = {level: cond for level, cond in path.items() if level < len(indent)}
        path[len(indent)] = Condition(
            feature_names[int(feature_idx)], op == ">", float(threshold)
        )
        yield tuple(
            sorted(
                {(cond.feature, cond.above): cond for cond in path.values()}.values()
            )
        )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int, seed: int
) -> DataFrame:
    """Sample labeled feature vectors, sorted so that partitioning cannot affect the fit."""
    valid_labels = labels.filter(col("quality").isin(0, 1)).groupBy("doc_id")
    valid_labels = valid_labels.agg(F.min("quality").cast("double").alias("label"))
    matched_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "semi")
    sampled_labels = materialize(
        matched_labels.orderBy(xxhash64("doc_id", lit(seed)), "doc_id").limit(limit)
    )
    texts = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    text_stats = with_text_statistics(texts).drop("text").distinct()
    ordered = text_stats.orderBy(*text_stats.columns).limit(limit)
    return materialize(
        ordered.selectExpr("label", f"{array_of(FEATURES.values())} AS features")
    )


def _generate_candidate_rules(
    examples: DataFrame, trees: int, max_depth: int, seed: int
) -> list[Rule]:
    """Return a random forest's distinct rules, shortest first so the lasso prefers them on ties."""
    classifier = RandomForestClassifier(
        numTrees=trees, maxDepth=max_depth, maxBins=128, seed=seed
    )
    model = classifier.fit(
        examples.withColumn("features", array_to_vector(col("features")))
    )
    return sorted(
        set(extract_tree_rules(model.toDebugString)), key=lambda rule: (len(rule), rule)
    )


def _rule_indicator_sql(rule: Rule) -> str:
    return f"double({' AND '.join(condition.sql() for condition in rule)})"
