"""Calibrate a risk score to a probability of default."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame

from tradecredit.functions.sql import array_of, with_columns
from tradecredit.operators.binning import count_edges_below
from tradecredit.operators.quantiles import count_values
from tradecredit.runtime import materialize


@dataclass(frozen=True)
class Calibration:
    """A non-decreasing step function: each probability applies from its score threshold to the next."""

    score: str
    from_scores: Sequence[float]
    probabilities: Sequence[float]

    @classmethod
    def fit(cls, train_df: DataFrame, score_col: str, label_col: str) -> "Calibration":
        """Fit an isotonic regression of the label on the score.

        Rows with equal scores are aggregated into one weighted point, so the size of the regression
        input depends on the number of distinct scores rather than the row count.
        """
        valid_df = train_df.filter(
            f"{score_col} IS NOT NULL AND {label_col} IS NOT NULL"
        )
        points_df = materialize(
            count_values(valid_df, [], score_col, bad_rate=f"avg({label_col})")
        )
        if points_df.isEmpty():
            return cls(score_col, [], [])
        regression = IsotonicRegression(
            featuresCol="value", labelCol="bad_rate", weightCol="n"
        )
        model = regression.fit(points_df)
        from_scores = model.boundaries.toArray()
        probabilities = model.predictions.toArray()
        return cls(score_col, from_scores.tolist(), probabilities.tolist())

    def apply(self, df: DataFrame) -> DataFrame:
        """Add ``probability``. Scores below the training range get the lowest probability."""
        if not self.from_scores:
            return with_columns(df, probability="double(NULL)")
        thresholds, values = (
            array_of(f"{number!r}D" for number in numbers)
            for numbers in (self.from_scores, self.probabilities)
        )
        binned_df = count_edges_below(
            df, thresholds, self.score, len(self.from_scores), or_equal=True
        )
        probability = (
            f"IF({self.score} IS NULL, NULL, {values}[greatest(edges_below - 1, 0)])"
        )
        return with_columns(binned_df, probability=probability).drop("edges_below")
