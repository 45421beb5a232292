"""A trained probability-of-default model, used as a challenger to the rule-based score."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tradecredit.functions.sql import aggregate, array_of, with_columns
from tradecredit.policy import SHARE_COLUMNS

# Credits can push the overdue percentage below zero or into the millions, and exposures span many
# orders of magnitude. Every term is bounded or log-scaled so that outliers cannot dominate the fit.
_OVERDUE_FRACTION = "least(greatest(overdue_pct, 0), 100) / 100"
_TERMS = {
    "overdue_fraction": _OVERDUE_FRACTION,
    "root_overdue_fraction": f"sqrt({_OVERDUE_FRACTION})",
    **{share: f"{share} / 100" for share in SHARE_COLUMNS},
    "log_months_defaulted": "ln(months_defaulted + 0.5)",
    "log_months_clean": "ln(months_billed - months_defaulted + 0.5)",
    "log_exposure": "log1p(greatest(exposure, 0))",
    "payment_term": "payment_term",
}
# Minimum L2 penalty. Keeps the weights stable across samples, as several terms are nearly collinear.
_MIN_PENALTY = 1e-3


@dataclass(frozen=True)
class Scorecard:
    """Logistic regression on the stored features. ``intercept`` is None if it could not be fitted."""

    intercept: float | None
    weights: Mapping[str, float]

    @classmethod
    def fit(cls, train_df: DataFrame, label_col: str) -> "Scorecard":
        """Fit the model on the labelled rows.

        The intercept is not regularized, so the mean prediction on those rows equals their bad rate.
        """
        labelled_df = train_df.filter(f"{label_col} IS NOT NULL")
        count_exprs = {
            "goods": f"count_if({label_col} = 0)",
            "bads": f"count_if({label_col} = 1)",
        }
        n_good, n_bad = aggregate(labelled_df, [], **count_exprs).first()
        if not (n_good and n_bad):
            return cls(None, {})
        # Standard normal prior on each weight: the smaller a class, the stronger the regularization.
        penalty = max(1 / n_good + 1 / n_bad, _MIN_PENALTY)
        terms = expr(array_of(_term_sql(name) for name in _TERMS))
        features_df = labelled_df.select(
            array_to_vector(terms).alias("features"), label_col
        )
        # With so few terms, Newton's method (IRLS) converges in a few passes over the data.
        estimator = GeneralizedLinearRegression(
            family="binomial", labelCol=label_col, regParam=penalty
        )
        model = estimator.fit(features_df)
        weights = dict(zip(_TERMS, model.coefficients.toArray().tolist(), strict=True))
        return cls(model.intercept, weights)

    def apply(self, df: DataFrame) -> DataFrame:
        """Add ``probability``, computed as a SQL expression over the feature columns."""
        if self.intercept is None:
            return with_columns(df, probability="double(NULL)")
        weighted_terms = (
            f"{weight!r}D * {_term_sql(name)}" for name, weight in self.weights.items()
        )
        log_odds = " + ".join([f"{self.intercept!r}D", *weighted_terms])
        return with_columns(df, probability=f"1 / (1 + exp(-({log_odds})))")


def _term_sql(name: str) -> str:
    return f"coalesce(double({_TERMS[name]}), 0)"
