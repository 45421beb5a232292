"""Bivariate analysis of individual variables against the default label."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

from tradecredit.functions.months import month_of
from tradecredit.functions.sql import aggregate, with_columns, literal, union_all
from tradecredit.operators import binning, evidence
from tradecredit.operators.optimal_binning import BinningConstraints, optimal_bins
from tradecredit.operators.quantiles import get_quantile_probabilities
from tradecredit.plans.stage import stage
from tradecredit.runtime import materialize

BINNING_METHODS = ("auto", "categorical", "quantile", "width", "explicit", "optimal")

# The "auto" method treats numeric variables with at most this many distinct values as categorical.
_LOW_CARDINALITY_THRESHOLD = 10


@dataclass(frozen=True)
class BivariateStudy:
    """Bin ``variables`` once and derive all reports from a single table of bin counts.

    String variables always get one bin per value. For numeric variables, ``method`` is one of:

    - ``auto``: ``categorical`` for low-cardinality variables, otherwise ``quantile``
    - ``categorical``: one bin per distinct value
    - ``quantile``: ``n_bins`` equal-frequency bins, or bins split at the given ``quantiles``
    - ``width``: ``n_bins`` equal-width bins
    - ``explicit``: bins split at the ``edges`` given for each variable
    - ``optimal``: supervised bins that best separate the label, subject to ``constraints``

    History reports are grouped by the calendar month of ``time`` (a date or timestamp) to keep
    them small. Fitting also scans ``sample``, so it should be a stored or materialized table.
    """

    sample: DataFrame
    variables: Sequence[str]
    label: str | None = "bad_1m"
    time: str = "month"
    method: str = "auto"
    n_bins: int = 5
    quantiles: Sequence[float] = ()
    edges: Mapping[str, Sequence[float]] = field(default_factory=dict)
    constraints: BinningConstraints = field(default_factory=BinningConstraints)

    def __post_init__(self) -> None:
        if self.method not in BINNING_METHODS:
            raise ValueError(
                f"unknown method {self.method!r}; choose from {', '.join(BINNING_METHODS)}"
            )
        if self.method == "optimal" and self.label is None:
            raise ValueError("supervised binning needs a label")
        if self.method == "explicit" and not self.edges:
            raise ValueError("explicit binning needs edges")
        if (
            not self.sample.selectExpr(self.time)
            .dtypes[0][1]
            .startswith(("date", "timestamp"))
        ):
            raise ValueError(f"{self.time} is no date or timestamp")

    @stage
    def fitted(self) -> binning.Bins:
        """The fitted bin edges, which can be applied to other data with ``assign_bins``."""
        if self.method in ("auto", "quantile"):
            probabilities = self.quantiles or get_quantile_probabilities(self.n_bins)
            max_discrete_values = (
                _LOW_CARDINALITY_THRESHOLD if self.method == "auto" else 1
            )
            return binning.fit_quantile_bins(
                self._values, probabilities, max_discrete_values
            )
        if self.method == "width":
            return binning.fit_equal_width_bins(self._values, self.n_bins)
        if self.method == "optimal":
            return optimal_bins(self._values, "label", self.constraints)
        edges = self.edges if self.method == "explicit" else {}
        return binning.bins_from_edges(self.sample.sparkSession, edges)

    @stage
    def counts(self) -> DataFrame:
        binned_df = binning.assign_bins(self._values, self.fitted)
        return materialize(evidence.count_bins(binned_df, "label"))

    @stage
    def bins(self) -> DataFrame:
        return evidence.number_bins(self.counts)

    @stage
    def evidence(self) -> DataFrame:
        return evidence.compute_weight_of_evidence(self.bins)

    @stage
    def ranking(self) -> DataFrame:
        return evidence.rank_by_information_value(self.evidence)

    @stage
    def bin_history(self) -> DataFrame:
        return evidence.bin_history(self.counts, self.bins)

    @stage
    def psi_history(self) -> DataFrame:
        return evidence.psi_history(self.counts)

    @stage
    def _values(self) -> DataFrame:
        id_exprs = [
            f"{month_of(self.time)} AS month",
            f"int({self.label or 'NULL'}) AS label",
        ]
        return binning.melt(self.sample, self.variables, id_exprs)


def compare_band_cuts(
    sample_df: DataFrame, score_col: str, band_col: str, label_col: str
) -> DataFrame:
    """Return one row comparing the IV of the optimal score bands (up to 3) and the current ones."""
    constraints = replace(BinningConstraints(), max_bins=3)
    study = BivariateStudy(
        sample_df,
        [score_col, band_col],
        label_col,
        method="optimal",
        constraints=constraints,
    )
    is_score = f"variable = {literal(score_col)}"
    comparison_df = aggregate(
        study.evidence,
        [],
        samples=f"coalesce(sum(IF({is_score}, n_rows, 0)), 0)",
        current_iv=f"max(IF({is_score}, NULL, iv_total))",
        low_cut=f"max(IF({is_score} AND position = 1, upper_edge, NULL))",
        high_cut=f"max(IF({is_score} AND position = 2, upper_edge, NULL))",
        learned_iv=f"coalesce(max(IF({is_score}, iv_total, NULL)), 0)",
    )
    return comparison_df.selectExpr(
        f"{literal(score_col)} AS variable", "*", "learned_iv - current_iv AS iv_gain"
    )


def compare_binning_schemes(studies: Sequence[BivariateStudy]) -> DataFrame:
    """Return bin sizes and bad rates for several studies, by binning method and bin position."""
    return union_all(
        with_columns(
            study.bins, scheme=literal(study.method), bin_no="position"
        ).selectExpr(
            "scheme",
            "variable",
            "bin_no",
            "lower_edge",
            "upper_edge",
            "n_rows",
            "bad_rate",
        )
        for study in studies
    )
