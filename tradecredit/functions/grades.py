"""SQL expressions that map numeric scores and metrics to grades."""

from collections.abc import Mapping, Sequence

from tradecredit.functions.sql import Scalar, case_when, literal
from tradecredit.policy import BANDS

# Conventional thresholds for the population stability index (PSI) and information value (IV).
# Each value is the exclusive upper bound of its grade.
_STABILITY_BOUNDS = {"stable": 0.10, "moderate": 0.25}
_STRENGTH_BOUNDS = {"none": 0.02, "weak": 0.1, "medium": 0.3, "strong": 0.5}


def by_band(
    score: str, cutoffs: Sequence[float], band_values: Sequence[Scalar] = BANDS
) -> str:
    """Build a CASE expression that maps ``score`` to the value for its band.

    A score equal to a cutoff falls in the better band. A null score falls in the worst band.
    """
    *better_values, worst_value = (literal(value) for value in band_values)
    conditions = (f"{score} <= {literal(cutoff)}" for cutoff in cutoffs)
    return case_when(dict(zip(conditions, better_values, strict=True)), worst_value)


def stability_class(psi: str) -> str:
    return _grade(psi, _STABILITY_BOUNDS, "significant")


def predictive_strength(information_value: str) -> str:
    return _grade(information_value, _STRENGTH_BOUNDS, "very strong")


def _grade(value: str, bounds: Mapping[str, float], top_grade: str) -> str:
    branches = {
        f"{value} < {literal(bound)}": literal(grade) for grade, bound in bounds.items()
    }
    return case_when({**branches, f"{value} IS NOT NULL": literal(top_grade)})
