"""Train default-risk models on the months before the cutoff, save them, and score with them."""

from dataclasses import asdict

from pyspark.sql import DataFrame

from tradecredit.jobs.reporting import Reports
from tradecredit.models.calibration import Calibration
from tradecredit.models.scorecard import Scorecard
from tradecredit.operators.discrimination import compare_scores
from tradecredit.operators.panel import labelled_sample, get_training_rows
from tradecredit.policy import Policy
from tradecredit.sources.warehouse import Warehouse

_SCORE = "adjusted_score"
_CHALLENGER = "challenger"
_CALIBRATION = "calibration"


def train_challenger(panel: DataFrame, warehouse: Warehouse, policy: Policy) -> Reports:
    """Fit and save the challenger, then compare it to the current score in-time and out-of-time."""
    label = policy.monitoring.label
    warehouse.save_model(
        _CHALLENGER, asdict(Scorecard.fit(get_training_rows(panel, policy), label))
    )
    scored_df = load_challenger(warehouse).apply(labelled_sample(panel, policy))
    return Reports(
        probabilities=lambda: scored_df.select(
            "customer_id", "month", "fold", label, "probability"
        ),
        comparison=lambda: compare_scores(
            scored_df, ["fold"], ["probability", _SCORE], label
        ),
    )


def load_challenger(warehouse: Warehouse) -> Scorecard:
    return Scorecard(**warehouse.load_model(_CHALLENGER))


def calibrate_score(panel: DataFrame, warehouse: Warehouse, policy: Policy) -> Reports:
    """Fit and save the calibration from export score to default probability; apply to all rows."""
    calibration = Calibration.fit(
        get_training_rows(panel, policy), _SCORE, policy.monitoring.label
    )
    warehouse.save_model(_CALIBRATION, asdict(calibration))
    scores_df = panel.select("customer_id", "month", _SCORE)
    return Reports(probabilities=lambda: load_calibration(warehouse).apply(scores_df))


def load_calibration(warehouse: Warehouse) -> Calibration:
    return Calibration(**warehouse.load_model(_CALIBRATION))
