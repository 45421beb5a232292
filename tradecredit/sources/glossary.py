"""Column descriptions for the stored tables, published as catalog comments."""

from collections.abc import Iterator

from tradecredit.policy import AMOUNT_HORIZONS, LABEL_HORIZONS, SEVERITY_BUCKETS

_BAND_NAMES = ("low", "medium", "high")
_BAND_NUMBER_LEGEND = "1 low, 2 medium, 3 high"

# Amounts stored both in USD and, as ``<name>_local``, in the local currency.
_DUAL_CURRENCY_DESCRIPTIONS = {
    "exposure": "Mean monthly billing plus mean monthly approved, uninvoiced orders",
    "export_limit": "The group's limit from the export market alone, before any overlay",
    "credit_limit": "The group's limit with the domestic market's overlay, before the ceiling",
    "domestic_limit": "The limit that the domestic market grants",
    "final_limit": "The credit limit, capped at the group's category ceiling",
    "avg_limit": "Mean final limit per row",
    "median_limit": "Median final limit per row",
    "total_limit": "Sum of final limits, a group's counting once per member",
}

_COLUMN_DESCRIPTIONS = {
    "customer_id": "The buyer's id",
    "group_id": "The economic group: the customer's direct owner, or else the customer itself",
    "tax_id": "Normalized tax id: digits, and a check digit or K",
    "domestic_id": "The customer's account in the domestic market",
    "customer_name": "The name on the customer's latest order in the ledger",
    "country": "Country of risk: the payer's if known, or else the customer's own",
    "month": "First day of the month that the row applies to",
    "vintage": "First day of the month at whose end the figures were observed",
    "total_amount": "Billed for the order months of the scoring window, in USD",
    "overdue_amount": "The part of total_amount that was overdue at the vintage's end, in USD",
    "overdue_pct": "Overdue amount as percent of the amount billed",
    "any_overdue": "1 if an invoice in the scoring window was overdue, or else 0",
    "months_billed": "Order months in the scoring window with a positive total",
    "months_defaulted": "Billed months of which 10% or more was overdue",
    "transacted": "1 if the vintage's own month is a billed month, or else 0",
    "score": "Expected overdue fraction from the customer's own record; from 0, higher is worse",
    "history_weight": "Weight of the customer's own score against the portfolio's, 0 to 1",
    "payment_term": "Mean agreed term of recently paid invoices, in months of 30 days",
    "portfolio_score": "Expected overdue fraction of a defaulted month in the whole portfolio",
    "adjusted_score": "Export score: own and portfolio score blended; from 0, higher is worse",
    "band": "Risk band of the export score: 1-LOW, 2-MEDIUM or 3-HIGH",
    "integrated_score": "Score for both markets, or else the export score; higher is worse",
    "integrated_band": "Risk band for both markets, or else the export band",
    "domestic_score": "The domestic market's score, 0 to 1; higher is worse",
    "market_scope": "SHARED if the domestic market knows the customer, or else null",
    "category": "Product category; null for orders without a type",
    "order_count": "Distinct orders in the ceiling's span of months",
    "customer_count": "Distinct customers in the ceiling's span of months",
    "total_usd": "The category's sales in the ceiling's span of months, in USD",
    "share_of_total": "The category's part of all sales in that span, 0 to 1",
    "limit_rate": "The fraction of total_usd that makes the ceiling, 0 to 1",
    "ceiling_usd": "The highest limit that the category allows, in USD",
    "top_category": "The category that the customer bought most of before the month",
    "amount_usd": "What the customer bought of its top category, in USD",
    "period": "Train for all months before the cut-off, or else the month as YYYY/MM",
    "customers": "Number of customer-months",
    "avg_score": "Mean monitored score; higher is worse",
    "median_score": "Median monitored score; higher is worse",
    "billed_usd": "Sum of total_amount over the period's rows, in USD",
    "overdue_usd": "Sum of overdue_amount over the period's rows, in USD",
    "bad_rate": "Percent of the labelled rows that defaulted",
    "ks": "Largest gap between the score distributions of good and bad rows, 0 to 1",
    "auc": "Probability that a bad row outscores a good one, 0 to 1",
    "gini": "Twice the AUC less one, -1 to 1",
    "psi_baseline": "Population stability index of the band mix against Train; from 0",
    "psi_rolling": "Population stability index of the band mix against the period before; from 0",
    "psi_baseline_class": "psi_baseline graded as stable, moderate or significant",
    "psi_rolling_class": "psi_rolling graded as stable, moderate or significant",
    "pct_improved": "Percent of returning customers who moved to a better band",
    "pct_maintained": "Percent of returning customers who stayed in their band",
    "pct_worsened": "Percent of returning customers who moved to a worse band",
    "market": "The market that the monitored model serves",
    "metric_key": "The tag by which dashboards tell the monitoring tables apart",
    "band_name": "The band as text; Missing for none, TOTAL for all bands together",
    "pct_pop": "Percent of the period's rows",
    "pct_bad_share": "Percent of the period's defaults",
    "psi_contribution": "The band's part of the stability index against Train; from 0",
    "feature": "The monitored column of the panel",
    "bin": "The feature's value, its interval B1, B2 and so on, or Missing",
    "feature_group": "What the feature says about a customer",
    "coefficient": "A severity share's weight in the score: its bucket's mean median, in percent",
    "volume": "Rows in the bin",
    "lift": "The bin's default rate as a multiple of the period's",
    "lift_alert": "Whether the lift lies outside the policy's bounds",
    "psi_feature": "Population stability index of the feature against Train; from 0",
    "psi_within_group": "The feature's part of its group's summed index, 0 to 1",
    "previous_band": f"Band in the month before: {_BAND_NUMBER_LEGEND}, -1 none or new",
    "current_band": f"Band in this month: {_BAND_NUMBER_LEGEND}, -1 none",
    "model_limit": "The final limit of the decision, before any override, in USD",
    "override_id": "The manual override that sets the limit; null if the model's holds",
    "approver": "Who approved the override",
    "reason": "Why the override was made",
    "changed": "Whether the limit in force differs from the model's",
    "first_run_date": "As-of date of the run that added the row",
    "run_date": "As-of date of the run that last wrote the row",
    "updated_at": "When the row was last written",
}

_TABLE_SPECIFIC_DESCRIPTIONS = {
    ("band_metrics", "band"): f"Band number: {_BAND_NUMBER_LEGEND}, -1 none, 100 all",
    (
        "limits_in_force",
        "final_limit",
    ): "The override's limit, or else the model's, in USD",
    (
        "limits_in_force",
        "final_limit_local",
    ): "The limit in force, in the policy's local currency",
}


def get_column_description(table: str, column: str) -> str:
    """Return a column's description, including its currency or scale."""
    return (
        _TABLE_SPECIFIC_DESCRIPTIONS.get((table, column))
        or (_COLUMN_DESCRIPTIONS | dict(_generate_column_descriptions()))[column]
    )


def _generate_column_descriptions() -> Iterator[tuple[str, str]]:
    """Yield descriptions for columns repeated per currency, band, severity bucket or horizon."""
    for name, text in _DUAL_CURRENCY_DESCRIPTIONS.items():
        yield name, f"{text}, in USD"
        yield f"{name}_local", f"{text}, in the policy's local currency (CLP by default)"
    for name in ("pct_pop", "bad_rate", "pct_bad_share"):
        yield f"{name}_diff_pp", f"{name} less that of Train, in percentage points"
    for name in _BAND_NAMES:
        yield f"n_{name}", f"Rows in the {name} risk band"
        yield f"pct_{name}", f"Percent of the period's rows in the {name} risk band"
        yield f"bad_rate_{name}", f"Percent of the {name} band's labelled rows that defaulted"
        yield f"lift_{name}", f"The {name} band's default rate as a multiple of the period's"
    for lower_bound in SEVERITY_BUCKETS:
        text = f"in the severity bucket that starts at {lower_bound}% overdue"
        yield f"share_{lower_bound}", f"Percent of the customer's billed months {text}"
        yield f"median_{lower_bound}", f"Median overdue percent of the customers {text}"
        yield f"fraction_{lower_bound}", f"Percent of the portfolio's defaulted months {text}"
    for months in LABEL_HORIZONS:
        text = f"the orders of the {months}-month horizon that starts with this month"
        yield f"bad_{months}m", f"1 if the customer defaulted on {text}, 0 if not; null if none"
        if months in AMOUNT_HORIZONS:
            yield f"billed_{months}m", f"Billed for {text}, in USD"
            yield f"overdue_{months}m", f"What turned out overdue of {text}, in USD"
            yield f"overdue_ratio_{months}m", f"Overdue over billed for {text}, 0 to 1"
