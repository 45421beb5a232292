"""Monthly trade-credit risk on Spark: features, scores, limits, default labels and monitoring."""

from tradecredit.plans.book import CreditBook
from tradecredit.policy import Policy
from tradecredit.sources.extract import CatalogSource, Extract
from tradecredit.sources.warehouse import Warehouse

__all__ = ["CatalogSource", "CreditBook", "Extract", "Policy", "Warehouse"]
