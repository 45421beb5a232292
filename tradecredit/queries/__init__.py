"""Predefined queries that take a SparkSession and an extract folder and return a DataFrame.

Every query starts from the raw tables and keeps no state between calls. Queries that run a job use
a temporary warehouse unless they publish the tables. Most queries have an accompanying ``.sql``
file with the equivalent plain SQL; see ``definitions``.
"""

from datetime import date

from tradecredit.policy import Policy

# The policy used when the caller does not pass one.
DEFAULT_POLICY = Policy(as_of=date(2026, 5, 20))

# Date of the first run in queries that replay two runs.
EARLIER_RUN = date(2025, 11, 20)

# Extract file containing the domestic market feed as delivered on ``EARLIER_RUN``.
EARLIER_FEED = "cross_market_earlier"
