"""Queries for related parties that the single-hop economic group rule does not link."""

from pyspark.sql import DataFrame, SparkSession

from tradecredit.operators import customers, ownership
from tradecredit.policy import Policy
from tradecredit.queries import DEFAULT_POLICY
from tradecredit.sources.extract import Extract


def ultimate_parents(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Resolve each party's ultimate parent at any depth, handling ownership cycles."""
    extract = Extract(spark, folder)
    return ownership.ultimate_parents(
        extract["parties"], extract["party_links"], policy
    )


def related_party_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Return the connected components of parties linked by any relation or a shared tax ID."""
    extract = Extract(spark, folder)
    parties_df = extract["parties"]
    return ownership.find_connected_components(
        parties_df, extract["party_links"], customers.tax_ids(parties_df)
    )
