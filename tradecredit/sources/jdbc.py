"""Read tables from an external database over JDBC."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class DatabaseQuery:
    """A query that is pushed down to the database.

    ``options`` are passed unchanged to Spark's JDBC reader and are the only source of credentials.
    The options and URL are excluded from ``repr`` to keep them out of logs.
    """

    url: str = field(repr=False)
    query: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the query result, in parallel if the options include ``partitionColumn``."""
        # Partitioned reads require ``dbtable``, so the query is wrapped as an aliased subquery.
        is_partitioned = "partitionColumn" in self.options
        source = (
            {"dbtable": f"({self.query}) listed"}
            if is_partitioned
            else {"query": self.query}
        )
        return (
            spark.read.format("jdbc")
            .options(**self.options, url=self.url, **source)
            .load()
        )
