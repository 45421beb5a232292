"""Publish warehouse tables to the catalog and query them by their catalog names."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tradecredit.functions.sql import literal
from tradecredit.jobs.reporting import Reports
from tradecredit.sources.catalog import build_data_dictionary, read_published_table
from tradecredit.sources.tables import ALL_TABLES, DECISIONS, FEATURES, TableSpec
from tradecredit.sources.warehouse import Warehouse


def publish_tables(warehouse: Warehouse, namespace: str) -> Reports:
    """Register all eleven tables, with comments, in ``namespace``. Later loads are visible too."""
    warehouse.publish(ALL_TABLES, namespace)
    return Reports(
        dictionary=lambda: build_data_dictionary(warehouse.spark, namespace, ALL_TABLES)
    )


def look_up_customer(spark: SparkSession, namespace: str, customer_id: int) -> Reports:
    """Return one customer's features and decisions, most recent month first."""

    def read_customer_rows(spec: TableSpec) -> DataFrame:
        df = read_published_table(spark, namespace, spec).filter(
            f"customer_id = {literal(customer_id)}"
        )
        return df.orderBy(spec.month, ascending=False)

    return Reports(
        **{
            spec.name: partial(read_customer_rows, spec)
            for spec in (FEATURES, DECISIONS)
        }
    )
