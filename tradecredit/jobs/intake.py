"""Ingest raw tables: profile external catalog sources and stage extracts."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import SparkSession

from tradecredit.functions.sql import union_all
from tradecredit.jobs.reporting import Reports
from tradecredit.operators.quality import control_figures
from tradecredit.operators.skew import heavy_keys, get_shuffle_partitions
from tradecredit.runtime import run_concurrently
from tradecredit.sources.buckets import BucketedTable
from tradecredit.sources.extract import CatalogSource, Extract
from tradecredit.sources.schemas import ORDER_TABLES, RAW_TABLE_SCHEMAS


def profile_catalog_sources(
    spark: SparkSession, sources: Mapping[str, CatalogSource]
) -> Reports:
    """Validate the given sources and report control totals for each column as the jobs read it.

    A source that is missing or lacks a mapped column is rejected. Totals are computed after
    renaming and casting, so that they expose mapping errors.
    """
    extract = Extract(spark, sources=sources)
    extract.require(sources)
    return Reports(
        control_figures=lambda: union_all(
            control_figures(extract[table], table, source.own_names(table))
            for table, source in sources.items()
        )
    )


def stage_extract(extract: Extract, folder: str, buckets: int | None = None) -> Extract:
    """Copy an extract to a new ``folder``, with its order tables bucketed and sorted identically.

    This shuffles by order ID once instead of in every ledger query. The copy is read like any other
    extract. ``buckets`` defaults to the number of shuffle partitions.
    """
    spark = extract.spark
    tables = [table for table in RAW_TABLE_SCHEMAS if table in extract]
    extract.require({*tables, *ORDER_TABLES})
    order_ids_df = union_all(
        extract[table].select("order_id") for table in ORDER_TABLES
    )
    skewed_orders = heavy_keys(order_ids_df, "order_id")

    def copy_table(table: str) -> None:
        df = extract[table]
        path = f"{folder}/{table}.parquet"
        if table in ORDER_TABLES:
            BucketedTable(spark, path).write(
                df, buckets or get_shuffle_partitions(spark), skewed_orders
            )
        else:
            df.write.parquet(path)

    run_concurrently(spark, *(partial(copy_table, table) for table in tables))
    return Extract(spark, folder)
