"""Spark session utilities: configuration, shared scratch storage and concurrent execution."""

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tradecredit.sources.files import SMALL_DICTIONARY_OPTIONS, TemporaryFolder

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

# The JVM does not JIT-compile methods over 8000 bytes. Whole-stage codegen fuses the exact
# arithmetic expressions into larger ones, which then run interpreted for every row. With this
# limit, Spark splits them instead.
_CODEGEN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

RECOMMENDED_SETTINGS = {
    **_CODEGEN_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Lets joins use the sort order within buckets instead of re-sorting.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    # Recording the Python call site costs several JVM calls per column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(app_name: str) -> SparkSession:
    """Build a session with the recommended settings; ``spark-submit`` sets master and resources."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=RECOMMENDED_SETTINGS)
        .getOrCreate()
    )


def set_codegen_method_limit(spark: SparkSession) -> None:
    """Limit the size of generated methods, unless the session already configures a limit."""
    for key, value in _CODEGEN_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach"
        )
    return _get_local_temp_folder()


@cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="tradecredit-")


class Scratch:
    """A temporary folder for intermediate tables, under the cluster's checkpoint directory.

    It is deleted when the session ends, on ``release``, or when its ``with`` block exits. Recurring
    work, such as streaming micro-batches, should release it so that files do not accumulate.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._folder = TemporaryFolder(spark, _get_shared_folder(spark))
        self.path = self._folder.path

    def materialize(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to this folder as Parquet and read it back."""
        path = f"{self.path}/rows-{uuid.uuid4().hex}"
        df.write.options(**SMALL_DICTIONARY_OPTIONS).parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def release(self) -> None:
        """Delete the folder. DataFrames materialized in it can no longer be read."""
        self._folder.remove()

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_: object) -> None:
        self.release()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a ``Scratch`` folder that lasts until the session ends and return its path."""
    return Scratch(spark).path


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, write it to shared scratch storage and read it back.

    Unlike a cache, the result survives executor loss. Downstream reads benefit from column pruning,
    and Spark plans joins using its actual size.
    """
    return Scratch(df.sparkSession).materialize(df)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps in parallel threads to make use of otherwise idle cores."""
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
