"""Save and load fitted whitening models and codebooks so later runs apply the same transform.

A model is stored as a single-row Parquet directory that any executor or Parquet reader can open.
Numeric values round-trip exactly. An existing path is never overwritten, because that would
invalidate the coordinates and codes already produced with its model.
"""

from dataclasses import asdict

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from tradecredit.llm.vector_codes import Codebooks, ProductQuantizer
from tradecredit.llm.whitening import Whitening


def save_model(spark: SparkSession, model: Whitening | Codebooks, path: str) -> None:
    """Write each field as a column, storing arrays as structs of ``shape`` and flat ``entries``."""
    columns = {name: _serialize_field(value) for name, value in asdict(model).items()}
    spark.createDataFrame(pa.table(columns)).write.parquet(path)


def load_whitening(spark: SparkSession, path: str) -> Whitening:
    return Whitening(**_read_fields(spark, path))


def load_codebooks(spark: SparkSession, path: str) -> Codebooks:
    fields = _read_fields(spark, path)
    return Codebooks(ProductQuantizer(**fields.pop("quantizer")), **fields)


def _serialize_field(value: object) -> pa.Array:
    if not isinstance(value, np.ndarray):
        return pa.array([value])
    entries = pa.ListArray.from_arrays([0, value.size], value.ravel())
    return pa.StructArray.from_arrays(
        [pa.array([value.shape]), entries], ["shape", "entries"]
    )


def _read_fields(spark: SparkSession, path: str) -> dict:
    table = spark.read.parquet(path).limit(2).toArrow()
    if table.num_rows != 1:
        raise ValueError(f"{path} holds no model")
    return {name: _deserialize_field(table[name][0]) for name in table.column_names}


def _deserialize_field(scalar: pa.Scalar) -> object:
    if isinstance(scalar, pa.StructScalar) and list(scalar) == ["shape", "entries"]:
        return scalar["entries"].values.to_numpy().reshape(scalar["shape"].as_py())
    return scalar.as_py()
