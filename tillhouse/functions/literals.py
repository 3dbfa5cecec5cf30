"""Helpers for embedding constants that are too large for ``lit`` in a query plan."""

import json
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType


def literal_array(values: list, element_type: DataType) -> Column:
    """Build an array literal that is sent to the JVM in one call, regardless of its length."""
    return F.from_json(F.lit(json.dumps(values, default=str)), ArrayType(element_type))


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], *columns: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, avoiding the Python workers a plain list would need."""
    return spark.createDataFrame(pa.table(dict(zip(columns, zip(*rows)))))
