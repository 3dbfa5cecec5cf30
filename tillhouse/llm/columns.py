"""Helpers for adding columns to a DataFrame without colliding with its existing column names."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.rows import evaluate_once
from tillhouse.llm.words import slice_by_bytes


def sanitize_text(text: Column | str = "text") -> Column:
    """Make text safe for Arrow by replacing invalid UTF-8 and converting nulls to empty strings."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def pack_row_struct(rows: DataFrame, **temp_cols: Column) -> DataFrame:
    """Pack all input columns into a ``row`` struct and add temporary columns alongside it."""
    return rows.select(
        F.struct("*").alias("row"), *(c.alias(name) for name, c in temp_cols.items())
    )


def unpack_row_struct(rows: DataFrame, **new_cols: Column) -> DataFrame:
    """Undo ``pack_row_struct`` and add ``new_cols``, replacing same-named columns in place."""
    field_names = rows.schema["row"].dataType.names
    columns = {name.lower(): F.col("row")[name].alias(name) for name in field_names}
    return rows.select(
        *(columns | {name: c.alias(name) for name, c in new_cols.items()}).values()
    )


def map_text_batches(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str
) -> Column:
    """Apply ``func`` as an Arrow UDF in batches of about 1 MB, without splitting any text."""

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[batch_slice]) for batch_slice in slice_by_bytes(texts)]
        )

    return F.arrow_udf(apply_in_batches, return_type)(sanitize_text(text))


def with_text_fields(
    docs: DataFrame, func: Callable[[pa.Array], dict], schema: str
) -> DataFrame:
    """Add the columns in the DDL ``schema``, which ``func`` returns by name for a text array."""

    def compute_struct(texts: pa.Array) -> pa.Array:
        return pa.record_batch(func(texts)).to_struct_array()

    packed_df = pack_row_struct(
        docs, found=map_text_batches(compute_struct, schema, "text")
    )
    packed_df = packed_df.select("row", evaluate_once(F.col("found"), "found"))
    field_names = packed_df.schema["found"].dataType.names
    return unpack_row_struct(
        packed_df, **{name: F.col("found")[name] for name in field_names}
    )


def deterministic_random(*columns: Column | str, seed: int = 0) -> Column:
    """Return a pseudorandom number in [0, 1) that depends only on the columns and the seed."""
    return F.shiftrightunsigned(F.xxhash64(*columns, F.lit(seed)), 11) / float(2**53)
