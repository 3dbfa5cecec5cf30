"""A skew-aware grid join that pairs probe rows with indexed rows in tasks of bounded size.

Rows are grouped by bucket. Within a bucket, each probe row (``probing``) must be paired with each
indexed row (``listed``); a row may be both. Most buckets fit in one task. A skewed bucket is split
into a grid, with the probe side hash-partitioned across grid rows and the indexed side across grid
columns, so every pair lands in exactly one cell.
"""

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.lookup import join_dimension

_SIDE_FLAGS = ("probing", "listed")


@dataclass(frozen=True)
class GridCell:
    """The probe and indexed rows of one cell, and whether the cell covers its entire bucket."""

    probing: pa.Table
    listed: pa.Table
    is_whole: bool


def grid_join(
    df: DataFrame,
    search_func: Callable[[GridCell], pa.Table],
    schema: str,
    side_weight: int,
    exhaustive: bool = True,
    weights_from: DataFrame | None = None,
) -> DataFrame:
    """Apply ``search_func`` to every cell, limiting each side of a cell to about ``side_weight``.

    ``df`` must have ``bucket``, the ``probing`` and ``listed`` flags, ``weight``, and any columns
    that ``search_func`` needs. It is scanned again to size the buckets, unless ``weights_from``
    provides a cheaper source of those four columns. If ``exhaustive`` is false, rows are not
    replicated and each goes to only one cell.
    """
    payload_cols = df.drop("bucket", *_SIDE_FLAGS, "weight").columns

    def count_splits(side: str) -> Column:
        weight = F.sum(F.when(F.col(side), F.least("weight", F.lit(side_weight))))
        return F.greatest(F.ceil(weight / side_weight), F.lit(1))

    weights = df if weights_from is None else weights_from
    grids = (
        weights.groupBy("bucket")
        .agg(*map(count_splits, _SIDE_FLAGS))
        .toDF("bucket", "high", "wide")
    )
    grid_df = join_dimension(
        df, grids.where("high * wide > 1"), ["bucket"], keys_from=weights
    )

    height, width = (F.coalesce(name, F.lit(1)) for name in ("high", "wide"))
    salt = F.when(height * width > 1, F.xxhash64(*payload_cols)).otherwise(0)
    grid_df = grid_df.withColumns(
        {"own_row": F.pmod(salt, height), "own_column": F.pmod(salt, width)}
    )
    row_start = F.col("own_row") * width
    column = F.col("own_column")
    cells = F.array(row_start + column)
    if exhaustive:
        row_cells = F.when(
            F.col("probing"), F.sequence(row_start, row_start + width - 1)
        )
        column_cells = F.when(
            F.col("listed"), F.sequence(column, height * width - 1, width)
        )
        cells = F.array_union(row_cells.otherwise(cells), column_cells.otherwise(cells))

    cell = F.col("cell")
    exploded_df = grid_df.withColumn("cell", F.explode(cells)).select(
        "bucket",
        cell,
        (F.col("probing") & cell.between(row_start, row_start + width - 1)).alias(
            "probing"
        ),
        (F.col("listed") & (cell % width == column)).alias("listed"),
        (height * width == 1).alias("is_whole"),
        *payload_cols,
    )

    def search_cell(table: pa.Table) -> pa.Table:
        probes, indexed = (
            table.select(payload_cols).filter(table[side]) for side in _SIDE_FLAGS
        )
        return search_func(GridCell(probes, indexed, table["is_whole"][0].as_py()))

    return exploded_df.groupBy("bucket", "cell").applyInArrow(search_cell, schema)
