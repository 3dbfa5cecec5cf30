"""Select the first row or top N rows per key.

Spark applies the window group limit both before and after the shuffle, so even the hottest key
sends at most N rows from each input task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_rows_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    limit: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``limit`` rows per key, nulls last, numbered from 1 in ``rank_col``."""
    window = Window.partitionBy(*key_cols).orderBy(*map(F.asc_nulls_last, order_cols))
    return df.withColumn(rank_col, F.row_number().over(window)).where(
        F.col(rank_col) <= limit
    )


def first_row_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the first row per key, ordered by ``order_cols`` ascending with nulls last."""
    return first_rows_per_key(df, key_cols, order_cols, 1, "_place").drop("_place")
