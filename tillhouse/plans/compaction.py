"""Compact the small files that incremental loads leave in the star schema, preserving all rows."""

import logging
import math
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.ordering import sort_into_partitions, with_next
from tillhouse.plans.tables import FACT_SALES, STAR
from tillhouse.session import run_concurrently
from tillhouse.storage.files import Folder
from tillhouse.storage.warehouse import Part, Table, Warehouse

TARGET_FILE_BYTES = 2**28
# A file's sort order is checked in chunks of this many rows, with about ten chunks per task.
ROWS_PER_CHUNK = 50_000
_CHUNKS_PER_TASK = 10

log = logging.getLogger(__name__)


def compact_star(
    warehouse: Warehouse, file_bytes: int = TARGET_FILE_BYTES
) -> list[str]:
    """Rewrite each table as key-sorted files of about ``file_bytes``; return the replaced folders.

    All nine tables are published in one release. The old files are retained for active readers.
    """
    paths_by_table = {
        table: list(map(warehouse.path_of, warehouse.parts(table))) for table in STAR
    }

    def compact_table(table: Table) -> Part:
        df = warehouse.read(table)
        total_bytes = sum(
            Folder(warehouse.spark, path).size() for path in paths_by_table[table]
        )
        num_files = max(math.ceil(total_bytes / file_bytes), 1)
        key_column = df.columns[0]
        return warehouse.write(table, sort_into_partitions(df, [key_column], num_files))

    warehouse.publish(
        run_concurrently(
            warehouse.spark, *(partial(compact_table, table) for table in STAR)
        )
    )
    replaced_paths = [path for paths in paths_by_table.values() for path in paths]
    for path in replaced_paths:
        log.info("%s is no longer needed", path)
    return replaced_paths


def count_data_files(warehouse: Warehouse) -> dict[str, int]:
    """Return the number of data files in each star schema table."""
    return {table.name: len(warehouse.read(table).inputFiles()) for table in STAR}


def build_layout_report(warehouse: Warehouse) -> DataFrame:
    """Return each table's row count, key sum, revenue sum and number of out-of-order rows.

    A row is out of order if its key is not greater than the previous row's, in file name order.
    """

    def summarize_layout(table: Table) -> DataFrame:
        table_df = warehouse.read(table)
        df = table_df.selectExpr(
            f"CAST({table_df.columns[0]} AS BIGINT) AS key",
            f"CAST({'total_price' if table == FACT_SALES else 'NULL'} AS DECIMAL(18, 6)) AS amount",
            "_metadata.file_path",
            "_metadata.row_index",
            f"_metadata.row_index DIV {ROWS_PER_CHUNK} AS stretch",
        )
        chunk_key = ["file_path", "stretch"]
        num_partitions = max(
            math.ceil(table_df.count() / (ROWS_PER_CHUNK * _CHUNKS_PER_TASK)), 1
        )
        prev_key = F.lag("key").over(Window.partitionBy(chunk_key).orderBy("row_index"))
        flagged_df = df.repartition(num_partitions, *chunk_key).withColumn(
            "falls", F.col("key") <= prev_key
        )
        chunk_stats_df = flagged_df.groupBy(chunk_key).agg(
            F.count("*").alias("rows"),
            F.sum("key").alias("keys"),
            F.sum("amount").alias("revenue"),
            F.count_if("falls").alias("falls"),
            F.min_by("key", "row_index").alias("first"),
            F.max_by("key", "row_index").alias("last"),
        )
        out_of_order_count = F.sum("falls") + F.count_if(F.col("next") <= F.col("last"))
        return with_next(chunk_stats_df, "next", "first", chunk_key).select(
            F.lit(table.name).alias("table_name"),
            F.sum("rows").alias("row_count"),
            F.sum("keys").alias("key_sum"),
            F.sum("revenue").alias("revenue_sum"),
            out_of_order_count.alias("out_of_order_rows"),
        )

    summaries = run_concurrently(
        warehouse.spark, *(partial(summarize_layout, table) for table in STAR)
    )
    return reduce(DataFrame.union, summaries).fillna(
        0, ["row_count", "key_sum", "out_of_order_rows"]
    )
