"""Streaming ingestion of CSV exports."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.parsing import typed
from tillhouse.plans.tables import ARRIVED_ROWS
from tillhouse.schema import SALE_COLUMNS
from tillhouse.sources.csv_exports import (
    OK,
    decode_export_files,
    parse_exports,
    find_unreadable_exports,
    validate_exports,
)
from tillhouse.storage.warehouse import Table, Warehouse
from tillhouse.streaming.replay import FILE_STREAM_OPTIONS
from tillhouse.streaming.sink import start_append_stream

REJECTED_FILES = Table("audit", "refused_arrivals")
UNWATCHED_FILES = Table("audit", "unwatched_files")

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def read_export_stream(
    spark: SparkSession, dirs_by_source: Mapping[str, str]
) -> DataFrame:
    """Stream the files arriving in each source's directory. Files must be complete on arrival."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(**FILE_STREAM_OPTIONS)
    )
    source_dfs = (
        decode_export_files(reader.load(path), source)
        for source, path in dirs_by_source.items()
    )
    return reduce(DataFrame.union, source_dfs)


def load_arriving_files(
    warehouse: Warehouse, files: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Deduplicate files by ID, parse each using its source's rules, and append the rows.

    Missing or invalid files are skipped without failing the stream.
    """
    valid_df = parse_exports(files.dropDuplicates(["file_id"])).where(
        F.col("status") == OK
    )
    valid_df = valid_df.select("file_id", "source", *SALE_COLUMNS)
    return start_append_stream(warehouse, ARRIVED_ROWS, valid_df, every)


def record_refused_files(
    warehouse: Warehouse, files: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append the validation result of each file that ``load_arriving_files`` rejects."""
    rejected_df = (
        validate_exports(files).where(F.col("status") != OK).dropDuplicates(["file_id"])
    )
    return start_append_stream(warehouse, REJECTED_FILES, rejected_df, every)


def record_unwatched_files(
    warehouse: Warehouse, dirs_by_source: Mapping[str, str]
) -> DataFrame:
    """Store the validation result of each existing file that the streaming source ignores."""
    paths_by_source = {source: [path] for source, path in dirs_by_source.items()}
    skipped_df = validate_exports(
        find_unreadable_exports(warehouse.spark, paths_by_source)
    )
    return warehouse.replace(UNWATCHED_FILES, skipped_df)


def summarize_loaded_files(warehouse: Warehouse) -> DataFrame:
    """Return each loaded file's row count, and the count and revenue of rows with a valid date."""
    loaded_df = warehouse.read(ARRIVED_ROWS).select(
        "file_id", "source", typed("sale_date"), typed("sale_total_price")
    )
    return loaded_df.groupBy("file_id", "source").agg(
        F.count("*").alias("row_count"),
        F.count("sale_date").alias("dated_rows"),
        F.sum(F.when(F.col("sale_date").isNotNull(), F.col("sale_total_price"))).alias(
            "revenue"
        ),
    )
