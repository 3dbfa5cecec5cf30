"""Readers for the input tables, each stored as ``<name>.parquet`` in the data directory."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schema import (
    EXPORT_FILE_SCHEMA,
    FEED_SCHEMA,
    RESTORED_KEY_SCHEMA,
    SALE_SCHEMA,
    SOURCES,
)

# Feed message tables, in arrival order.
FEED_BATCHES = ("sale_feed", "sale_feed_next")


def read_all_staging(
    spark: SparkSession, data_dir: str, sources: Sequence[str] = SOURCES
) -> DataFrame:
    """Read the staging tables of the given sources in a single scan."""
    paths = (f"{data_dir}/staging_{source}.parquet" for source in sources)
    return spark.read.schema(SALE_SCHEMA).parquet(*paths)


def read_positioned(
    spark: SparkSession, data_dir: str, sources: Sequence[str] = SOURCES
) -> DataFrame:
    """Read the staging tables with the row positions that the typed source and fact table need."""
    return with_row_positions(read_all_staging(spark, data_dir, sources))


def read_staging_table(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """Read one source's staging table."""
    return read_all_staging(spark, data_dir, [source])


def read_staging_by_source(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Return the staging tables keyed by source."""
    return {source: read_staging_table(spark, data_dir, source) for source in SOURCES}


def read_feed(
    spark: SparkSession, data_dir: str, batch: str = FEED_BATCHES[0]
) -> DataFrame:
    """Read a batch of sale messages, which may include duplicate deliveries."""
    return spark.read.schema(FEED_SCHEMA).parquet(f"{data_dir}/{batch}.parquet")


def read_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one row per expected CSV export, with null content if the file is missing.

    The content compresses so well that a table too small to split can still be expensive to parse.
    Such a table is repartitioned across all cores.
    """
    files_df = spark.read.schema(EXPORT_FILE_SCHEMA).parquet(
        f"{data_dir}/csv_files.parquet"
    )
    parallelism = spark.sparkContext.defaultParallelism
    is_underpartitioned = files_df.rdd.getNumPartitions() * 2 <= parallelism
    return (
        files_df.repartition(parallelism, "file_id")
        if is_underpartitioned
        else files_df
    )


def read_restored_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the key columns of a star schema restored from backups."""
    return spark.read.schema(RESTORED_KEY_SCHEMA).parquet(
        f"{data_dir}/restored_star_keys.parquet"
    )


def with_row_positions(parquet_df: DataFrame) -> DataFrame:
    """Add ``position``, each row's index within its Parquet file.

    The position has no business meaning. It is the only way to distinguish exact duplicates, so
    that large groups of them can be distributed across tasks for numbering or sorting.
    """
    return parquet_df.selectExpr("*", "_metadata.row_index AS position")


def union_sources(staging_by_source: Mapping[str, DataFrame]) -> DataFrame:
    """Union the per-source tables, tagging each row with its ``source``."""
    tagged_dfs = (
        df.selectExpr(f"'{source}' AS source", "*")
        for source, df in staging_by_source.items()
    )
    return reduce(DataFrame.union, tagged_dfs)
