"""Remove superseded export files from an existing warehouse."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.lookup import Dimension, join_dimension
from tillhouse.plans.amendment import amend_star
from tillhouse.plans.staging import LOADED_FILES
from tillhouse.plans.tables import FACT_SALES, STAGING, TYPED_SOURCE
from tillhouse.session import run_concurrently
from tillhouse.storage.scratch import checkpoint
from tillhouse.storage.warehouse import Part, Table, Warehouse


def withdraw_resent_files(
    warehouse: Warehouse, name_col: Column | str = "file_name"
) -> None:
    """Deduplicate loaded files by source and ``name_col``, keeping the latest.

    The latest file is the last received, with ties broken by highest id. Rows from superseded files
    are deleted from staging, the typed source and the fact table, and the reports are updated, all
    in one release. Dimensions and surrogate keys are unchanged, which leaves gaps in the sale ids.
    Each withdrawn file records its replacement in ``replaced_by``. The operation is idempotent.
    """
    files = reduce(DataFrame.union, map(warehouse.read, LOADED_FILES.values()))
    latest_file_id = F.max(F.struct("received_at", "file_id"))["file_id"].alias(
        "latest"
    )
    keyed_files = files.withColumn("export", F.struct("source", name_col))
    files_with_latest = checkpoint(
        join_dimension(
            keyed_files, keyed_files.groupBy("export").agg(latest_file_id), ["export"]
        )
    )
    superseded_ids = files_with_latest.where(
        "file_id <> latest AND replaced_by IS NULL"
    ).select("file_id")
    if superseded_ids.isEmpty():
        return
    superseded_lookup = Dimension.stored(superseded_ids)

    def write_retained_rows(table: Table) -> Part:
        df = warehouse.read(table)
        retained_df = superseded_lookup.attach_to(df, ["file_id"], "left_anti").select(
            df.columns
        )
        return warehouse.write(table, retained_df.sortWithinPartitions(df.columns[0]))

    def write_file_metadata(source: str) -> Part:
        updated_files = files_with_latest.withColumn(
            "replaced_by", F.nullif("latest", "file_id")
        )
        source_files = updated_files.where(F.col("source") == source).select(
            files.columns
        )
        return warehouse.write(LOADED_FILES[source], source_files)

    tables_to_rewrite = filter(
        warehouse.has, (*STAGING.values(), TYPED_SOURCE, FACT_SALES)
    )
    steps = [partial(write_retained_rows, table) for table in tables_to_rewrite]
    steps += [partial(write_file_metadata, source) for source in LOADED_FILES]
    amend_star(warehouse, replace=run_concurrently(warehouse.spark, *steps))
