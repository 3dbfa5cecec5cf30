"""Load the two staging tables from CSV exports or from the source databases."""

import logging
from collections.abc import Mapping, Sequence
from functools import partial, reduce
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.lookup import Dimension
from tillhouse.operators.ordering import sort_by_range
from tillhouse.plans.tables import ARRIVED_ROWS, STAGING
from tillhouse.schema import SALE_COLUMNS, SALE_SCHEMA, SOURCE_A, SOURCE_B, SOURCES
from tillhouse.session import run_concurrently
from tillhouse.sources import csv_exports as exports
from tillhouse.sources.jdbc import RelationalSource
from tillhouse.sources.tables import with_row_positions
from tillhouse.storage.warehouse import Part, Table, Warehouse

# Files rejected by the latest load of each source, with the rejection reason.
REJECTED_FILES = {
    source: Table("audit", f"refused_files_{source}") for source in STAGING
}
# Files accepted by that load. If one is later superseded, ``replaced_by`` identifies the new file.
LOADED_FILES = {source: Table("audit", f"loaded_files_{source}") for source in STAGING}

# Statuses that fail a strict load. Source A's exports are optional, so missing ones are skipped.
_FATAL_STATUSES = {
    SOURCE_A: (exports.HIDDEN, exports.BAD_RECORD),
    SOURCE_B: (exports.MISSING, exports.HIDDEN, exports.BAD_HEADER, exports.BAD_RECORD),
}

log = logging.getLogger(__name__)


class RejectedFileError(ValueError):
    """Raised when a rejected file fails a strict load. The staging table is left unchanged."""


def load_exports(
    warehouse: Warehouse,
    files: DataFrame,
    strict: bool = False,
    sources: Sequence[str] = SOURCES,
) -> None:
    """Overwrite each source's staging table with its exports, so reruns are idempotent.

    The tables are published atomically. If a ``strict`` load fails on a file, none is updated.
    """
    load_tasks = (
        partial(_write_exports, warehouse, files, source, strict) for source in sources
    )
    warehouse.publish(
        replace=chain.from_iterable(run_concurrently(warehouse.spark, *load_tasks))
    )


def load_relational(
    warehouse: Warehouse, sources: Mapping[str, RelationalSource]
) -> None:
    """Copy database tables into staging, so that a build reads each database just once."""

    def copy_source(source: str) -> Part:
        return warehouse.write(STAGING[source], sources[source].read(warehouse.spark))

    parts = run_concurrently(
        warehouse.spark, *(partial(copy_source, source) for source in sources)
    )
    warehouse.publish(
        replace=parts, withdraw=[LOADED_FILES[source] for source in sources]
    )


def link_sources(warehouse: Warehouse, data_dir: str) -> None:
    """Register the staging tables in ``data_dir`` as external tables, without copying them."""
    paths = {table: f"{data_dir}/{table.name}.parquet" for table in STAGING.values()}
    linked_parts = [
        warehouse.link(table, path, SALE_SCHEMA) for table, path in paths.items()
    ]
    warehouse.publish(replace=linked_parts, withdraw=LOADED_FILES.values())


def staged_rows(warehouse: Warehouse, with_arrivals: bool = True) -> DataFrame:
    """Return the union of batch-loaded and, optionally, streamed rows as input for a build.

    Files ingested both ways are deduplicated. Rows from files include their ``file_id``.
    """
    dfs = [
        with_row_positions(warehouse.read(t))
        for t in STAGING.values()
        if warehouse.has(t)
    ]
    if with_arrivals and warehouse.has(ARRIVED_ROWS):
        streamed_df = with_row_positions(warehouse.read(ARRIVED_ROWS)).drop("source")
        if loaded_file_dfs := [
            warehouse.read(t) for t in LOADED_FILES.values() if warehouse.has(t)
        ]:
            loaded_ids_df = reduce(DataFrame.union, loaded_file_dfs).select("file_id")
            streamed_df = Dimension.stored(loaded_ids_df).attach_to(
                streamed_df, ["file_id"], "left_anti"
            )
        dfs.append(streamed_df)
    if not dfs:
        raise LookupError(f"nothing has been loaded into {warehouse.root.path}")
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def report_rejected_files(
    rejected_df: DataFrame, fatal_statuses: Sequence[str] = ()
) -> None:
    """Log the rejected file count per status, and raise if any status is in ``fatal_statuses``."""
    status_counts = (
        rejected_df.groupBy("status").agg(F.count("*"), F.min("file_name")).collect()
    )
    messages = {
        status: f"{count} export file(s) not loaded as {status}, such as {example!r}"
        for status, count, example in sorted(status_counts)
    }
    for message in messages.values():
        log.warning(message)
    if failures := [
        messages[status] for status in fatal_statuses if status in messages
    ]:
        raise RejectedFileError("; ".join(failures))


def _write_exports(
    warehouse: Warehouse, files: DataFrame, source: str, strict: bool
) -> list[Part]:
    """Parse a source's files once into unpublished parts: rows, loaded files and rejected files.

    Source B is stored in id order. It is parsed into scratch space first, where the sort can
    sample the ids cheaply.
    """
    columns_by_table = {
        STAGING[source]: (*SALE_COLUMNS, "file_id"),
        REJECTED_FILES[source]: (*exports.FILE_COLUMNS, *exports.VALIDATION_COLUMNS),
    }
    valid_route = F.when(F.col("status") == exports.OK, STAGING[source].name)
    route = valid_route.otherwise(REJECTED_FILES[source].name)
    parsed_df = exports.parse_exports(files.where(F.col("source") == source))
    target = warehouse if source == SOURCE_A else Warehouse(warehouse.spark)
    staging_part, rejected_part = target.write_routed(
        parsed_df, route, columns_by_table
    )
    report_rejected_files(
        target.scan(rejected_part), _FATAL_STATUSES[source] if strict else ()
    )

    def write_loaded_files() -> Part:
        accepted_df = files.where(F.col("source") == source).join(
            target.scan(rejected_part), "file_id", "anti"
        )
        replaced_by = F.lit(None).cast("long").alias("replaced_by")
        audit_df = accepted_df.select(*exports.FILE_COLUMNS, "received_at", replaced_by)
        return warehouse.write(LOADED_FILES[source], audit_df)

    if target is warehouse:
        return [staging_part, write_loaded_files(), rejected_part]

    sorted_df = sort_by_range(
        with_row_positions(target.scan(staging_part)), ["id"], ["position"]
    )
    return run_concurrently(
        warehouse.spark,
        lambda: warehouse.write(staging_part.table, sorted_df.drop("position")),
        write_loaded_files,
        lambda: warehouse.write(rejected_part.table, target.scan(rejected_part)),
    )
