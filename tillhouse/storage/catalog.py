"""Register warehouse tables in the Spark catalog so that analysts can query them with SQL."""

import threading
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import run_concurrently
from tillhouse.storage.warehouse import Table, Warehouse

_VIEW_COMMENT = "A published warehouse table"
_catalog_lock = threading.Lock()


def run_query(warehouse: Warehouse, statement: str) -> DataFrame:
    """Run a SQL statement against the currently published tables.

    The catalog is shared across the application, so a lock keeps the view names bound to this
    warehouse until the statement has been resolved.
    """
    with _catalog_lock:
        register_tables(warehouse)
        return warehouse.spark.sql(statement)


def register_tables(warehouse: Warehouse) -> None:
    """Create a database per layer and a view per published table, such as ``star.fact_sales``.

    The views are pinned to the current release; register again to pick up a later one.
    Every table also gets a session-scoped temporary view under its unqualified name. Tables that
    are upserted by key get only that view, since a view over their files would include stale rows.
    """
    spark = warehouse.spark
    tables = warehouse.tables()
    for layer in {table.layer for table in tables if not table.key}:
        location = _quote_literal(f"{warehouse.root.path}/{layer}")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION {location}")
        _drop_stale_views(spark, layer, {table.name for table in tables})
    run_concurrently(
        spark, *(partial(_register_table, warehouse, table) for table in tables)
    )


def _register_table(warehouse: Warehouse, table: Table) -> None:
    warehouse.read(table).createOrReplaceTempView(table.name)
    if not table.key:
        view_clause = f"{table.layer}.{table.name} COMMENT '{_VIEW_COMMENT}'"
        warehouse.spark.sql(
            f"CREATE OR REPLACE VIEW {view_clause} AS {_build_select_sql(warehouse, table)}"
        )


def _drop_stale_views(
    spark: SparkSession, layer: str, published_names: set[str]
) -> None:
    """Drop the views of tables that are no longer published. User-created views are kept."""
    for _, name, is_temporary in spark.sql(f"SHOW VIEWS IN {layer}").collect():
        view = f"{layer}.`{name}`"
        is_unpublished = not is_temporary and name not in published_names
        if is_unpublished and spark.catalog.getTable(view).description == _VIEW_COMMENT:
            spark.sql(f"DROP VIEW {view}")


def _build_select_sql(warehouse: Warehouse, table: Table) -> str:
    """Build a SELECT of the columns common to all of a table's files: those of its oldest part."""
    root = warehouse.root.path
    parts = warehouse.parts(table)
    base_df = warehouse.scan(parts[0])
    if not base_df.inputFiles():
        null_columns = (
            f"CAST(NULL AS {data_type}) AS `{name}`"
            for name, data_type in base_df.dtypes
        )
        return f"SELECT {', '.join(null_columns)} WHERE false"
    columns, path = base_df.columns, warehouse.path_of(parts[0])
    if len(parts) > 1:
        physical_columns = warehouse.spark.read.parquet(path).columns
        columns = [name for name in columns if name in physical_columns]
        path = f"{root}/{{{','.join(part.folder for part in parts)}}}"
    return f"SELECT {', '.join(map(_quote_identifier, columns))} FROM parquet.{_quote_identifier(path)}"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
