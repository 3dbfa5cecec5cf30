"""Entry points that load, build and publish the warehouse.

Each takes a session and the input table directory, writes its output under ``warehouse_dir``
(by default a new directory in the shared scratch space), and returns rows read back from storage.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import cast_decimals_to_double
from tillhouse.plans import delivery, listing, marts, staging, tables, withdrawal
from tillhouse.plans.model import SalesModel, StagedModel, StoredModel
from tillhouse.plans.rebuild import (
    Rebuild,
    build_from_exports,
    ensure_star,
    rebuild_reports,
    rebuild_tables,
)
from tillhouse.plans.star import TABLE_SPECS_WITH_TYPED_SOURCE
from tillhouse.plans.verification import (
    layer_summary,
    log_contents,
    published_summary,
    rejoined_sales,
    table_summary,
)
from tillhouse.schema import SOURCE_A, SOURCE_B
from tillhouse.session import run_concurrently
from tillhouse.sources import csv_exports
from tillhouse.sources.jdbc import (
    Database,
    RelationalSource,
    embedded_database,
    union_sources,
)
from tillhouse.sources.tables import (
    read_export_files,
    read_positioned,
    read_staging_table,
)
from tillhouse.storage.catalog import run_query
from tillhouse.storage.scratch import checkpoint
from tillhouse.storage.warehouse import Table, Warehouse

# Default query for ``adhoc_sql_over_layers``: reconciles yearly revenue across the layers.
REVENUE_BY_LAYER_SQL = """
    SELECT year, typed.revenue AS staging_revenue, fact.revenue AS star_revenue,
           report.total_revenue AS report_revenue, report.total_orders
    FROM reports.mart_sales_by_time AS report
    JOIN (SELECT year, sum(total_price) AS revenue
          FROM star.fact_sales JOIN star.dim_date USING (date_id) GROUP BY 1) AS fact USING (year)
    JOIN (SELECT year(sale_date) AS year, sum(sale_total_price) AS revenue
          FROM staging.typed_source GROUP BY 1) AS typed USING (year)
    WHERE report.period_type = 'yearly'
"""


def validate_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each expected CSV export is loadable, with the reason for any rejection."""
    return csv_exports.validate_exports(read_export_files(spark, data_dir)).drop(
        "file_name"
    )


def load_csv_nulls(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load source A's exports by column position, with empty fields as null."""
    warehouse = Warehouse(spark, warehouse_dir)
    staging.load_exports(
        warehouse, read_export_files(spark, data_dir), strict, [SOURCE_A]
    )
    return warehouse.read(tables.STAGING[SOURCE_A]).drop("file_id")


def load_csv_blanks(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load source B's exports by header name, with empty fields as empty strings."""
    warehouse = Warehouse(spark, warehouse_dir)
    staging.load_exports(
        warehouse, read_export_files(spark, data_dir), strict, [SOURCE_B]
    )
    return warehouse.read(tables.STAGING[SOURCE_B]).drop("file_id")


def union_relational_sources(
    spark: SparkSession,
    data_dir: str,
    sources: Mapping[str, RelationalSource] | None = None,
) -> DataFrame:
    """Union the staging tables of two databases, preserving all rows and values.

    Without ``sources``, each staging table is first copied into its own embedded database.
    """

    def copy_to_embedded_db(source: str) -> RelationalSource:
        database = embedded_database(spark, f"source-{source}")
        database.replace_table("staging", read_staging_table(spark, data_dir, source))
        return RelationalSource(database, "staging")

    if sources is None:
        copies = run_concurrently(
            spark, *(partial(copy_to_embedded_db, source) for source in tables.STAGING)
        )
        sources = dict(zip(tables.STAGING, copies))
    return union_sources(spark, sources)


def typed_source(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store both sources as one numbered table, with keys, numbers and dates typed."""
    return _build_and_store_table(spark, data_dir, warehouse_dir, tables.TYPED_SOURCE)


def dim_pet_type(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store the pet type dimension."""
    return _build_and_store_table(spark, data_dir, warehouse_dir, tables.DIM_PET_TYPE)


def dim_seller(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store the seller dimension."""
    return _build_and_store_table(spark, data_dir, warehouse_dir, tables.DIM_SELLER)


def dim_customer(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store the customer dimension."""
    return _build_and_store_table(spark, data_dir, warehouse_dir, tables.DIM_CUSTOMER)


def dim_product_category(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store the product category dimension."""
    return _build_and_store_table(spark, data_dir, warehouse_dir, tables.DIM_CATEGORY)


def dim_supplier(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store the supplier dimension."""
    return _build_and_store_table(spark, data_dir, warehouse_dir, tables.DIM_SUPPLIER)


def dim_store(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store the store dimension."""
    return _build_and_store_table(spark, data_dir, warehouse_dir, tables.DIM_STORE)


def dim_date(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store the date dimension."""
    return _build_and_store_table(spark, data_dir, warehouse_dir, tables.DIM_DATE)


def dim_product(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store the product dimension."""
    return _build_and_store_table(spark, data_dir, warehouse_dir, tables.DIM_PRODUCT)


def fact_sales(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store the sales fact table: one row for each staged row with a valid date."""
    return _build_and_store_table(spark, data_dir, warehouse_dir, tables.FACT_SALES)


def mart_sales_by_product(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store the report of revenue, units and rating by product."""
    return _build_and_store_report(
        spark, data_dir, warehouse_dir, tables.SALES_BY_PRODUCT
    )


def mart_sales_by_customer(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store the report of orders, revenue and average order value by customer."""
    return _build_and_store_report(
        spark, data_dir, warehouse_dir, tables.SALES_BY_CUSTOMER
    )


def mart_customers_by_country(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store the report of purchasing customers by country."""
    return _build_and_store_report(
        spark, data_dir, warehouse_dir, tables.CUSTOMERS_BY_COUNTRY
    )


def mart_sales_by_time(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store the report of orders and revenue by month and by year."""
    return _build_and_store_report(spark, data_dir, warehouse_dir, tables.SALES_BY_TIME)


def mart_sales_by_store(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store the report of orders, revenue and average order value by store."""
    return _build_and_store_report(
        spark, data_dir, warehouse_dir, tables.SALES_BY_STORE
    )


def mart_sales_by_supplier(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store the report of revenue, item price and products sold by supplier."""
    return _build_and_store_report(
        spark, data_dir, warehouse_dir, tables.SALES_BY_SUPPLIER
    )


def mart_suppliers_by_country(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store the report of suppliers, products and revenue by supplier country."""
    return _build_and_store_report(
        spark, data_dir, warehouse_dir, tables.SUPPLIERS_BY_COUNTRY
    )


def mart_product_quality(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store the report of ratings, reviews and sales by product."""
    return _build_and_store_report(
        spark, data_dir, warehouse_dir, tables.PRODUCT_QUALITY
    )


def build_star(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store the typed source and the full star schema; return sales joined to their dimensions."""
    warehouse = Warehouse(spark, warehouse_dir)
    rebuild_tables(
        warehouse, read_positioned(spark, data_dir), tables.TYPED_SOURCE, *tables.STAR
    )
    return cast_decimals_to_double(rejoined_sales(warehouse))


def build_marts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build and store the eight reports from the stored star schema; return their control totals.

    If the warehouse has no star schema yet, it is built from the staged rows first.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    ensure_star(warehouse, data_dir)
    rebuild_reports(warehouse)
    summary_df = published_summary(warehouse, *tables.REPORTS)
    return cast_decimals_to_double(
        summary_df.select("table_name", "row_count", "revenue_sum", "rank_sum")
    )


def run_warehouse(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Build staging, the star schema and reports from CSV exports; return a per-table summary."""
    files = read_export_files(spark, data_dir)
    return cast_decimals_to_double(
        build_from_exports(Warehouse(spark, warehouse_dir), files, strict)
    )


def refresh_idempotent(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build from source B only, then rebuild in place from both sources; summarize each run.

    The second run leaves no stale data: it produces the same tables as a fresh build.
    """
    warehouse = Warehouse(spark, warehouse_dir)

    def refresh(run_number: int, staged_df: DataFrame) -> DataFrame:
        Rebuild(warehouse).run(staged_df, keep_typed=False)
        summary_df = published_summary(warehouse, *tables.STAR, *tables.REPORTS)
        run_column = F.lit(run_number).alias("run_number")
        return checkpoint(
            summary_df.select(run_column, "table_name", "row_count", "revenue_sum")
        )

    first_run_df = refresh(1, read_positioned(spark, data_dir, [SOURCE_B]))
    return cast_decimals_to_double(
        first_run_df.union(refresh(2, read_positioned(spark, data_dir)))
    )


def restart_stopped_run(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Simulate an interrupted build, resume it, and report which attempt built each table.

    The first attempt stops in the worst case: the fact table's files are written but not committed.
    """
    staged_df = read_positioned(spark, data_dir)
    stopped_run = Rebuild(Warehouse(spark, warehouse_dir))
    stopped_run.build(staged_df, tables.TYPED_SOURCE, *tables.DIMENSIONS)
    build_fact, dependencies = TABLE_SPECS_WITH_TYPED_SOURCE[tables.FACT_SALES]
    stopped_run.warehouse.write(
        tables.FACT_SALES, build_fact(staged_df, *map(stopped_run.read, dependencies))
    )

    resumed_run = Rebuild(
        Warehouse(spark, stopped_run.warehouse.root.path), resume=True
    )
    resumed_run.run(staged_df)

    attempt_by_table = F.map_from_arrays(
        F.lit([table.name for table in tables.DERIVED_TABLES]),
        F.lit(
            [resumed_run.attempt_that_built(table) for table in tables.DERIVED_TABLES]
        ),
    )
    attempt = attempt_by_table[F.col("table_name")].alias("attempt")
    revenue = F.when(F.col("layer") != tables.TYPED_SOURCE.layer, F.col("revenue_sum"))
    summary_df = published_summary(resumed_run.warehouse, *tables.DERIVED_TABLES)
    summary_df = summary_df.withColumn("revenue_sum", revenue)
    return cast_decimals_to_double(
        summary_df.select("table_name", attempt, "row_count", "revenue_sum")
    )


def publish_marts_to_database(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    database: Database | None = None,
) -> DataFrame:
    """Build the reports and publish them to a database; return control totals read back from it.

    If ``database`` is not given, an embedded database is used.
    """
    database = database or embedded_database(spark, "reports")
    warehouse = Warehouse(spark, warehouse_dir)
    rebuild_reports(warehouse, _get_report_model(warehouse, data_dir))
    summary_df = table_summary(delivery.publish_tables(warehouse, database))
    return cast_decimals_to_double(
        summary_df.select("table_name", "row_count", "null_revenue_rows", "revenue_sum")
    )


def export_sorted_report(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Export the customer report as files sorted by rank; return the rows with line numbers."""
    warehouse = Warehouse(spark, warehouse_dir)
    report_df = cast_decimals_to_double(
        marts.sales_by_customer(_get_report_model(warehouse, data_dir))
    )
    return delivery.with_line_numbers(
        warehouse.replace(delivery.CUSTOMER_EXPORT, report_df)
    )


def read_stored_reports(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the top rows of all eight reports in a fully built warehouse, and log its contents.

    A given warehouse is not modified. Without one, a new one is built from the staged rows first.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    if not warehouse_dir:
        _build_all_layers(warehouse, data_dir)
    log_contents(warehouse)
    report_columns = ("report_rank", "category_name", "total_revenue", "total_quantity")
    top_rows_df = listing.get_top_report_rows(warehouse)
    return top_rows_df.select(
        "table_name", "position", "member_id", "label", *report_columns
    )


def withdraw_resent_files(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Remove re-sent exports from a warehouse; return per-table totals before and after.

    If the warehouse has not been built from exports yet, they are loaded first.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    if warehouse.has(*staging.LOADED_FILES.values(), *tables.STAR, *tables.REPORTS):
        before_df = layer_summary(warehouse)
    else:
        before_df = build_from_exports(warehouse, read_export_files(spark, data_dir))
    withdrawal.withdraw_resent_files(warehouse)

    before_exprs = ("row_count AS rows_before", "revenue_sum AS revenue_before")
    before_df = before_df.selectExpr("layer", "table_name", *before_exprs)
    after_df = layer_summary(warehouse).drop("null_revenue_rows")
    return cast_decimals_to_double(before_df.join(after_df, ["layer", "table_name"]))


def adhoc_sql_over_layers(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    statement: str = REVENUE_BY_LAYER_SQL,
) -> DataFrame:
    """Register the warehouse's tables in the catalog as ``layer.table`` and run a SQL statement.

    If a layer is missing, the warehouse is built first. The tables stay registered, so
    ``SHOW TABLES IN star`` and further SQL work on the session afterwards.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    if not warehouse.has(*tables.DERIVED_TABLES):
        _build_all_layers(warehouse, data_dir)
    elif not any(map(warehouse.has, (*tables.STAGING.values(), tables.ARRIVED_ROWS))):
        staging.link_sources(warehouse, data_dir)
    return cast_decimals_to_double(run_query(warehouse, statement))


def _build_all_layers(warehouse: Warehouse, data_dir: str) -> None:
    staging.link_sources(warehouse, data_dir)
    Rebuild(warehouse).run(read_positioned(warehouse.spark, data_dir))


def _get_report_model(warehouse: Warehouse, data_dir: str) -> SalesModel:
    """Use the star schema if present, as reports must match it; otherwise fall back to staging."""
    if warehouse.has(*tables.STAR):
        return StoredModel(warehouse.read)
    return StagedModel.read(warehouse.spark, data_dir)


def _build_and_store_table(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, table: Table
) -> DataFrame:
    warehouse = Warehouse(spark, warehouse_dir)
    rebuild_tables(warehouse, read_positioned(spark, data_dir), table)
    return cast_decimals_to_double(warehouse.read(table))


def _build_and_store_report(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, table: Table
) -> DataFrame:
    warehouse = Warehouse(spark, warehouse_dir)
    report_df = marts.BUILDERS[table](_get_report_model(warehouse, data_dir))
    return cast_decimals_to_double(warehouse.replace(table, report_df))
