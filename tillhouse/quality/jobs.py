"""Entry points for data quality checks on a directory of staging tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.money import cast_decimals_to_double
from tillhouse.functions.parsing import typed
from tillhouse.plans import staging
from tillhouse.plans.rebuild import ensure_star, rebuild_tables
from tillhouse.plans.tables import DIMENSIONS
from tillhouse.quality import (
    accounting,
    consistency,
    drift,
    duplicates,
    integrity,
    profiles,
)
from tillhouse.schema import SOURCE_B
from tillhouse.session import run_concurrently
from tillhouse.sources.tables import (
    read_staging_by_source,
    read_export_files,
    read_restored_keys,
    read_all_staging,
    union_sources,
)
from tillhouse.storage.warehouse import Warehouse


def source_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of each source."""
    return accounting.count_rows_by_source(read_staging_by_source(spark, data_dir))


def fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows and revenue dropped between staging, the fact and each report family."""
    return cast_decimals_to_double(
        accounting.reconcile_stages(read_all_staging(spark, data_dir))
    )


def star_integrity(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count orphans, duplicate keys and key gaps in the star schema, building it if absent."""
    warehouse = Warehouse(spark, warehouse_dir)
    ensure_star(warehouse, data_dir)
    return integrity.build_integrity_report(warehouse)


def restored_star_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphans, duplicate keys and key gaps in a star schema restored from backups."""
    return integrity.build_integrity_report_from_list(
        read_restored_keys(spark, data_dir)
    )


def diff_dimensions_between_runs(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report the dimension members added, removed, changed or renumbered by reloading source B.

    The old run reads both staging tables, and the new run loads source B from its export files.
    Their dimensions are written to the ``old`` and ``new`` subdirectories.
    """
    root = Warehouse(spark, warehouse_dir).root
    old, new = (Warehouse(spark, (root / name).path) for name in ("old", "new"))

    def build_dimensions(warehouse: Warehouse) -> None:
        staging.link_sources(warehouse, data_dir)
        if warehouse is new:
            staging.load_exports(
                new, read_export_files(spark, data_dir), sources=[SOURCE_B]
            )
        rebuild_tables(warehouse, staging.staged_rows(warehouse), *DIMENSIONS)

    run_concurrently(
        spark, partial(build_dimensions, old), partial(build_dimensions, new)
    )
    return drift.diff_dimensions(old, new)


def quarantine_undated_rows(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine rows without a valid date for repair, and list them with their sale totals."""
    undated = accounting.find_undated_rows(
        union_sources(read_staging_by_source(spark, data_dir))
    )
    quarantined = Warehouse(spark, warehouse_dir).replace(
        accounting.UNDATED_ROWS, undated
    )
    total_price = typed("sale_total_price").alias("total_price")
    return cast_decimals_to_double(
        quarantined.select("source", "id", "sale_date", total_price, "reason")
    )


def repeated_sale_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate sale rows, which inflate the reports."""
    return accounting.find_duplicate_rows(
        union_sources(read_staging_by_source(spark, data_dir))
    )


def cast_failure_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that permissive casting converts to null, by source and column."""
    return profiles.count_cast_failures(
        union_sources(read_staging_by_source(spark, data_dir))
    )


def staging_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw text column."""
    return profiles.profile_columns(read_all_staging(spark, data_dir))


def key_dependency_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the attribute conflicts hidden by deduplicating to one row per key."""
    return profiles.check_functional_dependencies(read_all_staging(spark, data_dir))


def total_price_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report totals that differ from price times quantity, by seller."""
    return cast_decimals_to_double(
        consistency.summarize_price_mismatches(read_all_staging(spark, data_dir))
    )


def supplier_attribution_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the sales attributed to each supplier in the reports and in the source rows."""
    return cast_decimals_to_double(
        consistency.compare_supplier_attribution(read_all_staging(spark, data_dir))
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer keys that likely belong to one person, based on shared email addresses."""
    return duplicates.cluster_customers_by_email(read_all_staging(spark, data_dir))


def supplier_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the suppliers that differ only by case, padding or typos."""
    return duplicates.group_similar_suppliers(read_all_staging(spark, data_dir))
