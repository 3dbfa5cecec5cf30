"""Entry points that replay archived input through each streaming query and return its output.

Every replay stops the query partway and resumes it from its checkpoint. Tables and checkpoints are
written under ``warehouse_dir``, which defaults to a new directory in the shared scratch space.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.money import cast_decimals_to_double
from tillhouse.plans.entities import PRODUCT
from tillhouse.plans.staging import report_rejected_files
from tillhouse.sources.tables import read_export_files, read_feed, read_all_staging
from tillhouse.storage.warehouse import Table, Warehouse
from tillhouse.streaming import exports, feed
from tillhouse.streaming.replay import replay_archive

PRODUCT_LABELS = Table("live", "product_labels")


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest export files as they arrive, and return a load summary per file."""
    warehouse = Warehouse(spark, warehouse_dir)
    files_df = read_export_files(spark, data_dir)
    replay_archive(
        warehouse, files_df, exports.load_arriving_files, exports.record_refused_files
    )
    report_rejected_files(warehouse.read(exports.REJECTED_FILES))
    return cast_decimals_to_double(exports.summarize_loaded_files(warehouse))


def stream_typed_sales(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Parse the feed into deduplicated, typed sales, quarantining messages without a valid date."""
    warehouse = Warehouse(spark, warehouse_dir)
    replay_archive(
        warehouse,
        read_feed(spark, data_dir),
        feed.keep_typed_sales,
        feed.keep_undated_messages,
    )
    return cast_decimals_to_double(warehouse.read(feed.TYPED_SALES))


def stream_product_mart(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain running totals per product from the feed, enriched with labels from staging."""
    warehouse = Warehouse(spark, warehouse_dir)
    labels_df = PRODUCT.first_rows(
        read_all_staging(spark, data_dir), "product_name", "product_category"
    )
    warehouse.replace(PRODUCT_LABELS, labels_df)
    start_query = partial(
        feed.keep_product_sales, products=partial(warehouse.read, PRODUCT_LABELS)
    )
    replay_archive(warehouse, read_feed(spark, data_dir), start_query)
    return cast_decimals_to_double(warehouse.read(feed.PRODUCT_SALES))


def stream_customer_profiles(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain one up-to-date profile for each customer in the feed."""
    warehouse = Warehouse(spark, warehouse_dir)
    replay_archive(warehouse, read_feed(spark, data_dir), feed.keep_customer_profiles)
    return cast_decimals_to_double(warehouse.read(feed.CUSTOMER_PROFILES))


def stream_hourly_feed_health(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Monitor duplicate, undated and late messages per source and hour."""
    warehouse = Warehouse(spark, warehouse_dir)
    replay_archive(warehouse, read_feed(spark, data_dir), feed.keep_feed_health)
    return cast_decimals_to_double(warehouse.read(feed.FEED_HEALTH))
