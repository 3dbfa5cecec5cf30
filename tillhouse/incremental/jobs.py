"""Entry points that incrementally update a stored table from the feed and return it.

Tables are stored under ``warehouse_dir``, which defaults to a new directory in the shared scratch
space. The first run initializes a table from staging; later runs on the same warehouse read only
the feed. In a fully built warehouse, a job's changes propagate to the star schema and the reports.
"""

from functools import partial, reduce
from itertools import starmap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.literals import literal_table
from tillhouse.functions.money import cast_decimals_to_double
from tillhouse.incremental import customers, periods, prices, products, updates
from tillhouse.operators.lookup import join_calendar
from tillhouse.plans import compaction
from tillhouse.plans.listing import union_reports
from tillhouse.plans.tables import DIM_DATE, DIM_STORE, FACT_SALES
from tillhouse.quality.integrity import build_integrity_report
from tillhouse.sources.tables import FEED_BATCHES, read_feed, read_positioned
from tillhouse.storage.warehouse import Warehouse


def merge_dim_customer(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge the feed into the stored customers. The result matches a full rebuild."""
    warehouse = _run_update(spark, data_dir, warehouse_dir, updates.CUSTOMERS)
    return customers.current_customers(warehouse)


def upsert_dim_product(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update stored prices, ratings and review counts, and insert new products."""
    warehouse = _run_update(spark, data_dir, warehouse_dir, updates.PRODUCTS)
    return cast_decimals_to_double(products.current_products(warehouse))


def extend_store_keys(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append the feed's new stores to the dimension, preserving existing surrogate keys."""
    warehouse = _run_update(spark, data_dir, warehouse_dir, updates.STORES)
    base_stores = warehouse.scan(warehouse.parts(DIM_STORE)[0]).withColumn(
        "is_new", F.lit(False)
    )
    stores = base_stores.union(
        warehouse.read_added(DIM_STORE).withColumn("is_new", F.lit(True))
    )
    return stores.select("store_id", "name", "city", "country", "phone", "is_new")


def append_fact_sales(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append the feed's sales to the fact table exactly once, and return all appended rows."""
    warehouse = _run_update(spark, data_dir, warehouse_dir, updates.SALES)
    dates = warehouse.read(DIM_DATE).select("date_id", "full_date")
    feed_sales = warehouse.read(FACT_SALES).where("message_id IS NOT NULL")
    appended = join_calendar(feed_sales, dates, "date_id")
    keys = ("customer_id", "seller_id", "product_id", "store_id")
    output_columns = (
        "sale_id",
        "message_id",
        "date_id",
        "full_date",
        *keys,
        "quantity",
        "total_price",
    )
    return cast_decimals_to_double(appended.select(*output_columns))


def extend_star_from_feed(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the feed into all nine star schema tables, and return a key integrity report."""
    return build_integrity_report(
        _run_update(spark, data_dir, warehouse_dir, updates.WHOLE_STAR)
    )


def refresh_marts_from_feed(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update the star schema and all eight reports; return the report rows after each batch."""
    warehouse_path = Warehouse(spark, warehouse_dir).root.path

    def process_batch(batch_number: int, batch: str) -> DataFrame:
        report_rows = union_reports(
            _run_update(
                spark, data_dir, warehouse_path, updates.STAR_AND_REPORTS, batch
            )
        )
        return report_rows.select(F.lit(batch_number).alias("batch"), "*").drop(
            "category_name"
        )

    return reduce(DataFrame.union, starmap(process_batch, enumerate(FEED_BATCHES, 1)))


def compact_star(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    file_bytes: int = compaction.TARGET_FILE_BYTES,
) -> DataFrame:
    """Apply both feed batches, compact the star schema's files, and report the new layout."""
    warehouse = Warehouse(spark, warehouse_dir)
    for batch in FEED_BATCHES:
        _run_update(spark, data_dir, warehouse.root.path, updates.WHOLE_STAR, batch)
    files_before = compaction.count_data_files(warehouse)
    compaction.compact_star(warehouse, file_bytes)
    counts = [
        (name, files_before[name], n)
        for name, n in compaction.count_data_files(warehouse).items()
    ]
    counts_df = literal_table(
        spark, counts, "table_name", "files_before", "files_after"
    )
    return cast_decimals_to_double(
        compaction.build_layout_report(warehouse).join(counts_df, "table_name")
    )


def refresh_time_mart_late_rows(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Add new and late-arriving sales to the time report, updating only the affected periods."""
    warehouse = _run_update(spark, data_dir, warehouse_dir, updates.TIME_REPORT)
    return cast_decimals_to_double(periods.current_time_report(warehouse))


def product_price_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update each product's price history (SCD Type 2) from new and late-arriving sales."""
    warehouse = _run_update(spark, data_dir, warehouse_dir, updates.PRICES)
    return cast_decimals_to_double(warehouse.read(prices.PRICE_HISTORY))


def _run_update(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    update: updates.IncrementalUpdate,
    batch: str = FEED_BATCHES[0],
) -> Warehouse:
    warehouse = Warehouse(spark, warehouse_dir)
    load_staged = partial(read_positioned, spark, data_dir)
    update.run(warehouse, load_staged, read_feed(spark, data_dir, batch))
    return warehouse
