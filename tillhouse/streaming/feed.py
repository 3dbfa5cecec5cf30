"""Streaming queries over the live feed of sale messages.

Each query accepts any streaming DataFrame with the feed schema. Messages may be late, out of order
or duplicated; every aggregate is a sum, minimum or maximum, so results do not depend on micro-batch
boundaries. Columns are pruned before deduplication to keep the shuffle small.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import utc_date, utc_hour
from tillhouse.functions.parsing import typed
from tillhouse.functions.rows import sort_key, sort_key_field
from tillhouse.functions.text import category_label
from tillhouse.operators.lookup import Dimension, join_dimension
from tillhouse.plans.entities import CUSTOMER, is_known, extract_sales
from tillhouse.quality.accounting import invalid_date_reason
from tillhouse.schema import SALE_COLUMNS
from tillhouse.storage.scratch import scratch_table
from tillhouse.storage.warehouse import Table, Warehouse
from tillhouse.streaming.sink import start_append_stream, start_upsert_stream

TYPED_SALES = Table("live", "typed_sales")
UNDATED_MESSAGES = Table("audit", "undated_messages")
PRODUCT_SALES = Table("live", "product_sales", key=("product_id",))
CUSTOMER_PROFILES = Table("live", "customer_profiles", key=("customer_id",))
FEED_HEALTH = Table("live", "feed_health", key=("hour_start", "source"))

# A message is late if it is sent more than this many days after the sale date.
LATE_AFTER_DAYS = 7


def keep_typed_sales(
    warehouse: Warehouse, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Deduplicate messages with a valid date and append them as typed sales."""
    sale_columns = (
        "sale_date",
        "customer_id",
        "seller_id",
        "product_id",
        "quantity",
        "total_price",
    )
    sales_df = extract_sales(feed, "message_id", "sent_at")
    sales_df = sales_df.select(
        "message_id", "sent_at", *sale_columns, _days_late().alias("days_late")
    )
    return start_append_stream(
        warehouse, TYPED_SALES, _deduplicate_messages(sales_df), every
    )


def keep_undated_messages(
    warehouse: Warehouse, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Quarantine messages rejected by ``keep_typed_sales``, with the full payload and reason."""
    undated_df = feed.where(typed("sale_date").isNull())
    undated_df = undated_df.select(
        "message_id", "sent_at", "source", invalid_date_reason(), *SALE_COLUMNS
    )
    return start_append_stream(
        warehouse, UNDATED_MESSAGES, _deduplicate_messages(undated_df), every
    )


def keep_product_sales(
    warehouse: Warehouse,
    feed: DataFrame,
    products: Callable[[], DataFrame],
    every: str | None = None,
) -> StreamingQuery:
    """Upsert running sales totals for each known product.

    ``products`` reads the current product dimension. It is called on every micro-batch to enrich
    the updated totals, so a product added while the stream runs is picked up on its next sale.
    """
    known_sales_df = extract_sales(feed, "message_id").where(is_known("product_id"))
    sales_df = _deduplicate_messages(
        known_sales_df.select("message_id", "product_id", "quantity", "total_price")
    )
    metrics_df = sales_df.groupBy("product_id").agg(
        F.count("*").alias("sales_count"),
        F.sum("quantity").alias("total_quantity"),
        F.sum("total_price").alias("revenue"),
    )

    def enrich_batch(batch_df: DataFrame) -> DataFrame:
        return with_product_labels(scratch_table(batch_df), products())

    return start_upsert_stream(
        warehouse, PRODUCT_SALES, metrics_df, every, enrich_batch
    )


def with_product_labels(metrics_df: DataFrame, products: DataFrame) -> DataFrame:
    """Join materialized metrics to ``product_name`` and ``product_category`` on ``product_id``.

    The dimension is first filtered to the metrics' join keys, so a small batch never shuffles it.
    """
    product_keys = Dimension.stored(metrics_df.select("product_id"))
    matched_df = product_keys.rows_among(products, "product_id").withColumn(
        "listed", F.lit(True)
    )
    return join_dimension(metrics_df, matched_df, ["product_id"]).select(
        "product_id",
        F.col("listed").isNotNull().alias("in_dimension"),
        "product_name",
        category_label(),
        *metrics_df.columns[1:],
    )


def keep_customer_profiles(
    warehouse: Warehouse, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert each known customer's running totals and their top-ranked row's email and country."""
    precedence = CUSTOMER.precedence("customer_email", "customer_country")
    columns = (
        typed("sale_date"),
        typed("sale_total_price"),
        sort_key(precedence).alias("details"),
    )
    messages_df = _deduplicate_messages(CUSTOMER.mentions(feed, "message_id", *columns))

    def get_first_attribute(name: str) -> Column:
        return sort_key_field(F.min("details"), precedence, f"customer_{name}").alias(
            name
        )

    profiles_df = messages_df.groupBy("customer_id").agg(
        get_first_attribute("email"),
        get_first_attribute("country"),
        F.count("sale_date").alias("total_orders"),
        F.sum(_total_if_dated()).alias("revenue"),
        F.max("sale_date").alias("last_sale_date"),
    )
    return start_upsert_stream(warehouse, CUSTOMER_PROFILES, profiles_df, every)


def keep_feed_health(
    warehouse: Warehouse, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert hourly counts of each source's deliveries and distinct, undated and late messages."""
    deliveries_df = feed.select(
        "message_id", "sent_at", "source", typed("sale_date"), typed("sale_total_price")
    )
    group_columns = (utc_hour("sent_at").alias("hour_start"), "source")
    messages_df = _deduplicate_messages(deliveries_df).select(
        *group_columns,
        "message_id",
        _days_late().alias("days_late"),
        _total_if_dated().alias("total"),
    )
    # Rows with a null message ID count deliveries; rows with an ID count deduplicated messages.
    combined_df = messages_df.unionByName(
        feed.select(*group_columns), allowMissingColumns=True
    )
    is_message = F.col("message_id").isNotNull()
    health_df = combined_df.groupBy("hour_start", "source").agg(
        F.count_if(~is_message).alias("deliveries"),
        F.count_if(is_message).alias("messages"),
        F.count_if(is_message & F.col("days_late").isNull()).alias("undated_messages"),
        F.count_if(F.col("days_late") > LATE_AFTER_DAYS).alias("late_messages"),
        F.sum("total").alias("revenue"),
    )
    return start_upsert_stream(warehouse, FEED_HEALTH, health_df, every)


def _deduplicate_messages(deliveries_df: DataFrame) -> DataFrame:
    """Deduplicate deliveries by ``message_id``.

    Streaming deduplication happens only after the shuffle, so a heavily redelivered message would
    skew one task. Duplicates within each Arrow batch are therefore dropped before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indexes = np.unique(batch["message_id"], return_index=True)
            yield batch.take(first_indexes)

    batch_deduped_df = deliveries_df.mapInArrow(
        deduplicate_batches, deliveries_df.schema.toNullable()
    )
    return batch_deduped_df.dropDuplicates(["message_id"])


def _days_late() -> Column:
    return F.datediff(utc_date("sent_at"), "sale_date")


def _total_if_dated() -> Column:
    return F.when(F.col("sale_date").isNotNull(), F.col("sale_total_price"))
