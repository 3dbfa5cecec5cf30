"""Each product's current price, rating and review count, with last-write-wins semantics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.parsing import typed
from tillhouse.incremental.star import new_products, upsert_dimension
from tillhouse.plans.entities import PRODUCT
from tillhouse.plans.tables import DIM_PRODUCT
from tillhouse.storage.warehouse import Table, Warehouse

METRIC_COLUMNS = ("price", "rating", "reviews")

# Each metric is versioned by the timestamp and id of the message that set it, so that an
# out-of-order message cannot overwrite a newer value. Metrics from staging have a null version.
PRODUCT_FIGURES = Table("live", "product_figures", key=PRODUCT.key)

_VERSION_COLUMNS = (*(f"{name}_stamp" for name in METRIC_COLUMNS), "last_stamp")
_VERSION_TYPE = "struct<sent_at: timestamp, message_id: bigint>"


def store_products(warehouse: Warehouse, staged: DataFrame) -> None:
    """Initialize the metrics from each product's first staged row."""
    first_rows = PRODUCT.first_rows(
        staged, *(f"product_{name}" for name in METRIC_COLUMNS)
    )
    null_versions = {name: F.lit(None).cast(_VERSION_TYPE) for name in _VERSION_COLUMNS}
    metrics = first_rows.toDF("product_id", *METRIC_COLUMNS).withColumns(
        {**null_versions, "staged": F.lit(True)}
    )
    warehouse.replace(PRODUCT_FIGURES, metrics)


def upsert_products(warehouse: Warehouse, feed: DataFrame) -> None:
    """Update each metric from the latest message with a valid value, and insert new products."""
    version = F.struct("sent_at", "message_id")
    values = (typed(f"product_{name}").alias(name) for name in METRIC_COLUMNS)
    messages = PRODUCT.mentions(feed, version.alias("stamp"), *values)
    metric_versions = {
        name: F.when(F.col(name).isNotNull(), F.col("stamp")) for name in METRIC_COLUMNS
    }
    incoming = messages.groupBy("product_id").agg(
        *(F.max_by(name, metric_versions[name]).alias(name) for name in METRIC_COLUMNS),
        *(
            F.max(metric_versions[name]).alias(f"{name}_stamp")
            for name in METRIC_COLUMNS
        ),
        F.max("stamp").alias("last_stamp"),
    )

    def get_latest_version(version_column: str) -> Column:
        return F.greatest(f"sent.{version_column}", f"stored.{version_column}")

    def is_up_to_date(version_column: str) -> Column:
        return get_latest_version(version_column).eqNullSafe(
            F.col(f"stored.{version_column}")
        )

    def merge_metric(name: str) -> Column:
        stored_value = F.when(is_up_to_date(f"{name}_stamp"), F.col(f"stored.{name}"))
        return stored_value.otherwise(F.col(f"sent.{name}")).alias(name)

    stored = warehouse.read(PRODUCT_FIGURES)
    joined = incoming.alias("sent").join(stored.alias("stored"), "product_id", "left")
    changed = joined.where(~F.least(*map(is_up_to_date, _VERSION_COLUMNS))).select(
        "product_id",
        *map(merge_metric, METRIC_COLUMNS),
        *(get_latest_version(name).alias(name) for name in _VERSION_COLUMNS),
        F.coalesce("staged", F.lit(False)).alias("staged"),
    )
    warehouse.add(warehouse.write(PRODUCT_FIGURES, changed))


def revise_dimension(warehouse: Warehouse, feed: DataFrame) -> None:
    """Propagate the current metrics to the product dimension, and from there to the reports."""
    *referenced_parts, products_part = new_products(warehouse, feed)
    products = warehouse.read(DIM_PRODUCT).union(warehouse.scan(products_part))
    current = products.drop(*METRIC_COLUMNS).join(
        warehouse.read(PRODUCT_FIGURES), "product_id"
    )
    upsert_dimension(
        warehouse, DIM_PRODUCT, current.select(products.columns), referenced_parts
    )


def current_products(warehouse: Warehouse) -> DataFrame:
    """Return each product's current metrics, latest message id and change type."""
    last_message_id = F.col("last_stamp.message_id")
    change_type = F.when(~F.col("staged"), "inserted").when(
        last_message_id.isNotNull(), "updated"
    )
    return warehouse.read(PRODUCT_FIGURES).select(
        "product_id",
        *METRIC_COLUMNS,
        last_message_id.alias("last_message_id"),
        change_type.otherwise("kept").alias("change_type"),
    )
