"""Incremental star schema loads. Stored sales and keys are immutable; new keys are sequential."""

from collections.abc import Sequence
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.lookup import Dimension, join_dimension
from tillhouse.plans import star, tables
from tillhouse.plans.amendment import amend_star
from tillhouse.plans.entities import extract_sales
from tillhouse.plans.tables import APPLIED_MESSAGES, DIM_DATE, DIM_STORE, FACT_SALES
from tillhouse.session import run_concurrently
from tillhouse.storage.scratch import checkpoint, scratch_table
from tillhouse.storage.warehouse import Part, Table, Warehouse


def add_stores(warehouse: Warehouse, feed: DataFrame) -> None:
    """Append the feed's new stores to the store dimension."""
    part, _ = extend_dimension(warehouse, DIM_STORE, star.extract_store_members(feed))
    warehouse.add(part)


def append_sales(warehouse: Warehouse, feed: DataFrame) -> None:
    """Append the feed's sales in message order, with any new dates and stores they reference.

    Appended sales keep their ``message_id``. Only the first batch to deliver an id applies it;
    later deliveries are ignored even if the payload differs. If the full star schema exists, all
    other dimensions get their new members too, as reports would otherwise drop the sales that
    reference them. Any existing reports are updated in the same release.
    """
    if warehouse.has(APPLIED_MESSAGES):
        message_ids = Dimension.of(feed.select("message_id").distinct())
        applied = message_ids.rows_among(warehouse.read(APPLIED_MESSAGES), "message_id")
        feed = scratch_table(join_dimension(feed, applied, ["message_id"], "left_anti"))

    steps = [_stage_new_sales, _stage_new_messages]
    if warehouse.has(*tables.STAR):
        steps += [new_products, _stage_new_customers, _stage_new_sellers]
    parts = run_concurrently(
        warehouse.spark, *(partial(step, warehouse, feed) for step in steps)
    )
    amend_star(warehouse, add=list(chain.from_iterable(parts)))


def new_products(warehouse: Warehouse, feed: DataFrame) -> list[Part]:
    """Write the feed's new categories, suppliers and products as unpublished parts."""
    (categories_part, categories), (suppliers_part, suppliers) = run_concurrently(
        warehouse.spark,
        lambda: extend_dimension(
            warehouse, tables.DIM_CATEGORY, star.extract_category_members(feed)
        ),
        lambda: extend_dimension(
            warehouse, tables.DIM_SUPPLIER, star.extract_supplier_members(feed)
        ),
    )
    incoming = star.products(feed, categories, suppliers)
    return [
        categories_part,
        suppliers_part,
        _stage_new_members(warehouse, tables.DIM_PRODUCT, incoming),
    ]


def extend_dimension(
    warehouse: Warehouse, table: Table, members: DataFrame
) -> tuple[Part, DataFrame]:
    """Write new members as an unpublished part; return the part and the extended dimension.

    Surrogate keys are contiguous, so the maximum equals the row count, which Parquet metadata
    provides without a scan.
    """
    stored = warehouse.read(table)
    key = stored.columns[0]
    new_members = members.join(stored, list(star.MEMBER_COLUMNS[key]), "left_anti")
    keyed_members = star.with_surrogate_key(
        new_members.select(members.columns), key, after=stored.count()
    )
    part = warehouse.write(table, keyed_members)
    return part, stored.union(warehouse.scan(part))


def upsert_dimension(
    warehouse: Warehouse,
    table: Table,
    members: DataFrame,
    referenced_parts: Sequence[Part],
) -> None:
    """Upsert members into a dimension by natural key, and publish the parts they reference."""
    stored = warehouse.read(table)
    key = stored.columns[0]
    changed = checkpoint(members.subtract(stored))
    if not changed.isEmpty():
        merged = stored.join(changed, key, "left_anti").union(changed).orderBy(key)
        amend_star(
            warehouse, add=referenced_parts, replace=[warehouse.write(table, merged)]
        )


def _stage_new_sales(warehouse: Warehouse, feed: DataFrame) -> list[Part]:
    (dates_part, dates), (stores_part, stores), sales, max_sale_id = run_concurrently(
        warehouse.spark,
        lambda: extend_dimension(warehouse, DIM_DATE, star.extract_date_members(feed)),
        lambda: extend_dimension(
            warehouse, DIM_STORE, star.extract_store_members(feed)
        ),
        lambda: checkpoint(extract_sales(feed, "message_id", "id").distinct()),
        lambda: _max_sale_key(warehouse),
    )
    fact = star.assign_fact_keys(sales, dates, stores, ["message_id"])
    fact = fact.withColumn("sale_id", F.col("sale_id") + max_sale_id)
    fact = fact.select(*star.FACT_COLUMNS, "message_id")
    schema_aligned = (
        warehouse.read(FACT_SALES).limit(0).unionByName(fact, allowMissingColumns=True)
    )
    return [dates_part, stores_part, warehouse.write(FACT_SALES, schema_aligned)]


def _max_sale_key(warehouse: Warehouse) -> int:
    """Return the maximum ``sale_id``. The row count is a lower bound, allowing data skipping."""
    fact = warehouse.read(FACT_SALES)
    row_count = fact.count()
    return (
        fact.where(F.col("sale_id") > row_count).agg(F.max("sale_id")).first()[0]
        or row_count
    )


def _stage_new_messages(warehouse: Warehouse, feed: DataFrame) -> list[Part]:
    message_ids = feed.select("message_id").distinct().orderBy("message_id")
    return [warehouse.write(APPLIED_MESSAGES, message_ids)]


def _stage_new_customers(warehouse: Warehouse, feed: DataFrame) -> list[Part]:
    pet_types_part, pet_types = extend_dimension(
        warehouse, tables.DIM_PET_TYPE, star.extract_pet_type_members(feed)
    )
    return [
        pet_types_part,
        _stage_new_members(
            warehouse, tables.DIM_CUSTOMER, star.customers(feed, pet_types)
        ),
    ]


def _stage_new_sellers(warehouse: Warehouse, feed: DataFrame) -> list[Part]:
    return [_stage_new_members(warehouse, tables.DIM_SELLER, star.sellers(feed))]


def _stage_new_members(warehouse: Warehouse, table: Table, members: DataFrame) -> Part:
    """Write the members whose natural key is not yet in the dimension as an unpublished part."""
    key = members.columns[0]
    new_members = members.join(warehouse.read(table), key, "left_anti")
    return warehouse.write(table, new_members.sortWithinPartitions(key))
