"""Incrementally maintained customer records that match the result of a full rebuild."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.parsing import typed
from tillhouse.functions.rows import sort_key
from tillhouse.incremental.star import extend_dimension, upsert_dimension
from tillhouse.plans import star
from tillhouse.plans.entities import CUSTOMER
from tillhouse.plans.tables import DIM_CUSTOMER, DIM_PET_TYPE
from tillhouse.storage.warehouse import Table, Warehouse

# Each customer's first row, with its id and raw text: both are needed to rank it against new rows.
CUSTOMER_RECORDS = Table("live", "customer_records", key=CUSTOMER.key)


def store_customers(warehouse: Warehouse, staged: DataFrame) -> None:
    """Initialize the customer records from the staged rows."""
    first_rows = CUSTOMER.raw_first_rows(staged, *CUSTOMER.details)
    warehouse.replace(
        CUSTOMER_RECORDS, first_rows.withColumn("change_type", F.lit("kept"))
    )


def merge_customers(warehouse: Warehouse, feed: DataFrame) -> None:
    """Upsert customers, replacing a stored row only if the incoming row sorts strictly earlier."""
    incoming = CUSTOMER.raw_first_rows(feed, *CUSTOMER.details)
    precedence = sort_key(CUSTOMER.precedence(*CUSTOMER.details))
    stored = warehouse.read(CUSTOMER_RECORDS)
    existing = stored.select("customer_id", precedence.alias("held"), "change_type")
    is_new = F.col("held").isNull()
    upserts = incoming.join(existing, "customer_id", "left")
    upserts = upserts.where(is_new | (precedence < F.col("held")))
    never_staged = is_new | (F.col("change_type") == "inserted")
    change_type = (
        F.when(never_staged, "inserted").otherwise("replaced").alias("change_type")
    )
    warehouse.add(
        warehouse.write(
            CUSTOMER_RECORDS, upserts.select(*incoming.columns, change_type)
        )
    )


def revise_dimension(warehouse: Warehouse, feed: DataFrame) -> None:
    """Upsert the customer records into the customer dimension, so that reports reflect them."""
    records = warehouse.read(CUSTOMER_RECORDS)
    raw = records.withColumn("sale_customer_id", F.col("customer_id").cast("string"))
    new_pet_types, pet_types = extend_dimension(
        warehouse, DIM_PET_TYPE, star.extract_pet_type_members(raw)
    )
    upsert_dimension(
        warehouse,
        DIM_CUSTOMER,
        star.customers(raw.drop("customer_id"), pet_types),
        [new_pet_types],
    )


def current_customers(warehouse: Warehouse) -> DataFrame:
    """Return the records in customer dimension format, with the change type of each."""
    attributes = ("first_name", "last_name", "age", "email", "country", "postal_code")
    typed_cols = (typed(f"customer_{name}").alias(name) for name in attributes)
    return warehouse.read(CUSTOMER_RECORDS).select(
        "customer_id", *typed_cols, "change_type"
    )
