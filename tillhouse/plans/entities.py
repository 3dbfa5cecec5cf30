"""Extract the sale and the five denormalized entities from each raw sales row.

Rows for the same entity can conflict, as prices and addresses change. Entities are deduplicated by
keeping the *first row*, including its blank values. That is the row with the lowest ``id``, nulls
last, with ties broken by the smallest raw text, comparing the attribute columns in table order.
The rule depends only on row content, so results are independent of input partitioning and order.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.parsing import typed
from tillhouse.functions.rows import evaluate_once
from tillhouse.functions.text import blank_as_null, is_present
from tillhouse.operators.first_row import first_row_per_key
from tillhouse.schema import SALE_COLUMNS

# Sentinel for a missing or unparseable customer, seller or product ID. It matches no entity.
UNKNOWN_KEY = 0


def natural_key(name: str) -> Column:
    """Parse a raw ``customer_id``, ``seller_id`` or ``product_id``; default to ``UNKNOWN_KEY``."""
    return F.coalesce(typed(f"sale_{name}"), F.lit(UNKNOWN_KEY)).alias(name)


def is_known(name: str) -> Column:
    """Return a predicate for natural keys other than ``UNKNOWN_KEY``."""
    return F.col(name) != UNKNOWN_KEY


def sale_value_columns() -> list[Column]:
    """Return the typed sale columns of a raw row. ``store_name`` is null if there is no store."""
    return [
        evaluate_once(typed("sale_date"), "sale_date"),
        natural_key("customer_id"),
        natural_key("seller_id"),
        natural_key("product_id"),
        blank_as_null("store_name"),
        typed("store_city"),
        typed("sale_quantity").alias("quantity"),
        typed("sale_total_price").alias("total_price"),
    ]


def extract_sales(raw_df: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select the typed sale columns and any ``extra_columns`` from raw rows with a valid date."""
    return raw_df.select(*extra_columns, *sale_value_columns()).where(
        F.col("sale_date").isNotNull()
    )


@dataclass(frozen=True)
class Entity:
    """An entity type, keyed by either a numeric source ID or its name and city."""

    name: str
    key: tuple[str, ...]
    details: tuple[str, ...]

    def mentions(self, raw_df: DataFrame, *columns: Column | str) -> DataFrame:
        """Select the key and ``columns`` from raw rows that reference an entity of this type."""
        if len(self.key) == 1:
            (key,) = self.key
            return raw_df.select(evaluate_once(natural_key(key), key), *columns).where(
                is_known(key)
            )
        name, city = self.key
        return raw_df.where(is_present(name)).select(name, typed(city), *columns)

    def precedence(self, *attributes: str) -> tuple[str, ...]:
        """Return the sort columns needed to determine the first row's ``attributes``.

        Rows that tie through the last requested attribute give the same result whichever is kept,
        so later columns are never read.
        """
        prefix_length = max(
            (self.details.index(name) + 1 for name in attributes), default=0
        )
        return ("id", *self.details[:prefix_length])

    def raw_first_rows(self, raw_df: DataFrame, *attributes: str) -> DataFrame:
        """Return each entity's key and the untyped ``precedence`` columns of its first row."""
        order = self.precedence(*attributes)
        return first_row_per_key(self.mentions(raw_df, *order), self.key, order)

    def first_rows(self, raw_df: DataFrame, *attributes: str) -> DataFrame:
        """Return each entity's key and the typed ``attributes`` of its first row."""
        return self.raw_first_rows(raw_df, *attributes).select(
            *self.key, *map(typed, attributes)
        )


def _define_entity(
    name: str, key: tuple[str, ...], also: tuple[str, ...] = ()
) -> Entity:
    """Define an entity from columns prefixed with ``name`` or in ``also``, except stock on hand."""
    columns = (
        column
        for column in SALE_COLUMNS
        if column.startswith(f"{name}_") or column in also
    )
    return Entity(
        name, key, tuple(c for c in columns if c not in (*key, "product_quantity"))
    )


STORE = _define_entity("store", ("store_name", "store_city"))
SUPPLIER = _define_entity("supplier", ("supplier_name", "supplier_city"))
CUSTOMER = _define_entity("customer", ("customer_id",), also=("pet_category",))
SELLER = _define_entity("seller", ("seller_id",))
PRODUCT = _define_entity("product", ("product_id",), also=SUPPLIER.key)

ENTITIES = (CUSTOMER, SELLER, PRODUCT, STORE, SUPPLIER)
