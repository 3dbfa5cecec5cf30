"""Build the star schema: a typed copy of the staged rows, eight dimensions and the sales fact.

Every builder returns its table in key order, ready to be written. Each dimension reads only its
own columns of the staged rows, so all eight together cost about one scan. They read the raw rows
rather than the typed copy because deduplication breaks ties on raw text. Dimensions passed as
arguments are read more than once and should be materialized.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.parsing import typed
from tillhouse.functions.rows import row_hash, evaluate_once
from tillhouse.functions.text import is_present
from tillhouse.operators.lookup import Dimension
from tillhouse.operators.ordering import with_row_number
from tillhouse.plans import tables
from tillhouse.plans.entities import (
    CUSTOMER,
    PRODUCT,
    SELLER,
    STORE,
    SUPPLIER,
    Entity,
    natural_key,
    extract_sales,
)
from tillhouse.schema import SALE_COLUMNS, TEXT_COLUMNS
from tillhouse.storage.scratch import checkpoint
from tillhouse.storage.warehouse import Table

# Natural key columns for each surrogate key. Surrogate keys are assigned in this sort order.
MEMBER_COLUMNS = {
    "pet_type_id": ("pet_type", "pet_category"),
    "category_id": ("category_name",),
    "supplier_id": ("name", "city"),
    "store_id": ("name", "city"),
    "date_id": ("full_date",),
}

FACT_COLUMNS = (
    "sale_id",
    "id",
    "date_id",
    "customer_id",
    "seller_id",
    "product_id",
    "store_id",
    "quantity",
    "total_price",
)


def typed_source(staged: DataFrame) -> DataFrame:
    """Cast all staged rows to their types and number them by ascending ``id``, nulls last.

    Rows with the same id are ordered by content hash, so numbering is deterministic across rebuilds.
    """
    hashed_df = staged.select(
        "*", _sale_fingerprint(), row_hash(TEXT_COLUMNS).alias("row_print")
    )
    tiebreakers = ["sale_print", "row_print", "position"]
    numbered_df = with_row_number(
        hashed_df, "row_id", ["id"], tiebreakers, keys_from=hashed_df
    )
    return numbered_df.select(
        "row_id",
        "id",
        natural_key("customer_id"),
        *_cast_column_range("customer_first_name", "customer_pet_type"),
        typed("pet_category"),
        *_cast_column_range("customer_pet_name", "customer_pet_breed"),
        natural_key("seller_id"),
        *SELLER.details,
        natural_key("product_id"),
        *_cast_column_range("product_name", "product_price"),
        typed("sale_date"),
        *_cast_column_range("sale_quantity", "store_email"),
        *_cast_column_range("product_weight", "supplier_country"),
        *_lineage_columns(staged),
    )


def with_surrogate_key(members_df: DataFrame, key: str, after: int = 0) -> DataFrame:
    """Assign consecutive surrogate keys to distinct members in sorted order, from ``after + 1``."""
    numbered_df = with_row_number(members_df, key, MEMBER_COLUMNS[key])
    return numbered_df.select(
        (F.col(key) + after).cast("int").alias(key), *members_df.columns
    )


def extract_pet_type_members(raw: DataFrame) -> DataFrame:
    """Return the distinct pet type and pet category pairs with a non-blank type."""
    pairs_df = raw.select(
        F.col("customer_pet_type").alias("pet_type"), typed("pet_category")
    )
    return pairs_df.where(is_present("pet_type")).distinct()


def extract_category_members(raw: DataFrame) -> DataFrame:
    """Return the distinct categories across all rows, not just each product's first row."""
    categories_df = raw.select(F.col("product_category").alias("category_name"))
    return categories_df.where(is_present("category_name")).distinct()


def extract_supplier_members(raw: DataFrame) -> DataFrame:
    """Deduplicate suppliers by name and city, keeping the first row."""
    return _extract_named_members(SUPPLIER, raw)


def extract_store_members(raw: DataFrame) -> DataFrame:
    """Deduplicate stores by name and city, keeping the first row."""
    return _extract_named_members(STORE, raw)


def extract_date_members(raw: DataFrame) -> DataFrame:
    """Return distinct sale dates and their date parts, parsing each distinct string only once."""
    dates_df = (
        raw.select("sale_date")
        .distinct()
        .select(evaluate_once(typed("sale_date"), "sale_date"))
    )
    return (
        dates_df.dropna()
        .distinct()
        .select(
            F.col("sale_date").alias("full_date"),
            F.dayofmonth("sale_date").alias("day"),
            F.month("sale_date").alias("month"),
            F.year("sale_date").alias("year"),
            F.quarter("sale_date").alias("quarter"),
        )
    )


def pet_types(raw: DataFrame) -> DataFrame:
    """Build the pet type dimension."""
    return with_surrogate_key(extract_pet_type_members(raw), "pet_type_id")


def categories(raw: DataFrame) -> DataFrame:
    """Build the product category dimension."""
    return with_surrogate_key(extract_category_members(raw), "category_id")


def suppliers(raw: DataFrame) -> DataFrame:
    """Build the supplier dimension."""
    return with_surrogate_key(extract_supplier_members(raw), "supplier_id")


def stores(raw: DataFrame) -> DataFrame:
    """Build the store dimension."""
    return with_surrogate_key(extract_store_members(raw), "store_id")


def dates(raw: DataFrame) -> DataFrame:
    """Build the date dimension. Dates without a sale are not filled in."""
    return with_surrogate_key(extract_date_members(raw), "date_id")


def sellers(raw: DataFrame) -> DataFrame:
    """Build the seller dimension from each known seller's first row."""
    return _strip_entity_prefix(
        SELLER, SELLER.first_rows(raw, *SELLER.details)
    ).orderBy("seller_id")


def customers(raw: DataFrame, dim_pet_type: DataFrame) -> DataFrame:
    """Build the customer dimension from each known customer's first row, with its pet type key."""
    deduped_df = checkpoint(
        _strip_entity_prefix(CUSTOMER, CUSTOMER.first_rows(raw, *CUSTOMER.details))
    )
    joined_df = Dimension.stored(dim_pet_type).attach_to(
        deduped_df, MEMBER_COLUMNS["pet_type_id"]
    )
    person_columns = (
        "first_name",
        "last_name",
        "age",
        "email",
        "country",
        "postal_code",
    )
    pet_columns = ("pet_type_id", "pet_name", "pet_breed")
    return joined_df.select("customer_id", *person_columns, *pet_columns).orderBy(
        "customer_id"
    )


def products(
    raw: DataFrame, dim_category: DataFrame, dim_supplier: DataFrame
) -> DataFrame:
    """Build the product dimension, using each known product's first-row category and supplier."""
    deduped_df = checkpoint(
        _strip_entity_prefix(PRODUCT, PRODUCT.first_rows(raw, *PRODUCT.details))
    )
    category_lookup = Dimension.stored(
        dim_category.withColumnRenamed("category_name", "category")
    )
    joined_df = _surrogate_key_lookup(SUPPLIER, dim_supplier).attach_to(
        deduped_df, SUPPLIER.key
    )
    joined_df = category_lookup.attach_to(joined_df, ["category"], keys_from=deduped_df)
    leading_columns = ("product_id", "name", "category_id", "supplier_id")
    other_columns = (
        name
        for name in deduped_df.columns
        if name not in (*leading_columns, "category", *SUPPLIER.key)
    )
    return joined_df.select(*leading_columns, *other_columns).orderBy("product_id")


def build_fact_from_typed(
    typed_df: DataFrame, dim_date: DataFrame, dim_store: DataFrame
) -> DataFrame:
    """Build the sales fact table from the stored typed source to avoid reparsing the raw text."""
    measure_renames = {"sale_quantity": "quantity", "sale_total_price": "total_price"}
    sales_df = typed_df.where(F.col("sale_date").isNotNull()).withColumnsRenamed(
        measure_renames
    )
    fact_df = assign_fact_keys(sales_df, dim_date, dim_store, ["row_id"])
    return fact_df.select(*FACT_COLUMNS, *_lineage_columns(fact_df))


def fact_from_staged(
    staged: DataFrame, dim_date: DataFrame, dim_store: DataFrame
) -> DataFrame:
    """Build the sales fact table directly from staged rows, reading nine of their fifty columns."""
    sales_df = extract_sales(
        staged, "id", "position", _sale_fingerprint(), *_lineage_columns(staged)
    )
    fact_df = assign_fact_keys(
        sales_df, dim_date, dim_store, ["id"], ["sale_print", "position"]
    )
    return fact_df.select(*FACT_COLUMNS, *_lineage_columns(fact_df))


def assign_fact_keys(
    sales_df: DataFrame,
    dim_date: DataFrame,
    dim_store: DataFrame,
    order_by: Sequence[str],
    tiebreakers: Sequence[str] = (),
) -> DataFrame:
    """Add ``date_id``, ``store_id`` and a 1-based ``sale_id`` to materialized sales."""
    date_lookup_df = dim_date.select("date_id", F.col("full_date").alias("sale_date"))
    joined_df = _surrogate_key_lookup(STORE, dim_store).attach_to(sales_df, STORE.key)
    joined_df = Dimension.stored(date_lookup_df).attach_to(
        joined_df, ["sale_date"], keys_from=sales_df
    )
    return with_row_number(
        joined_df, "sale_id", order_by, tiebreakers, keys_from=sales_df
    )


class TableSpec(NamedTuple):
    """A table definition: ``build`` receives the staged rows, then each dependency in ``needs``."""

    build: Callable[..., DataFrame]
    needs: tuple[Table, ...] = ()


TABLE_SPECS = {
    tables.DIM_PET_TYPE: TableSpec(pet_types),
    tables.DIM_SELLER: TableSpec(sellers),
    tables.DIM_CUSTOMER: TableSpec(customers, (tables.DIM_PET_TYPE,)),
    tables.DIM_CATEGORY: TableSpec(categories),
    tables.DIM_SUPPLIER: TableSpec(suppliers),
    tables.DIM_STORE: TableSpec(stores),
    tables.DIM_DATE: TableSpec(dates),
    tables.DIM_PRODUCT: TableSpec(products, (tables.DIM_CATEGORY, tables.DIM_SUPPLIER)),
    tables.FACT_SALES: TableSpec(fact_from_staged, (tables.DIM_DATE, tables.DIM_STORE)),
}
TABLE_SPECS_WITH_TYPED_SOURCE = {
    **TABLE_SPECS,
    tables.TYPED_SOURCE: TableSpec(typed_source),
    tables.FACT_SALES: TableSpec(
        lambda _, *dependencies: build_fact_from_typed(*dependencies),
        (tables.TYPED_SOURCE, tables.DIM_DATE, tables.DIM_STORE),
    ),
}


def _surrogate_key_lookup(entity: Entity, dimension_df: DataFrame) -> Dimension:
    """Build a store or supplier id lookup keyed by name and city, using the raw column names."""
    surrogate_key = f"{entity.name}_id"
    lookup_df = dimension_df.select(surrogate_key, *MEMBER_COLUMNS[surrogate_key])
    return Dimension.stored(lookup_df.toDF(surrogate_key, *entity.key))


def _lineage_columns(df: DataFrame) -> list[str]:
    """Return ``file_id`` if present. It is retained so an export's rows can be deleted later."""
    return [name for name in df.columns if name == "file_id"]


def _sale_fingerprint() -> Column:
    """Return a tiebreaker hash for duplicate ids, using only fact inputs to avoid extra reads."""
    hash_columns = [
        name for name in SALE_COLUMNS if name.startswith("sale_") or name in STORE.key
    ]
    return row_hash(hash_columns).alias("sale_print")


def _cast_column_range(first_column: str, last_column: str) -> list[Column]:
    columns = SALE_COLUMNS[
        SALE_COLUMNS.index(first_column) : SALE_COLUMNS.index(last_column) + 1
    ]
    return [typed(name) for name in columns]


def _extract_named_members(entity: Entity, raw: DataFrame) -> DataFrame:
    deduped_df = entity.first_rows(raw, *entity.details)
    return _strip_entity_prefix(
        entity, deduped_df.select(*sorted(deduped_df.columns, key=SALE_COLUMNS.index))
    )


def _strip_entity_prefix(entity: Entity, df: DataFrame) -> DataFrame:
    """Strip the entity prefix from all columns but its id: ``customer_email`` becomes ``email``."""
    prefix = f"{entity.name}_"
    return df.toDF(
        *(c if c == f"{prefix}id" else c.removeprefix(prefix) for c in df.columns)
    )
