"""Build the eight report tables.

Each report is returned in its storage order. Ranks are computed on unrounded values, descending
with nulls last; ties share a rank and leave a gap. Entity reports exclude sales that do not
reference that entity, so their totals can be lower than the fact table's.
"""

from collections.abc import Callable, Collection
from functools import partial
from itertools import chain
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import PERIOD_ROLLUP_KEY
from tillhouse.functions.money import mean_to_cents, round_to_cents
from tillhouse.functions.text import category_label, country_label, full_name
from tillhouse.operators.ordering import with_descending_rank
from tillhouse.plans import tables
from tillhouse.plans.entities import CUSTOMER, PRODUCT, STORE, SUPPLIER, Entity
from tillhouse.plans.model import MEASURES, SalesModel, sum_columns
from tillhouse.session import run_concurrently
from tillhouse.storage.warehouse import Table

Stored = TypeVar("Stored")

# The dimension attributes required by each entity's reports.
PRODUCT_DETAILS = (
    "product_name",
    "product_category",
    "product_rating",
    "product_reviews",
)
CUSTOMER_DETAILS = ("customer_first_name", "customer_last_name", "customer_country")
STORE_DETAILS = ("store_id", "store_name", "store_city", "store_country")
SUPPLIER_DETAILS = ("supplier_id", "supplier_name", "supplier_country")


def product_report_columns() -> list[Column | str]:
    """Return the product report columns, derived from product totals and ``PRODUCT_DETAILS``."""
    return [
        "product_id",
        "product_name",
        category_label(),
        _total_revenue(),
        F.col("units").alias("total_quantity"),
        round_to_cents(rating_or_zero()).alias("avg_rating"),
        reviews_or_zero().alias("total_reviews"),
    ]


def quality_report_columns() -> list[Column | str]:
    """Return the quality report columns, derived from product totals and ``PRODUCT_DETAILS``."""
    return [
        "product_id",
        "product_name",
        category_label(),
        rating_or_zero().alias("rating"),
        reviews_or_zero().alias("reviews"),
        F.col("orders").alias("sales_count"),
        _total_revenue(),
    ]


def customer_report_columns() -> list[Column | str]:
    """Return the customer report columns, derived from customer totals and ``CUSTOMER_DETAILS``."""
    name = full_name("customer_first_name", "customer_last_name").alias("customer_name")
    return [
        "customer_id",
        name,
        country_label("customer_country"),
        *_order_metric_columns(),
    ]


def store_report_columns() -> list[Column | str]:
    """Return the store report columns, derived from store totals and ``STORE_DETAILS``."""
    city = F.col("store_city").alias("city")
    return [
        "store_id",
        "store_name",
        city,
        country_label("store_country"),
        *_order_metric_columns(),
    ]


def supplier_report_columns() -> list[Column | str]:
    """Return the supplier report columns, from ``aggregate_by_supplier`` and ``SUPPLIER_DETAILS``."""
    return [
        "supplier_id",
        "supplier_name",
        country_label("supplier_country"),
        _total_revenue(),
        mean_to_cents(F.col("list_value"), F.col("listed_orders")).alias(
            "avg_item_price"
        ),
        "product_count",
    ]


def time_report_columns() -> list[Column | str]:
    """Return the time report columns, derived from ``aggregate_by_period``."""
    period_type = F.when(F.col("month") == PERIOD_ROLLUP_KEY, "yearly").otherwise(
        "monthly"
    )
    return [
        "year",
        "month",
        period_type.alias("period_type"),
        *_order_metric_columns("avg_order_value"),
    ]


def rating_or_zero() -> Column:
    """Return the product rating, replacing null with 0."""
    return F.coalesce("product_rating", F.lit(0))


def reviews_or_zero() -> Column:
    """Return the product review count, replacing null with 0."""
    return F.coalesce("product_reviews", F.lit(0))


def aggregate_by_supplier(model: SalesModel, *attributes: str) -> DataFrame:
    """Return the totals and ``attributes`` of each supplier with a sale.

    Sales are attributed to the supplier on the product's first row, regardless of the supplier on
    the sale itself. ``list_value`` is the sum of the product's list price over ``listed_orders``.
    """
    join_keys = model.key(SUPPLIER)
    price = F.col("product_price")
    orders = F.col("orders")
    totals_df = (
        model.sold(PRODUCT, "product_price", *join_keys)
        .groupBy(join_keys)
        .agg(
            F.count("*").alias("product_count"),
            F.sum("revenue").alias("revenue"),
            F.sum(price * orders).alias("list_value"),
            F.sum(F.when(price.isNotNull(), orders)).alias("listed_orders"),
        )
    )
    return totals_df.join(model.describe(SUPPLIER, *attributes), join_keys)


def aggregate_by_period(monthly_df: DataFrame) -> DataFrame:
    """Return unrounded monthly totals, plus yearly rollups with ``month`` set to 0."""
    periods_df = monthly_df.withColumn(
        "month", F.explode(F.array("month", F.lit(PERIOD_ROLLUP_KEY)))
    )
    return periods_df.groupBy("year", "month").agg(*sum_columns(*MEASURES))


def sales_by_product(model: SalesModel) -> DataFrame:
    """Return revenue, units and rating per product sold, ranked by revenue."""
    return _rank_by_revenue(
        model.sold(PRODUCT, *PRODUCT_DETAILS), "product_id", product_report_columns()
    )


def sales_by_customer(model: SalesModel) -> DataFrame:
    """Return orders, revenue and average basket per customer with a sale, ranked by revenue."""
    return _rank_by_revenue(
        model.sold(CUSTOMER, *CUSTOMER_DETAILS),
        "customer_id",
        customer_report_columns(),
    )


def sales_by_store(model: SalesModel) -> DataFrame:
    """Return orders, revenue and average basket per store with a sale, ranked by revenue."""
    return _rank_by_revenue(
        model.sold(STORE, *STORE_DETAILS), "store_id", store_report_columns()
    )


def sales_by_supplier(model: SalesModel) -> DataFrame:
    """Return revenue, sales-weighted item price and product count per supplier, ranked by revenue."""
    return _rank_by_revenue(
        aggregate_by_supplier(model, *SUPPLIER_DETAILS),
        "supplier_id",
        supplier_report_columns(),
    )


def sales_by_time(model: SalesModel) -> DataFrame:
    """Return orders, revenue and average order value by month and by year, across all sales."""
    return (
        aggregate_by_period(model.month_totals())
        .select(*time_report_columns())
        .orderBy("year", "month")
    )


def customers_by_country(model: SalesModel) -> DataFrame:
    """Aggregate purchasing customers and their orders by country, ranked by customer count.

    Countries are grouped by raw value before labelling, so null, '' and a literal
    ``Unknown`` produce three separate rows.
    """
    grouped = model.sold(CUSTOMER, "customer_country").groupBy("customer_country")
    totals_df = grouped.agg(
        F.count("*").alias("customer_count"), *sum_columns(*_ORDER_MEASURES)
    )
    ranked_df = with_descending_rank(
        totals_df, "country_rank", "customer_count", ["customer_country"]
    )
    return ranked_df.select(
        country_label("customer_country"),
        "customer_count",
        *_order_metric_columns(),
        "country_rank"
    )


def suppliers_by_country(model: SalesModel) -> DataFrame:
    """Aggregate suppliers, products sold and revenue by raw supplier country, ranked by revenue."""
    grouped = aggregate_by_supplier(model, "supplier_country").groupBy(
        "supplier_country"
    )
    totals_df = grouped.agg(
        F.count("*").alias("supplier_count"), *sum_columns("product_count", "revenue")
    )
    return with_descending_rank(
        totals_df, "country_rank", "revenue", ["supplier_country"]
    ).select(
        country_label("supplier_country").alias("supplier_country"),
        "supplier_count",
        "product_count",
        _total_revenue(),
        "country_rank",
    )


def product_quality(model: SalesModel) -> DataFrame:
    """Return rating, review count and sales totals per product sold, ranked by rating."""
    report_df = model.sold(PRODUCT, *PRODUCT_DETAILS).select(*quality_report_columns())
    return with_descending_rank(report_df, "rating_rank", "rating", ["product_id"])


def build_all(
    model: SalesModel,
    write_report: Callable[[Table, DataFrame], Stored],
    target_tables: Collection[Table] = tables.REPORTS,
) -> list[Stored]:
    """Build and write reports concurrently, computing shared entity totals only once."""
    spark = model.inputs()[0].sparkSession
    shared_attributes = {
        PRODUCT: (*PRODUCT_DETAILS, "product_price", *model.key(SUPPLIER)),
        CUSTOMER: CUSTOMER_DETAILS,
    }

    def build_report(table: Table) -> Stored:
        return write_report(table, BUILDERS[table](model))

    def build_entity_reports(entity: Entity | None) -> list[Stored]:
        entity_reports = [
            table for table in REPORTS_BY_ENTITY[entity] if table in target_tables
        ]
        if entity and entity_reports:
            model.keep_sold(entity, *shared_attributes[entity])
        return run_concurrently(
            spark, *(partial(build_report, table) for table in entity_reports)
        )

    results = run_concurrently(
        spark, *(partial(build_entity_reports, entity) for entity in REPORTS_BY_ENTITY)
    )
    return list(chain.from_iterable(results))


BUILDERS: dict[Table, Callable[[SalesModel], DataFrame]] = {
    tables.SALES_BY_PRODUCT: sales_by_product,
    tables.SALES_BY_CUSTOMER: sales_by_customer,
    tables.CUSTOMERS_BY_COUNTRY: customers_by_country,
    tables.SALES_BY_TIME: sales_by_time,
    tables.SALES_BY_STORE: sales_by_store,
    tables.SALES_BY_SUPPLIER: sales_by_supplier,
    tables.SUPPLIERS_BY_COUNTRY: suppliers_by_country,
    tables.PRODUCT_QUALITY: product_quality,
}

# Reports grouped by the entity whose totals they share. Those under ``None`` are independent.
REPORTS_BY_ENTITY: dict[Entity | None, tuple[Table, ...]] = {
    PRODUCT: (
        tables.SALES_BY_PRODUCT,
        tables.PRODUCT_QUALITY,
        tables.SALES_BY_SUPPLIER,
        tables.SUPPLIERS_BY_COUNTRY,
    ),
    CUSTOMER: (tables.SALES_BY_CUSTOMER, tables.CUSTOMERS_BY_COUNTRY),
    None: (tables.SALES_BY_TIME, tables.SALES_BY_STORE),
}

_ORDER_MEASURES = ("orders", "priced_orders", "revenue")


def _rank_by_revenue(df: DataFrame, key: str, columns: list[Column | str]) -> DataFrame:
    report_df = df.select(*columns, "revenue")
    return with_descending_rank(report_df, "revenue_rank", "revenue", [key]).drop(
        "revenue"
    )


def _total_revenue() -> Column:
    return round_to_cents("revenue").alias("total_revenue")


def _order_metric_columns(mean_alias: str = "avg_basket") -> list[Column]:
    mean = mean_to_cents(F.col("revenue"), F.col("priced_orders"))
    return [
        F.col("orders").alias("total_orders"),
        _total_revenue(),
        mean.alias(mean_alias),
    ]
