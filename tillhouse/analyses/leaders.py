"""Top-N rankings. Ties are broken by the lower id, so results are deterministic.

No ranking sorts a full report: each task contributes only its local top N. Where the ranking
depends only on sales, attributes are looked up for the top N alone, so the rest are not shuffled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import sale_year
from tillhouse.functions.text import category_label
from tillhouse.plans import marts
from tillhouse.plans.entities import CUSTOMER, PRODUCT, STORE, Entity, is_known
from tillhouse.plans.model import SalesModel, sale_measures
from tillhouse.storage.scratch import checkpoint


def top_products_by_revenue(model: SalesModel, count: int = 10) -> DataFrame:
    """Return the top rows of the product report by revenue."""
    top_df = _top_entities_by_measure(
        model, PRODUCT, "revenue", count, marts.PRODUCT_DETAILS
    )
    return _top_n_with_revenue_rank(
        top_df, "product_id", count, marts.product_report_columns()
    )


def top_products_by_quantity(model: SalesModel, count: int = 10) -> DataFrame:
    """Return the products with the most units sold, net of returns."""
    top_df = _top_entities_by_measure(
        model, PRODUCT, "units", count, ("product_name", "product_category")
    )
    return _top_n(
        top_df.where("units IS NOT NULL"), F.desc("units"), "product_id", count
    ).select(
        "product_id",
        "product_name",
        category_label(),
        F.col("units").alias("total_quantity"),
        F.col("orders").alias("sales_count"),
        "revenue",
    )


def top_customers(model: SalesModel, count: int = 10) -> DataFrame:
    """Return the top rows of the customer report by revenue."""
    top_df = _top_entities_by_measure(
        model, CUSTOMER, "revenue", count, marts.CUSTOMER_DETAILS
    )
    return _top_n_with_revenue_rank(
        top_df, "customer_id", count, marts.customer_report_columns()
    )


def top_stores(model: SalesModel, count: int = 5) -> DataFrame:
    """Return the top rows of the store report by revenue."""
    stores = model.sold(STORE, *marts.STORE_DETAILS)
    return _top_n_with_revenue_rank(
        stores, "store_id", count, marts.store_report_columns()
    )


def top_suppliers(model: SalesModel, count: int = 5) -> DataFrame:
    """Return the top rows of the supplier report by revenue."""
    suppliers = marts.aggregate_by_supplier(model, *marts.SUPPLIER_DETAILS)
    return _top_n_with_revenue_rank(
        suppliers, "supplier_id", count, marts.supplier_report_columns()
    )


def highest_rated(model: SalesModel, count: int = 10) -> DataFrame:
    """Return the top rows of the quality report by rating."""
    top_df = _top_n(_quality_report_rows(model), F.desc("rating"), "product_id", count)
    return top_df.withColumn("rating_rank", _rank_within_top_n(F.desc("rating")))


def lowest_rated(model: SalesModel, count: int = 10) -> DataFrame:
    """Return the lowest-rated sold products. Unrated products are excluded, not treated as 0."""
    rated = model.sold(PRODUCT, *marts.PRODUCT_DETAILS).where(
        "product_rating IS NOT NULL"
    )
    return _top_n(
        rated.select(*marts.quality_report_columns()),
        F.asc("rating"),
        "product_id",
        count,
    )


def most_reviewed(model: SalesModel, count: int = 10) -> DataFrame:
    """Return the sold products with the most reviews."""
    return _top_n(_quality_report_rows(model), F.desc("reviews"), "product_id", count)


def top_products_per_category(model: SalesModel, count: int = 10) -> DataFrame:
    """Return the top products by revenue for each category and year, including ties.

    The rank limit is applied in every task before the shuffle, so a large category stays cheap.
    """
    yearly = model.sales.groupBy(sale_year(), "product_id").agg(*sale_measures())
    products = model.describe(PRODUCT, "product_name", "product_category")
    enriched = yearly.where("revenue IS NOT NULL").join(products, "product_id")
    enriched = enriched.select(
        "year", category_label(), "product_id", "product_name", "revenue"
    )
    rank = F.rank().over(
        Window.partitionBy("year", "category_name").orderBy(F.desc("revenue"))
    )
    top_df = enriched.withColumn("revenue_rank", rank).where(
        F.col("revenue_rank") <= count
    )
    return top_df.withColumn("revenue_rank", F.col("revenue_rank").cast("long"))


def _top_entities_by_measure(
    model: SalesModel,
    entity: Entity,
    measure: str,
    count: int,
    attributes: tuple[str, ...],
) -> DataFrame:
    """Return totals and attributes for the top ``count`` known entities by ``measure``."""
    (key,) = model.key(entity)
    known_totals = model.totals(entity).where(is_known(key))
    top_df = checkpoint(_top_n(known_totals, F.desc_nulls_last(measure), key, count))
    # Unlike a join, a filter on the key is pushed below the first-row deduplication.
    in_top_n = F.col(key).isin([row[key] for row in top_df.collect()])
    return (
        model.describe(entity, *attributes)
        .where(in_top_n)
        .join(F.broadcast(top_df), key)
    )


def _quality_report_rows(model: SalesModel) -> DataFrame:
    return model.sold(PRODUCT, *marts.PRODUCT_DETAILS).select(
        *marts.quality_report_columns()
    )


def _top_n_with_revenue_rank(
    rows: DataFrame, key: str, count: int, columns: list[Column | str]
) -> DataFrame:
    order = F.desc_nulls_last("revenue")
    return _top_n(rows, order, key, count).select(
        *columns, _rank_within_top_n(order).alias("revenue_rank")
    )


def _top_n(rows: DataFrame, order: Column, key: str, count: int) -> DataFrame:
    return rows.orderBy(order, key).limit(count)


def _rank_within_top_n(order: Column) -> Column:
    """Rank a small top-N result. All higher rows are in it, so this equals the global rank."""
    return F.rank().over(Window.orderBy(order)).cast("long")
