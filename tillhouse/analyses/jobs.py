"""Entry points that run each analysis directly on staging tables, without building a star schema.

If ``warehouse_dir`` is given, they read the star schema stored there instead of the staging tables.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analyses import (
    breakdowns,
    customers,
    estimates,
    leaders,
    periods,
    products,
)
from tillhouse.functions.money import cast_decimals_to_double
from tillhouse.plans.model import open_model


def top_products_by_revenue(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the top 10 products by revenue."""
    return cast_decimals_to_double(
        leaders.top_products_by_revenue(open_model(spark, data_dir, warehouse_dir))
    )


def top_products_by_quantity(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the top 10 products by units sold."""
    return cast_decimals_to_double(
        leaders.top_products_by_quantity(open_model(spark, data_dir, warehouse_dir))
    )


def top_customers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the top 10 customers by spending."""
    return cast_decimals_to_double(
        leaders.top_customers(open_model(spark, data_dir, warehouse_dir))
    )


def top_stores(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the top 5 stores by revenue."""
    return cast_decimals_to_double(
        leaders.top_stores(open_model(spark, data_dir, warehouse_dir))
    )


def top_suppliers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the top 5 suppliers by product revenue."""
    return cast_decimals_to_double(
        leaders.top_suppliers(open_model(spark, data_dir, warehouse_dir))
    )


def highest_rated(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the 10 highest-rated products that have sales."""
    return cast_decimals_to_double(
        leaders.highest_rated(open_model(spark, data_dir, warehouse_dir))
    )


def lowest_rated(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the 10 lowest-rated products that have sales."""
    return cast_decimals_to_double(
        leaders.lowest_rated(open_model(spark, data_dir, warehouse_dir))
    )


def most_reviewed(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the 10 most-reviewed products that have sales."""
    return cast_decimals_to_double(
        leaders.most_reviewed(open_model(spark, data_dir, warehouse_dir))
    )


def top_products_per_category(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the top 10 products by revenue per category and year, including ties."""
    return cast_decimals_to_double(
        leaders.top_products_per_category(open_model(spark, data_dir, warehouse_dir))
    )


def revenue_mom(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare revenue month over month."""
    return cast_decimals_to_double(
        periods.revenue_mom(open_model(spark, data_dir, warehouse_dir))
    )


def revenue_yoy(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare revenue year over year, including year-to-date totals."""
    return cast_decimals_to_double(
        periods.revenue_yoy(open_model(spark, data_dir, warehouse_dir))
    )


def like_for_like_sales(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare revenue year over year, excluding the effect of store openings and closures."""
    return cast_decimals_to_double(
        periods.like_for_like_sales(open_model(spark, data_dir, warehouse_dir))
    )


def revenue_bridge(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Decompose each category's yearly revenue change by assortment, order count and order value."""
    return cast_decimals_to_double(
        periods.revenue_bridge(open_model(spark, data_dir, warehouse_dir))
    )


def category_seasonality(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute monthly seasonality per category."""
    return cast_decimals_to_double(
        periods.category_seasonality(open_model(spark, data_dir, warehouse_dir))
    )


def store_rolling_revenue(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute daily, rolling and year-to-date revenue per store."""
    return cast_decimals_to_double(
        periods.store_rolling_revenue(open_model(spark, data_dir, warehouse_dir))
    )


def revenue_by_category(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate revenue by product category."""
    return cast_decimals_to_double(
        breakdowns.revenue_by_category(open_model(spark, data_dir, warehouse_dir))
    )


def sales_by_city_country(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate sales by store city and country."""
    return cast_decimals_to_double(
        breakdowns.sales_by_city_country(open_model(spark, data_dir, warehouse_dir))
    )


def sales_by_seller(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rank sellers by revenue."""
    return cast_decimals_to_double(
        breakdowns.sales_by_seller(open_model(spark, data_dir, warehouse_dir))
    )


def sales_by_pet_type(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate sales by customer pet type and product category."""
    return cast_decimals_to_double(
        breakdowns.sales_by_pet_type(open_model(spark, data_dir, warehouse_dir))
    )


def sales_cube(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate sales by every combination of year, category and store country."""
    return cast_decimals_to_double(
        breakdowns.sales_cube(open_model(spark, data_dir, warehouse_dir))
    )


def customer_rfm_scores(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Score customers on recency, frequency and spending."""
    return cast_decimals_to_double(
        customers.customer_rfm_scores(open_model(spark, data_dir, warehouse_dir))
    )


def customer_cohort_retention(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute retention for monthly customer cohorts."""
    model = open_model(spark, data_dir, warehouse_dir)
    return cast_decimals_to_double(customers.customer_cohort_retention(model))


def customer_purchase_gaps(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute the days between purchases for repeat customers."""
    return cast_decimals_to_double(
        customers.customer_purchase_gaps(open_model(spark, data_dir, warehouse_dir))
    )


def rating_sales_corr(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute the correlation between product ratings and sales."""
    return cast_decimals_to_double(
        products.rating_sales_corr(open_model(spark, data_dir, warehouse_dir))
    )


def supplier_avg_price_unweighted(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute the unweighted mean list price per supplier."""
    model = open_model(spark, data_dir, warehouse_dir)
    return cast_decimals_to_double(products.supplier_avg_price_unweighted(model))


def product_rank_changes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute year-over-year changes in product revenue rank."""
    return cast_decimals_to_double(
        products.product_rank_changes(open_model(spark, data_dir, warehouse_dir))
    )


def product_abc_classes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Assign products to ABC classes by revenue contribution."""
    return cast_decimals_to_double(
        products.product_abc_classes(open_model(spark, data_dir, warehouse_dir))
    )


def products_bought_together(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find product pairs purchased on the same visit."""
    return cast_decimals_to_double(
        products.products_bought_together(open_model(spark, data_dir, warehouse_dir))
    )


def sales_outside_shelf_life(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find products sold before release or after expiry."""
    return cast_decimals_to_double(
        products.sales_outside_shelf_life(open_model(spark, data_dir, warehouse_dir))
    )


def product_returns(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Summarise returns per product."""
    return cast_decimals_to_double(
        products.product_returns(open_model(spark, data_dir, warehouse_dir))
    )


def approx_distinct_customers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate distinct customers per category and period."""
    model = open_model(spark, data_dir, warehouse_dir)
    return cast_decimals_to_double(estimates.approx_distinct_customers(model))


def approx_order_value_quantiles(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate order value percentiles per period."""
    model = open_model(spark, data_dir, warehouse_dir)
    return cast_decimals_to_double(estimates.approx_order_value_quantiles(model))


def approx_heavy_products(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find heavy hitters: products with a large share of a year's sales."""
    return cast_decimals_to_double(
        estimates.approx_heavy_products(open_model(spark, data_dir, warehouse_dir))
    )
