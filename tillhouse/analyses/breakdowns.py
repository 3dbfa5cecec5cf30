"""Sales breakdowns by category, location, seller and pet type."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import PERIOD_ROLLUP_KEY, sale_year
from tillhouse.functions.money import safe_divide
from tillhouse.functions.text import (
    ROLLUP_LABEL,
    category_label,
    country_label,
    full_name,
)
from tillhouse.operators.lookup import Dimension
from tillhouse.operators.ordering import with_descending_rank
from tillhouse.plans.entities import CUSTOMER, PRODUCT, SELLER, STORE, is_known
from tillhouse.plans.model import SalesModel, sale_measures, sum_columns
from tillhouse.storage.scratch import checkpoint


def revenue_by_category(model: SalesModel) -> DataFrame:
    """Return product count, orders, units, revenue and revenue share per category."""
    categories_df = (
        model.sold(PRODUCT, "product_category")
        .groupBy(category_label())
        .agg(
            F.count("*").alias("product_count"),
            F.sum("orders").alias("total_orders"),
            F.sum("units").alias("total_quantity"),
            *sum_columns("revenue"),
        )
    )
    categories_df = checkpoint(categories_df)
    total_revenue = categories_df.agg(F.sum("revenue")).scalar()
    return categories_df.withColumn(
        "revenue_share", safe_divide(F.col("revenue"), total_revenue)
    )


def sales_by_city_country(model: SalesModel) -> DataFrame:
    """Roll up store count, orders, revenue and revenue share by store city, country and total."""
    stores_df = model.sold(STORE, "store_city", "store_country").select(
        country_label("store_country"),
        F.col("store_city").alias("city"),
        "orders",
        "revenue",
    )
    grain = F.when(F.grouping("country") == 1, "total").when(
        F.grouping("city") == 1, "country"
    )
    rollup_df = stores_df.rollup("country", "city").agg(
        grain.otherwise("city").alias("grain"),
        F.count("*").alias("store_count"),
        *sum_columns("orders", "revenue"),
    )
    rollup_df = checkpoint(rollup_df)
    total_revenue = (
        rollup_df.where(F.col("grain") == "total").select("revenue").scalar()
    )
    return rollup_df.fillna(ROLLUP_LABEL, ["country", "city"]).select(
        "grain",
        "country",
        "city",
        "store_count",
        F.col("orders").alias("total_orders"),
        "revenue",
        safe_divide(F.col("revenue"), total_revenue).alias("revenue_share"),
    )


def sales_by_seller(model: SalesModel) -> DataFrame:
    """Return orders, distinct customers and revenue per seller, ranked by revenue."""
    seller_customer_df = model.sales.groupBy("seller_id", "customer_id").agg(
        *sale_measures()
    )
    totals_df = seller_customer_df.groupBy("seller_id").agg(
        _count_known_customers(), *sum_columns("orders", "priced_orders", "revenue")
    )
    sellers_df = model.describe(
        SELLER, "seller_first_name", "seller_last_name", "seller_country"
    )
    report_df = totals_df.join(sellers_df, "seller_id").select(
        "seller_id",
        full_name("seller_first_name", "seller_last_name").alias("seller_name"),
        country_label("seller_country"),
        F.col("orders").alias("total_orders"),
        "customer_count",
        "revenue",
        safe_divide(F.col("revenue"), F.col("priced_orders")).alias("avg_basket"),
    )
    return with_descending_rank(report_df, "revenue_rank", "revenue", ["seller_id"])


def sales_by_pet_type(model: SalesModel) -> DataFrame:
    """Return distinct customers, orders and revenue per customer pet type and product category."""
    pet_dim = (
        model.describe(CUSTOMER, "customer_pet_type")
        .dropna()
        .toDF("customer_id", "pet_type")
    )
    category_dim = model.describe(PRODUCT, "product_category").select(
        "product_id", category_label()
    )
    pet_dim, category_dim = Dimension.each_of(pet_dim, category_dim)
    sales_df = model.sales.select(
        "customer_id", "product_id", "total_price", "quantity"
    )
    enriched_df = category_dim.attach_to(sales_df, ["product_id"], "inner")
    enriched_df = pet_dim.attach_to(
        enriched_df, ["customer_id"], "inner", keys_from=sales_df
    )
    per_customer_df = enriched_df.groupBy(
        "pet_type", "category_name", "customer_id"
    ).agg(*sale_measures())
    totals_df = per_customer_df.groupBy("pet_type", "category_name").agg(
        _count_known_customers(),
        F.sum("orders").alias("total_orders"),
        *sum_columns("revenue"),
    )
    pet_type_orders = F.sum("total_orders").over(Window.partitionBy("pet_type"))
    return totals_df.withColumn(
        "order_share", safe_divide(F.col("total_orders"), pet_type_orders)
    )


def sales_cube(model: SalesModel) -> DataFrame:
    """Build a cube of orders, exact distinct customers and revenue by year, category and country.

    ``rolled_up`` is a bitmask of the rolled-up dimensions: 4 for year, 2 for category and 1 for
    store country. Sales are pre-aggregated to one row per customer and cell, which bounds skew:
    no customer has more rows than the cube. Repartitioning by customer lets the 8x expansion be
    aggregated within each partition, so the expanded rows are never shuffled.
    """
    category_dim, country_dim = Dimension.each_of(
        model.describe(PRODUCT, "product_category"),
        model.describe(STORE, "store_country"),
    )
    enriched_df = country_dim.attach_to(model.sales, model.key(STORE))
    enriched_df = category_dim.attach_to(
        enriched_df, ["product_id"], keys_from=model.sales
    )
    base_grain_df = enriched_df.groupBy(
        sale_year(), category_label(), country_label("store_country"), "customer_id"
    ).agg(*sale_measures())

    def build_grouping_column(name: str, bit: int, rollup_value: int | str) -> Column:
        is_rolled_up = F.col("rolled_up").bitwiseAND(bit) != 0
        return (
            F.when(is_rolled_up, F.lit(rollup_value)).otherwise(F.col(name)).alias(name)
        )

    grouping_ids = F.explode(F.sequence(F.lit(0), F.lit(7)))
    expanded_df = base_grain_df.repartition("customer_id").withColumn(
        "rolled_up", grouping_ids
    )
    per_customer_df = expanded_df.groupBy(
        "rolled_up",
        build_grouping_column("year", 4, PERIOD_ROLLUP_KEY),
        build_grouping_column("category_name", 2, ROLLUP_LABEL),
        build_grouping_column("country", 1, ROLLUP_LABEL),
        "customer_id",
    ).agg(*sum_columns("orders", "revenue"))
    return per_customer_df.groupBy("rolled_up", "year", "category_name", "country").agg(
        F.sum("orders").alias("total_orders"),
        _count_known_customers(),
        *sum_columns("revenue"),
    )


def _count_known_customers() -> Column:
    """Count distinct known customers, assuming each group already has one row per customer."""
    return F.count_if(is_known("customer_id")).alias("customer_count")
