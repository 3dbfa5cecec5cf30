"""Approximate aggregations using mergeable sketches, so shuffle size does not grow with sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import PERIOD_ROLLUP_KEY, sale_month, sale_year
from tillhouse.functions.text import category_label
from tillhouse.operators.lookup import join_dimension
from tillhouse.plans.entities import PRODUCT, is_known
from tillhouse.plans.model import SalesModel

# 2^14 HyperLogLog registers give a standard error of 0.8%.
DISTINCT_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
HEAVY_HITTER_MIN_SHARE = 0.005


def approx_distinct_customers(model: SalesModel) -> DataFrame:
    """Estimate distinct customers per category by month, by year (month 0) and overall (year 0).

    Only the monthly sketches are built from sales rows; longer periods merge those sketches.
    """
    categories_df = model.describe(PRODUCT, "product_category").select(
        "product_id", category_label()
    )
    sales_df = join_dimension(
        model.sales.where(is_known("customer_id")),
        categories_df,
        ["product_id"],
        "inner",
    )
    monthly_df = sales_df.groupBy("category_name", sale_year(), sale_month()).agg(
        F.count("*").alias("orders"),
        F.hll_sketch_agg("customer_id", DISTINCT_PRECISION).alias("buyers"),
    )
    group_cols = ["category_name", "year", "month"]
    rollup_df = monthly_df.groupingSets(
        [group_cols, group_cols[:2], group_cols[:1]], *group_cols
    ).agg(
        F.sum("orders").alias("total_orders"),
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("customer_estimate"),
    )
    return rollup_df.fillna(PERIOD_ROLLUP_KEY, ["year", "month"])


def approx_order_value_quantiles(model: SalesModel) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order value by month and by year."""
    priced_sales_df = model.sales.where("total_price IS NOT NULL").select(
        sale_year(),
        F.explode(F.array(sale_month(), F.lit(PERIOD_ROLLUP_KEY))).alias("month"),
        F.col("total_price").cast("double"),
    )
    quantiles_df = priced_sales_df.groupBy("year", "month").agg(
        F.count("*").alias("priced_orders"),
        F.percentile_approx(
            "total_price", list(QUANTILES.values()), QUANTILE_ACCURACY
        ).alias("at"),
    )
    quantile_cols = (
        F.get("at", index).alias(name) for index, name in enumerate(QUANTILES)
    )
    return quantiles_df.select("year", "month", "priced_orders", *quantile_cols)


def approx_heavy_products(
    model: SalesModel, min_share: float = HEAVY_HITTER_MIN_SHARE
) -> DataFrame:
    """Find heavy hitters: products with at least ``min_share`` of a year's sales.

    False positives are possible, but none has a share below ``min_share / 2``. A frequent-items
    sketch with k counters has an error below 3.5 / k of the year's sales. With 20 / min_share
    counters, that is less than the margin on either side of the threshold used here.
    """
    top_k = F.expr(
        f"approx_top_k(product_id, {round(2 / min_share)}, {round(20 / min_share)})"
    )
    known_sales_df = model.sales.where(is_known("product_id"))
    yearly_df = known_sales_df.groupBy(sale_year()).agg(
        F.count("*").alias("year_sales"), top_k.alias("top")
    )
    top_product_cols = F.inline("top").alias("product_id", "sales_estimate")
    candidates_df = yearly_df.select("year", top_product_cols, "year_sales")
    return candidates_df.where(
        F.col("sales_estimate") >= F.col("year_sales") * min_share * 0.75
    )
