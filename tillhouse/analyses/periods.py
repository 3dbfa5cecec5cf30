"""Revenue over time.

Sales are aggregated by day or month first, so window size is bounded by the number of periods.
Frames use calendar ranges, not row offsets: a period without sales is a gap and is never skipped.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import PERIOD_ROLLUP_KEY, sale_month, sale_year
from tillhouse.functions.money import safe_divide
from tillhouse.functions.text import category_label
from tillhouse.plans.entities import PRODUCT, STORE, is_known
from tillhouse.plans.marts import aggregate_by_period
from tillhouse.plans.model import SalesModel, sale_measures, sum_columns
from tillhouse.storage.scratch import checkpoint

MONTHS_PER_YEAR = 12


def revenue_mom(model: SalesModel) -> DataFrame:
    """Compare each month's revenue with the previous calendar month."""
    months = model.sales.groupBy(F.trunc("sale_date", "month").alias("start"))
    months = months.agg(F.struct(F.sum("total_price").alias("revenue")).alias("now"))
    pairs = _with_previous_period(months, "start", F.add_months("start", 1)).where(
        "now IS NOT NULL"
    )
    pairs = pairs.select(
        "start", "now.revenue", F.col("before.revenue").alias("previous_revenue")
    )
    return pairs.select(
        F.year("start").alias("year"),
        F.month("start").alias("month"),
        "revenue",
        "previous_revenue",
        (F.col("revenue") - F.col("previous_revenue")).alias("revenue_change"),
        _growth_rate("previous_revenue"),
    )


def revenue_yoy(model: SalesModel) -> DataFrame:
    """Compare monthly and annual revenue with the prior year, and add year-to-date revenue."""
    prior_year_window = Window.partitionBy("month").orderBy("year").rangeBetween(-1, -1)
    is_year_rollup = F.col("month") == PERIOD_ROLLUP_KEY
    ytd_window = Window.partitionBy("year", is_year_rollup).orderBy("month")
    periods = aggregate_by_period(model.month_totals()).select(
        "year", "month", "revenue"
    )
    compared = periods.withColumn(
        "prior_year_revenue", F.max("revenue").over(prior_year_window)
    )
    return compared.select(
        "*",
        _growth_rate("prior_year_revenue"),
        F.sum("revenue").over(ytd_window).alias("revenue_to_date"),
    )


def like_for_like_sales(model: SalesModel) -> DataFrame:
    """Compare monthly revenue with the prior year, using only stores with sales in both periods.

    Unlike plain year-over-year growth, this excludes store openings and closures.
    """
    prior_year_window = (
        Window.partitionBy(*STORE.key, "month").orderBy("year").rangeBetween(-1, -1)
    )
    stores = model.store_totals(sale_year(), sale_month()).select(
        "*",
        F.count("*").over(prior_year_window).alias("traded_before"),
        F.max("revenue").over(prior_year_window).alias("prior_year_revenue"),
    )
    months = stores.where("traded_before > 0").groupBy("year", "month")
    months = months.agg(
        F.count("*").alias("store_count"), *sum_columns("revenue", "prior_year_revenue")
    )
    return months.select("*", _growth_rate("prior_year_revenue"))


def revenue_bridge(model: SalesModel) -> DataFrame:
    """Split each category's year-over-year revenue change into four effects that sum exactly to it.

    The effects are new products, lost products and, for products sold in both years, the change in
    order count (at the prior average order value) and the change in average order value. Returns
    a row for each category with sales in either year, from the second year of data to the last.
    """
    priced_sales = model.sales.where(
        F.col("total_price").isNotNull() & is_known("product_id")
    )
    yearly = checkpoint(
        priced_sales.groupBy("product_id", sale_year()).agg(*sale_measures())
    )
    first_year, last_year = yearly.agg(F.min("year"), F.max("year")).first()
    yearly = yearly.withColumn("now", F.struct("orders", "revenue"))
    products = _with_previous_period(yearly, "year", F.col("year") + 1, "product_id")
    products = products.where(
        (F.col("year") > first_year) & (F.col("year") <= last_year)
    )
    products = products.join(model.describe(PRODUCT, "product_category"), "product_id")

    current, prior = F.col("now"), F.col("before")
    volume_effect = F.round(
        (current["orders"] - prior["orders"]) * prior["revenue"] / prior["orders"], 6
    )
    components = {
        "prior_year_revenue": prior["revenue"],
        "new_products": F.when(prior.isNull(), current["revenue"]),
        "lost_products": F.when(current.isNull(), -prior["revenue"]),
        "order_count_effect": volume_effect,
        "order_value_effect": current["revenue"] - prior["revenue"] - volume_effect,
        "revenue": current["revenue"],
    }
    return products.groupBy("year", category_label()).agg(
        *(
            F.coalesce(F.sum(amount), F.lit(0)).alias(name)
            for name, amount in components.items()
        )
    )


def category_seasonality(model: SalesModel) -> DataFrame:
    """Compute each category's seasonal index: month-of-year revenue over its monthly average."""
    monthly = model.sales.groupBy("product_id", sale_month()).agg(*sale_measures())
    enriched = monthly.join(model.describe(PRODUCT, "product_category"), "product_id")
    totals = enriched.groupBy(category_label(), "month").agg(
        *sum_columns("orders", "revenue")
    )
    by_month = F.map_from_entries(
        F.collect_list(F.struct("month", F.struct("orders", "revenue")))
    )
    categories = totals.groupBy("category_name").agg(
        by_month.alias("sold"), F.sum("revenue").alias("all")
    )
    all_months = categories.withColumn(
        "month", F.explode(F.sequence(F.lit(1), F.lit(MONTHS_PER_YEAR)))
    )
    measures = F.try_element_at("sold", F.col("month"))
    revenue = F.coalesce(measures["revenue"], F.lit(0))
    return all_months.select(
        "category_name",
        "month",
        F.coalesce(measures["orders"], F.lit(0)).alias("total_orders"),
        revenue.alias("revenue"),
        safe_divide(revenue * MONTHS_PER_YEAR, F.col("all")).alias("seasonal_index"),
    )


def store_rolling_revenue(model: SalesModel) -> DataFrame:
    """Compute daily, rolling 7- and 28-day, and year-to-date revenue per store and trading day."""
    daily = model.store_totals("sale_date")
    date_window = Window.partitionBy(*STORE.key).orderBy(F.unix_date("sale_date"))
    ytd_window = Window.partitionBy(*STORE.key, F.year("sale_date")).orderBy(
        "sale_date"
    )
    return daily.select(
        "store_name",
        F.col("store_city").alias("city"),
        "sale_date",
        F.col("revenue").alias("day_revenue"),
        F.sum("revenue").over(date_window.rangeBetween(-6, 0)).alias("revenue_7d"),
        F.sum("revenue").over(date_window.rangeBetween(-27, 0)).alias("revenue_28d"),
        F.sum("revenue").over(ytd_window).alias("revenue_to_date"),
    )


def _with_previous_period(
    totals: DataFrame, period: str, next_period: Column, *key: str
) -> DataFrame:
    """Pair each period's measures (``now``) with the previous ones (``before``); both are nullable.

    Each row is exploded into its own period and ``next_period``. A self-join would be equivalent,
    but Spark would scan the sales once for each side.
    """
    exploded = totals.withColumn("is_earlier", F.explode(F.lit([False, True])))
    is_earlier = F.col("is_earlier")
    target_period = (
        F.when(is_earlier, next_period).otherwise(F.col(period)).alias(period)
    )
    return exploded.groupBy(*key, target_period).agg(
        F.any_value(F.when(~is_earlier, F.col("now")), True).alias("now"),
        F.any_value(F.when(is_earlier, F.col("now")), True).alias("before"),
    )


def _growth_rate(earlier: str) -> Column:
    """Compute growth relative to ``abs(earlier)``, so an increase from a loss is positive."""
    return safe_divide(F.col("revenue") - F.col(earlier), F.abs(earlier)).alias(
        "change_ratio"
    )
