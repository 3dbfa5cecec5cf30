"""Product-level sales analyses."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import sale_year
from tillhouse.functions.money import mean_to_cents, safe_divide
from tillhouse.functions.parsing import to_date
from tillhouse.operators.cooccurrence import find_frequent_pairs, collect_group_items
from tillhouse.operators.lookup import Dimension
from tillhouse.operators.ordering import with_rank, with_running_total
from tillhouse.plans.entities import PRODUCT, STORE, SUPPLIER, is_known
from tillhouse.plans.model import SalesModel, sale_measures
from tillhouse.session import run_concurrently
from tillhouse.storage.scratch import checkpoint

# A product gets the first class whose threshold exceeds the cumulative revenue percentage before it.
ABC_THRESHOLDS = {"A": 80, "B": 95, "C": 100}


def rating_sales_corr(model: SalesModel) -> DataFrame:
    """Compute the Pearson correlation of rating with sales count and units, for rated products."""
    rated = model.sold(PRODUCT, "product_rating").where("product_rating IS NOT NULL")
    return rated.agg(
        F.count("*").alias("product_count"),
        _correlation("product_rating", "orders").alias("corr_sales"),
        _correlation("product_rating", "units").alias("corr_quantity"),
    )


def supplier_avg_price_unweighted(model: SalesModel) -> DataFrame:
    """Compute each supplier's mean list price, counting every product once, sold or not."""
    key = model.key(SUPPLIER)
    price_stats = (
        model.describe(PRODUCT, "product_price", *key)
        .groupBy(key)
        .agg(
            F.count("*").alias("product_count"),
            F.count("product_price").alias("priced_products"),
            mean_to_cents(F.sum("product_price"), F.count("product_price")).alias(
                "avg_price"
            ),
        )
    )
    return model.named(SUPPLIER, price_stats).select(
        "supplier_name",
        F.col("supplier_city").alias("city"),
        "product_count",
        "priced_products",
        "avg_price",
    )


def product_rank_changes(model: SalesModel) -> DataFrame:
    """Compute each product's annual revenue rank and the places gained since the prior year.

    A year is too large for a single task, so all years are ranked globally and each year's
    ranks are then offset by the row count of the preceding years.
    """
    known_sales = model.sales.where(is_known("product_id"))
    yearly = known_sales.groupBy(sale_year(), "product_id").agg(
        F.sum("total_price").alias("revenue")
    )
    yearly = checkpoint(yearly).withColumn("shortfall", -F.col("revenue"))
    global_ranks = with_rank(
        yearly, "place", ["year", "shortfall"], ["product_id"], keys_from=yearly
    )

    year_counts = dict(sorted(yearly.groupBy("year").count().collect()))
    year_offsets = F.map_from_arrays(
        F.lit(list(year_counts)).cast("array<int>"),
        F.lit([0, *accumulate(year_counts.values())][:-1]).cast("array<long>"),
    )
    rank = (F.col("place") - year_offsets[F.col("year")]).alias("revenue_rank")
    ranked = global_ranks.select("year", "product_id", "revenue", rank)

    prior_year_window = (
        Window.partitionBy("product_id").orderBy("year").rangeBetween(-1, -1)
    )
    compared = ranked.withColumn(
        "previous_rank", F.max("revenue_rank").over(prior_year_window)
    )
    return compared.withColumn(
        "places_gained", F.col("previous_rank") - F.col("revenue_rank")
    )


def product_abc_classes(model: SalesModel) -> DataFrame:
    """Assign ABC classes to products with positive revenue by cumulative share, highest first."""
    products = model.totals(PRODUCT).where(
        is_known("product_id") & (F.col("revenue") > 0)
    )
    products = checkpoint(products.select("product_id", "revenue"))
    total = F.lit(products.agg(F.sum("revenue")).first()[0] or 0)
    products = products.withColumn("shortfall", -F.col("revenue"))
    cumulative = with_running_total(
        products, "through", "revenue", ["shortfall", "product_id"], keys_from=products
    )
    preceding_total = F.col("through") - F.col("revenue")
    classes = (
        F.when(preceding_total * 100 < total * limit, name)
        for name, limit in ABC_THRESHOLDS.items()
    )
    return cumulative.select(
        "product_id",
        "revenue",
        safe_divide(F.col("through"), total).alias("cumulative_share"),
        F.coalesce(*classes).alias("abc_class"),
    )


def products_bought_together(model: SalesModel, min_baskets: int = 3) -> DataFrame:
    """Find frequently co-purchased product pairs, with lift and confidence in both directions.

    A basket is the set of known products that one known customer bought in one store on one day.
    """
    basket_key = ["customer_id", *model.key(STORE), "sale_date"]
    known_sales = model.sales.where(is_known("customer_id") & is_known("product_id"))
    baskets = collect_group_items(
        known_sales.select(*basket_key, "product_id").dropna(), basket_key, "product_id"
    )
    items = baskets.others.select("product_id").union(
        baskets.small.select(F.explode("items"))
    )
    frequent_items = (
        items.groupBy("product_id").count().where(F.col("count") >= min_baskets)
    )
    basket_counts = Dimension.of(frequent_items)
    candidates = basket_counts.attach_to(baskets.others, ["product_id"], "inner").drop(
        "count"
    )
    pairs, total_baskets = run_concurrently(
        items.sparkSession,
        lambda: checkpoint(
            find_frequent_pairs(
                checkpoint(candidates),
                basket_key,
                "product_id",
                min_baskets,
                small=baskets.small,
            )
        ),
        baskets.keys.count,
    )
    pairs = pairs.toDF("product_a", "product_b", "pair_baskets")
    pair_stats = pairs
    for side in ("a", "b"):
        counts = basket_counts.renamed(f"product_{side}", f"baskets_{side}")
        pair_stats = counts.attach_to(pair_stats, [f"product_{side}"], keys_from=pairs)
    count_ab, count_a, count_b = (
        F.col(name).cast("double")
        for name in ("pair_baskets", "baskets_a", "baskets_b")
    )
    return pair_stats.select(
        *pairs.columns,
        (count_ab / count_a).alias("confidence_a"),
        (count_ab / count_b).alias("confidence_b"),
        (count_ab * total_baskets / (count_a * count_b)).alias("lift"),
    )


def sales_outside_shelf_life(model: SalesModel) -> DataFrame:
    """Find products sold before their release date or after their expiry date, with counts."""
    shelf_lives = model.describe(
        PRODUCT, "product_release_date", "product_expiry_date"
    ).select(
        "product_id",
        to_date("product_release_date").alias("release_date"),
        to_date("product_expiry_date").alias("expiry_date"),
    )
    daily = model.sales.groupBy("product_id", "sale_date").agg(*sale_measures())
    is_early = F.col("sale_date") < F.col("release_date")
    is_expired = F.col("sale_date") > F.col("expiry_date")
    products = (
        daily.join(shelf_lives, "product_id")
        .groupBy(*shelf_lives.columns)
        .agg(
            F.sum("orders").alias("sales_count"),
            F.sum(F.when(is_early, F.col("orders")).otherwise(0)).alias("early_sales"),
            F.sum(F.when(is_expired, F.col("orders")).otherwise(0)).alias(
                "expired_sales"
            ),
            F.sum(F.when(is_early | is_expired, F.col("revenue"))).alias(
                "flagged_revenue"
            ),
        )
    )
    return products.where("early_sales + expired_sales > 0")


def product_returns(model: SalesModel) -> DataFrame:
    """Compute return metrics per product, which the net totals in the reports hide.

    A return is a sale with a negative quantity. The rating is included to compare the two signals.
    """
    quantity = F.col("quantity")
    totals = model.sales.groupBy("product_id").agg(
        F.sum(F.greatest(quantity, F.lit(0))).alias("units_sold"),
        (-F.sum(F.least(quantity, F.lit(0)))).alias("units_returned"),
        F.coalesce(-F.sum(F.when(quantity < 0, F.col("total_price"))), F.lit(0)).alias(
            "refunded"
        ),
    )
    products = model.describe(PRODUCT, "product_name", "product_rating")
    return totals.join(products, "product_id").select(
        "product_id",
        "product_name",
        F.col("product_rating").alias("rating"),
        *totals.columns[1:],
        safe_divide(F.col("units_returned"), F.col("units_sold")).alias("return_rate"),
    )


def _correlation(x: str, y: str) -> Column:
    """Return the Pearson correlation, or null if either column is constant over non-null pairs.

    Constants are detected with min and max, as rounding can leave their variance slightly above 0.
    """
    both_present = F.col(x).isNotNull() & F.col(y).isNotNull()
    xs = F.when(both_present, F.col(x))
    ys = F.when(both_present, F.col(y))
    both_vary = (F.min(xs) < F.max(xs)) & (F.min(ys) < F.max(ys))
    denominator = F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x))
    return F.when(both_vary, F.try_divide(F.regr_sxy(y, x), denominator))
