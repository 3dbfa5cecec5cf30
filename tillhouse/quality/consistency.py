"""Consistency checks for sale totals and supplier attribution."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.parsing import typed
from tillhouse.functions.rows import evaluate_once
from tillhouse.functions.text import is_present
from tillhouse.operators.lookup import join_dimension
from tillhouse.plans.entities import PRODUCT, SUPPLIER, extract_sales
from tillhouse.plans.model import sale_measures
from tillhouse.storage.scratch import checkpoint

# Rounding difference allowed between a recorded total and price times quantity.
PRICE_TOLERANCE = Decimal("0.01")


def summarize_price_mismatches(staged: DataFrame) -> DataFrame:
    """Summarize differences between each row's total and its price times quantity by seller key."""
    price_diff = evaluate_once(
        F.col("total_price") - F.col("product_price") * F.col("quantity"), "gap"
    )
    checked_sales = (
        extract_sales(staged, typed("product_price"))
        .select("seller_id", price_diff)
        .dropna()
    )
    return checked_sales.groupBy("seller_id").agg(
        F.count("*").alias("checked_sales"),
        F.count_if(F.col("gap") < -PRICE_TOLERANCE).alias("under_sales"),
        F.count_if(F.col("gap") > PRICE_TOLERANCE).alias("over_sales"),
        F.sum("gap").alias("net_gap"),
    )


def compare_supplier_attribution(staged: DataFrame) -> DataFrame:
    """Compare the sales attributed to each supplier in the reports and in the source rows.

    Reports credit a sale to the supplier on its product's first row, regardless of who supplied it.
    """
    sales = extract_sales(staged, *map(typed, SUPPLIER.key))
    totals = sales.groupBy("product_id", *SUPPLIER.key).agg(*sale_measures())
    totals = checkpoint(totals.select("product_id", *SUPPLIER.key, "orders", "revenue"))
    credited_suppliers = PRODUCT.first_rows(staged, *SUPPLIER.key)
    totals = join_dimension(
        totals,
        credited_suppliers.toDF("product_id", "credit_name", "credit_city"),
        ["product_id"],
    )

    def build_attribution(is_credited: bool, name_col: str, city_col: str) -> Column:
        supplier_cols = (
            F.col(name_col).alias("supplier_name"),
            F.col(city_col).alias("city"),
        )
        return F.struct(F.lit(is_credited).alias("credited"), *supplier_cols)

    same_name = F.col("credit_name") == F.col("supplier_name")
    same_supplier = (
        same_name & (F.col("credit_city") == F.col("supplier_city"))
    ).alias("agrees")
    attributions = F.inline(
        F.array(
            build_attribution(True, "credit_name", "credit_city"),
            build_attribution(False, *SUPPLIER.key),
        )
    )
    attributed_totals = totals.select(
        attributions, same_supplier, "orders", "revenue"
    ).where(is_present("supplier_name"))

    is_credited = F.col("credited")
    orders = F.col("orders")
    revenue = F.col("revenue")
    return attributed_totals.groupBy("supplier_name", "city").agg(
        F.sum(F.when(is_credited, orders).otherwise(0)).alias("credited_sales"),
        F.sum(F.when(is_credited, revenue)).alias("credited_revenue"),
        F.sum(F.when(~is_credited, orders).otherwise(0)).alias("named_sales"),
        F.sum(F.when(~is_credited, revenue)).alias("named_revenue"),
        F.sum(F.when(is_credited & F.col("agrees"), orders).otherwise(0)).alias(
            "agreeing_sales"
        ),
    )
