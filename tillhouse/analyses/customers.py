"""Customer behaviour analyses: RFM scores, cohort retention and purchase gaps.

Sales are aggregated per customer and day or month before any window function. This bounds skew:
even the hot key shared by all walk-in customers has at most one row per calendar period.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import safe_divide
from tillhouse.operators.ordering import with_running_total
from tillhouse.plans.entities import is_known
from tillhouse.plans.model import SalesModel, sum_columns
from tillhouse.storage.scratch import checkpoint

SCORE_LEVELS = 5


def customer_activity(model: SalesModel) -> DataFrame:
    """Return checkpointed ``recency_days``, ``total_orders`` and ``spending`` per known customer.

    Recency is relative to the latest sale date overall, including sales to unknown customers.
    """
    customers_df = model.sales.groupBy("customer_id").agg(
        F.max("sale_date").alias("last_sale"),
        F.count("*").alias("total_orders"),
        F.coalesce(F.sum("total_price"), F.lit(0)).alias("spending"),
    )
    customers_df = checkpoint(
        customers_df.withColumn("last_sale", F.unix_date("last_sale"))
    )
    latest_sale_day = customers_df.agg(F.max("last_sale")).first()[0] or 0
    recency = (latest_sale_day - F.col("last_sale")).alias("recency_days")
    return customers_df.where(is_known("customer_id")).select(
        "customer_id", recency, "total_orders", "spending"
    )


def customer_rfm_scores(model: SalesModel) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and spending.

    Scores are quintiles based on the fraction of customers with a strictly worse value, so ties
    get the same score. Exact thresholds are computed from the cumulative counts of distinct
    values. Customers are then compared with the thresholds, which avoids sorting or shuffling them.
    """
    activity_df = customer_activity(model)
    metrics = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("total_orders"),
        "spending_score": F.col("spending"),
    }
    unpivoted_df = activity_df.select(
        F.posexplode(F.array(*metrics.values())).alias("measure", "merit")
    )
    cumulative_df = with_running_total(
        unpivoted_df.groupBy("measure", "merit").count(),
        "through",
        "count",
        ["measure", "merit"],
    )
    customer_count = F.lit(max(activity_df.count(), 1)).cast("long")
    count_below = F.col("through") - F.col("count") - F.col("measure") * customer_count
    quintile = F.call_function("div", count_below * SCORE_LEVELS, customer_count) + 1
    thresholds = sorted(
        cumulative_df.groupBy("measure", quintile).agg(F.min("merit")).collect()
    )

    def build_score_column(index: int, metric: Column) -> Column:
        score_col = F.lit(1)
        for metric_index, score, threshold in thresholds:
            if metric_index == index:
                score_col = F.when(metric >= threshold, score).otherwise(score_col)
        return score_col

    return activity_df.withColumns(
        {
            name: build_score_column(index, metric)
            for index, (name, metric) in enumerate(metrics.items())
        }
    )


def customer_cohort_retention(model: SalesModel) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first purchase month."""
    known_sales_df = model.sales.where(is_known("customer_id"))
    by_customer_month = known_sales_df.groupBy(
        "customer_id", F.trunc("sale_date", "month").alias("month")
    )
    activity_df = by_customer_month.agg(
        F.sum("total_price").alias("revenue")
    ).withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    cohort_age = (
        F.months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    cohorts_df = activity_df.groupBy("cohort_month", cohort_age).agg(
        F.count("*").alias("active_customers"), *sum_columns("revenue")
    )
    # The whole cohort is active in its first month, so the maximum equals the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohorts_df.select(
        "cohort_month",
        "months_since",
        "active_customers",
        cohort_size.alias("cohort_size"),
        safe_divide(F.col("active_customers"), cohort_size).alias("retention"),
        "revenue",
    )


def customer_purchase_gaps(model: SalesModel) -> DataFrame:
    """Return the median, maximum and latest gap in days between purchases per repeat customer."""
    purchase_dates_df = (
        model.sales.where(is_known("customer_id"))
        .select("customer_id", "sale_date")
        .distinct()
    )
    previous_date = F.lag("sale_date").over(
        Window.partitionBy("customer_id").orderBy("sale_date")
    )
    gaps_df = purchase_dates_df.withColumn(
        "gap", F.datediff("sale_date", previous_date)
    ).where("gap IS NOT NULL")
    return gaps_df.groupBy("customer_id").agg(
        (F.count("*") + 1).alias("purchase_days"),
        F.max("sale_date").alias("last_sale_date"),
        F.median("gap").alias("median_gap"),
        F.max("gap").alias("max_gap"),
        F.max_by("gap", "sale_date").alias("last_gap"),
    )
