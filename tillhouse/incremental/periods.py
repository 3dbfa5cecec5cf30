"""Incremental maintenance of the time report, including late-arriving sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.incremental.messages import deduplicate_new_messages
from tillhouse.plans.entities import extract_sales
from tillhouse.plans.marts import time_report_columns, aggregate_by_period
from tillhouse.plans.model import sum_columns, aggregate_by_month
from tillhouse.storage.warehouse import Table, Warehouse

# Stores exact sums alongside the rounded metrics, so that rounding errors do not accumulate.
TIME_REPORT = Table("live", "time_report", key=("year", "month"))
# Messages already applied to the report.
TIME_REPORT_MESSAGES = Table("live", "time_report_messages")

_SUM_COLUMNS = ("orders", "priced_orders", "revenue", "added_orders")


def store_time_report(warehouse: Warehouse, staged: DataFrame) -> None:
    """Initialize the report from the staged sales and clear the log of applied messages."""
    totals = aggregate_by_period(aggregate_by_month(extract_sales(staged)))
    totals = totals.withColumn("added_orders", F.lit(0).cast("long"))
    report_part = warehouse.write(
        TIME_REPORT, totals.select(*time_report_columns(), *_SUM_COLUMNS)
    )
    warehouse.publish(replace=[report_part], withdraw=[TIME_REPORT_MESSAGES])


def add_late_sales(warehouse: Warehouse, feed: DataFrame) -> None:
    """Add each new message's sale to its month and year totals, rewriting only those periods."""
    applied = (
        warehouse.read(TIME_REPORT_MESSAGES)
        if warehouse.has(TIME_REPORT_MESSAGES)
        else None
    )
    sales = extract_sales(feed, "message_id")
    sales = sales.select("message_id", "sale_date", "total_price", "quantity")
    messages_part = warehouse.write(
        TIME_REPORT_MESSAGES, deduplicate_new_messages(sales, applied)
    )

    period_keys = list(TIME_REPORT.key)
    increments = aggregate_by_period(aggregate_by_month(warehouse.scan(messages_part)))
    increments = increments.withColumn("added_orders", F.col("orders"))
    combined = increments.select(
        *period_keys, *_SUM_COLUMNS, F.lit(True).alias("touched")
    ).union(
        warehouse.read(TIME_REPORT).select(*period_keys, *_SUM_COLUMNS, F.lit(False))
    )
    totals = combined.groupBy(period_keys).agg(
        *sum_columns(*_SUM_COLUMNS), F.bool_or("touched").alias("touched")
    )
    report_part = warehouse.write(
        TIME_REPORT,
        totals.where("touched").select(*time_report_columns(), *_SUM_COLUMNS),
    )
    warehouse.add(messages_part, report_part)


def current_time_report(warehouse: Warehouse) -> DataFrame:
    """Return the report, including the number of orders that the feed added to each period."""
    metrics = ("total_orders", "added_orders", "total_revenue", "avg_order_value")
    return warehouse.read(TIME_REPORT).select("year", "month", "period_type", *metrics)
