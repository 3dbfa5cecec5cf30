"""Reconcile rows from staging through to the reports."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.parsing import matches_date_format, typed
from tillhouse.functions.text import is_present
from tillhouse.plans.entities import PRODUCT, is_known, sale_value_columns
from tillhouse.schema import SALE_COLUMNS, SOURCE_A, SOURCE_B, TEXT_COLUMNS
from tillhouse.storage.warehouse import Table

UNDATED_ROWS = Table("audit", "undated_rows")

# Columns reported for each duplicate group: enough to locate its rows in the source.
_DUPLICATE_REPORT_COLUMNS = (
    "sale_date",
    "sale_customer_id",
    "sale_product_id",
    "sale_total_price",
)


def count_rows_by_source(staging: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each source, with 0 for an empty source."""
    counts = (
        df.select(F.lit(source).alias("source"), F.count("*").alias("row_count"))
        for source, df in staging.items()
    )
    return reduce(DataFrame.union, counts)


def reconcile_stages(staged: DataFrame) -> DataFrame:
    """Return the row count and revenue that each stage retains and drops from its input."""
    grouped_sales = staged.select(*sale_value_columns()).groupBy(
        "product_id",
        F.col("sale_date").isNotNull().alias("dated"),
        is_known("customer_id").alias("has_customer"),
        F.col("store_name").isNotNull().alias("has_store"),
    )
    totals = grouped_sales.agg(
        F.count("*").alias("rows"), F.sum("total_price").alias("amount")
    )
    totals = totals.join(
        PRODUCT.first_rows(staged, "supplier_name"), "product_id", "left"
    )

    all_rows, has_date = F.lit(True), F.col("dated")
    stage_filters = {
        "staged": (all_rows, all_rows),
        "fact": (all_rows, has_date),
        "product_reports": (has_date, is_known("product_id")),
        "customer_reports": (has_date, F.col("has_customer")),
        "store_report": (has_date, F.col("has_store")),
        "supplier_reports": (has_date, is_present("supplier_name")),
    }

    def sum_metrics(prefix: str, condition: Column) -> list[Column]:
        sums = {
            name: F.sum(F.when(condition, F.col(name))) for name in ("rows", "amount")
        }
        return [
            F.coalesce(total, F.lit(0)).alias(f"{prefix}_{name}")
            for name, total in sums.items()
        ]

    stages = (
        F.struct(
            F.lit(stage).alias("stage"),
            *sum_metrics("kept", input_filter & output_filter),
            *sum_metrics("lost", input_filter & ~output_filter),
        )
        for stage, (input_filter, output_filter) in stage_filters.items()
    )
    return totals.agg(F.array(*stages).alias("stages")).select(F.inline("stages"))


def invalid_date_reason() -> Column:
    """Return the rejection reason for a raw ``sale_date`` that is known to be invalid."""
    return (
        F.when(~is_present("sale_date"), "blank")
        .when(matches_date_format("sale_date"), "no_such_day")
        .otherwise("bad_format")
        .alias("reason")
    )


def find_undated_rows(staged: DataFrame) -> DataFrame:
    """Return full rows the fact table rejects for an invalid date, with the reason, for repair."""
    undated = staged.where(typed("sale_date").isNull())
    return undated.select("source", invalid_date_reason(), *SALE_COLUMNS)


def find_duplicate_rows(staged: DataFrame) -> DataFrame:
    """Return each group of rows identical in all fifty columns, with its row count per source.

    Blanks are normalized to source B's representation before comparison. Unreported columns are
    hashed into a single SHA-256 digest, which greatly reduces the shuffle size.
    """
    coalesce_exprs = {name: f"coalesce({name}, '')" for name in TEXT_COLUMNS}
    hash_inputs = [
        expr
        for name, expr in coalesce_exprs.items()
        if name not in _DUPLICATE_REPORT_COLUMNS
    ]
    # The byte 0xFF never occurs in valid UTF-8, so it is an unambiguous field delimiter.
    concat_expr = f"concat_ws(CAST(X'FF' AS STRING), {', '.join(hash_inputs)})"
    hashed_rows = staged.selectExpr(
        "source",
        "coalesce(id, 0) AS id",
        *(f"{coalesce_exprs[name]} AS {name}" for name in _DUPLICATE_REPORT_COLUMNS),
        f"unhex(sha2(CAST({concat_expr} AS BINARY), 256)) AS digest",
    )
    group_counts = hashed_rows.groupBy("id", *_DUPLICATE_REPORT_COLUMNS, "digest").agg(
        F.count_if(F.col("source") == SOURCE_A).alias("copies_a"),
        F.count_if(F.col("source") == SOURCE_B).alias("copies_b"),
    )
    return group_counts.where("copies_a + copies_b > 1").drop("digest")
