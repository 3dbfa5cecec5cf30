"""Read the eight stored reports with a common schema."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.ordering import with_row_number
from tillhouse.plans import tables
from tillhouse.session import run_concurrently
from tillhouse.storage.warehouse import Table, Warehouse

# Default row limit per report. Reports without an entry are listed in full.
TOP_N_BY_REPORT = {
    tables.SALES_BY_PRODUCT: 10,
    tables.SALES_BY_CUSTOMER: 10,
    tables.PRODUCT_QUALITY: 10,
    tables.SALES_BY_STORE: 5,
    tables.SALES_BY_SUPPLIER: 5,
}

_LABEL_COLUMNS = (
    "product_name",
    "customer_name",
    "store_name",
    "supplier_name",
    "period_type",
)
# Maps each common column to its data type and aliases. The first name found in a report is used.
_COMMON_COLUMNS = {
    "member_id": (
        "int",
        ("product_id", "customer_id", "store_id", "supplier_id", "period"),
    ),
    "label": ("string", (*_LABEL_COLUMNS, "country", "supplier_country")),
    "report_rank": ("long", ("revenue_rank", "country_rank", "rating_rank")),
    "category_name": ("string", ()),
    "total_orders": ("long", ("sales_count",)),
    "total_quantity": ("long", ()),
    "customer_count": ("long", ()),
    "supplier_count": ("long", ()),
    "product_count": ("long", ()),
    "total_revenue": ("double", ()),
    "avg_amount": ("double", ("avg_basket", "avg_order_value", "avg_item_price")),
}
_SORT_COLUMNS = ("report_rank", "member_id", "label", "total_revenue")


def union_reports(warehouse: Warehouse) -> DataFrame:
    """Union all reports, tagging each row with its ``table_name``. Missing columns are null.

    A period's ``member_id`` is ``year * 100 + month``.
    """
    return reduce(
        DataFrame.union,
        (_read_normalized_report(warehouse, table) for table in tables.REPORTS),
    )


def get_top_report_rows(
    warehouse: Warehouse, limits: Mapping[Table, int] = TOP_N_BY_REPORT
) -> DataFrame:
    """Return each report's top rows, ordered by rank or period, with a 1-based ``position``."""

    def get_top_rows(table: Table) -> DataFrame:
        report_df = _read_normalized_report(warehouse, table)
        sort_order = list(map(F.asc_nulls_last, _SORT_COLUMNS))
        if table not in limits:
            return with_row_number(report_df, "position", _SORT_COLUMNS)
        position = F.row_number().over(
            Window.partitionBy("table_name").orderBy(sort_order)
        )
        return (
            report_df.orderBy(sort_order)
            .limit(limits[table])
            .withColumn("position", position)
        )

    report_dfs = run_concurrently(
        warehouse.spark, *(partial(get_top_rows, table) for table in tables.REPORTS)
    )
    return reduce(DataFrame.unionByName, report_dfs)


def _read_normalized_report(warehouse: Warehouse, table: Table) -> DataFrame:
    df = warehouse.read(table)
    if table == tables.SALES_BY_TIME:
        df = df.withColumn("period", F.col("year") * 100 + F.col("month"))

    def resolve_column(name: str, data_type: str, aliases: tuple[str, ...]) -> Column:
        matches = (F.col(alias) for alias in (name, *aliases) if alias in df.columns)
        return next(matches, F.lit(None)).cast(data_type).alias(name)

    columns = (resolve_column(name, *spec) for name, spec in _COMMON_COLUMNS.items())
    return df.select(F.lit(table.name).alias("table_name"), *columns)
