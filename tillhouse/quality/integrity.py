"""Count key integrity violations in a stored star schema, since Parquet enforces no constraints."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.literals import literal_table
from tillhouse.plans import tables
from tillhouse.plans.entities import is_known
from tillhouse.storage.warehouse import Table, Warehouse

# Selects integrity report rows that need action. Gaps left by withdrawn sales are expected.
VIOLATION_CONDITION = (
    "orphan_rows + repeated_keys > 0 OR missing_numbers > 0 AND key_name <> 'sale_id'"
)

# Each table's primary key, followed by its foreign keys.
KEY_COLUMNS_BY_TABLE = {
    tables.DIM_PET_TYPE: ["pet_type_id"],
    tables.DIM_SELLER: ["seller_id"],
    tables.DIM_CUSTOMER: ["customer_id", "pet_type_id"],
    tables.DIM_CATEGORY: ["category_id"],
    tables.DIM_SUPPLIER: ["supplier_id"],
    tables.DIM_STORE: ["store_id"],
    tables.DIM_DATE: ["date_id"],
    tables.DIM_PRODUCT: ["product_id", "category_id", "supplier_id"],
    tables.FACT_SALES: [
        "sale_id",
        "date_id",
        "customer_id",
        "seller_id",
        "product_id",
        "store_id",
    ],
}

# These come from the sources. Every other key is a surrogate, and runs from 1 without gaps.
_NATURAL_KEYS = ("customer_id", "seller_id", "product_id")


def build_integrity_report(warehouse: Warehouse) -> DataFrame:
    """Return one row of key integrity metrics per star schema table.

    ``referring_rows`` counts rows in other tables that reference it, and ``orphan_rows`` those
    whose referenced key is missing. ``repeated_keys`` counts duplicate primary keys, and
    ``missing_numbers`` the gaps below the highest surrogate key. The last three should be 0.
    """
    key_usages = (
        warehouse.read(table)
        .unpivot([], key_cols, "key_name", "key")
        .withColumn("own", _has_key_name(key_cols[0]))
        for table, key_cols in KEY_COLUMNS_BY_TABLE.items()
    )
    return _summarize_key_usage(reduce(DataFrame.union, key_usages))


def build_integrity_report_from_list(restored_keys: DataFrame) -> DataFrame:
    """Build the same report as ``build_integrity_report`` from a key list restored from backups.

    Each row has a ``table_name``, its primary key in ``row_key`` and a column per foreign key. Rows
    from unknown tables, and foreign keys that do not belong to the row's table, are ignored.
    """

    def build_key_array(table: Table) -> Column:
        primary_key, *foreign_keys = KEY_COLUMNS_BY_TABLE[table]
        column_by_key = {primary_key: "row_key"} | {name: name for name in foreign_keys}
        key_structs = (
            F.struct(F.lit(name).alias("key_name"), F.col(column).alias("key"))
            for name, column in column_by_key.items()
        )
        return F.when(F.col("table_name") == table.name, F.array(*key_structs))

    key_usages = restored_keys.select(
        F.posexplode(F.coalesce(*map(build_key_array, KEY_COLUMNS_BY_TABLE)))
    )
    return _summarize_key_usage(key_usages.selectExpr("col.*", "pos = 0 AS own"))


def _summarize_key_usage(key_usages: DataFrame) -> DataFrame:
    """Aggregate one row per key occurrence into the report. ``own`` flags primary keys."""
    is_natural = F.col("key_name").isin(*_NATURAL_KEYS)
    is_reference = (
        ~F.col("own") & F.col("key").isNotNull() & (is_known("key") | ~is_natural)
    )
    key_counts = key_usages.groupBy("key_name", "key").agg(
        F.count_if("own").alias("rows"), F.count_if(is_reference).alias("referring")
    )
    surrogate_key = F.when(
        ~is_natural & (F.col("rows") > 0) & (F.col("key") > 0), F.col("key")
    )
    metrics = key_counts.groupBy("key_name").agg(
        F.sum("rows").alias("row_count"),
        F.sum("referring").alias("referring_rows"),
        F.sum(F.when(F.col("rows") == 0, F.col("referring"))).alias("orphan_rows"),
        F.count_if(F.col("rows") > 1).alias("repeated_keys"),
        (F.max(surrogate_key) - F.count(surrogate_key)).alias("missing_numbers"),
    )
    primary_keys = [
        (table.name, key_cols[0]) for table, key_cols in KEY_COLUMNS_BY_TABLE.items()
    ]
    all_tables = literal_table(
        key_usages.sparkSession, primary_keys, "table_name", "key_name"
    )
    report = all_tables.join(metrics, "key_name", "left").fillna(0)
    return report.select("table_name", *metrics.columns)


def _has_key_name(key_name: str) -> Column:
    return F.col("key_name") == key_name
