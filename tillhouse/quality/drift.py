"""Detect dimension drift after a full refresh. Surrogate keys follow sort order and can change."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.lookup import Dimension
from tillhouse.plans import tables
from tillhouse.plans.star import MEMBER_COLUMNS, TABLE_SPECS
from tillhouse.session import run_concurrently
from tillhouse.storage.warehouse import Table, Warehouse

_MEMBER_KEY_COLUMNS = ["key_1", "key_2"]


def diff_dimensions(old: Warehouse, new: Warehouse) -> DataFrame:
    """Return one row per dimension member in either warehouse, with its change type.

    Members are matched on their natural key (the strings ``key_1`` and ``key_2``), not their
    surrogate key. Likewise, a foreign key has changed only if it references a different member.
    ``change_type`` is the first match among added, removed, changed, renumbered and same.
    """
    steps = (partial(_diff_dimension, old, new, table) for table in tables.DIMENSIONS)
    return reduce(DataFrame.union, run_concurrently(old.spark, *steps))


def _diff_dimension(old: Warehouse, new: Warehouse, table: Table) -> DataFrame:
    old_df = _read_dimension_members(old, table)
    new_df = _read_dimension_members(new, table)
    joined_df = old_df.alias("old").join(
        new_df.alias("new"), _MEMBER_KEY_COLUMNS, "full"
    )
    old_id, new_id = F.col("old.id"), F.col("new.id")

    in_both = old_id.isNotNull() & new_id.isNotNull()
    column_diffs = (
        F.when(in_both & ~F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}")), name)
        for name in sorted(set(old_df.columns) - {"id", *_MEMBER_KEY_COLUMNS})
    )
    changed_columns = F.concat_ws(",", *column_diffs)
    change_type = (
        F.when(old_id.isNull(), "added")
        .when(new_id.isNull(), "removed")
        .when(changed_columns != "", "changed")
        .when(old_id != new_id, "renumbered")
        .otherwise("same")
    )
    return joined_df.select(
        F.lit(table.name).alias("table_name"),
        *_MEMBER_KEY_COLUMNS,
        old_id.alias("old_id"),
        new_id.alias("new_id"),
        change_type.alias("change_type"),
        changed_columns.alias("changed_columns"),
    )


def _read_dimension_members(warehouse: Warehouse, table: Table) -> DataFrame:
    """Read each member's ``id``, natural key and attributes, with foreign keys as natural keys."""
    df = stored_df = warehouse.read(table)
    primary_key, *other_cols = stored_df.columns
    for parent_df in map(warehouse.read, TABLE_SPECS[table].needs):
        foreign_key = parent_df.columns[0]
        lookup_df = parent_df.select(
            foreign_key, F.struct(*MEMBER_COLUMNS[foreign_key]).alias("target")
        )
        df = Dimension.stored(lookup_df).attach_to(
            df, [foreign_key], keys_from=stored_df
        )
        df = df.withColumn(foreign_key, F.col("target")).drop("target")

    natural_key = MEMBER_COLUMNS.get(primary_key, (primary_key,))
    key_strings = [*(F.col(name).cast("string") for name in natural_key), F.lit("")]
    member_key_cols = (
        expr.alias(name) for name, expr in zip(_MEMBER_KEY_COLUMNS, key_strings)
    )
    return df.select(
        F.col(primary_key).alias("id"),
        *member_key_cols,
        *(c for c in other_cols if c not in natural_key),
    )
