"""Profile the raw columns to assess data quality before relying on the downstream model."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.analyses.estimates import DISTINCT_PRECISION
from tillhouse.functions.literals import literal_table
from tillhouse.functions.parsing import PARSERS, typed
from tillhouse.functions.text import is_present
from tillhouse.operators.lookup import has_hot_key
from tillhouse.plans.entities import ENTITIES, Entity
from tillhouse.schema import TEXT_COLUMNS
from tillhouse.session import run_concurrently, shuffle_partitions
from tillhouse.storage.scratch import scratch_table

_DETAIL_COLUMNS = [
    (entity.name, name) for entity in ENTITIES for name in entity.details
]


def profile_columns(staged: DataFrame) -> DataFrame:
    """Compute blank counts, lengths and approximate distinct counts per text column in one scan."""
    cells = staged.select(
        F.posexplode(F.array(*TEXT_COLUMNS)).alias("place", "text")
    ).select(
        "place",
        F.length("text").alias("length"),
        F.when(is_present("text"), F.xxhash64("text")).alias("hash"),
    )
    length = F.col("length")
    sketch = F.hll_sketch_agg("hash", DISTINCT_PRECISION)
    profiles = cells.groupBy("place").agg(
        F.count_if(length.isNull()).alias("null_rows"),
        F.count_if(length == 0).alias("empty_rows"),
        F.min(F.when(length > 0, length)).alias("min_length"),
        F.max(F.when(length > 0, length)).alias("max_length"),
        F.hll_sketch_estimate(sketch).alias("distinct_estimate"),
    )
    column_lookup = literal_table(
        staged.sparkSession, enumerate(TEXT_COLUMNS), "place", "column_name"
    )
    profiles = column_lookup.join(profiles, "place", "left").drop("place")
    return profiles.fillna(0, ["null_rows", "empty_rows", "distinct_estimate"])


def count_cast_failures(staged: DataFrame) -> DataFrame:
    """Count blank, valid and invalid values per typed column, with the most frequent invalid value.

    Only invalid values are grouped individually, so the shuffle does not grow with the valid ones.
    """

    def classify_value(name: str) -> Column:
        has_value = is_present(name).alias("present")
        invalid_value = F.when(has_value & typed(name).isNull(), F.col(name)).alias(
            "invalid"
        )
        return F.struct(F.lit(name).alias("column_name"), has_value, invalid_value)

    cells = staged.select("source", F.inline(F.array(*map(classify_value, PARSERS))))
    counts = cells.groupBy(cells.columns).count()
    has_value = F.col("present")
    is_invalid = F.col("invalid").isNotNull()
    row_count = F.col("count")
    most_frequent_invalid = F.min(F.when(is_invalid, F.struct(-row_count, "invalid")))[
        "invalid"
    ]
    return counts.groupBy("source", "column_name").agg(
        F.sum(F.when(~has_value, row_count).otherwise(0)).alias("blank_rows"),
        F.sum(F.when(has_value & ~is_invalid, row_count).otherwise(0)).alias(
            "valid_rows"
        ),
        F.sum(F.when(is_invalid, row_count).otherwise(0)).alias("invalid_rows"),
        most_frequent_invalid.alias("commonest_invalid"),
    )


def check_functional_dependencies(staged: DataFrame) -> DataFrame:
    """Count the entity keys with conflicting values in each detail column, ignoring blanks.

    ``minority_rows`` is the fewest rows that would have to change for every key to have one value.
    """
    steps = (
        partial(_count_minority_rows, staged, entity, columns)
        for entity in ENTITIES
        for columns in _column_groups(entity)
    )
    minority_counts = reduce(
        DataFrame.union, run_concurrently(staged.sparkSession, *steps)
    )
    metrics = minority_counts.groupBy("detail").agg(
        F.count("*").alias("key_count"),
        F.count_if(F.col("minority") > 0).alias("conflicting_keys"),
        F.sum("minority").alias("minority_rows"),
    )
    indexed_details = ((index, *detail) for index, detail in enumerate(_DETAIL_COLUMNS))
    column_lookup = literal_table(
        staged.sparkSession, indexed_details, "detail", "entity", "column_name"
    )
    return column_lookup.join(metrics, "detail", "left").drop("detail").fillna(0)


def _column_groups(entity: Entity) -> list[list[str]]:
    """Split text from typed columns, so a price change does not shuffle all the text again."""
    typed_cols = [name for name in entity.details if name in PARSERS]
    text_cols = [name for name in entity.details if name not in PARSERS]
    return [columns for columns in (text_cols, typed_cols) if columns]


def _count_minority_rows(
    staged: DataFrame, entity: Entity, columns: list[str]
) -> DataFrame:
    """Count rows that differ from the most frequent value (``minority``) per key and ``detail``.

    Most rows of an entity are identical, so they are pre-aggregated into distinct versions. These
    are repartitioned by key before unpivoting, except hot keys with too many versions for one task.
    """
    entity_rows = entity.mentions(staged, *entity.details)
    versions = scratch_table(entity_rows.groupBy(*entity.key, *columns).count())
    is_hot_key = has_hot_key(versions, entity.key)
    # Set the partition count explicitly: sizing by bytes before the unpivot would give too few.
    num_partitions = shuffle_partitions(staged.sparkSession)
    regular_values = _unpivot_details(
        versions.where(~is_hot_key).repartition(num_partitions, *entity.key),
        entity,
        columns,
    )
    skewed_values = _unpivot_details(versions.where(is_hot_key), entity, columns)
    return _count_minority_rows_by_sort(regular_values, entity).union(
        _count_minority_rows_skewed(skewed_values, entity)
    )


def _count_minority_rows_by_sort(values: DataFrame, entity: Entity) -> DataFrame:
    """Count minority rows with one sort; two aggregations would hold four hash tables per task."""
    key_window = Window.partitionBy(*entity.key, "detail")
    ordered_window = key_window.orderBy("value")
    same_value_window = ordered_window.rangeBetween(
        Window.currentRow, Window.currentRow
    )
    value_counts = values.withColumns(
        {
            "rows": F.sum("count").over(same_value_window),
            "place": F.row_number().over(ordered_window),
        }
    )
    minority_counts = value_counts.withColumn(
        "minority", F.sum("count").over(key_window) - F.max("rows").over(key_window)
    )
    return minority_counts.where("place = 1").select("detail", "minority")


def _count_minority_rows_skewed(values: DataFrame, entity: Entity) -> DataFrame:
    """Count minority rows for hot keys, shuffling by value to spread each key across partitions."""
    group_cols = [*entity.key, "detail"]
    value_counts = values.groupBy(*group_cols, "value").agg(
        F.sum("count").alias("rows")
    )
    minority_counts = value_counts.groupBy(group_cols).agg(
        (F.sum("rows") - F.max("rows")).alias("minority")
    )
    return minority_counts.select("detail", "minority")


def _unpivot_details(
    versions: DataFrame, entity: Entity, columns: list[str]
) -> DataFrame:
    stack_args = ", ".join(
        f"{_DETAIL_COLUMNS.index((entity.name, name))}, {name}" for name in columns
    )
    stack_expr = f"stack({len(columns)}, {stack_args}) AS (detail, value)"
    return versions.selectExpr(*entity.key, "count", stack_expr).where(
        is_present("value")
    )
