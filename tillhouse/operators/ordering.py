"""Global row numbers, ranks and running totals without a single-partition window.

A small sample gives boundaries that split the sort keys into ranges of roughly equal size. One
aggregation over the ranges gives each its starting offset. The rows are then shuffled once, one
range per partition, and a local window computes the result. The boundaries affect only partition
balance, never the result, and they are literals in the plan, so task retries are deterministic.

The output is sorted within and across partitions and can be written without another sort.

Sorting is always ascending with nulls last; negate a numeric column to sort descending.
``tiebreakers`` sort rows that are equal in ``order``, and allow a skewed value to be split across
several ranges.

The input is read more than once, so it is checkpointed first. To skip the checkpoint, pass
``keys_from``: stored or checkpointed data with the same sort columns, row for row. Only those
columns are read from it, and ``rows`` is then computed just once.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, StructType

from tillhouse.functions.literals import literal_array
from tillhouse.functions.rows import sort_key, literal_sort_keys
from tillhouse.session import shuffle_partitions
from tillhouse.storage.scratch import checkpoint

MIN_ROWS_PER_RANGE = 10_000
# Rows times columns: about half a gigabyte for a task to sort.
MAX_VALUES_PER_RANGE = 25_000_000
# Spark numbers output files with five digits, so up to this many still sort by name.
MAX_RANGES = 65_536
SAMPLES_PER_RANGE = 100
MAX_SAMPLES = 1_000_000

_RANGE_COLUMN = "_range"


def with_row_number(
    rows: DataFrame,
    name: str,
    order: Sequence[str],
    tiebreakers: Sequence[str] = (),
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Add a global row number from 1 to N."""
    rows, keys_from = _ensure_rereadable(rows, keys_from)
    ranges = _Ranges.sampled(keys_from, order, tiebreakers)
    sizes = [size for (size,) in ranges.measure(keys_from, F.count("*"))]
    row_number = _range_offset(sizes) + F.row_number().over(
        ranges.window(*order, *tiebreakers)
    )
    return ranges.shuffle(rows).withColumn(name, row_number).drop(_RANGE_COLUMN)


def with_rank(
    rows: DataFrame,
    name: str,
    order: Sequence[str],
    tiebreakers: Sequence[str],
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Add a global rank. Rows equal in ``order`` share a rank and leave a gap after it."""
    rows, keys_from = _ensure_rereadable(rows, keys_from)
    ranges = _Ranges.sampled(keys_from, order, tiebreakers)
    range_stats = ranges.measure(
        keys_from, F.count("*"), F.count_if(ranges.is_on_cut(order, 0))
    )

    # Ties can span range boundaries, so exclude tied rows in earlier ranges from the offset.
    boundary_values = [boundary[: len(order)] for boundary in ranges.cuts]
    prior_tie_counts = [0]
    for i, value in enumerate(boundary_values):
        same_as_previous = i > 0 and value == boundary_values[i - 1]
        prior_tie_counts.append(
            range_stats[i][1] + (prior_tie_counts[i] if same_as_previous else 0)
        )
    overlap = F.when(
        ranges.is_on_cut(order, -1), _value_for_range(prior_tie_counts)
    ).otherwise(0)

    offset = _range_offset([size for size, _ in range_stats]) - overlap
    sorted_df = ranges.shuffle(rows).sortWithinPartitions(
        _RANGE_COLUMN, *map(F.asc_nulls_last, (*order, *tiebreakers))
    )
    return sorted_df.withColumn(
        name, offset + F.rank().over(ranges.window(*order))
    ).drop(_RANGE_COLUMN)


def with_descending_rank(
    rows: DataFrame, name: str, measure: str, tiebreakers: Sequence[str]
) -> DataFrame:
    """Add a global rank by a numeric column, descending with nulls last."""
    negated_df = rows.withColumn("_negated", -F.col(measure))
    return with_rank(negated_df, name, ["_negated"], tiebreakers).drop("_negated")


def with_running_total(
    rows: DataFrame,
    name: str,
    value_column: str,
    order: Sequence[str],
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Add the cumulative sum of ``value_column``. ``order`` must uniquely identify a row."""
    rows, keys_from = _ensure_rereadable(rows, keys_from)
    ranges = _Ranges.sampled(keys_from, order, ())
    sums = [total or 0 for (total,) in ranges.measure(keys_from, F.sum(value_column))]
    sum_type = rows.select(F.sum(value_column)).schema[0].dataType
    window = ranges.window(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total = _range_offset(sums, sum_type) + F.coalesce(
        F.sum(value_column).over(window), F.lit(0)
    )
    return ranges.shuffle(rows).withColumn(name, total).drop(_RANGE_COLUMN)


def with_next(
    rows: DataFrame,
    name: str,
    column: str,
    order: Sequence[str],
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Add a global ``lead`` of ``column``, null for the last row. ``order`` must be unique."""
    rows, keys_from = _ensure_rereadable(rows, keys_from)
    ranges = _Ranges.sampled(keys_from, order, ())
    # Every boundary is the key of a row. Copy that row into the previous range so lead() sees it.
    shifts = F.sequence(F.lit(0), F.when(ranges.is_on_cut(order, -1), 1).otherwise(0))
    exploded_df = ranges.assign(rows).withColumn("_back", F.explode(shifts))
    shuffled_df = ranges.deal(
        exploded_df.withColumn(_RANGE_COLUMN, F.col(_RANGE_COLUMN) - F.col("_back"))
    )
    lead_df = shuffled_df.withColumn(name, F.lead(column).over(ranges.window(*order)))
    return lead_df.where("_back = 0").drop(_RANGE_COLUMN, "_back")


def sort_by_range(
    rows: DataFrame, order: Sequence[str], tiebreakers: Sequence[str]
) -> DataFrame:
    """Globally sort a file scan. Unlike ``orderBy``, this samples only the sort columns."""
    shuffled_df = (
        _Ranges.sampled(rows, order, tiebreakers).shuffle(rows).drop(_RANGE_COLUMN)
    )
    return shuffled_df.sortWithinPartitions(
        *map(F.asc_nulls_last, (*order, *tiebreakers))
    )


def sort_into_partitions(
    rows: DataFrame, order: Sequence[str], num_partitions: int
) -> DataFrame:
    """Sort a file scan into ``num_partitions`` partitions, even if too large for a task to sort.

    Oversized partitions are sorted in smaller ranges and assembled from compressed blocks of
    sorted rows, so a task holds roughly as much data as the file it writes.
    """
    if rows.count() * len(rows.columns) <= num_partitions * MAX_VALUES_PER_RANGE:
        sort_exprs = [F.asc_nulls_last(name) for name in order]
        return rows.repartitionByRange(
            num_partitions, *sort_exprs
        ).sortWithinPartitions(*sort_exprs)
    blocks_df = sort_by_range(rows, order, ()).mapInArrow(
        _serialize_batches, "block binary"
    )
    numbered_df = checkpoint(
        blocks_df.withColumn("number", F.monotonically_increasing_id())
    )
    sorted_df = numbered_df.repartitionByRange(
        num_partitions, "number"
    ).sortWithinPartitions("number")
    return sorted_df.mapInArrow(_deserialize_batches, rows.schema)


@dataclass(frozen=True)
class _Ranges:
    """A range partitioner. Range ``i`` holds the keys in ``[cuts[i - 1], cuts[i])``."""

    key: StructType
    cuts: list[tuple]

    @classmethod
    def sampled(
        cls, rows: DataFrame, order: Sequence[str], tiebreakers: Sequence[str]
    ) -> "_Ranges":
        """Sample balanced boundaries using the fewest ``tiebreakers``, read at most once."""
        row_count = rows.count()
        num_ranges = _range_count(
            row_count, len(rows.columns), shuffle_partitions(rows.sparkSession)
        )
        fraction = min(
            1.0, min(num_ranges * SAMPLES_PER_RANGE, MAX_SAMPLES) / max(row_count, 1)
        )

        @cache
        def collect_sorted_sample(*names: str) -> pa.Table:
            sample = rows.sample(fraction, seed=0).select(*names).toArrow()
            return sample.sort_by([(name, "ascending") for name in names])

        for num_tiebreakers in range(len(tiebreakers) + 1):
            key = [*order, *tiebreakers[:num_tiebreakers]]
            sample = collect_sorted_sample(
                *order, *(tiebreakers if num_tiebreakers else ())
            ).select(key)
            half_range_boundaries = _select_range_boundaries(sample, 2 * num_ranges)
            if len(set(half_range_boundaries)) == len(half_range_boundaries):
                break
        return cls(
            rows.select(key).schema, _select_range_boundaries(sample, num_ranges)[1:]
        )

    def measure(self, rows: DataFrame, *aggregates: Column) -> list[tuple]:
        """Collect the aggregates for each range in order, with zeros for empty ranges."""
        stats_df = self.assign(rows).groupBy(_RANGE_COLUMN).agg(*aggregates)
        stats_by_range = {row[0]: row[1:] for row in stats_df.collect()}
        return [
            stats_by_range.get(i, (0,) * len(aggregates))
            for i in range(len(self.cuts) + 1)
        ]

    def shuffle(self, rows: DataFrame) -> DataFrame:
        """Assign each row a range ID and repartition by it."""
        return self.deal(self.assign(rows))

    def deal(self, assigned_df: DataFrame) -> DataFrame:
        """Repartition by the assigned range ID, so range ``i`` goes to partition ``i``."""
        return assigned_df.repartitionById(len(self.cuts) + 1, _RANGE_COLUMN)

    def is_on_cut(self, order: Sequence[str], offset: int) -> Column:
        """Whether a row's ``order`` values equal its range's upper (0) or lower (-1) boundary."""
        values = literal_sort_keys(
            self.key[: len(order)], (boundary[: len(order)] for boundary in self.cuts)
        )
        return sort_key(order) == F.get(values, F.col(_RANGE_COLUMN) + offset)

    @staticmethod
    def window(*order: str) -> WindowSpec:
        """Return a window partitioned by range ID and sorted by ``order``."""
        return Window.partitionBy(_RANGE_COLUMN).orderBy(*map(F.asc_nulls_last, order))

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add each row's range ID by binary search, unrolled so codegen fuses it with the scan."""
        rows = rows.withColumns(
            {"_key": sort_key(self.key.names), _RANGE_COLUMN: F.lit(0)}
        )
        for bit in reversed(range(len(self.cuts).bit_length())):
            midpoints = literal_sort_keys(
                self.key, self.cuts[2**bit - 1 :: 2 ** (bit + 1)]
            )
            bit_value = F.when(
                F.col("_key") >= F.get(midpoints, _RANGE_COLUMN), 1
            ).otherwise(0)
            rows = rows.withColumn(_RANGE_COLUMN, F.col(_RANGE_COLUMN) * 2 + bit_value)
        return rows.drop("_key")


def _serialize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    write_options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for batch in batches:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=write_options) as writer:
            writer.write_batch(batch)
        yield pa.record_batch({"block": [sink.getvalue().to_pybytes()]})


def _deserialize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch["block"]:
            yield from pa.ipc.open_stream(block.as_py())


def _select_range_boundaries(sample: pa.Table, count: int) -> list[tuple]:
    """Return the first row of each of ``count`` equal ranges, or all rows if there are fewer."""
    count = min(count, len(sample))
    indices = pa.array([len(sample) * i // count for i in range(count)], pa.int64())
    return [tuple(row.values()) for row in sample.take(indices).to_pylist()]


def _ensure_rereadable(
    rows: DataFrame, keys_from: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    if keys_from is None:
        rows = keys_from = checkpoint(rows)
    return rows, keys_from


def _range_count(rows: int, num_columns: int, num_partitions: int) -> int:
    """Return a range count that uses the shuffle partitions, or more if ranges would be too big."""
    parallelism = min(num_partitions, math.ceil(rows / MIN_ROWS_PER_RANGE))
    return min(
        max(2, parallelism, math.ceil(rows * num_columns / MAX_VALUES_PER_RANGE)),
        MAX_RANGES,
    )


def _value_for_range(values: list, element_type: DataType = LongType()) -> Column:
    return F.get(literal_array(values, element_type), F.col(_RANGE_COLUMN))


def _range_offset(range_totals: list, element_type: DataType = LongType()) -> Column:
    return _value_for_range([0, *accumulate(range_totals)], element_type)
