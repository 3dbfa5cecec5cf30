"""Skew-aware joins between a large DataFrame and a dimension table."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from tillhouse.session import broadcast_limit, run_concurrently, shuffle_partitions
from tillhouse.storage.scratch import checkpoint

# Fraction of rows sampled to detect hot keys. Affects only partition balance, not results.
HOT_KEY_SAMPLE_FRACTION = 0.02

_BYTES_PER_FIELD = 16
_MAX_PUSHDOWN_RANGES = 32


def join_dimension(
    df: DataFrame,
    dimension_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a dimension with one row, or a small bounded number of rows, per key.

    The dimension is materialized once and its size is measured. If it fits the session's broadcast
    threshold, it is broadcast and ``df`` is not shuffled. Otherwise a salted sort-merge join is
    used: each hot key (one with more rows than an average partition) is spread across all
    partitions, and its dimension rows are replicated for every salt value.

    Detecting hot keys scans the join key columns of ``df``. If ``df`` is expensive to compute,
    pass ``keys_from``: any cheaper DataFrame with a similar key distribution.
    """
    return Dimension.of(dimension_df).attach_to(df, join_keys, how, keys_from)


def join_calendar(df: DataFrame, calendar_df: DataFrame, join_key: str) -> DataFrame:
    """Left-join ``df`` to a lookup of dates and date IDs read from the stored date dimension."""
    return Dimension.stored(calendar_df).attach_to(df, [join_key])


def has_hot_key(df: DataFrame, key_columns: Sequence[str]) -> Column:
    """Return a predicate for keys with more rows in ``df`` than an average shuffle partition.

    It is estimated by sampling the key columns, so use it for partitioning, not to compute results.
    """
    num_partitions = shuffle_partitions(df.sparkSession)
    return F.xxhash64(*key_columns).isin(
        _find_hot_key_hashes(df, list(key_columns), num_partitions)
    )


@dataclass(frozen=True)
class Dimension:
    """The materialized small side of ``join_dimension`` and its size, reusable across joins."""

    members: DataFrame
    size_in_bytes: int

    @classmethod
    def of(cls, members: DataFrame) -> "Dimension":
        """Checkpoint ``members`` and measure its size."""
        return cls.stored(checkpoint(members))

    @classmethod
    def stored(cls, members: DataFrame) -> "Dimension":
        """Measure the size of ``members``, which is already stored or checkpointed."""
        return cls(members, _size_in_bytes(members))

    @classmethod
    def each_of(cls, *dfs: DataFrame) -> list["Dimension"]:
        """Checkpoint and measure several dimensions concurrently."""
        return run_concurrently(
            dfs[0].sparkSession, *(partial(cls.of, df) for df in dfs)
        )

    def renamed(self, *columns: str) -> "Dimension":
        """Return this dimension with its columns renamed."""
        return Dimension(self.members.toDF(*columns), self.size_in_bytes)

    def attach_to(
        self,
        df: DataFrame,
        join_keys: Sequence[str],
        how: str = "left",
        keys_from: DataFrame | None = None,
    ) -> DataFrame:
        """Join ``df`` to this dimension. See ``join_dimension`` for the join strategy."""
        spark = df.sparkSession
        join_keys = list(join_keys)
        if self.size_in_bytes <= broadcast_limit(spark):
            return df.join(F.broadcast(self.members), join_keys, how)

        num_partitions = shuffle_partitions(spark)
        hot_hashes = _find_hot_key_hashes(
            df if keys_from is None else keys_from, join_keys, num_partitions
        )
        is_hot = F.xxhash64(*join_keys).isin(hot_hashes)
        # Salt by input partition ID rather than row content. This also spreads identical rows,
        # and keeps task retries deterministic regardless of row order.
        salt = F.when(is_hot, F.spark_partition_id() % num_partitions).otherwise(0)
        all_salts = F.explode(
            F.sequence(F.lit(0), F.when(is_hot, num_partitions - 1).otherwise(0))
        )
        # Without the hint, Spark could still broadcast if it underestimates the size.
        salted_df = self.members.withColumn("_salt", all_salts).hint("merge")
        return (
            df.withColumn("_salt", salt)
            .join(salted_df, [*join_keys, "_salt"], how)
            .drop("_salt")
        )

    def rows_among(self, stored_df: DataFrame, key: str) -> DataFrame:
        """Filter a stored table to the rows whose integer ``key`` is in this dimension.

        Range predicates covering the dimension's keys are pushed down to the scan, so if the table
        is sorted by the key, files and row groups outside those ranges are skipped.
        """
        return self.attach_to(self.rows_near(stored_df, key), [key], "inner").select(
            stored_df.columns
        )

    def rows_near(self, stored_df: DataFrame, key: str) -> DataFrame:
        """Filter to ranges covering the dimension's keys: the pre-join step of ``rows_among``."""
        min_key, max_key = self.members.agg(F.min(key), F.max(key)).first()
        if min_key is None:
            return stored_df.where(F.lit(False))
        bucket = F.floor(F.col(key) / ((max_key - min_key + 1) / _MAX_PUSHDOWN_RANGES))
        ranges = self.members.groupBy(bucket).agg(F.min(key), F.max(key)).collect()
        predicate = " OR ".join(
            f"{key} BETWEEN {start} AND {end}" for _, start, end in ranges
        )
        return stored_df.where(predicate)


def _size_in_bytes(df: DataFrame) -> int:
    """Return the in-memory size of ``df``, measured from the data rather than plan statistics."""
    row_size = F.lit(_BYTES_PER_FIELD * len(df.columns)).cast("long")
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            row_size += F.coalesce(F.octet_length(field.name), F.lit(0))
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            row_size += F.coalesce(F.octet_length(F.to_json(field.name)), F.lit(0)) * 2
    return df.agg(F.sum(row_size)).first()[0] or 0


def _find_hot_key_hashes(
    df: DataFrame, key_columns: list[str], num_partitions: int
) -> list[int]:
    """Return hashes of keys that exceed an average partition (fewer than ``num_partitions``)."""
    hashes_df = df.sample(HOT_KEY_SAMPLE_FRACTION, seed=0).select(
        F.xxhash64(*key_columns).alias("hash")
    )
    counts = dict(
        hashes_df.rollup("hash")
        .count()
        .orderBy(F.desc("count"))
        .take(num_partitions + 1)
    )
    total = counts.pop(None, 0)
    return [
        key_hash for key_hash, count in counts.items() if count * num_partitions > total
    ]
