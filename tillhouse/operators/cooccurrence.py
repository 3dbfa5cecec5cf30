"""Exact co-occurrence counts of frequent item pairs, for groups of any size.

Pairs are only generated within or between blocks of about ``BLOCK_SIZE`` items. A regular group
fits in one block. Larger groups take two additional steps, neither of which loses a pair:

* Prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). A pair that shares ``n`` groups shares one
  that is not among the ``n - 1`` largest of either item. Those memberships are deferred and only
  checked against candidate pairs found elsewhere, so the very largest groups generate no pairs.
* The rest of each large group is split into blocks, and each pair of blocks is a unit of work.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.first_row import first_rows_per_key
from tillhouse.operators.lookup import join_dimension
from tillhouse.session import shuffle_partitions
from tillhouse.storage.scratch import checkpoint

BLOCK_SIZE = 128
# A group of up to this size has fewer than eight pairs per item. Shuffling those pairs costs less
# than shuffling its rows and their keys three more times to filter, count and regroup them.
SMALL_GROUP_SIZE = 16

_PAIR_COLUMNS = ["item_a", "item_b"]


@dataclass(frozen=True)
class ItemGroups:
    """All group ``keys``, an ``items`` array per ``small`` group, and item rows for ``others``."""

    keys: DataFrame
    small: DataFrame
    others: DataFrame


def collect_group_items(
    df: DataFrame, group_cols: Sequence[str], item_col: str
) -> ItemGroups:
    """Collect the distinct items of each group. ``df`` may contain duplicates, but no nulls.

    A single shuffle collects all groups of up to ``BLOCK_SIZE`` rows. For a larger group, it keeps
    only enough rows to detect the overflow; that group is then reread and stays distributed.
    """
    df = df.select(*group_cols, item_col)
    group_window = Window.partitionBy(*group_cols)
    is_complete = F.max("place").over(group_window) <= BLOCK_SIZE
    collected_df = first_rows_per_key(
        df, group_cols, [item_col], BLOCK_SIZE + 1
    ).withColumn(
        "items",
        F.when(is_complete, F.sort_array(F.collect_set(item_col).over(group_window))),
    )
    groups_df = collected_df.where("place = 1").select(*group_cols, "items")
    # No extra shuffle: this sets the partition count of the one above, whose sorted rows are small.
    groups_df = checkpoint(
        groups_df.repartition(shuffle_partitions(df.sparkSession), *group_cols)
    )

    is_small = F.array_size("items") <= SMALL_GROUP_SIZE
    others_df = groups_df.where(~is_small).select(
        *group_cols, F.explode("items").alias(item_col)
    )
    oversized_df = groups_df.where("items IS NULL").select(*group_cols)
    if not oversized_df.isEmpty():
        others_df = others_df.unionByName(
            join_dimension(df, oversized_df, group_cols, "inner").distinct()
        )
    return ItemGroups(
        groups_df.select(*group_cols),
        groups_df.where(is_small).select("items"),
        checkpoint(others_df),
    )


def find_frequent_pairs(
    memberships_df: DataFrame,
    group_cols: Sequence[str],
    item_col: str,
    min_groups: int,
    block_size: int = BLOCK_SIZE,
    small: DataFrame | None = None,
) -> DataFrame:
    """Return pairs (``item_a`` < ``item_b``) with ``shared_groups`` of at least ``min_groups``.

    ``memberships_df`` must be distinct and is read several times, so materialise or checkpoint it.
    ``small`` holds additional groups, each as one sorted array of distinct ``items``.
    """
    group_cols = list(group_cols)
    members_df = memberships_df.select(*group_cols, F.col(item_col).alias("item"))
    sizes_df = members_df.groupBy(group_cols).agg(F.count("*").alias("size"))
    large_sizes_df = checkpoint(sizes_df.where(F.col("size") > block_size))
    if large_sizes_df.isEmpty():
        counts_df = _count_pairs(
            _generate_intra_block_pairs(members_df, group_cols, small)
        )
    else:
        sized_df = checkpoint(join_dimension(members_df, large_sizes_df, group_cols))
        counts_df = _count_pairs_with_large_groups(
            sized_df, group_cols, min_groups, block_size, small
        )
    return counts_df.where(F.col("shared_groups") >= min_groups)


def _count_pairs_with_large_groups(
    sized_df: DataFrame,
    group_cols: list[str],
    min_groups: int,
    block_size: int,
    small: DataFrame | None,
) -> DataFrame:
    regular_df = sized_df.where("size IS NULL")
    large_df = sized_df.where("size IS NOT NULL")
    size_desc_window = Window.partitionBy("item").orderBy(F.desc("size"), *group_cols)
    ranked_df = large_df.withColumn("place", F.row_number().over(size_desc_window))
    deferred_df = checkpoint(
        ranked_df.where(F.col("place") < min_groups).select("item", *group_cols)
    )

    remaining_df = large_df.join(deferred_df, ["item", *group_cols], "left_anti")
    num_blocks = F.ceil(F.col("size") / block_size)
    blocked_df = remaining_df.withColumns(
        {"blocks": num_blocks, "block": F.pmod(F.xxhash64("item"), num_blocks)}
    )
    intra_pairs_df = _generate_intra_block_pairs(regular_df, group_cols, small).union(
        _generate_intra_block_pairs(blocked_df, [*group_cols, "block"])
    )
    candidates_df = checkpoint(
        _count_pairs(
            intra_pairs_df.union(_generate_cross_block_pairs(blocked_df, group_cols))
        )
    )

    directed_pairs = F.array(
        F.struct(F.col("item_a").alias("item"), F.col("item_b").alias("partner")),
        F.struct(F.col("item_b").alias("item"), F.col("item_a").alias("partner")),
    )
    probes_df = join_dimension(
        candidates_df.select(*_PAIR_COLUMNS, F.inline(directed_pairs)),
        deferred_df,
        ["item"],
        "inner",
    )
    partners_df = large_df.select(F.col("item").alias("partner"), *group_cols)
    deferred_pairs_df = probes_df.join(
        partners_df, ["partner", *group_cols], "left_semi"
    ).select(*_PAIR_COLUMNS, *group_cols)
    partial_counts_df = candidates_df.union(_count_pairs(deferred_pairs_df.distinct()))
    return partial_counts_df.groupBy(_PAIR_COLUMNS).agg(
        F.sum("shared_groups").alias("shared_groups")
    )


def _generate_intra_block_pairs(
    members_df: DataFrame,
    block_key: list[str],
    small_groups_df: DataFrame | None = None,
) -> DataFrame:
    # Set the partition count explicitly: sizing by bytes instead of pairs would give too few tasks.
    repartitioned_df = members_df.repartition(
        shuffle_partitions(members_df.sparkSession), *block_key
    )
    blocks_df = repartitioned_df.groupBy(block_key).agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )
    if small_groups_df is not None:
        blocks_df = blocks_df.select("items").union(small_groups_df)
    exploded_df = blocks_df.select(
        "items", F.posexplode("items").alias("index", "item_a")
    )
    higher_items = F.slice("items", F.col("index") + 2, F.size("items"))
    return exploded_df.select("item_a", F.explode(higher_items).alias("item_b"))


def _generate_cross_block_pairs(
    blocked_df: DataFrame, group_cols: list[str]
) -> DataFrame:
    blocks_df = blocked_df.groupBy(*group_cols, "blocks", "block").agg(
        F.collect_list("item").alias("items")
    )
    other_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    replicated_df = blocks_df.withColumn("other", other_block).where("other != block")
    block_pair_key = [*group_cols, "lower", "upper"]
    keyed_df = replicated_df.withColumns(
        {"lower": F.least("block", "other"), "upper": F.greatest("block", "other")}
    )
    # Set the partition count explicitly: sizing block pairs by bytes would give too few tasks.
    repartitioned_df = keyed_df.repartition(
        shuffle_partitions(blocked_df.sparkSession), *block_pair_key
    )
    block_pairs_df = repartitioned_df.groupBy(block_pair_key).agg(
        F.collect_list("items").alias("sides")
    )
    exploded_df = block_pairs_df.select(
        F.explode(F.get("sides", 0)).alias("one"), F.get("sides", 1).alias("others")
    )
    pairs_df = exploded_df.select("one", F.explode("others").alias("other"))
    return pairs_df.select(F.least("one", "other"), F.greatest("one", "other")).toDF(
        *_PAIR_COLUMNS
    )


def _count_pairs(pairs_df: DataFrame) -> DataFrame:
    return pairs_df.groupBy(_PAIR_COLUMNS).agg(F.count("*").alias("shared_groups"))
