"""Mix data sources to target weights, with a cap on how often each source is repeated.

Uses only native DataFrame operations. A sampling plan is computed per source from a narrow table of
sizes, and each row's copy count is then derived from that plan and a seeded hash.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.columns import (
    pack_row_struct,
    deterministic_random,
    unpack_row_struct,
)
from tillhouse.operators.lookup import Dimension, join_dimension
from tillhouse.storage.scratch import scratch_table


def word_count(text_col: str = "text") -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text_col, F.lit(r"\S+")), F.lit(0)).cast("long")


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sorted_sources = (
        docs.select("source").distinct().orderBy(F.asc_nulls_last("source"))
    )
    position_cols = {
        "part": F.spark_partition_id(),
        "id": F.monotonically_increasing_id(),
    }
    sources = scratch_table(sorted_sources.withColumns(position_cols))

    # The unpartitioned window below is small: it has only one row per sort partition.
    partition_stats = sources.groupBy("part").agg(
        F.count("*").alias("sources"), F.min("id").alias("first")
    )
    preceding_count = F.sum("sources").over(Window.orderBy("part")) - F.col("sources")
    offsets = partition_stats.select(
        "part", (preceding_count - F.col("first")).alias("shift")
    )
    cycle_index = ((F.col("id") + F.col("shift")) % len(weight_cycle)).cast("int")
    weight = F.get(F.lit([float(weight) for weight in weight_cycle]), cycle_index)
    return sources.join(offsets, "part").select("source", weight.alias("weight"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    epochs: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Add each row's ``size``, ``source_size``, ``target`` and number of ``copies`` to sample.

    A budget of ``epochs`` times the total size is allocated according to ``weights`` (``source``,
    ``weight``). Each target is capped at ``max_epochs`` times the source's size, and the excess is
    redistributed to the other sources; if all are capped, the mix is smaller than requested. Each
    source is repeated for as many full epochs as fit its target. The remainder is sampled in seeded
    order, missing the target by at most half a row. Results are deterministic for any partitioning.

    Null is treated as a regular source. Sources with no positive weight or zero size are not
    sampled, and multiple weights for one source are summed. A null or negative size counts as 0.
    Rows with the same source and id are included or excluded together.
    """
    rows = pack_row_struct(
        docs,
        source=F.struct("source"),
        size=F.greatest(size.cast("long"), F.lit(0)),
        draw=deterministic_random("doc_id", seed=seed),
    )
    sizes = scratch_table(rows.drop("row"))
    weights = weights.groupBy("source").agg(F.sum("weight").alias("weight"))
    weights = weights.withColumn("source", F.struct("source"))
    sources = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.ceil(F.sqrt(F.count("*"))).alias("bands")
    )
    sources = scratch_table(sources.join(weights, "source", "left"))

    size_cap = F.col("source_size") * float(max_epochs)
    sources = sources.withColumns(
        {"weight": F.greatest("weight", F.lit(0.0)), "room": size_cap}
    )
    target = F.least(
        F.col("weight") * _compute_size_per_weight(sources, epochs), "room"
    )
    full_epochs = F.coalesce(F.floor(F.try_divide(target, "source_size")), F.lit(0))
    targets = sources.withColumns({"target": target, "whole": full_epochs}).drop(
        "weight", "room"
    )

    plans = targets.join(_compute_sampling_cutoffs(sizes, targets), "source", "left")
    rows = join_dimension(rows, plans.drop("bands"), ["source"], keys_from=sizes)
    copies = F.col("whole") + F.when(F.col("draw") <= F.col("last_draw"), 1).otherwise(
        0
    )
    plan_cols = {name: F.col(name) for name in ("size", "source_size", "target")}
    return unpack_row_struct(rows, **plan_cols, copies=copies)


def explode_copies(mixed_docs: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, adding a 1-based ``copy`` index."""
    sampled_docs = mixed_docs.where("copies > 0")
    return sampled_docs.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))


def _compute_size_per_weight(sources: DataFrame, epochs: float) -> float:
    """Compute the size per unit of weight after redistributing the excess from capped sources."""
    size_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = (F.col("weight") > 0) & (
            F.col("room") <= F.col("weight") * size_per_weight
        )
        total_size, num_capped, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, F.col("room")).otherwise(0.0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return size_per_weight
        size_per_weight = max(
            size_per_weight, (epochs * total_size - capped_size) / uncapped_weight
        )
        prev_num_capped = num_capped


def _compute_sampling_cutoffs(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute each source's largest ``draw`` for which a row gets an extra copy.

    A row is sampled if its midpoint in the running total is within the target remaining after full
    epochs. A source of n rows is aggregated into about sqrt(n) bands by ``draw``. Only the boundary
    band is evaluated row by row, so no window partition holds much more than sqrt(n) rows.
    """

    def compute_remaining_budget(budget_col: str, order_col: str) -> Column:
        preceding_size = F.sum("size").over(
            Window.partitionBy("source").orderBy(order_col)
        ) - F.col("size")
        return (F.col(budget_col) - preceding_size).alias("left")

    remainder = (F.col("target") - F.col("whole") * F.col("source_size")).alias(
        "remainder"
    )
    remainders = Dimension.stored(targets.select("source", "bands", remainder))
    banded = remainders.attach_to(sizes, ["source"])
    banded = banded.withColumn("band", F.floor(F.col("draw") * F.col("bands")))
    bands = banded.groupBy("source", "band", "remainder").agg(
        F.sum("size").alias("size"), F.max("draw").alias("draw")
    )
    bands = scratch_table(
        bands.select("*", compute_remaining_budget("remainder", "band")).where(
            "left > 0"
        )
    )

    boundary_bands = bands.where("size > left").select(
        "source", "band", F.col("left").alias("rest")
    )
    rows = Dimension.stored(boundary_bands).attach_to(
        banded, ["source", "band"], "inner"
    )
    rows = rows.groupBy("source", "rest", "draw").agg(F.sum("size").alias("size"))
    rows = rows.select("*", compute_remaining_budget("rest", "draw"))
    sampled_draws = (
        bands.where("size <= left")
        .select("source", "draw")
        .union(rows.where("size / 2 < left").select("source", "draw"))
    )
    return sampled_draws.groupBy("source").agg(F.max("draw").alias("last_draw"))
