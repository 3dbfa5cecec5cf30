"""Product recommendations based on the purchases of customers in the same cluster.

Clusters (the ``taste`` column) are communities in the bipartite customer-product graph, found by
label propagation under a modularity penalty (Barber and Clark, "Detecting Network Communities by
Propagating Labels under Constraints", 2009). Each iteration counts every purchase as a vote and
needs no pairwise comparisons, so the cost is linear in the number of purchases even if one customer
has bought the entire catalogue. The number of clusters is not fixed and grows with the data.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.learning.repeat_purchase import CUT_OFF
from tillhouse.operators.first_row import first_row_per_key, first_rows_per_key
from tillhouse.operators.lookup import Dimension, join_dimension
from tillhouse.operators.ordering import with_row_number
from tillhouse.plans.entities import UNKNOWN_KEY, is_known
from tillhouse.plans.model import SalesModel
from tillhouse.session import shuffle_partitions
from tillhouse.storage.scratch import checkpoint, scratch_table

_PURCHASE_KEY = ["customer_id", "product_id"]
# A cluster's id is that of its seed product. This one holds all customers and matches no product.
_GLOBAL_CLUSTER_ID = UNKNOWN_KEY
_RANKS_PER_ROW = 10_000


def recommend_products(
    model: SalesModel, cut_off: date = CUT_OFF, top_k: int = 5, iterations: int = 4
) -> DataFrame:
    """Rank ``top_k`` unpurchased products for each customer, using sales before ``cut_off``.

    A product's score is its share of the purchases in the customer's cluster. Customers with too
    few candidates fall back to the products with the most buyers overall, with a score of 0.
    """
    before_cut_off = F.col("sale_date") < F.lit(cut_off.isoformat()).cast("date")
    history = model.sales.where(
        before_cut_off & is_known("customer_id") & is_known("product_id")
    )
    purchases = scratch_table(history.select(_PURCHASE_KEY).distinct())

    clustered = _cluster_customers(purchases, iterations).attach_to(
        purchases, ["customer_id"]
    )
    with_global = clustered.withColumn(
        "taste", F.explode(F.array("taste", F.lit(_GLOBAL_CLUSTER_ID)))
    )
    unpurchased = _top_cluster_products(checkpoint(with_global), top_k).join(
        purchases, _PURCHASE_KEY, "left_anti"
    )

    order_by = ["shortfall", "place"]
    candidates = first_row_per_key(
        unpurchased.withColumn(order_by[0], -F.col("score")), _PURCHASE_KEY, order_by
    )
    ranked = first_rows_per_key(
        candidates, ["customer_id"], order_by, top_k, "offer_rank"
    )
    return ranked.select("customer_id", "offer_rank", "product_id", "score")


def _cluster_customers(purchases: DataFrame, iterations: int) -> Dimension:
    """Assign each customer a cluster by alternately updating customer and product labels."""
    purchase_count = purchases.count()
    labels = _assign_clusters_by_vote(
        purchases.withColumn("taste", F.col("product_id")),
        "customer_id",
        purchase_count,
    )
    for _ in range(iterations - 1):
        for source_key, target_key in (_PURCHASE_KEY, _PURCHASE_KEY[::-1]):
            labels = _assign_clusters_by_vote(
                labels.attach_to(purchases, [source_key]), target_key, purchase_count
            )
    return labels


def _assign_clusters_by_vote(
    votes: DataFrame, node_key: str, purchase_count: int
) -> Dimension:
    """Assign each node the cluster whose vote count most exceeds that expected for its size."""
    counts = scratch_table(votes.groupBy(node_key, "taste").count())
    degrees, cluster_shares = Dimension.each_of(
        counts.groupBy(node_key).agg(F.sum("count").alias("turnout")),
        counts.groupBy("taste").agg((F.sum("count") / purchase_count).alias("share")),
    )
    scored = cluster_shares.attach_to(
        degrees.attach_to(counts, [node_key]), ["taste"], keys_from=counts
    )
    scored = scored.withColumn(
        "shortfall", F.col("turnout") * F.col("share") - F.col("count")
    )
    assignments = first_row_per_key(scored, [node_key], ["shortfall", "taste"])
    return Dimension.stored(scratch_table(assignments.select(node_key, "taste")))


def _top_cluster_products(purchases: DataFrame, top_k: int) -> DataFrame:
    """Return the top products in each customer's clusters, with rank (``place``) and ``score``.

    For a customer who has purchased n products, any n + ``top_k`` products include at least
    ``top_k`` unpurchased ones, so each cluster's ranking is only read to that depth.
    """
    product_counts = purchases.groupBy("taste", "product_id").agg(
        (-F.count("*")).alias("obscurity")
    )
    rankings = checkpoint(
        with_row_number(product_counts, "place", ["taste", "obscurity", "product_id"])
    )
    cluster_stats = rankings.groupBy("taste").agg(
        F.min("place").alias("first"),
        F.max("place").alias("last"),
        F.sum("obscurity").alias("all"),
    )
    customer_clusters = checkpoint(purchases.groupBy("customer_id", "taste").count())
    customer_clusters = join_dimension(customer_clusters, cluster_stats, ["taste"])
    last_rank = F.least("last", F.col("first") + F.col("count") + top_k - 1)

    chunk_starts = F.explode(F.sequence("first", last_rank, F.lit(_RANKS_PER_ROW)))
    rank_chunks = customer_clusters.withColumn("start", chunk_starts).repartition(
        shuffle_partitions(purchases.sparkSession), "customer_id", "start"
    )
    ranks = F.explode(
        F.sequence("start", F.least(last_rank, F.col("start") + _RANKS_PER_ROW - 1))
    )
    candidate_ranks = rank_chunks.select("customer_id", "all", ranks.alias("place"))
    score = F.when(
        F.col("taste") != _GLOBAL_CLUSTER_ID, F.col("obscurity") / F.col("all")
    ).otherwise(0.0)
    candidates = Dimension.stored(rankings).attach_to(candidate_ranks, ["place"])
    return candidates.select(*_PURCHASE_KEY, "place", score.alias("score"))
