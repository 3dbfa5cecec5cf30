"""Approximate nearest neighbour search by inner product, using Gaussian random projections.

Based on Sun, Wang, Qin, Zhang and Lin, "SRS: Solving c-Approximate Nearest Neighbor Queries in High
Dimensional Euclidean Space with a Tiny Index" (2014). Projecting onto m Gaussian directions scales a
squared distance by a chi-square variable with m degrees of freedom. Each query therefore scores
candidates in order of projected distance, and terminates early once any point as close as its k-th
best would have been seen with high probability.

The top of the kd-tree is built from a bounded sample and partitions the rows into regions; each task
builds a subtree over its own rows. A query searches its home region first, then only the regions
that the early termination test cannot prune. The more uniformly the vectors are distributed over
many dimensions, the more candidates must be scored.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.columns import deterministic_random
from tillhouse.llm.grid import GridCell, grid_join
from tillhouse.llm.kd_tree import KdTree
from tillhouse.operators.first_row import first_row_per_key, first_rows_per_key
from tillhouse.storage.scratch import scratch_table

MAX_REGIONS = 4096
SAMPLES_PER_REGION = 64

_LEAF_SIZE = 128
_ROUNDING_TOLERANCE = 1e-9
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    count: int = 10,
    num_projections: int = 12,
    confidence: float = 0.97,
    rows_per_task: int = 16_384,
    seed: int = 0,
) -> DataFrame:
    """Find the approximate top ``count`` vectors by inner product for each query.

    Both inputs have ``vec_id`` and ``embedding`` columns. A query never matches its own id. Returns
    ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact ``score``; ties go to the smaller id.
    Each true neighbour is found with probability at least ``confidence``, and the result is exact
    if there are at most ``count`` candidates.

    Rows are ignored if the id is null or the vector is null, zero, or has a null or non-finite
    component. Shorter vectors are zero-padded. Duplicate query ids use the lexicographically
    smallest vector, and duplicate item ids use the highest-scoring one.
    """
    # Duplicate vectors have equal scores, so only their smallest ids can appear in the results.
    items = first_rows_per_key(
        _filter_valid_vectors(vectors).distinct(), ["vector"], ["id"], count + 1
    )
    items = scratch_table(items.drop("place"))
    unique_queries = scratch_table(
        first_row_per_key(_filter_valid_vectors(queries), ["id"], ["vector"])
    )
    space = _Space.measured(items, unique_queries, num_projections, confidence, seed)
    region_tree = _build_region_tree(items, space, rows_per_task, seed)

    @F.arrow_udf("long")
    def assign_region(vectors: pa.Array) -> pa.Array:
        return pa.array(region_tree.leaves_of(space.of_items(vectors)[1]))

    build_side = items.withColumns(
        {"bucket": assign_region("vector"), "probing": F.lit(False)}
    )

    def search(routed_queries: DataFrame) -> DataFrame:
        probe_side = routed_queries.withColumn("probing", F.lit(True))
        rows = build_side.unionByName(probe_side, allowMissingColumns=True)
        rows = rows.withColumns({"listed": ~F.col("probing"), "weight": F.lit(1)})
        schema = "query_id long, vec_id long, score double"
        return grid_join(
            rows, partial(_search_cell, space, count), schema, rows_per_task
        )

    def route_to_regions(bounded_queries: DataFrame, home_only: bool) -> DataFrame:
        def select_regions(vectors: pa.Array, min_scores: pa.Array) -> pa.Array:
            return _route_queries(region_tree, space, home_only, vectors, min_scores)

        buckets = F.arrow_udf(select_regions, "array<long>")("vector", "floor")
        return bounded_queries.withColumn("bucket", F.explode(buckets))

    home_matches = search(
        route_to_regions(unique_queries.withColumn("floor", F.lit(-math.inf)), True)
    )
    home_top_k = scratch_table(_rank_top_k_per_query(home_matches, count))
    min_scores = home_top_k.where(F.col("rank") == count).selectExpr(
        "query_id AS id", "score AS floor"
    )
    min_scores = unique_queries.join(min_scores, "id", "left").fillna(
        {"floor": -math.inf}
    )
    return _rank_top_k_per_query(
        home_top_k.drop("rank").unionByName(
            search(route_to_regions(min_scores, False))
        ),
        count,
    )


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Compute the inverse CDF of the chi-square distribution by bisection."""

    def cdf(value: float) -> float:
        powers = (degrees_of_freedom / 2 + n for n in range(int(value) + 50))
        half = value / 2
        return sum(
            math.exp(p * math.log(half) - half - math.lgamma(p + 1)) for p in powers
        )

    low, high = 0.0, 4.0 * degrees_of_freedom + 100
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


@dataclass(frozen=True)
class _Space:
    """Maps vectors onto a unit sphere, where a larger inner product means a smaller distance.

    Items are scaled by the maximum item norm and given an extra coordinate to reach unit length.
    Queries are L2-normalised.
    """

    directions: np.ndarray
    longest: float
    stretch: float

    @classmethod
    def measured(
        cls,
        items: DataFrame,
        queries: DataFrame,
        num_projections: int,
        confidence: float,
        seed: int,
    ) -> "_Space":
        squared_norm = F.aggregate(
            "vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2)
        )
        vector_stats = items.select(
            F.size("vector").alias("size"), F.sqrt(squared_norm).alias("length")
        )
        vector_stats = vector_stats.union(queries.select(F.size("vector"), F.lit(None)))
        dimensions, max_norm = vector_stats.agg(F.max("size"), F.max("length")).first()
        directions = np.random.default_rng(seed).normal(
            size=((dimensions or 0) + 1, num_projections)
        )
        return cls(
            directions,
            max_norm or 1.0,
            chi_square_quantile(confidence, num_projections),
        )

    def of_items(self, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the item vectors as a matrix, along with their projections."""
        matrix = self._matrix(vectors)
        scaled = matrix / self.longest
        extra_coordinate = np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))
        return matrix, self._projected(np.column_stack([scaled, extra_coordinate]))

    def of_queries(
        self, vectors: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query vectors as a matrix, along with their projections and norms."""
        matrix = self._matrix(vectors)
        norms = np.linalg.norm(matrix, axis=1)
        return matrix, self._projected(matrix / norms[:, None]), norms

    def horizon(self, score: float, query_norm: float) -> float:
        """Return a high-probability upper bound on the squared projected distance for ``score``."""
        return self.stretch * (
            2 - 2 * score / (self.longest * query_norm) + _ROUNDING_TOLERANCE
        )

    def _projected(self, points: np.ndarray) -> np.ndarray:
        # Unlike matmul, einsum rounds a row the same way regardless of its batch.
        return np.einsum("ij,jk->ik", points, self.directions[: points.shape[1]])

    def _matrix(self, vectors: pa.Array) -> np.ndarray:
        matrix = np.zeros((len(vectors), len(self.directions) - 1))
        sizes = pc.list_value_length(vectors).to_numpy()
        matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = pc.list_flatten(
            vectors
        ).to_numpy()
        return matrix


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    valid_rows = df.where(is_finite & F.exists("embedding", lambda x: x != 0))
    return valid_rows.selectExpr("bigint(vec_id) AS id", "embedding AS vector").where(
        "id IS NOT NULL"
    )


def _build_region_tree(
    items: DataFrame, space: _Space, rows_per_task: int, seed: int
) -> KdTree:
    """Build the top of the kd-tree from a sample of about ``SAMPLES_PER_REGION`` rows per leaf."""
    num_items = max(items.count(), 1)
    sample_size = (
        min(math.ceil(2 * num_items / rows_per_task), MAX_REGIONS) * SAMPLES_PER_REGION
    )

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        return pa.array(list(space.of_items(vectors)[1]), pa.list_(pa.float64()))

    sampled_items = items.where(
        deterministic_random("id", "vector", seed=seed) < sample_size / num_items
    )
    sample = pc.list_flatten(
        sampled_items.select(project("vector")).toArrow().column(0)
    ).to_numpy()
    return KdTree(
        sample.reshape(-1, space.directions.shape[1]), SAMPLES_PER_REGION * 3 // 2
    )


def _route_queries(
    region_tree: KdTree,
    space: _Space,
    home_only: bool,
    vectors: pa.Array,
    min_scores: pa.Array,
) -> pa.Array:
    """Return each query's home region, or all other regions that could beat its minimum score."""
    _, points, norms = space.of_queries(vectors)
    home_regions = region_tree.leaves_of(points)
    routes = []
    for point, norm, min_score, home_region in zip(
        points, norms, min_scores.to_numpy(), home_regions
    ):
        if home_only:
            routes.append([home_region])
        else:
            candidate_regions = np.flatnonzero(
                region_tree.gaps(point) <= space.horizon(min_score, norm)
            )
            routes.append(candidate_regions[candidate_regions != home_region])
    return pa.array(routes, pa.list_(pa.int64()))


def _search_cell(space: _Space, count: int, cell: GridCell) -> pa.Table:
    """Return each query's top ``count`` items in the cell that meet its minimum score."""
    items = cell.listed.sort_by("id")
    matrix, points = space.of_items(items["vector"])
    tree = KdTree(points, _LEAF_SIZE)
    matrix = matrix[tree.order]
    ids = items["id"].to_numpy()[tree.order]

    results = []
    query_cols = (cell.probing[name].to_numpy() for name in ("id", "floor"))
    queries = space.of_queries(cell.probing["vector"])
    for query_id, min_score, query, point, norm in zip(*query_cols, *queries):
        best_ids, best_scores = ids[:0], np.empty(0)
        for indices, next_sq_distance in tree.nearest_first(point):
            scores = np.einsum("ij,j->i", matrix.take(indices, 0), query)
            is_candidate = (scores >= min_score) & (ids[indices] != query_id)
            if is_candidate.any():
                candidate_ids = np.append(best_ids, ids[indices[is_candidate]])
                candidate_scores = np.append(best_scores, scores[is_candidate])
                best_ids, best_scores = _select_top_k(
                    candidate_ids, candidate_scores, count
                )
                min_score = best_scores[-1] if len(best_ids) == count else min_score
            if next_sq_distance > space.horizon(min_score, norm):
                break
        results.append((np.full(len(best_ids), query_id), best_ids, best_scores))
    if not results:
        return _RESULT_SCHEMA.empty_table()
    return pa.table(
        [np.concatenate(column) for column in zip(*results)], _RESULT_SCHEMA
    )


def _select_top_k(
    ids: np.ndarray, scores: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))
    _, first_indices = np.unique(ids[order], return_index=True)
    top_indices = order[np.sort(first_indices)[:count]]
    return ids[top_indices], scores[top_indices]


def _rank_top_k_per_query(matches: DataFrame, count: int) -> DataFrame:
    deduplicated = matches.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    with_sort_key = deduplicated.withColumn("negated", -F.col("score"))
    ranked = first_rows_per_key(
        with_sort_key, ["query_id"], ["negated", "vec_id"], count, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")
