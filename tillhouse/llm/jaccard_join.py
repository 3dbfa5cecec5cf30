"""Group near-duplicate documents by the exact Jaccard similarity of their word shingles.

The join uses relations between sets to avoid redundant work, following Wang, Qin, Lin, Zhang and
Chang, "Leveraging Set Relations in Exact Set Similarity Join" (2017).

- *Index-level skipping*: each token's posting list is split into blocks by set size and sorted by
  token position. A block scan stops at the first entry that fails the positional filter.
- *Answer-level skipping*: mutual candidates are grouped around a representative set, the hub, and
  only the hub is compared against full sets. All other comparisons are derived from the hub's
  results and each set's small symmetric difference from it.

To avoid generating all pairs in a large group of near-duplicates, each set gets a cluster label
(``family``) that its near-duplicates most likely share. Candidates are (set, cluster) pairs, and a
candidate group (``gathering``) holds the sets of two clusters that are candidates for the opposite
cluster. Cluster labels affect only performance, never the result.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.columns import pack_row_struct, unpack_row_struct, sanitize_text
from tillhouse.llm.grid import GridCell, grid_join
from tillhouse.llm.prefixes import (
    ENTRIES_PER_TASK,
    ENTRY_FIELDS,
    SIZE_MASK,
    Postings,
    Rarity,
    JaccardThreshold,
    compute_set_digests,
    find_candidate_ranges,
    search_index,
)
from tillhouse.llm.ragged import Ragged, concat_ranges
from tillhouse.llm.tally import Batches, Sieve
from tillhouse.llm.words import Words, splitmix64, split_batches
from tillhouse.operators.components import (
    build_edges_by_shared_columns,
    with_connected_components,
)
from tillhouse.operators.first_row import first_row_per_key
from tillhouse.operators.lookup import join_dimension
from tillhouse.storage.scratch import scratch_table

_PROFILE_SCHEMA = "doc_id long, size long, digest binary, marks array<long>, commonness double, prefix binary"
_NUM_MINHASHES = 8
_MIN_VOTES = 3
_ENTRY_DTYPE = np.dtype([*ENTRY_FIELDS, ("number", np.int64), ("family", np.int64)])
_MEMBER_COLUMNS = ("number", "doc_id", "size", "family", "other", "hub_id")
_HUB_COMPARISON_SCHEMA = "difference binary, weight long, is_linked boolean"
_PAIR_BATCH_SIZE = 2**19
# Base weight of a set in a candidate group, added to the size of its difference from the hub.
# Limits each task's comparison matrix to about 1,000 x 1,000 sets.
_SET_WEIGHT = 500
_TOKEN_BATCH_SIZE = 2048


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    entries_per_task: int = ENTRIES_PER_TASK,
    count_links: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for each row.

    Words are split on ASCII whitespace and ASCII letters are lowercased. A text's shingle set is
    its distinct n-grams of ``shingle_words`` words; a shorter text forms a single shingle.
    Documents are linked if the Jaccard similarity of their sets is at least ``similarity``, and
    each connected component is identified by its smallest id. ``count_links`` adds ``n_links``,
    the number of other rows each row is linked to. This requires comparing every pair of
    near-duplicates, whereas finding components needs very few of those comparisons.

    A text that is null or has no words has an empty set and no links. Rows that share an id are
    treated as one document with the links of all its texts. A row with a null id has no links and
    a null component. ``entries_per_task`` limits memory use and does not affect the result.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )
    threshold = _ExtendedPrefixThreshold(similarity)
    rarity = Rarity.counted(
        texts, lambda batch: Words.of(batch).shingles(shingle_words).as_sets()
    )
    shingler = _Shingler(shingle_words, rarity, threshold)

    profiles = scratch_table(texts.mapInArrow(shingler.profiles, _PROFILE_SCHEMA))
    linkable = profiles.where("size > 0 AND doc_id IS NOT NULL")
    sets = first_row_per_key(linkable, ["digest"], ["doc_id"])
    sets = sets.drop("marks").join(_assign_clusters(linkable), "digest", "left")
    cluster_id = F.coalesce("family", F.xxhash64("digest"))
    with_ids = sets.withColumns(
        {"family": cluster_id, "number": F.monotonically_increasing_id()}
    )
    sets = scratch_table(with_ids)

    members = _find_candidate_clusters(sets, threshold, entries_per_task)
    comparisons = _compute_hub_comparisons(members, texts, shingler, entries_per_task)
    hub_links = comparisons.where("is_linked").select(
        "doc_id", F.col("hub_id").alias("other_id")
    )
    pairs = hub_links.union(
        _derive_extra_links(comparisons, threshold, entries_per_task)
    )
    endpoints = (
        F.greatest(*pairs.columns).alias("high"),
        F.least(*pairs.columns).alias("low"),
    )
    duplicates = build_edges_by_shared_columns(linkable, "doc_id", ["digest"])
    links = scratch_table(
        pairs.select(*endpoints).where("high > low").union(duplicates)
    )

    output_cols = ["doc_id", F.col("size").alias("n_shingles")]
    if count_links:
        duplicates = (
            linkable.groupBy("digest")
            .count()
            .join(sets.select("digest", "number"), "digest")
        )
        link_counts = _count_links(comparisons, duplicates, threshold, entries_per_task)
        profiles = join_dimension(profiles, link_counts, ["digest"])
        output_cols.append(
            F.expr("if(doc_id IS NULL OR size = 0, 0, n_links) AS n_links")
        )
    groups = with_connected_components(profiles.select(output_cols), "doc_id", links)
    base_exprs = ("doc_id", "n_shingles", "component AS component_id", "component_size")
    return groups.selectExpr(*base_exprs, *(["n_links"] if count_links else []))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Deduplicate, keeping the row with the smallest id in each of the ``near_duplicate_groups``.

    Ties on id are broken by the smallest text. Rows with a null id belong to no group and are
    deduplicated by exact text.
    """
    groups = near_duplicate_groups(docs, shingle_words, similarity)
    drop_ids = scratch_table(
        groups.where("doc_id > component_id").select(F.col("doc_id").alias("id"))
    )
    packed_df = pack_row_struct(docs, id=F.col("doc_id").cast("long"))
    with_id_df = first_row_per_key(
        packed_df.where("id IS NOT NULL"), ["id"], ["row.text"]
    )
    null_id_df = first_row_per_key(packed_df.where("id IS NULL"), ["row.text"], ["id"])
    return unpack_row_struct(
        with_id_df.join(drop_ids, "id", "anti").unionByName(null_id_df)
    )


class _ExtendedPrefixThreshold(JaccardThreshold):
    """Prefix filter that extends prefixes by a few tokens and requires as many extra matches.

    Unrelated long texts often share one rare shingle by chance, but seldom several. See Wang, Li
    and Feng, "Can We Beat the Prefix Filtering?" (2012).
    """

    TOKENS_PER_EXTRA = 40
    MOST_EXTRA = 6

    def prefix_size(self, size: np.ndarray) -> np.ndarray:
        return super().prefix_size(size) + self._extra(size)

    def reach(self, size: np.ndarray, position: np.ndarray) -> np.ndarray:
        return super().reach(size, np.maximum(position - self._extra(size), 0))

    def hits_needed(self, size: Column) -> Column:
        """Return how many prefix tokens a set must share with even the smallest similar set."""
        extra = F.floor(size * self.part / (self.whole * self.TOKENS_PER_EXTRA))
        return 1 + F.least(extra, F.lit(self.MOST_EXTRA))

    def _extra(self, size: np.ndarray) -> np.ndarray:
        return np.minimum(size // self.TOKENS_PER_EXTRA, self.MOST_EXTRA)


@dataclass(frozen=True)
class _Shingler:
    """Arrow batch transforms that build shingle sets from document text."""

    words: int
    rarity: Rarity
    threshold: JaccardThreshold

    def profiles(self, batches: Batches) -> Batches:
        """Yield the profile needed to index each text, which is about a tenth of its size."""
        for batch in split_batches(batches):
            sets = self._sets(batch)
            level_sums = sets.holding(sets.values >> np.uint64(56)).reduce(np.add)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "size": sets.sizes,
                    "digest": compute_set_digests(sets),
                    "marks": _compute_minhashes(sets),
                    "commonness": level_sums / np.maximum(sets.sizes, 1),
                    "prefix": sets.heads(
                        self.threshold.prefix_size(sets.sizes)
                    ).to_binary(),
                }
            )

    def whole_sets(self, id_filter: Sieve, batches: Batches) -> Batches:
        """Yield full sets for documents passing ``id_filter``; recomputing is cheaper than storing."""
        filtered_batches = (
            batch.filter(id_filter.passes(_hash_doc_ids(batch))) for batch in batches
        )
        for batch in split_batches(filtered_batches):
            sets = self._sets(batch)
            yield pa.record_batch(
                {"digest": compute_set_digests(sets), "tokens": sets.to_binary()}
            )

    def _sets(self, batch: pa.RecordBatch) -> Ragged:
        return self.rarity.ordered_sets(Words.of(batch["text"]).shingles(self.words))


def _hash_doc_ids(batch: pa.RecordBatch) -> np.ndarray:
    return splitmix64(batch["doc_id"].to_numpy())


def _compute_minhashes(sets: Ragged) -> pa.Array:
    """Compute each set's MinHash signature: its minimum under each of several hash functions."""
    factors = splitmix64(np.arange(_NUM_MINHASHES)) | np.uint64(1)
    minhashes = np.column_stack(
        [sets.holding(sets.values * factor).reduce(np.minimum) for factor in factors]
    )
    return pa.ListArray.from_arrays(
        np.arange(len(sets) + 1) * _NUM_MINHASHES, minhashes.ravel().view(np.int64)
    )


def _assign_clusters(profiles: DataFrame) -> DataFrame:
    """Assign a cluster label (``family``) to each ``digest`` that has likely near-duplicates.

    The leader of each MinHash value is the most central set that has it, and a set joins the
    leader with the most votes across its MinHash values. An edit changes few of these values, so
    near-duplicates almost always get the same label.
    """
    leader = F.struct("commonness", F.xxhash64("digest").alias("family")).alias(
        "leader"
    )
    sets = profiles.select("digest", leader, "marks").distinct()
    minhashes = scratch_table(sets).select(
        "digest", "leader", F.explode("marks").alias("mark")
    )
    leaders = minhashes.groupBy("mark").agg(
        F.max("leader").alias("leader"), F.count("*").alias("sets")
    )
    shared = join_dimension(
        minhashes.drop("leader"), leaders.where("sets > 1"), ["mark"], "inner"
    )
    votes = (
        shared.groupBy("digest", "leader").count().where(F.col("count") >= _MIN_VOTES)
    )
    top_cluster = F.max(F.struct("count", "leader"))["leader"]["family"]
    return votes.groupBy("digest").agg(top_cluster.alias("family"))


def _find_candidate_clusters(
    sets: DataFrame, threshold: _ExtendedPrefixThreshold, entries_per_task: int
) -> DataFrame:
    """Pair each set with every cluster (``other``) containing a candidate, and attach their hub."""
    matches = search_index(
        sets.select("number", "family", "size", "prefix"),
        partial(_build_postings, threshold),
        partial(_search_candidates, threshold),
        "number long, other long",
        entries_per_task,
    )
    hits = (
        matches.groupBy("number", "other").count().join(sets.drop("prefix"), "number")
    )
    members = hits.where(F.col("count") >= threshold.hits_needed(F.col("size"))).drop(
        "count"
    )
    cluster_pair_key = F.xxhash64(
        F.least("family", "other"), F.greatest("family", "other")
    )
    members = scratch_table(members.withColumn("gathering", cluster_pair_key))

    # Use the set with the fewest rare shingles as the hub, since it is closest to all the others.
    hub = F.max(F.struct("commonness", "doc_id", "number"))
    hubs = members.groupBy("gathering").agg(
        hub["number"].alias("hub_number"), hub["doc_id"].alias("hub_id")
    )
    return scratch_table(
        join_dimension(members, hubs, ["gathering"]).drop("gathering", "commonness")
    )


def _build_postings(threshold: JaccardThreshold, sets: pa.Table) -> Postings:
    """Build postings where all entries probe, but only each cluster's earliest need indexing."""
    postings = Postings.of(sets, threshold, _ENTRY_DTYPE)
    return replace(
        postings, listed=_earliest_in_cluster_mask(postings.entries(), postings.tokens)
    )


def _earliest_in_cluster_mask(
    entries: np.ndarray, posting_keys: np.ndarray
) -> np.ndarray:
    """Flag each cluster's two earliest positions per block, since one may be the probe itself."""
    block_key = splitmix64(posting_keys).view(np.int64) + entries["slot"]
    group_key = splitmix64(block_key).view(np.int64) + entries["family"]
    order = np.lexsort((-entries["reach"], group_key))
    mask = np.ones(len(entries), bool)
    mask[order[2:]] = group_key[order[2:]] != group_key[order[:-2]]
    return mask


def _search_candidates(threshold: JaccardThreshold, cell: GridCell) -> pa.Table:
    """Return a (set, cluster) row for each token on which the pair passes all filters."""
    probes, indexed = (
        Ragged.from_binary(side["entries"], _ENTRY_DTYPE).values
        for side in (cell.probing, cell.listed)
    )
    indexed = indexed.compress(_earliest_in_cluster_mask(indexed, indexed["slot"]))
    blocks, block_ids = np.unique(indexed["slot"], return_inverse=True)
    # Within a block, a later position has a smaller ``reach``, so sort by it in descending order.
    sort_keys = block_ids << 31 | SIZE_MASK - indexed["reach"]
    order = np.argsort(sort_keys)
    indexed = indexed.take(order)
    sort_keys = sort_keys[order]
    block_starts = np.searchsorted(sort_keys, np.arange(len(blocks)) << 31)

    matches = [np.empty((0, 2), np.int64)]
    for probe, block in _iter_pair_batches(
        *find_candidate_ranges(blocks, probes, threshold)
    ):
        max_key = block << 31 | SIZE_MASK - (probes["slot"][probe] & SIZE_MASK)
        scan_stops = np.searchsorted(sort_keys, max_key, "right")
        for scan_idx, entry in _iter_pair_batches(block_starts[block], scan_stops):
            probe_idx = probe[scan_idx]
            hits = np.column_stack([probe_idx, indexed["family"][entry]])
            matches.append(
                np.unique(
                    hits[probes["number"][probe_idx] != indexed["number"][entry]],
                    axis=0,
                )
            )
    probe, cluster_ids = np.concatenate(matches).T
    return pa.table({"number": probes["number"][probe], "other": cluster_ids})


def _iter_pair_batches(
    start: np.ndarray, stop: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all pairs ``(i, j)`` with ``start[i] <= j < stop[i]``, in batches of bounded size."""
    sizes = stop - start
    split_points = np.flatnonzero(np.diff(np.cumsum(sizes) // _PAIR_BATCH_SIZE)) + 1
    for indices in np.split(np.arange(len(sizes)), split_points):
        yield np.repeat(indices, sizes[indices]), concat_ranges(
            start[indices], sizes[indices]
        )


def _compute_hub_comparisons(
    members: DataFrame, texts: DataFrame, shingler: _Shingler, side_weight: int
) -> DataFrame:
    """Compare each member with its hub, adding their symmetric ``difference`` and ``is_linked``."""
    id_filter = Sieve.of(members.select("doc_id"), partial(map, _hash_doc_ids))
    sets = texts.where("doc_id IS NOT NULL").mapInArrow(
        partial(shingler.whole_sets, id_filter), "digest binary, tokens binary"
    )
    grid_members = members.selectExpr(
        "hub_number AS bucket",
        "true AS probing",
        "number = hub_number AS listed",
        "size AS weight",
        "digest",
        *_MEMBER_COLUMNS,
    )
    join_input = grid_members.join(sets.dropDuplicates(["digest"]), "digest").drop(
        "digest"
    )
    schema = (
        ", ".join(f"{name} long" for name in _MEMBER_COLUMNS)
        + f", {_HUB_COMPARISON_SCHEMA}"
    )
    compare = partial(_compare_with_hub, shingler.threshold)
    return scratch_table(
        grid_join(join_input, compare, schema, side_weight, weights_from=grid_members)
    )


def _compare_with_hub(threshold: JaccardThreshold, cell: GridCell) -> pa.Table:
    def decode(blob: pa.BinaryScalar) -> np.ndarray:
        return np.frombuffer(blob.as_buffer(), np.uint64)

    hub = decode(cell.listed["tokens"][0]) if len(cell.listed) else ()
    members = cell.probing if len(hub) else cell.probing[:0]
    differences = [
        np.setxor1d(decode(blob), hub, assume_unique=True) for blob in members["tokens"]
    ]
    diff_sizes = np.fromiter(map(len, differences), np.int64)
    comparisons = {
        "difference": pa.array(map(np.ndarray.tobytes, differences), pa.binary()),
        "weight": diff_sizes + _SET_WEIGHT,
        "is_linked": threshold.is_met(members["size"].to_numpy(), len(hub), diff_sizes),
    }
    return pa.table({name: members[name] for name in _MEMBER_COLUMNS} | comparisons)


def _derive_extra_links(
    comparisons: DataFrame, threshold: JaccardThreshold, side_weight: int
) -> DataFrame:
    """Find links not implied by hub links, skipping pairs where both sets link to their hub."""

    def find_cell_links(cell: GridCell) -> pa.Table:
        ids = (side["doc_id"].to_numpy() for side in (cell.probing, cell.listed))
        links = list(_spanning_links(_compute_link_matrix(threshold, cell), *ids))
        endpoints = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({"doc_id": endpoints[:, 0], "other_id": endpoints[:, 1]})

    join_input = _build_grid_join_input(
        comparisons.where("NOT is_linked"), comparisons, "doc_id"
    )
    return grid_join(
        join_input, find_cell_links, "doc_id long, other_id long", side_weight
    )


def _count_links(
    comparisons: DataFrame,
    set_counts: DataFrame,
    threshold: JaccardThreshold,
    side_weight: int,
) -> DataFrame:
    """Compute ``n_links`` for each ``digest``, given the ``count`` of rows that share each set."""

    def count_cell_links(cell: GridCell) -> pa.Table:
        set_ids = [side["number"].to_numpy() for side in (cell.probing, cell.listed)]
        linked = _compute_link_matrix(threshold, cell) & np.not_equal.outer(*set_ids)
        return pa.table(
            {"number": set_ids[0], "near": linked @ cell.listed["count"].to_numpy()}
        )

    with_counts = comparisons.distinct().join(set_counts, "number")
    join_input = _build_grid_join_input(with_counts, with_counts, "count")
    cell_counts = grid_join(
        join_input, count_cell_links, "number long, near long", side_weight
    )
    totals = set_counts.join(
        cell_counts.groupBy("number").agg(F.sum("near").alias("near")), "number", "left"
    )
    return totals.selectExpr("digest", "count - 1 + coalesce(near, 0) AS n_links")


def _build_grid_join_input(
    probes: DataFrame, comparisons: DataFrame, extra_col: str
) -> DataFrame:
    """Build ``grid_join`` input pairing each cluster's probes with their candidates in another."""

    def build_side(
        df: DataFrame, source_col: str, target_col: str, is_probe: bool
    ) -> DataFrame:
        side_flags = (
            F.lit(is_probe).alias("probing"),
            F.lit(not is_probe).alias("listed"),
        )
        bucket = F.struct(
            F.col(source_col).alias("seeker"), F.col(target_col).alias("sought")
        )
        payload_cols = ("number", "size", "difference", extra_col)
        return df.select(bucket.alias("bucket"), *side_flags, "weight", *payload_cols)

    probe_df = build_side(probes, "family", "other", True)
    index_df = build_side(comparisons, "other", "family", False)
    index_df = join_dimension(
        index_df, probe_df.select("bucket").distinct(), ["bucket"], "inner"
    )
    return scratch_table(probe_df.unionByName(index_df))


def _compute_link_matrix(threshold: JaccardThreshold, cell: GridCell) -> np.ndarray:
    """Compute the boolean adjacency matrix between a cell's probe sets and indexed sets.

    Two sets differ on a token when exactly one of them differs from the hub on that token.
    """
    sides = (cell.probing, cell.listed)
    left, right = (Ragged.from_binary(side["difference"]) for side in sides)
    left_set_sizes, right_set_sizes = (side["size"].to_numpy() for side in sides)

    is_right_only = ~np.isin(cell.listed["number"], cell.probing["number"])
    diff_tokens = np.concatenate(
        [left.values, right.take(np.flatnonzero(is_right_only)).values]
    )
    tokens, token_counts = np.unique(diff_tokens, return_counts=True)
    overlap = _count_shared_tokens(left, right, tokens[token_counts > 1])

    diff_sizes = left.sizes[:, None] + right.sizes - 2 * overlap
    return threshold.is_met(left_set_sizes[:, None], right_set_sizes, diff_sizes)


def _count_shared_tokens(left: Ragged, right: Ragged, tokens: np.ndarray) -> np.ndarray:
    """Count how many of the sorted ``tokens`` each ``left`` row shares with each ``right`` row."""

    def build_incidence(sets: Ragged, token_batch: np.ndarray) -> np.ndarray:
        sets = sets.where(
            (sets.values >= token_batch[0]) & (sets.values <= token_batch[-1])
        )
        columns = np.searchsorted(token_batch, sets.values)
        is_match = token_batch[columns] == sets.values
        matrix = np.zeros((len(sets), len(token_batch)), np.float32)
        matrix[sets.owners[is_match], columns[is_match]] = 1
        return matrix

    overlap = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(tokens), _TOKEN_BATCH_SIZE):
        batch = tokens[start : start + _TOKEN_BATCH_SIZE]
        overlap += (
            build_incidence(left, batch) @ build_incidence(right, batch).T
        ).astype(np.int64)
    return overlap


def _spanning_links(
    adjacency: np.ndarray, row_ids: np.ndarray, column_ids: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Link each connected row and column to its component's root, using breadth-first search."""
    unvisited_rows = adjacency.any(axis=1)
    unvisited_columns = adjacency.any(axis=0)
    while unvisited_rows.any():
        rows = np.flatnonzero(unvisited_rows)[:1]
        root = row_ids[rows[0]]
        while len(rows):
            unvisited_rows[rows] = False
            columns = np.flatnonzero(adjacency[rows].any(axis=0) & unvisited_columns)
            unvisited_columns[columns] = False
            yield from (
                (root, node_id) for node_id in (*row_ids[rows], *column_ids[columns])
            )
            rows = np.flatnonzero(adjacency[:, columns].any(axis=1) & unvisited_rows)
