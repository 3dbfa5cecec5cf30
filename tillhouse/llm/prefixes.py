"""Prefix index shared by the exact Jaccard similarity joins.

When all sets use the same token order, two similar sets must share a token near the start of both,
in their *prefixes*. Any order gives the same matches; putting rare tokens first keeps posting
lists short. See Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection"
(2008). Tokens are compared by 56-bit hashes.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.grid import GridCell, grid_join
from tillhouse.llm.ragged import Ragged, sizes_to_offsets
from tillhouse.llm.tally import Batches, hashes_to_buckets, count_hashes_by_bucket
from tillhouse.llm.words import splitmix64, split_batches
from tillhouse.session import shuffle_partitions

# Maximum number of indexed entries per task. The same limit applies to probe entries.
ENTRIES_PER_TASK = 500_000

# Every index entry starts with these fields. "slot" packs the token key into the high bits and the
# set size into the low bits, so it sorts by token, then size. "reach" is the maximum match size.
ENTRY_FIELDS = [("slot", np.int64), ("reach", np.int32)]
SIZE_MASK = 2**31 - 1

_PREFIX_BYTES_PER_BATCH = 2**21


class JaccardThreshold:
    """A minimum Jaccard similarity and its derived filters, using exact integer arithmetic."""

    def __init__(self, similarity: float):
        if not 0 < similarity <= 1:
            raise ValueError("the similarity must be above 0 and at most 1")
        self.part, self.whole = (
            Fraction(similarity).limit_denominator(10_000).as_integer_ratio()
        )

    def is_met(self, size, other_size, symmetric_diff_size):
        """Return whether two sets meet the threshold, given their symmetric difference size."""
        total_size = size + other_size
        return symmetric_diff_size * (self.whole + self.part) <= total_size * (
            self.whole - self.part
        )

    def smallest_partner(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum size of a matching set (length filter)."""
        return -(-size * self.part // self.whole)

    def prefix_size(self, size: np.ndarray) -> np.ndarray:
        """Return the length of the prefix that any matching set must overlap (prefix filter)."""
        return size - self.smallest_partner(size) + 1

    def reach(self, size: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Return the maximum match size with no overlap before ``position`` (positional filter)."""
        return (size - position) * (self.whole + self.part) // self.part - size


@dataclass(frozen=True)
class Rarity:
    """A global token order from rare to common, stored as one byte per hash bucket."""

    levels: Broadcast

    @classmethod
    def counted(
        cls, texts_df: DataFrame, tokenize: Callable[[pa.Array], Ragged]
    ) -> "Rarity":
        """Build the order from token frequencies across all texts."""

        def extract_tokens(batches: Batches) -> Iterator[np.ndarray]:
            return (tokenize(batch["text"]).values for batch in split_batches(batches))

        counts = count_hashes_by_bucket(texts_df, extract_tokens)
        # In a large corpus, rare tokens fill all buckets about evenly, so subtract that baseline.
        excess_counts = np.maximum(counts - counts.min(), 0).astype(np.float32)
        levels = np.minimum(6 * np.log2(1 + excess_counts), 255).astype(np.uint8)
        return cls(texts_df.sparkSession.sparkContext.broadcast(levels))

    def ordered_sets(self, tokens: Ragged) -> Ragged:
        """Return each row's distinct tokens, rarest first, with the frequency level as top byte."""
        levels = self.levels.value[hashes_to_buckets(tokens.values)].astype(np.uint64)
        ranked_tokens = levels << np.uint64(56) | tokens.values & np.uint64(2**56 - 1)
        return tokens.holding(ranked_tokens).as_sets()


def compute_set_digests(sets: Ragged) -> pa.Array:
    """Return a 16-byte digest of each set, for testing set equality."""
    hashes = splitmix64(sets.values)
    sums = np.column_stack(
        [sets.holding(part).reduce(np.add) for part in (hashes, splitmix64(hashes))]
    )
    return Ragged(sums.ravel(), np.arange(len(sets) + 1) * 2).to_binary()


@dataclass(frozen=True)
class Postings:
    """Prefix tokens of a batch of sets, with probe (``probing``) and index (``listed``) flags.

    Index entries are many times larger than the tokens, so they are built on demand.
    """

    sets: pa.Table
    threshold: JaccardThreshold
    entry: np.dtype
    prefixes: Ragged
    probing: np.ndarray
    listed: np.ndarray

    @classmethod
    def of(
        cls, sets: pa.Table, threshold: JaccardThreshold, entry: np.dtype
    ) -> "Postings":
        """Build postings with every ``prefix`` token on both the probe and index sides."""
        prefixes = Ragged.from_binary(sets["prefix"])
        all_tokens_mask = np.ones(len(prefixes.values), bool)
        return cls(sets, threshold, entry, prefixes, all_tokens_mask, all_tokens_mask)

    @property
    def tokens(self) -> np.ndarray:
        """All prefix tokens as a flat array."""
        return self.prefixes.values

    def entries(self, selection: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Build index entries for the selected tokens (all by default).

        Entry fields are populated from the ``sets`` columns of the same name.
        """
        set_entries = np.zeros(len(self.sets), self.entry)
        for name in set(self.entry.names) & set(self.sets.column_names):
            field, column = self.entry[name], self.sets[name]
            values = (
                Ragged.from_binary(column, field.base).values if field.shape else column
            )
            set_entries[name] = np.reshape(values, (-1, *field.shape))
        set_indices = self.prefixes.owners[selection]
        positions = self.prefixes.positions[selection]
        entries = set_entries.take(set_indices)
        sizes = self.sets["size"].to_numpy()[set_indices]
        entries["slot"] = (
            self.tokens[selection].view(np.int64) & 2**32 - 1
        ) << 31 | sizes
        entries["reach"] = np.minimum(self.threshold.reach(sizes, positions), SIZE_MASK)
        return entries

    def weights(self, num_buckets: int) -> pa.RecordBatch:
        """Return the same rows as ``parcels``, without the ``entries`` column."""
        _, routing_keys = self._addresses(num_buckets)
        return _compute_bucket_weights(routing_keys)

    def parcels(self, num_buckets: int) -> pa.RecordBatch:
        """Pack the entries into one row per combination of bucket and probe/index flags."""
        active, routing_keys = self._addresses(num_buckets)
        batch = _compute_bucket_weights(routing_keys)
        order = active[np.argsort(routing_keys, kind="stable")]
        entries = Ragged(
            self.entries(order), sizes_to_offsets(batch["weight"].to_numpy())
        )
        return batch.append_column("entries", entries.to_binary())

    def _addresses(self, num_buckets: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and routing keys of tokens on the probe or index side.

        A key packs the bucket and both flags into the smallest dtype that fits, for faster sorting.
        """
        active = np.flatnonzero(self.probing | self.listed)
        key_dtype = np.min_scalar_type(4 * num_buckets)
        bucket = (splitmix64(self.tokens[active]) % np.uint64(num_buckets)).astype(
            key_dtype
        )
        return (
            active,
            bucket * 4
            + self.probing[active].astype(key_dtype) * 2
            + self.listed[active],
        )


def find_candidate_ranges(
    slots: np.ndarray, probes: np.ndarray, threshold: JaccardThreshold
) -> tuple[np.ndarray, np.ndarray]:
    """Return each probe's range of sorted ``slots`` with the same token and a compatible size."""
    size = probes["slot"] & SIZE_MASK
    token_key = probes["slot"] - size
    start = np.searchsorted(slots, token_key + threshold.smallest_partner(size))
    return start, np.maximum(
        start, np.searchsorted(slots, token_key + probes["reach"], "right")
    )


def search_index(
    sets_df: DataFrame,
    build_postings: Callable[[pa.Table], Postings],
    search_fn: Callable[[GridCell], pa.Table],
    schema: str,
    entries_per_task: int,
    exhaustive: bool = True,
) -> DataFrame:
    """Shuffle the postings of ``sets_df`` by token and apply ``search_fn`` to the posting lists.

    ``sets_df`` must be a plain scan of stored data, so that a rerun task packs identical rows.
    """
    num_entries = sets_df.agg(F.sum(F.octet_length("prefix") / 8)).first()[0] or 0
    num_partitions = shuffle_partitions(sets_df.sparkSession)
    num_buckets = 2 * max(num_partitions, math.ceil(num_entries / entries_per_task))

    def pack_entries(batches: Batches) -> Batches:
        return (
            build_postings(table).parcels(num_buckets)
            for table in _coalesce_batches(batches)
        )

    def compute_weights(batches: Batches) -> Batches:
        return (
            build_postings(table).weights(num_buckets)
            for table in _coalesce_batches(batches)
        )

    weights_schema = "bucket long, probing boolean, listed boolean, weight long"
    entries_df = sets_df.mapInArrow(pack_entries, f"{weights_schema}, entries binary")
    weights_df = sets_df.mapInArrow(compute_weights, weights_schema)
    return grid_join(
        entries_df,
        search_fn,
        schema,
        entries_per_task,
        exhaustive,
        weights_from=weights_df,
    )


def _compute_bucket_weights(routing_keys: np.ndarray) -> pa.RecordBatch:
    counts = np.bincount(routing_keys)
    distinct_keys = np.flatnonzero(counts)
    return pa.record_batch(
        {
            "bucket": distinct_keys // 4,
            "probing": distinct_keys & 2 > 0,
            "listed": distinct_keys & 1 > 0,
            "weight": counts[distinct_keys],
        }
    )


def _coalesce_batches(batches: Batches) -> Iterator[pa.Table]:
    """Yield tables of a few hundred thousand prefix tokens; larger tables pack into fewer rows."""
    buffer = []
    for batch in split_batches(batches, "prefix"):
        buffer.append(batch)
        if (
            sum(buffered["prefix"].nbytes for buffered in buffer)
            >= _PREFIX_BYTES_PER_BATCH
        ):
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)
