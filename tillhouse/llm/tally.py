"""Approximate counts of hashed items across a table, using a fixed number of buckets.

The count array is the same size for any corpus, so it can be collected and broadcast. Items that
collide in a bucket are counted together, so counts can only be overestimated.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUM_BUCKETS = 2**22
MAX_FILTER_BITS = 2**29

Batches = Iterator[pa.RecordBatch]
HashExtractor = Callable[[Batches], Iterable[np.ndarray]]

# Buckets are split into this many stripes, which are aggregated independently.
_NUM_STRIPES = 256
_BUCKETS_PER_STRIPE = NUM_BUCKETS // _NUM_STRIPES
_STRIPE_SCHEMA = "stripe long, counts binary"
_FILTER_STRIPE_BITS = 8 * _BUCKETS_PER_STRIPE
_BITS_PER_MEMBER = 32


def hashes_to_buckets(hashes: np.ndarray) -> np.ndarray:
    """Map each 64-bit hash to its bucket index."""
    return hashes.view(np.int64) & (NUM_BUCKETS - 1)


def count_hashes_by_bucket(df: DataFrame, extract_hashes: HashExtractor) -> np.ndarray:
    """Return per-bucket counts of the hashes that ``extract_hashes`` yields for ``df``."""

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(NUM_BUCKETS, np.uint32)
        for hashes in extract_hashes(batches):
            np.add.at(counts, hashes_to_buckets(hashes), np.uint32(1))
        yield _compress_stripes(
            dict(enumerate(counts.reshape(_NUM_STRIPES, _BUCKETS_PER_STRIPE)))
        )

    def merge_counts(batches: Batches) -> Batches:
        sums = defaultdict(lambda: np.zeros(_BUCKETS_PER_STRIPE, np.int64))
        for stripe_id, counts in _decompress_stripes(batches, np.uint32):
            sums[stripe_id] += counts
        yield _compress_stripes(sums)

    partial_counts_df = df.mapInArrow(count_partition, _STRIPE_SCHEMA).repartition(
        "stripe"
    )
    merged_counts = partial_counts_df.mapInArrow(merge_counts, _STRIPE_SCHEMA).toArrow()
    totals = np.zeros((_NUM_STRIPES, _BUCKETS_PER_STRIPE), np.int64)
    for stripe_id, counts in _decompress_stripes(merged_counts.to_batches(), np.int64):
        totals[stripe_id] += counts
    return totals.ravel()


@dataclass(frozen=True)
class Sieve:
    """A single-hash Bloom filter for pre-filtering the large side of a join.

    It allows false positives but no false negatives. The bitmap grows with the set up to
    ``MAX_FILTER_BITS``; beyond that, the false positive rate increases.
    """

    bitmap: Broadcast
    bits: int

    @classmethod
    def of(
        cls, df: DataFrame, extract_hashes: HashExtractor, hashes_per_row: int = 1
    ) -> "Sieve":
        """Build a filter from all hashes extracted from a materialised DataFrame."""
        target_bits = max(
            df.count() * hashes_per_row * _BITS_PER_MEMBER, _FILTER_STRIPE_BITS
        )
        num_bits = min(1 << (target_bits - 1).bit_length(), MAX_FILTER_BITS)

        def compute_bit_indices(batches: Batches) -> Batches:
            for hashes in extract_hashes(batches):
                yield pa.record_batch(
                    {"bit": np.unique(hashes.view(np.int64) & num_bits - 1)}
                )

        def build_stripes(batches: Batches) -> Batches:
            bitmaps = defaultdict(lambda: np.zeros(_FILTER_STRIPE_BITS // 8, np.uint8))
            for batch in batches:
                stripe_ids, bit_offsets = np.divmod(
                    batch["bit"].to_numpy(), _FILTER_STRIPE_BITS
                )
                for stripe_id in np.unique(stripe_ids).tolist():
                    offsets = bit_offsets[stripe_ids == stripe_id]
                    np.bitwise_or.at(
                        bitmaps[stripe_id],
                        offsets >> 3,
                        (1 << (offsets & 7)).astype(np.uint8),
                    )
            yield _compress_stripes(bitmaps)

        stripe_expr = F.floor(F.col("bit") / _FILTER_STRIPE_BITS)
        bit_indices_df = df.mapInArrow(compute_bit_indices, "bit long").repartition(
            stripe_expr
        )
        stripes = bit_indices_df.mapInArrow(build_stripes, _STRIPE_SCHEMA).toArrow()
        bitmap = np.zeros(
            (num_bits // _FILTER_STRIPE_BITS, _FILTER_STRIPE_BITS // 8), np.uint8
        )
        for stripe_id, stripe_bitmap in _decompress_stripes(
            stripes.to_batches(), np.uint8
        ):
            bitmap[stripe_id] |= stripe_bitmap
        return cls(df.sparkSession.sparkContext.broadcast(bitmap.ravel()), num_bits)

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the hashes that may be in the set."""
        bit_indices = hashes.view(np.int64) & self.bits - 1
        return (self.bitmap.value[bit_indices >> 3] >> (bit_indices & 7) & 1).astype(
            bool
        )


def _compress_stripes(stripes: dict[int, np.ndarray]) -> pa.RecordBatch:
    nonzero_ids = [stripe_id for stripe_id, counts in stripes.items() if counts.any()]
    compressed = [
        pa.compress(stripes[stripe_id], "zstd", asbytes=True)
        for stripe_id in nonzero_ids
    ]
    return pa.record_batch(
        {
            "stripe": pa.array(nonzero_ids, pa.int64()),
            "counts": pa.array(compressed, pa.binary()),
        }
    )


def _decompress_stripes(
    batches: Iterable[pa.RecordBatch], dtype
) -> Iterator[tuple[int, np.ndarray]]:
    num_bytes = _BUCKETS_PER_STRIPE * np.dtype(dtype).itemsize
    for batch in batches:
        for stripe_id, counts in zip(batch["stripe"].to_pylist(), batch["counts"]):
            yield stripe_id, np.frombuffer(
                pa.decompress(counts.as_buffer(), num_bytes, "zstd"), dtype
            )
