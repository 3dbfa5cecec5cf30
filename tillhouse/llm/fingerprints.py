"""Document fingerprints: the k smallest hashes of a text's word shingles.

A bottom-k sketch is a uniform sample of the distinct shingles, drawn consistently across texts
(Broder, "On the Resemblance and Containment of Documents", 1997). Sketches are plain sorted arrays
of 63-bit integers, and every operation except building them from text is a native column
expression. Estimates are exact for texts with fewer than k shingles. Only compare sketches built
with the same ``k``.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.columns import map_text_batches
from tillhouse.llm.words import Words
from tillhouse.operators.first_row import first_rows_per_key

SKETCH_SIZE = 64

_MAX_HASH = 2**63 - 1


def compute_sketch(
    text: Column | str, k: int = SKETCH_SIZE, shingle_words: int = 5
) -> Column:
    """Compute the bottom-k sketch of a text.

    Words are split on ASCII whitespace and ASCII letters are lowercased. A text with fewer than
    ``shingle_words`` words has one shingle. A text that is null or has no words has an empty sketch.
    """

    def sketch_batch(texts: pa.Array) -> pa.Array:
        shingles = Words.of(texts).shingles(shingle_words)
        sketches = shingles.holding(shingles.values >> np.uint64(1)).as_sets().heads(k)
        return pa.ListArray.from_arrays(
            sketches.bounds.astype(np.int32), sketches.values.view(np.int64)
        )

    return map_text_batches(sketch_batch, "array<long>", text)


def merge_sketches(
    left: Column | str, right: Column | str, k: int = SKETCH_SIZE
) -> Column:
    """Merge two sketches into the sketch of the union of their shingles.

    Merging the sketches of chunks that overlap by a shingle gives the sketch of the full text.
    """
    return F.slice(F.sort_array(F.array_union(left, right)), 1, k)


def merge_sketches_by_key(
    df: DataFrame, key_cols: Sequence[str], sketch_col: str, k: int = SKETCH_SIZE
) -> DataFrame:
    """Merge the sketches in ``sketch_col`` into one row per key, including null keys.

    Each task emits at most ``k`` hashes per key, however many rows the key has. Null sketches are
    treated as empty.
    """
    hashes = df.select(
        F.struct(*key_cols).alias("key"), F.explode_outer(sketch_col).alias("hash")
    )
    bottom_k = first_rows_per_key(hashes.distinct(), ["key"], ["hash"], k)
    sketches = bottom_k.groupBy("key").agg(
        F.sort_array(F.collect_list("hash")).alias("hashes")
    )
    return sketches.select("key.*", F.col("hashes").alias(sketch_col))


def estimate_jaccard(
    left: Column | str, right: Column | str, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the Jaccard similarity of two texts from their sketches; 1 if both are empty."""
    return _overlap_fraction(F.array_union(left, right), left, right, k)


def estimate_containment(
    left: Column | str, right: Column | str, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of the left text's shingles that also occur in the right text.

    Returns 1 if ``left`` is empty. The estimate loses precision as the right text grows, and is
    null once that text is so much longer that its sketch's hash range covers none of ``left``.
    """
    return _overlap_fraction(left, left, right, k)


def estimate_distinct_shingles(sketch: Column | str, k: int = SKETCH_SIZE) -> Column:
    """Estimate the distinct shingle count, with a typical relative error of 1 / sqrt(k - 2)."""
    spacing = F.get(sketch, k - 1) / float(_MAX_HASH) / (k - 1)
    return F.coalesce(F.try_divide(F.lit(1.0), spacing), F.size(sketch))


def sketch_to_hex(sketch: Column | str) -> Column:
    """Encode a sketch as 16 hex digits per hash, for formats that do not support arrays."""
    return F.array_join(
        F.transform(sketch, lambda value: F.lpad(F.hex(value), 16, "0")), ""
    )


def sketch_from_hex(hex_string: Column | str) -> Column:
    """Decode a sketch encoded by ``sketch_to_hex``."""
    hex_hashes = F.regexp_extract_all(hex_string, F.lit(".{16}"), 0)
    return F.transform(hex_hashes, lambda value: F.conv(value, 16, 10).cast("long"))


def _overlap_fraction(
    sample: Column | str, left: Column | str, right: Column | str, k: int
) -> Column:
    """Return the fraction of ``sample`` found in both sketches, over the hash range both cover."""
    hash_cutoff = F.least(F.get(left, k - 1), F.get(right, k - 1), F.lit(_MAX_HASH))
    sample_size = F.size(F.filter(sample, lambda value: value <= hash_cutoff))
    fraction = F.try_divide(F.size(F.array_intersect(left, right)), sample_size)
    return F.when(F.size(sample) == 0, 1.0).otherwise(fraction)
