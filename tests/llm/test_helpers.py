"""Tests for helpers shared by several operators."""

import tracemalloc
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support.comparing import collect_sorted_tuples
from tillhouse.llm.grid import grid_join
from tillhouse.llm.prefixes import ENTRY_FIELDS, Postings, JaccardThreshold
from tillhouse.llm.ragged import Ragged
from tillhouse.llm.tally import Sieve, hashes_to_buckets, count_hashes_by_bucket
from tillhouse.llm.words import Words, splitmix64, slice_by_bytes

TEXTS = st.lists(
    st.text("abAÉ\x00 \n\x0b", max_size=20) | st.text("aab", max_size=50), max_size=6
)


def as_lists(rows: Ragged) -> list[list[int]]:
    return [row.tolist() for row in np.split(rows.values, rows.bounds[1:])[:-1]]


@settings(database=None, deadline=None)
@given(TEXTS, st.integers(1, 4))
def test_shingle_hashes_are_equal_iff_shingles_are_equal(texts, width):
    hashes = as_lists(Words.of(pa.array(texts, pa.string())).shingles(width))
    tokenised = [text.encode().lower().split() for text in texts]
    start_ranges = [
        range(max(len(words) - width + 1, bool(words))) for words in tokenised
    ]
    shingles = [
        [tuple(words[i : i + width]) for i in starts]
        for words, starts in zip(tokenised, start_ranges)
    ]
    assert list(map(len, hashes)) == list(map(len, shingles))
    pairs = set(zip(sum(hashes, []), sum(shingles, [])))
    assert len(pairs) == len(set(sum(hashes, []))) == len(set(sum(shingles, [])))


@settings(database=None, deadline=None)
@given(TEXTS)
def test_ragged_rows_convert_to_sets_and_round_trip_through_binary(texts):
    rows = Words.of(pa.array(texts, pa.string())).hashes()
    assert as_lists(rows.as_sets()) == [sorted(set(row)) for row in as_lists(rows)]
    assert as_lists(Ragged.from_binary(rows.to_binary())) == as_lists(rows)


def test_from_binary_is_zero_copy_and_handles_sliced_and_chunked_arrays():
    rows = Ragged(np.arange(10, dtype=np.uint64), np.array([0, 3, 3, 4, 10]))
    column = rows.to_binary()
    expected = as_lists(rows)
    assert np.shares_memory(Ragged.from_binary(column).values, rows.values)
    for row_slice in (slice(2, 4), slice(1, 2), slice(2, 2)):
        assert as_lists(Ragged.from_binary(column[row_slice])) == expected[row_slice]
        chunks = pa.chunked_array([column[row_slice], column])
        assert as_lists(Ragged.from_binary(chunks)) == expected[row_slice] + expected
    assert len(Ragged.from_binary(pa.chunked_array([], pa.binary()))) == 0


@pytest.mark.parametrize("buckets", [2, 64, 100_000])
def test_index_entries_are_allocated_only_for_emitted_tokens(buckets):
    entry_dtype = np.dtype(
        [*ENTRY_FIELDS, ("doc", np.int64), ("ballast", np.uint8, 1000)]
    )
    prefixes = Ragged(splitmix64(np.arange(40_000)), np.arange(0, 40_001, 100))
    sets = pa.table(
        {"doc": range(400), "size": [495] * 400, "prefix": prefixes.to_binary()}
    )
    role_masks = {"probing": prefixes.positions == 0, "listed": prefixes.positions < 2}
    tracemalloc.start()
    try:
        postings = replace(
            Postings.of(sets, JaccardThreshold(0.8), entry_dtype), **role_masks
        )
        bucketed_entries = postings.parcels(buckets)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 40_000 * entry_dtype.itemsize / 4
    emitted = Ragged.from_binary(bucketed_entries["entries"], entry_dtype).values
    assert sorted(emitted["doc"]) == sorted([*range(400)] * 2)
    assert postings.weights(buckets) == bucketed_entries.drop_columns("entries")


def test_slice_by_bytes_covers_every_text_once():
    texts = pa.array(["a" * size for size in (0, 500, 30, 30, 30, 0, 900)])
    batches = [
        texts[batch_slice].to_pylist() for batch_slice in slice_by_bytes(texts, 100)
    ]
    assert sum(batches, []) == texts.to_pylist() and len(batches) > 3


def test_hash_counts_sum_across_partitions_and_filter_has_no_false_negatives(spark):
    def hash_batches(batches):
        return (splitmix64(batch["id"].to_numpy() % 1000) for batch in batches)

    ids_df = spark.range(5000, numPartitions=4)
    member_hashes = splitmix64(np.arange(1000))
    counts = count_hashes_by_bucket(ids_df, hash_batches)
    assert counts.sum() == 5000 and counts[hashes_to_buckets(member_hashes)].min() == 5
    match_mask = Sieve.of(ids_df, hash_batches).passes(splitmix64(np.arange(2000)))
    assert match_mask[:1000].all() and match_mask[1000:].sum() < 1000 / 32


def test_grid_join_splits_skewed_bucket_and_emits_each_pair_once(spark):
    def cross_join_cell(cell):
        probe_ids, index_ids = (
            side["id"].to_numpy() for side in (cell.probing, cell.listed)
        )
        columns = {
            "one": np.repeat(probe_ids, len(index_ids)),
            "other": np.tile(index_ids, len(probe_ids)),
        }
        return pa.table(
            columns | {"side": np.full(len(probe_ids) * len(index_ids), len(index_ids))}
        )

    id_col = F.col("id")
    grid_cols = {
        "bucket": id_col < 120,
        "probing": id_col % 2 == 0,
        "listed": id_col % 3 > 0,
    }
    input_df = spark.range(126).withColumns(grid_cols | {"weight": F.lit(1)})
    actual = collect_sorted_tuples(
        grid_join(
            input_df, cross_join_cell, "one long, other long, side long", side_weight=20
        )
    )
    all_pairs = [(i, j) for i in range(0, 126, 2) for j in range(126) if j % 3]
    expected = [(i, j) for i, j in all_pairs if (i < 120) == (j < 120)]
    assert Counter(row[:2] for row in actual) == Counter(expected)
    assert max(side_size for *_, side_size in actual) < 40
