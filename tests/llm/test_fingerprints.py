"""Tests for bottom-k sketch estimates, checked against exact set statistics."""

import pytest
from pyspark.sql import functions as F

from tests.llm import corpus
from tests.support.comparing import collect_sorted_tuples
from tests.support.rows import make_df
from tillhouse.llm import fingerprints as prints


def make_numbered_text(start: int, stop: int) -> str:
    """Build a text with one five-word shingle starting at each number in ``range(start, stop)``."""
    return " ".join(map(str, range(start, stop + 4)))


def compute_sketch_estimates(spark, pairs, k: int) -> list[tuple]:
    pairs_df = make_df(
        spark, [(n, *pair) for n, pair in enumerate(pairs)], "n int, a string, b string"
    )
    sketches_df = pairs_df.select(
        "n", *(prints.compute_sketch(name, k).alias(name) for name in "ab")
    )
    estimate_cols = (
        prints.estimate_jaccard("a", "b", k),
        prints.estimate_containment("a", "b", k),
    )
    estimates_df = sketches_df.select(
        "n", *estimate_cols, prints.estimate_distinct_shingles("a", k)
    )
    return [row[1:] for row in collect_sorted_tuples(estimates_df)]


def test_estimates_are_exact_below_sketch_size(spark):
    pairs = [
        (make_numbered_text(0, 30), make_numbered_text(15, 60)),
        ("a b", "A\nB"),
        (None, ""),
        ("a", None),
    ]
    assert compute_sketch_estimates(spark, pairs, 64) == [
        (0.25, 0.5, 30),
        (1, 1, 1),
        (1, 1, 0),
        (0, 0, 1),
    ]


def test_long_text_estimates_are_within_tolerance(spark):
    overlapping, contained, disjoint = compute_sketch_estimates(
        spark,
        [
            (make_numbered_text(0, 20_000), make_numbered_text(10_000, 40_000)),
            (make_numbered_text(0, 5000), make_numbered_text(0, 50_000)),
            (make_numbered_text(0, 5000), make_numbered_text(5000, 10_000)),
        ],
        k=1024,
    )
    assert overlapping == pytest.approx((0.25, 0.5, 20_000), rel=0.15)
    assert contained == pytest.approx((0.1, 1, 5000), rel=0.25) and contained[1] == 1
    assert disjoint[:2] == (0, 0)


def test_merged_partial_sketches_equal_full_sketch(spark):
    rows = [
        ("book", make_numbered_text(start, start + 500))
        for start in range(0, 5000, 500)
    ] + [(None, None)]
    parts_df = make_df(spark, rows, "hash string, text string").withColumn(
        "part", prints.compute_sketch("text")
    )
    half_cols = (
        prints.compute_sketch(F.lit(make_numbered_text(start, start + 2500)))
        for start in (0, 2500)
    )
    full_col = prints.compute_sketch(F.lit(make_numbered_text(0, 5000)))
    full_sketch, merged_sketch = (
        spark.range(1)
        .select(full_col.alias("a"), prints.merge_sketches(*half_cols))
        .first()
    )
    assert merged_sketch == full_sketch and len(full_sketch) == prints.SKETCH_SIZE
    assert collect_sorted_tuples(
        prints.merge_sketches_by_key(parts_df, ["hash"], "part")
    ) == [("book", full_sketch), (None, [])]


def test_edge_case_sketches_round_trip_through_hex(spark):
    docs = corpus.with_conflicting_columns(
        corpus.make_documents_df(spark, corpus.EDGE_CASE_TEXTS * 2)
    )
    sketches_df = docs.select("text", prints.compute_sketch("text").alias("sketch"))
    rows = collect_sorted_tuples(
        sketches_df.withColumn(
            "again", prints.sketch_from_hex(prints.sketch_to_hex("sketch"))
        ).distinct()
    )
    assert len(rows) == len(corpus.EDGE_CASE_TEXTS) and all(
        row[1] == row[2] for row in rows
    )
    assert (
        corpus.make_documents_df(spark, [])
        .select(prints.compute_sketch("text"))
        .collect()
        == []
    )
