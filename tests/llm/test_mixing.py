"""Tests that source mix targets match exact water-filling and that samples meet their targets."""

import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.llm import corpus
from tests.support.comparing import (
    assert_same_rows,
    physical_plan,
    collect_dicts,
    collect_sorted_tuples,
)
from tests.support.rows import make_df
from tillhouse.llm import jobs
from tillhouse.llm.mixing import (
    assign_cyclic_weights,
    mix_sources,
    explode_copies,
    word_count,
)

SIZED_DOCS_SCHEMA = "doc_id long, source string, size long"
WEIGHTS = {"hot": 1, "b": 2, "c": 6, "tiny": 9, "blank": 5, None: 3, "unwanted": 0}


def make_sized_rows() -> list[tuple]:
    rng = random.Random(4)
    counts = {
        "hot": 900,
        "b": 300,
        "c": 200,
        "tiny": 3,
        None: 150,
        "unwanted": 9,
        "unlisted": 9,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (doc_id, source, rng.randrange(100)) for doc_id, source in enumerate(sources)
    ]
    return rows + [
        (-1, "blank", 0),
        (-2, "blank", None),
        (None, "b", 7),
        *[(-3, "c", 5)] * 2,
    ]


def expected_source_targets(sizes: Counter, budget: Fraction, max_epochs: int) -> dict:
    targets, uncapped = dict.fromkeys(sizes, 0), {
        name for name in sizes if WEIGHTS.get(name)
    }
    while uncapped:
        budget_per_weight = budget / sum(WEIGHTS[name] for name in uncapped)
        capped = {
            name
            for name in uncapped
            if budget_per_weight * WEIGHTS[name] > max_epochs * sizes[name]
        }
        if not capped:
            return targets | {
                name: budget_per_weight * WEIGHTS[name] for name in uncapped
            }
        targets |= {name: max_epochs * sizes[name] for name in capped}
        budget, uncapped = (
            budget - sum(targets[name] for name in capped),
            uncapped - capped,
        )
    return targets


def run_mix_sources(spark, rows, pieces=3, **kwargs):
    docs = corpus.with_conflicting_columns(
        make_df(spark, rows, SIZED_DOCS_SCHEMA).repartition(pieces)
    )
    weights_df = make_df(spark, WEIGHTS.items(), "source string, weight long")
    return mix_sources(docs, weights_df, F.col("size"), **kwargs)


@pytest.mark.parametrize("epochs, max_epochs", [(0.25, 4), (1.5, 2), (9, 3)])
def test_each_source_gets_its_capped_share(shuffling_spark, epochs, max_epochs):
    rows = collect_dicts(
        run_mix_sources(
            shuffling_spark, make_sized_rows(), epochs=epochs, max_epochs=max_epochs
        )
    )
    assert len(rows) == len(make_sized_rows()) and corpus.preserves_conflicting_columns(
        rows
    )
    source_sizes, sampled_sizes = Counter(), Counter()
    for row in rows:
        source_sizes[row["source"]] += row["size"]
        sampled_sizes[row["source"]] += row["size"] * row["copies"]

    targets = expected_source_targets(
        source_sizes, Fraction(epochs) * source_sizes.total(), max_epochs
    )
    for row in rows:
        assert row["source_size"] == source_sizes[row["source"]]
        assert row["target"] == pytest.approx(float(targets[row["source"]]))
        assert abs(sampled_sizes[row["source"]] - row["target"]) <= 50
        assert abs(row["copies"] - row["target"] / max(row["source_size"], 1)) < 1


def test_sample_depends_on_seed_but_not_row_order_or_partitioning(spark):
    def collect_sample(rows, **kwargs) -> list[tuple]:
        return collect_sorted_tuples(
            explode_copies(run_mix_sources(spark, rows, **kwargs)), "doc_id", "copy"
        )

    baseline = collect_sample(make_sized_rows())
    assert baseline == collect_sample(make_sized_rows()[::-1], pieces=7)
    assert baseline != collect_sample(make_sized_rows(), seed=1)


def test_cyclic_weights_are_assigned_in_code_point_order(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    names = ["", "B", *(f"a{i:02d}" for i in range(40)), "�", "🐟", None]
    docs = make_df(session, [(name,) for name in names[::-1] * 2], "source string")
    expected = [(name, (5, 2, 1)[rank % 3]) for rank, name in enumerate(names)]
    assert collect_sorted_tuples(assign_cyclic_weights(docs, (5, 2, 1))) == expected


def test_word_count_splits_on_ascii_whitespace_only(spark):
    counts_df = corpus.make_documents_df(spark, corpus.EDGE_CASE_TEXTS).select(
        "doc_id", word_count()
    )
    expected = [len((text or "").encode().split()) for text in corpus.EDGE_CASE_TEXTS]
    assert collect_sorted_tuples(counts_df) == list(enumerate(expected))


def test_job_matches_reference_sql_and_uses_no_python_udfs(spark, sample_dir):
    mix_df = jobs.source_mix(spark, sample_dir)
    targets_df = mix_df.select("doc_id", "size", "source_size", "target")
    assert_same_rows(targets_df, corpus.run_reference_sql("source_targets", sample_dir))
    assert "Python" not in physical_plan(mix_df) and "Arrow" not in physical_plan(
        mix_df
    )


def test_empty_input_returns_no_rows(spark):
    assert run_mix_sources(spark, []).isEmpty()
