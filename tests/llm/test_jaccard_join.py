"""Tests for the shingle Jaccard join, checked against a brute-force pairwise comparison."""

import random
from collections import Counter

import pytest

from tests.llm import corpus
from tests.support.comparing import (
    assert_same_rows,
    collect_dicts,
    collect_sorted_tuples,
)
from tests.support.rows import make_df
from tillhouse.llm import jobs
from tillhouse.llm.jaccard_join import drop_near_duplicates, near_duplicate_groups

PARAMETER_CASES = [(3, 90, 500_000), (5, 80, 4000), (1, 95, 500_000)]


def brute_force_duplicate_groups(
    texts: list[str | None], width: int, percent: int
) -> list[tuple]:
    tokenised = [(text or "").encode().lower().split() for text in texts]
    start_ranges = [
        range(max(len(words) - width + 1, bool(words))) for words in tokenised
    ]
    shingle_sets = [
        {tuple(words[i : i + width]) for i in starts}
        for words, starts in zip(tokenised, start_ranges)
    ]
    labels, link_counts = list(range(len(texts))), Counter()
    for pair in corpus.find_similar_pairs(shingle_sets, percent):
        link_counts.update(pair)
        low, high = sorted(labels[doc_id] for doc_id in pair)
        if low != high:
            labels = [low if label == high else label for label in labels]
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            label,
            labels.count(label),
            link_counts[doc_id],
        )
        for doc_id, label in enumerate(labels)
    ]


def make_near_duplicate_texts() -> list[str | None]:
    """Generate clusters and chains of edited copies spanning the thresholds, plus boilerplate."""
    rng = random.Random(2)
    boilerplate, texts = corpus.words(rng, 60), []
    for size, num_copies in ((10, 30), (40, 60), (120, 250), (600, 30)):
        original = corpus.words(rng, size)
        edit_counts = (rng.randrange(1, 3 + size // 20) for _ in range(num_copies))
        texts += [
            corpus.apply_random_edits(rng, original, count) for count in edit_counts
        ]
        for _ in range(40):
            texts.append(
                corpus.apply_random_edits(rng, texts[-1], rng.randrange(2 + size // 40))
            )
    texts += [corpus.words(rng, rng.randrange(12)) + boilerplate for _ in range(80)]
    rng.shuffle(texts)
    return corpus.EDGE_CASE_TEXTS + list(map(" ".join, texts)) + corpus.EDGE_CASE_TEXTS


@pytest.fixture(scope="module")
def grouped(shuffling_spark):
    def run_case(width: int, percent: int, per_task: int) -> list[tuple]:
        docs = corpus.with_conflicting_columns(
            corpus.make_documents_df(shuffling_spark, make_near_duplicate_texts())
        )
        return collect_sorted_tuples(
            near_duplicate_groups(
                docs, width, percent / 100, per_task, count_links=True
            )
        )

    return corpus.run_cases_in_parallel(shuffling_spark, run_case, PARAMETER_CASES)


@pytest.mark.parametrize("width, percent, per_task", PARAMETER_CASES)
def test_components_and_link_counts_match_brute_force(
    grouped, width, percent, per_task
):
    assert grouped[width, percent, per_task] == brute_force_duplicate_groups(
        make_near_duplicate_texts(), width, percent
    )


def test_job_matches_reference_sql(spark, sample_dir):
    expected = corpus.run_reference_sql("near_duplicate_components", sample_dir)
    components_df = jobs.near_duplicate_components(spark, sample_dir)
    assert_same_rows(components_df, expected)
    assert components_df.columns == list(expected[0])


def test_keeps_one_row_per_duplicate_group(spark):
    base_text = "a b c d e f g h"
    rows = [
        (5, base_text),
        (5, base_text),
        (7, f"{base_text} i"),
        (8, None),
        (9, ""),
        *[(None, base_text)] * 2,
    ]
    docs = corpus.with_conflicting_columns(
        make_df(spark, rows, "doc_id long, text string")
    )
    deduped_df = drop_near_duplicates(docs)
    assert collect_sorted_tuples(deduped_df, "doc_id", "text") == [
        (5, base_text),
        (8, None),
        (9, ""),
        (None, base_text),
    ]
    assert deduped_df.columns == docs.columns and corpus.preserves_conflicting_columns(
        collect_dicts(deduped_df)
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(corpus.make_documents_df(spark, [])).isEmpty()
