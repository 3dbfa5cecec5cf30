"""Tests for line deduplication, checked against a brute-force pairwise comparison."""

import random

import pytest

from tests.llm import corpus
from tests.support.comparing import collect_dicts, collect_sorted_tuples
from tests.support.rows import make_df
from tillhouse.llm.line_dedup import remove_repeated_lines

PARAMETER_CASES = [(80, 500_000), (80, 150), (50, 500_000)]


def brute_force_line_dedup(texts: list[str | None], percent: int) -> list[str | None]:
    lines = [
        (doc_id, line)
        for doc_id, text in enumerate(texts)
        for line in (text or "").split("\n")
    ]
    token_sets = [set(line.encode().lower().split()) for _, line in lines]
    duplicate_indices = {j for _, j in corpus.find_similar_pairs(token_sets, percent)}
    lines_by_doc = [[] for _ in texts]
    for i, (doc_id, line) in enumerate(lines):
        lines_by_doc[doc_id] += [] if i in duplicate_indices else [line]
    return [
        None if text is None else "\n".join(doc_lines)
        for text, doc_lines in zip(texts, lines_by_doc)
    ]


def make_duplicate_line_texts() -> list[str | None]:
    rng = random.Random(1)
    originals = [
        corpus.words(rng, size) for size in (3, 5, 8, 12, 12, 20, 40, 80, 1500)
    ]
    lines = [rng.choice(originals) for _ in range(500)] + [originals[5]] * 300
    lines = [
        corpus.apply_random_edits(rng, line, rng.randrange(2 + len(line) // 3))
        for line in lines
    ]
    lines += [corpus.words(rng, rng.randrange(7), vocabulary=12) for _ in range(300)]
    rng.shuffle(lines)
    texts = [
        "\n".join(map(" ".join, lines[start : start + 5]))
        for start in range(0, len(lines), 5)
    ]
    return corpus.EDGE_CASE_TEXTS + texts + corpus.EDGE_CASE_TEXTS


@pytest.fixture(scope="module")
def cleaned(shuffling_spark):
    def run_case(percent: int, entries_per_task: int) -> list[dict]:
        docs = corpus.with_conflicting_columns(
            corpus.make_documents_df(shuffling_spark, make_duplicate_line_texts())
        )
        return collect_dicts(
            remove_repeated_lines(docs, percent / 100, entries_per_task)
        )

    return corpus.run_cases_in_parallel(shuffling_spark, run_case, PARAMETER_CASES)


@pytest.mark.parametrize("percent, entries_per_task", PARAMETER_CASES)
def test_line_dedup_matches_brute_force(cleaned, percent, entries_per_task):
    rows = sorted(cleaned[percent, entries_per_task], key=lambda row: row["doc_id"])
    assert [row["text"] for row in rows] == brute_force_line_dedup(
        make_duplicate_line_texts(), percent
    )
    assert corpus.preserves_conflicting_columns(rows)


def test_threshold_is_inclusive_and_removed_lines_still_match_later_lines(spark):
    texts = ["a b c d\n\nA B C D", "a b c d e\nx y z", "a b c d e f\n\nx y z w"]
    assert collect_sorted_tuples(
        remove_repeated_lines(corpus.make_documents_df(spark, texts))
    ) == [
        (0, "a b c d\n", 1),
        (1, "x y z", 1),
        (2, "\nx y z w", 1),
    ]


def test_preserves_duplicate_rows_and_null_ids(spark):
    rows = [
        (1, "a b\nc d"),
        (1, "a b\nc d"),
        (1, "e f"),
        (None, "a b\ng h"),
        (None, None),
    ]
    deduped_df = remove_repeated_lines(make_df(spark, rows, "doc_id long, text string"))
    assert collect_sorted_tuples(deduped_df, "doc_id", "text") == [
        *rows[:3],
        (None, "g h"),
        (None, None),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(corpus.make_documents_df(spark, [])).isEmpty()
