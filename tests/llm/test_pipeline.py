"""Tests that each corpus pipeline stage takes effect, including on edge-case documents."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm import corpus
from tests.support.comparing import collect_dicts, collect_sorted_tuples
from tests.support.rows import make_df
from tillhouse.storage.scratch import scratch_table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def make_synthetic_documents() -> list[tuple]:
    rng = random.Random(10)
    word_lists = [corpus.words(rng, 120, 10**7) for _ in range(60)]
    texts = [" ".join(words) for words in word_lists]
    texts += [
        "12 34 56",
        texts[0],
        f"{texts[1]} and more\nA line of its own.",
        "\n".join(
            " ".join(word_lists[2][start : start + 30]) for start in range(0, 120, 30)
        ),
        None,
    ]
    sources = ["rare", "common", "common", None]
    return [
        (doc_id, text, "xx", sources[doc_id % 4], None)
        for doc_id, text in enumerate(texts)
    ]


def test_each_stage_produces_expected_output(spark):
    docs = corpus.with_conflicting_columns(
        make_df(spark, make_synthetic_documents(), DOCUMENTS_SCHEMA)
    )
    input_dtypes, stage_outputs = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes and corpus.preserves_conflicting_columns(
            collect_dicts(docs)
        )
        docs = stage_outputs[name] = scratch_table(stage(spark, docs, "unused"))
    ids = {
        name: [doc_id for (doc_id,) in collect_sorted_tuples(df, "doc_id")]
        for name, df in stage_outputs.items()
    }

    assert ids["language_id"] == [*range(60), 61, 62, 63]
    assert ids["line_dedup"] == [*range(60), 62, 63]
    deduplicated_df = stage_outputs["line_dedup"].where("doc_id = 62")
    assert collect_sorted_tuples(deduplicated_df, "text", "n_chars") == [
        ("A line of its own.", 18)
    ]
    assert ids["near_duplicates"] == [*range(60), 62]
    copy_counts = Counter(ids["source_mix"])
    assert set(copy_counts.values()) == {1, 2} and copy_counts.total() == pytest.approx(
        91, abs=3
    )
    assert collect_sorted_tuples(
        stage_outputs["packing"].where("piece = 0"), "doc_id"
    ) == list(zip(ids["source_mix"]))


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    make_df(spark, [], DOCUMENTS_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
