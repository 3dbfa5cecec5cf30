"""Tests for the positive-unlabelled toxicity classifier, evaluated on held-out documents."""

import random

import numpy as np
import pytest

from tests.llm import corpus
from tests.support.comparing import collect_dicts, collect_sorted_tuples
from tests.support.rows import make_df
from tillhouse.llm import jobs
from tillhouse.llm.toxicity import fit_toxicity


def text(rng: random.Random, num_insults: int) -> str:
    """Generate random text with synthetic insults that share a stem and have random suffixes."""
    insults = [f"Snarg{rng.randrange(10**6)}!" for _ in range(num_insults)]
    return " ".join(corpus.words(rng, rng.randrange(20, 200)) + insults)


def fit_test_model(spark, pieces: int = 3, **bounds):
    """Fit a model on texts where every fifth is toxic, but only a third of those are labelled."""
    rng = random.Random(5)
    texts = [text(rng, 2 * (i % 5 == 0)) for i in range(1500)] + corpus.EDGE_CASE_TEXTS
    docs = corpus.with_conflicting_columns(
        corpus.make_documents_df(spark, texts, pieces)
    )
    positive_ids = [(doc_id,) for doc_id in (*range(0, 1500, 15), 0, None, -7)]
    return fit_toxicity(
        docs, make_df(spark, positive_ids, "doc_id long"), prior=0.2, **bounds
    )


def test_classifies_held_out_documents(spark):
    data_dir = corpus.get_sample_data_dir("sf0.1")
    scored_df = jobs.toxicity_scores(spark, data_dir).where("held_out")
    labelled_df = scored_df.join(jobs.read_table(spark, data_dir, "labels"), "doc_id")
    positive_rate_by_label = dict(
        collect_sorted_tuples(labelled_df.groupBy("toxic").avg("predicted"))
    )
    assert positive_rate_by_label[1] > 0.85 and positive_rate_by_label[0] < 0.01


@pytest.mark.parametrize("bounds", [{}, {"max_confirmed": 50, "max_unlabelled": 700}])
def test_model_is_robust_to_unlabelled_positives(spark, bounds):
    rng = random.Random(6)
    toxic = [text(rng, 2) for _ in range(20)]
    clean = [text(rng, 0) for _ in range(20)] + corpus.EDGE_CASE_TEXTS
    docs = corpus.with_conflicting_columns(
        corpus.make_documents_df(spark, toxic + clean)
    )
    rows = collect_dicts(fit_test_model(spark, **bounds).score(docs))
    assert len(rows) == len(toxic + clean) and corpus.preserves_conflicting_columns(
        rows
    )
    for row in rows:
        assert (
            0.7 < row["score"] <= 1 if row["text"] in toxic else 0 <= row["score"] < 0.3
        )


@pytest.mark.parametrize("ending", ["", " copy{}"], ids=["exact", "near"])
def test_duplicated_toxic_text_does_not_mask_other_insults(spark, ending):
    rng = random.Random(7)
    # Harmless filler words that appear only in the duplicated synthetic toxic text.
    filler = " ".join(f"{rng.getrandbits(40):010x}" for _ in range(200))
    texts = [text(rng, 2 * (i % 5 == 0)) for i in range(1500)]
    texts += [f"{filler} Blorf!{ending.format(i)}" for i in range(500)]
    positive_ids = [
        (doc_id,) for doc_id in (*range(0, 1500, 15), *range(1500, 2000, 3))
    ]
    model = fit_toxicity(
        corpus.make_documents_df(spark, texts),
        make_df(spark, positive_ids, "doc_id long"),
        0.4,
    )

    toxic, clean = (
        [text(rng, num_insults) for _ in range(20)] for num_insults in (2, 0)
    )
    clean += [] if ending else [filler]
    for row in collect_dicts(
        model.score(corpus.make_documents_df(spark, toxic + clean))
    ):
        assert row["score"] > 0.7 if row["text"] in toxic else row["score"] < 0.3


def test_retains_all_predictive_features(spark):
    rng = random.Random(8)
    # These synthetic insults are too short to have stems, so each maps to a single feature.
    insults = [f"{i:03x}" for i in range(800)]
    texts = [" ".join([text(rng, 0), *insults[i % 20 :: 20]]) for i in range(200)]
    docs = corpus.make_documents_df(spark, texts + [text(rng, 0) for _ in range(1800)])
    assert len(fit_toxicity(docs, docs.where("doc_id < 200"), prior=0.1).cells) >= len(
        insults
    )


def test_model_is_independent_of_partitioning(spark):
    assert np.array_equal(
        fit_test_model(spark, pieces=1).weights, fit_test_model(spark, pieces=4).weights
    )


def test_model_trained_on_empty_input_scores_zero(spark):
    empty_df = corpus.make_documents_df(spark, [])
    model = fit_toxicity(empty_df, empty_df, prior=0.1)
    assert collect_sorted_tuples(
        model.score(corpus.make_documents_df(spark, ["word", None])), "score"
    ) == [(0,), (0,)]
    assert model.score(empty_df).isEmpty()
