"""Tests for language identification, including held-out accuracy and a numerical gradient check."""

from dataclasses import astuple

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm import corpus
from tests.support.comparing import collect_dicts, collect_sorted_tuples
from tests.support.rows import make_df
from tillhouse.llm import jobs
from tillhouse.llm.language import (
    WINDOW_BYTES,
    ByteNetwork,
    fit_language_model,
    filter_by_language,
)

# Synthetic languages. The first two share an alphabet, so only wider filters can distinguish them.
LANGUAGE_SAMPLES = {"up": "abc def ", "down": "cba fed ", "east": "жук ёж "}
LABELLED_SCHEMA = "doc_id long, text string, lang string"


def training_examples(spark):
    rows = [
        (n, sample * n, lang)
        for lang, sample in LANGUAGE_SAMPLES.items()
        for n in range(1, 30)
    ]
    edge_cases = [(None, None, "void"), (1, "123", "void"), (2, "abc", None), rows[0]]
    return make_df(spark, rows + edge_cases, LABELLED_SCHEMA)


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        corpus.with_conflicting_columns(training_examples(spark)), steps=150
    )


def test_held_out_documents_are_identified(spark, sample_dir):
    labels_df = jobs.read_table(spark, sample_dir, "documents").select("doc_id", "lang")
    held_out_df = (
        jobs.document_languages(spark, sample_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    accuracy_col = F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))
    count, accuracy = held_out_df.agg(F.count("*"), accuracy_col).first()
    assert count > 150 and accuracy > 0.97


def test_prediction_uses_full_text_not_just_prefix(spark, model):
    texts = [
        LANGUAGE_SAMPLES["up"] * 2000 + LANGUAGE_SAMPLES["down"] * 6000,
        LANGUAGE_SAMPLES["east"].upper() * 8,
    ]
    actual = collect_sorted_tuples(
        model.identify(corpus.make_documents_df(spark, texts)),
        "doc_id",
        "lang_pred",
        "score",
    )
    expected_scores = [pytest.approx(score, abs=0.03) for score in (0.75, 1)]
    assert actual == [(0, "down", expected_scores[0]), (1, "east", expected_scores[1])]


def test_texts_without_letters_are_undetermined(spark, model):
    docs = corpus.make_documents_df(spark, corpus.EDGE_CASE_TEXTS).withColumn(
        "SCORE", F.lit("old")
    )
    rows = collect_dicts(model.identify(corpus.with_conflicting_columns(docs)))
    assert len(rows) == len(
        corpus.EDGE_CASE_TEXTS
    ) and corpus.preserves_conflicting_columns(rows)
    for row in rows:
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert row["lang_pred"] in (LANGUAGE_SAMPLES if has_letter else ["und"])
        assert 0 < row["score"] <= 1 if has_letter else row["score"] == 0


def test_filter_drops_mixed_language_and_non_alphabetic_texts(spark, model):
    mixed_text = "".join(sample * 80 for sample in LANGUAGE_SAMPLES.values())
    docs = corpus.make_documents_df(
        spark, [LANGUAGE_SAMPLES["up"] * 9, mixed_text, "42", None]
    )
    assert collect_sorted_tuples(filter_by_language(docs, model)) == [
        (0, LANGUAGE_SAMPLES["up"] * 9)
    ]


def test_model_is_independent_of_partitioning(spark, model):
    retrained = fit_language_model(training_examples(spark).repartition(5), steps=150)
    assert retrained.languages == model.languages == sorted(LANGUAGE_SAMPLES)
    assert np.array_equal(retrained.network.kernel, model.network.kernel)


@pytest.mark.parametrize(
    "rows, expected", [([], ("und", 0)), ([(1, "a", "only")], ("only", 1))]
)
def test_model_handles_zero_or_one_language(spark, rows, expected):
    model = fit_language_model(make_df(spark, rows, LABELLED_SCHEMA))
    assert (
        collect_sorted_tuples(model.identify(corpus.make_documents_df(spark, ["b"])))[
            0
        ][2:]
        == expected
    )
    assert model.identify(corpus.make_documents_df(spark, [])).isEmpty()
    assert collect_sorted_tuples(
        filter_by_language(corpus.make_documents_df(spark, ["b", "7", None]), model)
    ) == [(0, "b")]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_network = ByteNetwork.untrained(3, np.array([1, 2, 4]), rng)
    parameters = [array.astype(float) for array in astuple(initial_network)[:4]]
    network = ByteNetwork(*parameters, initial_network.taps)
    windows = rng.integers(97, 123, (6, WINDOW_BYTES))
    labels = rng.integers(3, size=6)

    def compute_perturbed_loss(parameter: np.ndarray, step: np.ndarray) -> float:
        parameter += step
        loss = -np.log(network.probabilities(windows)[range(6), labels]).mean()
        parameter -= step
        return loss

    for parameter, gradient in zip(parameters, network.gradients(windows, labels)):
        step = 1e-3 * gradient / np.linalg.norm(gradient)
        loss_delta = compute_perturbed_loss(parameter, step) - compute_perturbed_loss(
            parameter, -step
        )
        assert loss_delta / 2e-3 == pytest.approx(np.linalg.norm(gradient), rel=0.02)
