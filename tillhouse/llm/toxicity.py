"""Toxicity classifier trained by positive-unlabelled (PU) learning, with no labelled negatives.

The classifier is linear in word frequency, word prefix frequency and text length features. It
minimises the non-negative PU risk of Kiryo, Niu, du Plessis and Sugiyama (2017): the loss on
non-toxic text is estimated as the loss on all text minus the toxic texts' contribution, and is
corrected by gradient ascent whenever overfitting takes it below zero.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.columns import (
    deterministic_random,
    map_text_batches,
    sanitize_text,
    with_text_fields,
)
from tillhouse.llm.descent import Adam
from tillhouse.llm.ragged import Ragged
from tillhouse.llm.tally import (
    NUM_BUCKETS,
    Batches,
    Sieve,
    hashes_to_buckets,
    count_hashes_by_bucket,
)
from tillhouse.llm.words import ALPHANUMERIC, Words, splitmix64, split_batches
from tillhouse.operators.lookup import join_dimension
from tillhouse.storage.scratch import scratch_table

PREFIX_BYTE_LENGTHS = (4, 5, 6, 7, 8)

# Each example is a sparse vector of (feature index, value) pairs. The first two features are the
# intercept and the text length; the rest correspond to the model's hash buckets, in order.
FEATURE_DTYPE = np.dtype([("number", np.int32), ("value", np.float32)])
_CONSTANT, _LENGTH, _FIRST_CELL = range(3)
_TYPICAL_WORD_COUNT = 300

# Feature selection thresholds for a bucket: the estimated toxic fraction of the texts containing
# it, and the log-likelihood ratio (evidence) showing that this is unlikely to be due to chance.
_MIN_PRECISION = 0.25
_MIN_EVIDENCE = 4.0

_TRAINING_STEPS = 300
_LEARNING_RATE = 0.1
_WEIGHT_DECAY = 2e-5


@dataclass(frozen=True)
class ToxicityModel:
    """The selected word and prefix hash buckets (``cells``), and one weight per feature."""

    cells: np.ndarray
    weights: np.ndarray

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Add a ``score`` from 0 to 1 for the whole text; higher means more likely toxic.

        Null or empty text scores like any very short text with no informative terms. Rows are
        scored independently, with no shuffle.
        """
        return with_text_fields(docs_df, self._predict, "score double")

    def _predict(self, texts: pa.Array) -> dict:
        return {
            "score": _predict_probabilities(
                _extract_features(self.cells, texts), self.weights
            )
        }


def fit_toxicity(
    docs_df: DataFrame,
    confirmed_df: DataFrame,
    prior: float,
    max_confirmed: int = 20_000,
    max_unlabelled: int = 50_000,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model on ``docs_df``, given the confirmed toxic ids and the toxic fraction ``prior``.

    Texts are deduplicated, and a text is confirmed if any of its duplicates is. Features are
    selected by comparing all confirmed texts with all texts, keeping every informative bucket.
    Weights are then fitted on at most ``max_confirmed`` confirmed and ``max_unlabelled`` unlabelled
    texts. Both samples use seeded hashes, so the same input produces the same model.

    Null, duplicate and unknown ids in ``confirmed_df`` are ignored. If no document is confirmed or
    ``prior`` is zero, the model scores every text 0.
    """
    hashed_df = docs_df.select("doc_id", sanitize_text().alias("text"))
    hashed_df = hashed_df.withColumn("hash", F.xxhash64("text"))
    groups_df = scratch_table(_group_duplicate_texts(hashed_df, confirmed_df))
    num_toxic, num_texts = groups_df.agg(
        F.count_if(F.col("confirmed") > 0), F.count("*")
    ).first()
    if not num_toxic or not prior:
        return ToxicityModel(np.empty(0, np.int64), np.array([-np.inf, 0]))

    toxic_df, texts_df = _deduplicate_texts(hashed_df.drop("doc_id"), groups_df)
    prior = _estimate_deduplicated_prior(groups_df, prior)
    toxic_counts, total_counts = (
        count_hashes_by_bucket(df, _hash_distinct_terms) for df in (toxic_df, texts_df)
    )
    buckets, evidence = _select_informative_buckets(
        toxic_counts, total_counts, num_toxic / num_texts, prior
    )
    positives = _sample_features(toxic_df, buckets, max_confirmed, num_toxic, seed)
    unlabelled = _sample_features(texts_df, buckets, max_unlabelled, num_texts, seed)
    # Evidence grows with the number of texts, so scale it to the sample used to fit the weights.
    evidence *= max(len(positives), 1) / num_toxic
    return ToxicityModel(
        buckets, _minimise_risk(positives, unlabelled, prior, evidence)
    )


def _group_duplicate_texts(hashed_df: DataFrame, confirmed_df: DataFrame) -> DataFrame:
    """Count the total rows (``copies``) and ``confirmed`` rows for each text ``hash``."""
    ids_df = (
        confirmed_df.select("doc_id").distinct().withColumn("is_confirmed", F.lit(True))
    )
    grouped = join_dimension(hashed_df.drop("text"), ids_df, ["doc_id"]).groupBy("hash")
    return grouped.agg(
        F.count("*").alias("copies"), F.count("is_confirmed").alias("confirmed")
    )


def _deduplicate_texts(
    hashed_df: DataFrame, groups_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct confirmed texts and all distinct texts.

    A Bloom filter lets nearly all unique, unconfirmed texts skip the shuffle.
    """
    hashes_df = groups_df.where("copies > 1 OR confirmed > 0").select("hash")
    bloom_filter = Sieve.of(
        hashes_df, lambda batches: (batch["hash"].to_numpy() for batch in batches)
    )

    def might_contain(hashes: pa.Array) -> pa.Array:
        return pa.array(bloom_filter.passes(hashes.to_numpy()))

    is_candidate = F.arrow_udf(might_contain, "boolean")("hash")
    candidates_df = scratch_table(hashed_df.where(is_candidate).distinct())
    toxic_df = scratch_table(
        candidates_df.join(groups_df.where("confirmed > 0"), "hash", "semi").drop(
            "hash"
        )
    )
    return toxic_df, hashed_df.where(~is_candidate).unionByName(candidates_df).drop(
        "hash"
    )


def _estimate_deduplicated_prior(groups_df: DataFrame, prior: float) -> float:
    """Estimate the toxic fraction of distinct texts from the row-level ``prior``.

    Confirmed rows are a sample of the toxic rows, so they give an estimate of the duplication rate.
    """
    texts_per_toxic_row = F.sum(F.col("confirmed") / F.col("copies")) / F.sum(
        "confirmed"
    )
    # Round so that floating-point summation order does not change the model.
    ratio = round(groups_df.agg(texts_per_toxic_row * F.avg("copies")).first()[0], 6)
    return min(prior * ratio, 1.0)


def _minimise_risk(
    positives: Ragged, unlabelled: Ragged, prior: float, evidence: np.ndarray
) -> np.ndarray:
    """Fit the weights. Term weights stay non-negative, so no term can offset a toxic one."""
    weights = np.array([-2.0, 0.0, *[0.1] * len(evidence)])
    l1_penalties = (
        _compute_feature_penalties(positives, evidence) * prior / max(len(positives), 1)
    )
    optimiser = Adam([weights])
    term_weights = weights[_FIRST_CELL:]

    def compute_negative_class_loss(examples: Ragged) -> tuple[float, np.ndarray]:
        """Return the mean sigmoid loss and its gradient, treating the examples as non-toxic.

        The loss for treating them as toxic is 1 minus this loss.
        """
        scores = _predict_probabilities(examples, weights)
        num_examples = max(len(examples), 1)
        partials = (
            np.repeat(scores * (1 - scores), examples.sizes) * examples.values["value"]
        )
        gradient = np.bincount(examples.values["number"], partials, len(weights))
        return scores.sum() / num_examples, gradient / num_examples

    for step in range(_TRAINING_STEPS):
        (pos_loss, pos_grad), (unlabelled_loss, unlabelled_grad) = map(
            compute_negative_class_loss, (positives, unlabelled)
        )
        neg_risk = unlabelled_loss - prior * pos_loss
        neg_grad = unlabelled_grad - prior * pos_grad
        gradient = neg_grad - prior * pos_grad if neg_risk >= 0 else -neg_grad
        gradient[_FIRST_CELL:] += l1_penalties + _WEIGHT_DECAY * term_weights
        optimiser.step([gradient], _LEARNING_RATE * (1 - step / _TRAINING_STEPS))
        np.maximum(term_weights, 0, out=term_weights)
    return weights


def _compute_feature_penalties(positives: Ragged, evidence: np.ndarray) -> np.ndarray:
    """Return each bucket's L1 penalty per unit of weight, measured in misclassified positives.

    The penalty is high if a bucket has weak evidence and co-occurs with much stronger buckets.
    Without it, the model would use such spurious terms to separate confirmed toxic texts from
    unconfirmed ones.
    """
    feature_indices = positives.values["number"]
    terms = positives.holding(feature_indices - _FIRST_CELL).where(
        feature_indices >= _FIRST_CELL
    )
    max_evidence = terms.holding(evidence[terms.values]).reduce(np.maximum)
    evidence_gaps = 1 - evidence[terms.values] / max_evidence[terms.owners]
    gap_sums, doc_counts = (
        np.bincount(terms.values, weights, len(evidence))
        for weights in (evidence_gaps, None)
    )
    return (gap_sums / np.maximum(doc_counts, 1) * _MIN_EVIDENCE / evidence) ** 2


def _hash_terms(texts: pa.Array, distinct: bool) -> Iterator[Ragged]:
    """Yield the word hashes of each text, then its word prefix hashes for each prefix length."""
    words = Words.of(pc.utf8_lower(texts), ALPHANUMERIC)
    word_hashes = words.hashes()
    leading_bytes = words.beginnings()
    if distinct:
        word_hashes = word_hashes.as_sets()
        leading_bytes = leading_bytes.as_sets()
    yield word_hashes
    for length in PREFIX_BYTE_LENGTHS:
        prefixes = leading_bytes.holding(
            leading_bytes.values >> np.uint64(64 - 8 * length)
        )
        prefixes = prefixes.where(prefixes.values.astype(np.uint8) > 0)
        prefixes = prefixes.without_runs() if distinct else prefixes
        yield prefixes.holding(splitmix64(prefixes.values))


def _hash_distinct_terms(batches: Batches) -> Iterator[np.ndarray]:
    for batch in split_batches(batches):
        yield from (terms.values for terms in _hash_terms(batch["text"], distinct=True))


def _extract_features(buckets: np.ndarray, texts: pa.Array) -> Ragged:
    """Build each text's sparse feature vector. The selected ``buckets`` must be sorted."""
    is_selected = np.zeros(NUM_BUCKETS, bool)
    is_selected[buckets] = True
    num_features = _FIRST_CELL + len(buckets)
    term_groups = list(_hash_terms(texts, distinct=False))
    row_starts = np.arange(len(texts) + 1) * num_features
    occurrences = [row_starts[:-1] + _CONSTANT, row_starts[:-1] + _LENGTH]
    for terms in term_groups:
        matches = terms.where(is_selected[hashes_to_buckets(terms.values)])
        feature_indices = _FIRST_CELL + np.searchsorted(
            buckets, hashes_to_buckets(matches.values)
        )
        occurrences.append(row_starts[matches.owners] + feature_indices)

    flat_indices, counts = np.unique(np.concatenate(occurrences), return_counts=True)
    features = np.empty(len(flat_indices), FEATURE_DTYPE)
    offsets = np.searchsorted(flat_indices, row_starts)
    features["number"], features["value"] = flat_indices % num_features, np.log2(
        1 + counts
    )
    features["value"][offsets[:-1] + _LENGTH] = np.log1p(
        term_groups[0].sizes / _TYPICAL_WORD_COUNT
    )
    return Ragged(features, offsets)


def _select_informative_buckets(
    toxic_counts: np.ndarray,
    total_counts: np.ndarray,
    confirmed_fraction: float,
    prior: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted buckets to use as features and the log-likelihood ratio of each."""
    buckets = np.flatnonzero(toxic_counts)
    observed = toxic_counts[buckets]
    expected = total_counts[buckets] * confirmed_fraction
    evidence = observed * np.log(observed / expected) - (observed - expected)
    is_precise = prior * observed >= max(_MIN_PRECISION, prior) * expected
    selected = np.flatnonzero(is_precise & (evidence >= _MIN_EVIDENCE))
    return buckets[selected], evidence[selected]


def _sample_features(
    texts_df: DataFrame,
    buckets: np.ndarray,
    max_samples: int,
    num_texts: int,
    seed: int,
) -> Ragged:
    texts_df = texts_df.withColumn("draw", deterministic_random("text", seed=seed))
    features = map_text_batches(
        lambda batch: _extract_features(buckets, batch).to_binary(), "binary", "text"
    )
    sampled_df = texts_df.where(F.col("draw") < max_samples / num_texts).select(
        "draw", features.alias("features")
    )
    sample = sampled_df.orderBy("draw", "features").limit(max_samples).toArrow()
    return Ragged.from_binary(sample["features"], FEATURE_DTYPE)


def _predict_probabilities(examples: Ragged, weights: np.ndarray) -> np.ndarray:
    weighted_values = weights[examples.values["number"]] * examples.values["value"]
    return np.exp(-np.logaddexp(0, -examples.holding(weighted_values).reduce(np.add)))
