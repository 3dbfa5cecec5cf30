"""Language identification with a small byte-level convolutional network.

Each text is split into fixed-length windows. A window is classified by embedding its bytes,
applying convolution filters of several widths, max pooling and a softmax. The prediction for a
text is the mean over its windows, weighted by letter count.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from numpy.random import Generator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.columns import deterministic_random, sanitize_text, with_text_fields
from tillhouse.llm.descent import Adam
from tillhouse.llm.ragged import Ragged, sizes_to_offsets
from tillhouse.llm.tally import Batches
from tillhouse.llm.words import split_batches
from tillhouse.operators.lookup import Dimension

UNDETERMINED = "und"
WINDOW_BYTES = 64
WINDOWS_PER_EXAMPLE = 8

_WINDOW_DTYPE = np.dtype((np.void, WINDOW_BYTES))
_LETTER_PATTERN = r"\pL"
_SPACE = ord(" ")
_LETTERS_ONLY_TABLE = bytes(
    byte if chr(byte).isalpha() or byte > 127 else _SPACE for byte in range(256)
)
_EMBEDDING_DIM = 8
_WINDOW_BATCH_SIZE = 64
_LEARNING_RATE = 0.02


@dataclass(frozen=True)
class ByteNetwork:
    """A byte-level CNN. All filters share one kernel matrix; ``taps`` masks each to its width."""

    embedding: np.ndarray
    kernel: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    taps: np.ndarray

    @classmethod
    def untrained(
        cls, num_classes: int, widths: np.ndarray, rng: Generator
    ) -> "ByteNetwork":
        """Create a randomly initialised network with one filter per entry in ``widths``."""

        def init_weights(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        kernel_mask = (
            np.arange(widths.max() * _EMBEDDING_DIM)[:, None] < widths * _EMBEDDING_DIM
        )
        kernel = init_weights(0.2, *kernel_mask.shape) * kernel_mask
        output = init_weights(0.05, len(widths), num_classes)
        return cls(
            init_weights(0.5, 256, _EMBEDDING_DIM),
            kernel,
            output,
            init_weights(0, num_classes),
            kernel_mask,
        )

    def train(
        self, windows: np.ndarray, labels: np.ndarray, steps: int, rng: Generator
    ) -> None:
        """Minimise cross-entropy with Adam, randomly truncating windows to simulate short texts."""
        optimizer = Adam([self.embedding, self.kernel, self.output, self.bias])
        for step in range(steps):
            batch = rng.integers(len(windows), size=_WINDOW_BATCH_SIZE)
            lengths = rng.integers(8, 2 * WINDOW_BYTES, size=(_WINDOW_BATCH_SIZE, 1))
            truncated = np.where(
                np.arange(WINDOW_BYTES) < lengths, windows[batch], _SPACE
            )
            optimizer.step(
                self.gradients(truncated, labels[batch]),
                _LEARNING_RATE * (1 - step / steps),
            )

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each byte window."""
        pooled = np.empty((len(windows), self.kernel.shape[1]), np.float32)
        for start in range(0, len(windows), _WINDOW_BATCH_SIZE):
            batch = slice(start, start + _WINDOW_BATCH_SIZE)
            pooled[batch] = self._responses(self._grams(windows[batch])).max(axis=0)
        return self._softmax(pooled)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the mean cross-entropy gradients for the embedding, kernel, output and bias."""
        ngrams = self._grams(windows)
        rows = np.arange(len(windows))
        activations = self._responses(ngrams)
        pooled = activations.max(axis=0)
        grad_logits = self._softmax(pooled)
        grad_logits[rows, labels] -= 1
        grad_logits /= len(windows)

        # Max pooling only propagates gradients to the n-gram with each filter's highest activation.
        max_ngrams = ngrams[activations.argmax(axis=0), rows[:, None]]
        grad_pooled = grad_logits @ self.output.T
        inputs = self.embedding[max_ngrams].reshape(*grad_pooled.shape, -1)
        grad_inputs = grad_pooled[:, :, None] * self.kernel.T
        flat_indices = max_ngrams.astype(np.int64)[
            ..., None
        ] * _EMBEDDING_DIM + np.arange(_EMBEDDING_DIM)
        grad_embedding = np.bincount(
            flat_indices.ravel(), grad_inputs.ravel(), self.embedding.size
        )
        grad_kernel = np.einsum("wf,wfi->if", grad_pooled, inputs) * self.taps
        return [
            grad_embedding.reshape(-1, _EMBEDDING_DIM),
            grad_kernel,
            pooled.T @ grad_logits,
            grad_logits.sum(axis=0),
        ]

    def _grams(self, windows: np.ndarray) -> np.ndarray:
        """Return the kernel-width byte n-grams, indexed by position and then by window."""
        width = len(self.kernel) // _EMBEDDING_DIM
        padded = np.full((len(windows), WINDOW_BYTES + width - 1), _SPACE, np.uint8)
        padded[:, :WINDOW_BYTES] = windows
        return sliding_window_view(padded, width, axis=1).transpose(1, 0, 2)

    def _responses(self, ngrams: np.ndarray) -> np.ndarray:
        inputs = self.embedding.take(ngrams, axis=0).reshape(*ngrams.shape[:2], -1)
        return inputs @ self.kernel

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        logits = pooled @ self.output + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the language label for each of its classes."""

    languages: list[str]
    network: ByteNetwork

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, the most likely language of the whole text, and its ``score`` (0 to 1).

        Texts that are null or contain no letters get ``und`` and 0, as does every text if the model
        had no training data. Ties go to the language that sorts first. Rows are scored
        independently, with no shuffle.
        """
        return with_text_fields(docs, self._predict, "lang_pred string, score double")

    def _predict(self, texts: pa.Array) -> dict:
        windows = _split_into_windows(texts)
        weights = _count_letters(windows.values)[:, None]
        weighted_probs = self.network.probabilities(_as_bytes(windows.values)) * weights
        sums = np.column_stack(
            [
                windows.holding(class_probs).reduce(np.add)
                for class_probs in weighted_probs.T
            ]
        )
        scores = sums / np.maximum(sums.sum(axis=1, keepdims=True), 1e-9)

        is_identifiable = pc.and_(_has_letter(texts), bool(self.languages))
        predictions = pa.array(self.languages or [UNDETERMINED]).take(
            scores.argmax(axis=1)
        )
        return {
            "lang_pred": pc.if_else(is_identifiable, predictions, UNDETERMINED),
            "score": pc.if_else(is_identifiable, scores.max(axis=1), 0.0),
        }


def fit_language_model(
    labelled_docs: DataFrame,
    max_examples: int = 20_000,
    widths: Sequence[int] = (1, 2, 3, 4),
    filters_per_width: int = 8,
    steps: int = 1500,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns of at most ``max_examples`` rows.

    Examples are sampled by a hash of id and text, stratified so that languages are roughly
    balanced. Each contributes a few windows spread over its whole length. Rows with no language or
    no letters are skipped. The result is deterministic regardless of partitioning. The defaults
    suit a handful of languages; increase ``filters_per_width`` and ``steps`` for more.
    """
    rows = labelled_docs.select(
        F.col("lang").cast("string").alias("lang"),
        sanitize_text().alias("text"),
        deterministic_random("doc_id", "text", seed=seed).alias("draw"),
    ).where(F.col("lang").isNotNull())
    language_counts = Dimension.of(rows.groupBy("lang").count())
    examples_per_language = max_examples / max(language_counts.members.count(), 1)
    sample_rank = (F.col("draw") * F.col("count")).alias("turn")
    sampled = (
        language_counts.attach_to(rows, ["lang"])
        .where(sample_rank < examples_per_language)
        .select("lang", sample_rank, "text")
    )
    examples = sampled.mapInArrow(
        _extract_training_examples, "lang string, turn double, windows binary"
    )
    examples = examples.orderBy("turn", "lang", "windows").limit(max_examples).toArrow()

    languages, labels = np.unique(examples["lang"].to_numpy(), return_inverse=True)
    windows = Ragged.from_binary(examples["windows"], _WINDOW_DTYPE)
    rng = np.random.default_rng(seed)
    filter_widths = np.repeat(widths, filters_per_width)
    network = ByteNetwork.untrained(max(len(languages), 1), filter_widths, rng)
    if len(languages) > 1:
        network.train(_as_bytes(windows.values), labels[windows.owners], steps, rng)
    return LanguageModel(languages.tolist(), network)


def filter_by_language(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows, unchanged, that score at least ``min_score`` for one of the model's languages.

    If the model has no languages, every text that contains a letter is kept.
    """
    if not model.languages:
        return docs.where(F.col("text").rlike(_LETTER_PATTERN))
    scored = model.identify(docs.select(F.struct("*").alias("row"), "text"))
    is_accepted = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    return scored.where(is_accepted).select("row.*")


def _extract_training_examples(batches: Batches) -> Batches:
    for batch in split_batches(batches):
        batch = batch.filter(_has_letter(batch["text"]))
        windows = _split_into_windows(batch["text"])
        windows = windows.where(_count_letters(windows.values) > 0)
        stride = -(-windows.sizes // WINDOWS_PER_EXAMPLE)
        windows = windows.where(windows.positions % stride[windows.owners] == 0)
        yield batch.drop_columns("text").append_column("windows", windows.to_binary())


def _split_into_windows(texts: pa.Array) -> Ragged:
    """Split lowercased texts into space-padded windows, replacing ASCII non-letters with spaces."""
    rows = pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist()
    window_counts = [len(row) // WINDOW_BYTES + 1 for row in rows]
    data = b"".join(
        (b" " + row).ljust(count * WINDOW_BYTES)
        for row, count in zip(rows, window_counts)
    )
    return Ragged(
        np.frombuffer(data.translate(_LETTERS_ONLY_TABLE), _WINDOW_DTYPE),
        sizes_to_offsets(window_counts),
    )


def _as_bytes(windows: np.ndarray) -> np.ndarray:
    return windows.view(np.uint8).reshape(-1, WINDOW_BYTES)


def _count_letters(windows: np.ndarray) -> np.ndarray:
    return (_as_bytes(windows) != _SPACE).sum(axis=1, dtype=np.uint8).astype(np.float64)


def _has_letter(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, _LETTER_PATTERN)
