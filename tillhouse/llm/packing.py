"""Pack tokenised documents into fixed-length training sequences with little padding.

Each task tokenises its own documents and packs them using online best-fit bin packing with a bounded
number of open sequences (Csirik and Johnson, "Bounded Space On-Line Bin Packing: Best Is Better
than First", 2001). Neither text nor token ids are shuffled.
"""

import math
import os
from collections import defaultdict
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillhouse.llm.columns import sanitize_text
from tillhouse.llm.ragged import Ragged, sizes_to_offsets, concat_ranges
from tillhouse.llm.tally import Batches
from tillhouse.llm.words import split_batches, slice_by_bytes

# Each task leaves a sequence or two partly filled, so smaller partitions are coalesced.
MIN_BYTES_PER_TASK = 2**23

_LOOKAHEAD_BYTES = 2**22
_ENCODE_BATCH_BYTES = 2**16
_REMEMBERED_BYTES = 2**25
_TOKEN_ID_DTYPE = np.dtype("<u4")
_CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    eos_token_id: int,
    capacity: int = 4096,
    max_open_sequences: int = 1024,
    by_word: bool = False,
) -> DataFrame:
    """Pack documents into sequences of ``capacity`` tokens, returning one row per document chunk.

    Each document is tokenised and terminated with ``eos_token_id``. Only documents longer than a
    sequence are split, into full chunks and a remainder. The columns are ``doc_id``, ``piece``
    (0-based chunk index), ``start`` (token offset in the document), ``length``, ``ids``
    (little-endian uint32), ``sequence_id`` and ``offset`` (in the sequence, contiguous from 0).
    Sequence ids are not consecutive and depend on the partitioning.

    ``tokenizer_file`` is a ``tokenizers`` JSON file on the driver. Set ``by_word`` if the tokenizer
    encodes words independently and drops whitespace: each worker then caches token ids per word,
    which is several times faster.

    Null or empty text yields only the EOS token. Rows with duplicate or null ids are still packed.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    broadcast_state = docs.sparkSession.sparkContext.broadcast({"tokenizer": tokenizer})
    encoder_cls = _WordEncoder if by_word else _TextEncoder

    def pack_partition(batches: Batches) -> Batches:
        # A task has one core. Extra threads would compete with other tasks, and each keeps a cache.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        # A worker deserialises a broadcast once, so an encoder cached there is reused across tasks.
        encoder = broadcast_state.value.setdefault(
            "encoder", encoder_cls(broadcast_state.value["tokenizer"])
        )
        packer = BestFitPacker(capacity, max_open_sequences)
        for batch in split_batches(batches, size=_LOOKAHEAD_BYTES):
            chunks = _split_into_chunks(
                batch["doc_id"], encoder.encode(batch["text"]), eos_token_id, capacity
            )
            bin_ids, offsets = packer.place_longest_first(chunks["length"])
            sequence_ids = (batch["task"][0].as_py() << 32) + bin_ids
            yield pa.record_batch(
                chunks | {"sequence_id": sequence_ids, "offset": offsets}
            )

    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )
    total_bytes = (
        docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)).first()[0]
        or 1
    )
    texts = texts.coalesce(math.ceil(total_bytes / MIN_BYTES_PER_TASK))
    # Sort so that task retries produce the same packing regardless of input row order.
    texts = texts.sortWithinPartitions("doc_id", "text")
    return texts.withColumn("task", F.spark_partition_id()).mapInArrow(
        pack_partition, _CHUNK_SCHEMA
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Combine chunks into one row per ``sequence_id`` with ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
                "ids"
            ),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


class BestFitPacker:
    """Best-fit packer with up to ``limit`` open bins. Bit n of ``spaces`` marks a bin with n free."""

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.spaces = 0
        self.bins_by_space: dict[int, list[int]] = defaultdict(list)
        self.open = self.opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign an item a bin id and offset, closing the fullest bin if too many are open."""
        if fit_mask := self.spaces >> length:
            free_space = length + _lowest_set_bit(fit_mask)
            bin_id = self._remove(free_space)
        else:
            free_space, bin_id = self.capacity, self.opened
            self.opened += 1
        if free_space > length:
            self._add(bin_id, free_space - length)
        if self.open > self.limit:
            self._remove(_lowest_set_bit(self.spaces))
        return bin_id, self.capacity - free_space

    def place_longest_first(self, lengths: np.ndarray) -> np.ndarray:
        """Assign bin ids and offsets to a batch, longest first so that short items fill the gaps."""
        placements = np.empty((2, len(lengths)), np.int64)
        for idx in np.argsort(-lengths, kind="stable"):
            placements[:, idx] = self.place(int(lengths[idx]))
        return placements

    def _add(self, bin_id: int, free_space: int) -> None:
        self.bins_by_space[free_space].append(bin_id)
        self.spaces |= 1 << free_space
        self.open += 1

    def _remove(self, free_space: int) -> int:
        bin_id = self.bins_by_space[free_space].pop()
        if not self.bins_by_space[free_space]:
            self.spaces ^= 1 << free_space
        self.open -= 1
        return bin_id


class _TextEncoder:
    """Encodes whole texts."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> Ragged:
        values, sizes = [], []
        for batch_slice in slice_by_bytes(texts, _ENCODE_BATCH_BYTES):
            batch = texts[batch_slice].to_pylist()
            encodings = self.tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            ids = [encoding.ids for encoding in encodings]
            values.append(np.fromiter(chain.from_iterable(ids), _TOKEN_ID_DTYPE))
            sizes.extend(map(len, ids))
        return Ragged(np.concatenate(values), sizes_to_offsets(sizes))


class _WordEncoder:
    """Encodes texts word by word, using a cache that is cleared when it exceeds its size limit."""

    def __init__(self, tokenizer: Tokenizer):
        self.plain = _TextEncoder(tokenizer)
        self._forget()

    def encode(self, texts: pa.Array) -> Ragged:
        if self.words.nbytes > _REMEMBERED_BYTES:
            self._forget()
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.flatten().dictionary_encode()
        cache_indices = self._places(words.dictionary)
        ids = self.ids.take(cache_indices[words.indices.to_numpy()])
        return Ragged(
            ids.values,
            ids.bounds[sizes_to_offsets(pc.list_value_length(word_lists).to_numpy())],
        )

    def _places(self, words: pa.Array) -> np.ndarray:
        """Return the cache indices of the distinct ``words``, encoding and caching any misses."""
        match_indices = pc.index_in(self.words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[match_indices[match_indices >= 0]] = np.flatnonzero(
            match_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.words) + np.arange(len(new_words))

        ids = self.plain.encode(new_words)
        self.words = pa.concat_arrays([self.words, new_words])
        self.ids = Ragged(
            np.concatenate([self.ids.values, ids.values]),
            np.concatenate([self.ids.bounds, self.ids.bounds[-1] + ids.bounds[1:]]),
        )
        return cache_indices

    def _forget(self) -> None:
        self.words = pa.array([], pa.string())
        self.ids = Ragged(np.empty(0, _TOKEN_ID_DTYPE), sizes_to_offsets([]))


def _split_into_chunks(
    doc_ids: pa.Array, tokens: Ragged, eos_token_id: int, capacity: int
) -> dict:
    doc_lengths = tokens.sizes + 1
    chunk_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(tokens)), chunk_counts)
    chunk_indices = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
    lengths = np.minimum(doc_lengths[doc_indices] - chunk_indices * capacity, capacity)
    ids = Ragged(
        np.insert(tokens.values, tokens.bounds[1:], eos_token_id),
        sizes_to_offsets(lengths),
    )
    return {
        "doc_id": doc_ids.take(doc_indices),
        "piece": chunk_indices.astype(np.int32),
        "start": chunk_indices * capacity,
        "length": lengths,
        "ids": ids.to_binary(),
    }


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
