"""Vectorised tokenisation of text batches into 64-bit word and shingle hashes."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillhouse.llm.ragged import Ragged, sizes_to_offsets, concat_ranges

# Lookup tables of word bytes: all but ASCII whitespace, or letters, digits and all non-ASCII bytes.
NON_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(bytes([byte]).isalnum() or byte > 127 for byte in range(256))

BATCH_BYTES = 2**20

_BYTES_PER_ROW = 16
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def slice_by_bytes(texts: pa.Array, size: int = BATCH_BYTES) -> list[slice]:
    """Return row slices of about ``size`` bytes each, to keep intermediate numpy arrays small."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).to_numpy().astype(np.int64) + _BYTES_PER_ROW
    )
    split_points = np.flatnonzero(np.diff(end_offsets // size)) + 1
    return [
        slice(*bounds) for bounds in pairwise([0, *split_points.tolist(), len(texts)])
    ]


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``size`` bytes of ``column``."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch[column], size):
            yield batch[row_slice]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply SplitMix64, a bijective 64-bit mixer where each input bit affects every output bit."""
    mixed = values.astype(np.uint64)
    mixed += np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


@dataclass(frozen=True)
class Words:
    """Word offsets and lengths in a buffer of concatenated texts, with ASCII letters lowercased."""

    data: bytes
    starts: Ragged
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: bytes = NON_SPACE) -> "Words":
        """Tokenise texts into runs of ``word_bytes``. The texts must not be null."""
        rows = texts.cast(pa.large_binary()).to_pylist()
        data = b"\n".join([b"", *rows, b" " * 8]).lower()
        is_word_byte = np.frombuffer(data.translate(word_bytes), bool)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        starts = boundaries[::2].copy()
        text_starts = sizes_to_offsets(pc.binary_length(texts).to_numpy() + 1)
        return cls(
            data,
            Ragged(starts, np.searchsorted(starts, text_starts)),
            boundaries[1::2] - starts,
        )

    def beginnings(self) -> Ragged:
        """Return each word's first eight bytes as an integer that preserves lexicographic order."""
        return self.starts.holding(self._eight_bytes(slice(None), 0).byteswap())

    def hashes(self) -> Ragged:
        """Return a 64-bit hash of each full word."""
        hashes = splitmix64(self._eight_bytes(slice(None), 0)) + self.lengths.view(
            np.uint64
        )
        pending = np.flatnonzero(self.lengths > 8)
        for offset in (8, 16, 24):
            hashes[pending] = splitmix64(
                splitmix64(hashes[pending]) ^ self._eight_bytes(pending, offset)
            )
            pending = pending[self.lengths[pending] > offset + 8]
        for index, start in zip(pending, self.starts.values[pending]):
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[start : start + self.lengths[index]]
            )
        return self.starts.holding(hashes)

    def shingles(self, width: int) -> Ragged:
        """Hash each shingle of ``width`` consecutive words.

        A shorter text produces one shingle, and a text with no words produces none.
        """
        word_hashes = self.hashes()
        padded_offsets = sizes_to_offsets(word_hashes.sizes + width - 1)
        total_size = padded_offsets[-1]
        padded = np.zeros(total_size + width, np.uint64)
        padded[concat_ranges(padded_offsets[:-1], word_hashes.sizes)] = (
            word_hashes.values
        )
        shingle_hashes = np.zeros(total_size, np.uint64)
        for offset in range(width):
            shingle_hashes = splitmix64(
                shingle_hashes + padded[offset : offset + total_size]
            )
        shingle_counts = np.maximum(
            word_hashes.sizes - width + 1, word_hashes.sizes > 0
        )
        return Ragged(shingle_hashes, padded_offsets).heads(shingle_counts)

    def _eight_bytes(self, word_indices: np.ndarray | slice, offset: int) -> np.ndarray:
        sliding_windows = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        word_masks = _LOW_BYTE_MASKS[np.minimum(self.lengths[word_indices] - offset, 8)]
        return sliding_windows[self.starts.values[word_indices] + offset] & word_masks
