"""Remove lines that are exact or near duplicates of an earlier line anywhere in the corpus.

This is an exact set-similarity self-join. Lines with identical token sets are deduplicated to their
first occurrence, and the rest are indexed by their rarest tokens. A candidate pair must pass the
prefix, length, positional and bitmap filters before its Jaccard similarity is verified on the full
token sets.

One earlier match is enough to remove a line, so the join runs in two passes. The first checks only
the first candidate for each of a line's tokens, which resolves large near-duplicate clusters in
linear time. The second checks the few unresolved lines against all of their candidates.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.rows import evaluate_once
from tillhouse.llm.columns import pack_row_struct, unpack_row_struct, sanitize_text
from tillhouse.llm.grid import GridCell
from tillhouse.llm.prefixes import (
    ENTRIES_PER_TASK,
    ENTRY_FIELDS,
    SIZE_MASK,
    Postings,
    Rarity,
    JaccardThreshold,
    compute_set_digests,
    find_candidate_ranges,
    search_index,
)
from tillhouse.llm.ragged import Ragged, concat_ranges
from tillhouse.llm.tally import Batches, Sieve
from tillhouse.llm.words import Words, splitmix64, split_batches
from tillhouse.operators.first_row import first_row_per_key
from tillhouse.operators.lookup import Dimension
from tillhouse.storage.scratch import scratch_table

# A line is keyed by ``doc`` and ``place``. The low bits of ``place`` hold the line number, and the
# high bits hold a hash of the document's text to distinguish rows that share an id.
_LINE_KEY = ["doc", "place"]
_EARLIER_LINE_KEY = ["earlier_doc", "earlier_place"]
_PAIR_SCHEMA = ", ".join(f"{name} long" for name in _LINE_KEY + _EARLIER_LINE_KEY)
_LINE_NUMBER_BITS = 31

_BITMAP_WORDS = 4
_ENTRY_DTYPE = np.dtype(
    [
        *ENTRY_FIELDS,
        ("doc", np.int64),
        ("place", np.int64),
        ("bitmap", np.uint64, _BITMAP_WORDS),
    ]
)
_PAIR_BATCH_SIZE = 2**18


def remove_repeated_lines(
    docs: DataFrame, similarity: float = 0.8, entries_per_task: int = ENTRIES_PER_TASK
) -> DataFrame:
    """Remove lines that match an earlier line from ``text``, and add a ``lines_removed`` count.

    Lines are split on LF. A line's tokens are its distinct words, split on ASCII whitespace, with
    A to Z lowercased. Two lines match if their Jaccard similarity is at least ``similarity``. Lines
    are ordered by ``doc_id``, then line number, and an earlier line counts even if it is removed.

    Every input row is returned. Lines without words are always kept, a null text stays null, and a
    text with all lines removed becomes empty. Null ids sort last. Rows with the same id and text
    are treated as one document and get the same result; rows that share only an id are ordered by
    a hash of their text. ``entries_per_task`` bounds memory use and does not affect the result.
    """
    rows = pack_row_struct(docs, **_document_key(), text=sanitize_text())
    texts = rows.drop("row")
    threshold = JaccardThreshold(similarity)
    rarity = Rarity.counted(texts, lambda batch: Words.of(batch).hashes())

    signature_schema = (
        "doc long, place long, size long, digest binary, bitmap binary, prefix binary"
    )
    lines = texts.mapInArrow(
        partial(_build_line_signatures, rarity, threshold), signature_schema
    )
    distinct_lines = scratch_table(
        first_row_per_key(lines, ["digest"], _LINE_KEY).drop("digest")
    )
    near_duplicates = _LineSimilarityJoin(
        texts, distinct_lines, rarity, threshold, entries_per_task
    ).later_matches()
    return _rewrite_documents(
        rows, _get_retained_line_numbers(distinct_lines, near_duplicates)
    )


@dataclass(frozen=True)
class _LineSimilarityJoin:
    """A similarity self-join over the ``lines`` of ``texts``, already deduplicated by token set."""

    texts: DataFrame
    lines: DataFrame
    rarity: Rarity
    threshold: JaccardThreshold
    entries_per_task: int

    def later_matches(self) -> DataFrame:
        """Return the keys of lines that match an earlier line."""
        build_all_postings = partial(
            Postings.of, threshold=self.threshold, entry=_ENTRY_DTYPE
        )
        first_pass_pairs = self._candidates(build_all_postings, exhaustive=False)
        matched = self._verified(first_pass_pairs)
        unresolved = scratch_table(
            first_pass_pairs.select(*_LINE_KEY).subtract(matched)
        )
        if unresolved.isEmpty():
            return matched

        prefixes = self.lines.select(*_LINE_KEY, "prefix").join(
            unresolved, _LINE_KEY, "semi"
        )
        token_filter = Sieve.of(
            prefixes, partial(map, _prefix_tokens), hashes_per_row=16
        )
        unresolved_filter = Sieve.of(unresolved, partial(map, _hash_line_keys))
        build_remaining_postings = partial(
            _build_unresolved_postings, unresolved_filter, token_filter, self.threshold
        )
        return matched.union(
            self._verified(self._candidates(build_remaining_postings, exhaustive=True))
        )

    def _candidates(
        self, build_postings: Callable[[pa.Table], Postings], exhaustive: bool
    ) -> DataFrame:
        search = partial(_find_candidate_pairs, self.threshold, exhaustive)
        pairs = search_index(
            self.lines,
            build_postings,
            search,
            _PAIR_SCHEMA,
            self.entries_per_task,
            exhaustive,
        )
        return scratch_table(pairs.distinct())

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Return the key of the later line in each matching pair.

        Token sets are recomputed from the texts rather than stored with the line signatures.
        """
        pairs = pairs.dropna()
        line_keys = pairs.select(*_LINE_KEY).union(pairs.select(*_EARLIER_LINE_KEY))
        key_filter = Sieve.of(line_keys, partial(map, _hash_line_keys))
        line_tokens = self.texts.mapInArrow(
            partial(_sets, key_filter), "doc long, place long, tokens binary"
        )
        token_sets = Dimension.stored(scratch_table(line_tokens.distinct()))

        joined = token_sets.attach_to(pairs, _LINE_KEY, "inner")
        earlier_token_sets = token_sets.renamed(*_EARLIER_LINE_KEY, "earlier_tokens")
        joined = earlier_token_sets.attach_to(
            joined, _EARLIER_LINE_KEY, "inner", keys_from=pairs
        )
        joined = joined.select(
            *_LINE_KEY, F.concat("tokens", "earlier_tokens").alias("tokens")
        )
        matched = joined.mapInArrow(
            partial(_verify_candidate_pairs, self.threshold), "doc long, place long"
        )
        return scratch_table(matched.distinct())


def _document_key() -> dict[str, Column]:
    text_hash = F.shiftrightunsigned(F.xxhash64("text"), _LINE_NUMBER_BITS + 1)
    return {
        "doc": F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)),
        "first_place": F.shiftleft(text_hash, _LINE_NUMBER_BITS),
    }


def _get_retained_line_numbers(
    distinct_lines: DataFrame, near_duplicates: DataFrame
) -> DataFrame:
    """Return each document's line numbers that are in ``distinct_lines`` but not ``near_duplicates``."""
    line_number = F.col("place") % 2**_LINE_NUMBER_BITS
    document_key = ("doc", (F.col("place") - line_number).alias("first_place"))
    lines = distinct_lines.select(
        *document_key, line_number.cast("int").alias("first")
    ).unionByName(
        near_duplicates.select(*document_key, line_number.cast("int").alias("matched")),
        allowMissingColumns=True,
    )
    # A document's lines are spread across partitions, so map-side aggregation would save nothing.
    by_document = lines.repartition("doc", "first_place").groupBy("doc", "first_place")
    retained_lines = F.array_except(F.collect_list("first"), F.collect_list("matched"))
    return by_document.agg(F.sort_array(retained_lines).alias("kept"))


def _rewrite_documents(rows: DataFrame, retained_lines: DataFrame) -> DataFrame:
    retained_lines = scratch_table(retained_lines).hint("shuffle_hash")
    rows = rows.drop("text").join(retained_lines, ["doc", "first_place"], "left")
    rows = rows.select(
        "row",
        F.coalesce("kept", F.array()).alias("kept"),
        evaluate_once(F.split("row.text", "\n"), "lines"),
    )
    has_text = F.col("lines").isNotNull()
    text = F.array_join(
        F.transform("kept", lambda line_number: F.get("lines", line_number)), "\n"
    )
    removed_count = (
        F.when(has_text, F.size("lines") - F.size("kept")).otherwise(0).cast("long")
    )
    return unpack_row_struct(
        rows, text=F.when(has_text, text), lines_removed=removed_count
    )


def _explode_lines(batches: Batches) -> Batches:
    """Explode documents into one row per line, keeping batches small even for large documents."""
    for batch in split_batches(batches):
        lines = pc.split_pattern(batch["text"], "\n")
        line_counts = pc.list_value_length(lines).to_numpy()
        positions = concat_ranges(batch["first_place"].to_numpy(), line_counts)
        doc_ids = np.repeat(batch["doc"].to_numpy(), line_counts)
        rows = pa.record_batch(
            {"doc": doc_ids, "place": positions, "text": lines.flatten()}
        )
        yield from split_batches([rows])


def _hash_line_keys(lines: pa.RecordBatch | pa.Table) -> np.ndarray:
    doc_ids, positions = (np.asarray(lines[name]) for name in _LINE_KEY)
    return splitmix64(splitmix64(doc_ids).view(np.int64) + positions)


def _prefix_tokens(lines: pa.RecordBatch) -> np.ndarray:
    return Ragged.from_binary(lines["prefix"]).values


def _build_line_signatures(
    rarity: Rarity, threshold: JaccardThreshold, batches: Batches
) -> Batches:
    for lines in _explode_lines(batches):
        token_sets = rarity.ordered_sets(Words.of(lines["text"]).hashes())
        # A line without words uses its own key as its digest, so deduplication never removes it.
        line_keys = np.column_stack([lines[name] for name in _LINE_KEY]).ravel()
        fallback_digests = Ragged(
            line_keys, np.arange(len(token_sets) + 1) * 2
        ).to_binary()
        yield pa.record_batch(
            {
                "doc": lines["doc"],
                "place": lines["place"],
                "size": token_sets.sizes,
                "digest": pc.if_else(
                    token_sets.sizes > 0,
                    compute_set_digests(token_sets),
                    fallback_digests,
                ),
                "bitmap": _build_bitmaps(token_sets).to_binary(),
                "prefix": token_sets.heads(
                    threshold.prefix_size(token_sets.sizes)
                ).to_binary(),
            }
        )


def _build_bitmaps(token_sets: Ragged) -> Ragged:
    """Build an XOR bitmap for each set, in which each token flips one bit.

    The Hamming distance of two bitmaps is a lower bound on the size of the sets' symmetric difference.
    """
    num_bits = 64 * _BITMAP_WORDS
    flip_counts = np.zeros(len(token_sets) * num_bits, np.uint8)
    np.add.at(
        flip_counts,
        token_sets.owners * num_bits
        + (token_sets.values.view(np.int64) & num_bits - 1),
        np.uint8(1),
    )
    bitmap_words = np.packbits(flip_counts & 1, bitorder="little").view(np.uint64)
    return Ragged(bitmap_words, np.arange(len(token_sets) + 1) * _BITMAP_WORDS)


def _build_unresolved_postings(
    doubted: Sieve, tokens: Sieve, threshold: JaccardThreshold, lines: pa.Table
) -> Postings:
    postings = Postings.of(lines, threshold, _ENTRY_DTYPE)
    is_indexed = tokens.passes(postings.tokens)
    is_probe = is_indexed & np.repeat(
        doubted.passes(_hash_line_keys(lines)), postings.prefixes.sizes
    )
    return replace(postings, probing=is_probe, listed=is_indexed)


def _find_candidate_pairs(
    threshold: JaccardThreshold, exhaustive: bool, cell: GridCell
) -> pa.Table:
    """Return the candidate pairs in a grid cell.

    In a non-exhaustive search, a line that probed only part of its posting list is also paired with
    null, so that it reaches the second pass if it has no verified match.
    """
    probes, indexed = (
        Ragged.from_binary(side["entries"], _ENTRY_DTYPE).values
        for side in (cell.probing, cell.listed)
    )
    probes = probes.take(np.argsort(probes["slot"]))
    indexed = indexed.take(
        np.lexsort((indexed["place"], indexed["doc"], indexed["slot"]))
    )

    # The smaller set in a pair must be able to match a set of its own size, so skip pairs in which
    # neither entry can.
    same_size_mask = _can_match_same_size(probes)
    join_inputs = (
        (probes.compress(same_size_mask), indexed),
        (
            probes.compress(~same_size_mask),
            indexed.compress(_can_match_same_size(indexed)),
        ),
    )
    candidates = [
        pair
        for inputs in join_inputs
        for pair in _filter_candidate_pairs(*inputs, threshold, exhaustive)
    ]
    sides = [
        np.concatenate(side) for side in zip((probes[:0], indexed[:0]), *candidates)
    ]
    pairs = pa.table(
        [side[name].copy() for side in sides for name in _LINE_KEY],
        _LINE_KEY + _EARLIER_LINE_KEY,
    )
    if exhaustive or cell.is_whole:
        return pairs
    incomplete_probes = pa.table({name: probes[name].copy() for name in _LINE_KEY})
    return pa.concat_tables([pairs, incomplete_probes], promote_options="default")


def _can_match_same_size(entries: np.ndarray) -> np.ndarray:
    return entries["reach"] >= entries["slot"] & SIZE_MASK


def _filter_candidate_pairs(
    probes: np.ndarray,
    indexed: np.ndarray,
    threshold: JaccardThreshold,
    exhaustive: bool,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Scan all probes' posting lists in vectorised batches, yielding the pairs that pass the filters.

    Each probe stops at its first candidate unless ``exhaustive`` is set.
    """
    start, stop = find_candidate_ranges(indexed["slot"].copy(), probes, threshold)
    probe_sizes = probes["slot"] & SIZE_MASK
    indexed_sizes = indexed["slot"] & SIZE_MASK
    probe_docs = probes["doc"].copy()
    indexed_docs = indexed["doc"].copy()
    max_match_sizes = indexed["reach"].copy()
    probe_bitmaps = probes["bitmap"].T.copy()
    indexed_bitmaps = indexed["bitmap"].T.copy()

    active, stride = np.flatnonzero(start < stop), 1
    while len(active):
        stride = max(2, min(2 * stride, _PAIR_BATCH_SIZE // len(active)))
        steps = np.minimum(stop[active] - start[active], stride)
        probe_rows = np.repeat(active, steps)
        indexed_rows = concat_ranges(start[active], steps)
        start[active] += steps

        keep = np.flatnonzero(
            (indexed_docs[indexed_rows] <= probe_docs[probe_rows])
            & (probe_sizes[probe_rows] <= max_match_sizes[indexed_rows])
        )
        probe_rows = probe_rows[keep]
        indexed_rows = indexed_rows[keep]
        hamming_distances = np.zeros(len(probe_rows), np.int64)
        for probe_word, indexed_word in zip(probe_bitmaps, indexed_bitmaps):
            hamming_distances += np.bitwise_count(
                probe_word[probe_rows] ^ indexed_word[indexed_rows]
            )
        keep = threshold.is_met(
            probe_sizes[probe_rows], indexed_sizes[indexed_rows], hamming_distances
        )
        probe_rows = probe_rows[keep]
        indexed_rows = indexed_rows[keep]
        keep = (indexed_docs[indexed_rows] < probe_docs[probe_rows]) | (
            indexed["place"][indexed_rows] < probes["place"][probe_rows]
        )
        probe_rows = probe_rows[keep]
        indexed_rows = indexed_rows[keep]

        if not exhaustive:
            probe_rows, first_indices = np.unique(probe_rows, return_index=True)
            indexed_rows, start[probe_rows] = (
                indexed_rows[first_indices],
                stop[probe_rows],
            )
        yield probes.take(probe_rows), indexed.take(indexed_rows)
        active = active[start[active] < stop[active]]


def _sets(wanted: Sieve, batches: Batches) -> Batches:
    for lines in _explode_lines(batches):
        lines = lines.filter(wanted.passes(_hash_line_keys(lines)))
        tokens = Words.of(lines["text"]).hashes().as_sets()
        yield lines.select(_LINE_KEY).append_column("tokens", tokens.to_binary())


def _verify_candidate_pairs(threshold: JaccardThreshold, batches: Batches) -> Batches:
    """Yield the later line's key for each pair that meets the Jaccard threshold.

    The ``tokens`` column holds the concatenated token sets of both lines.
    """
    for pairs in split_batches(batches, "tokens"):
        pair_tokens = Ragged.from_binary(pairs["tokens"])
        symmetric_diff_sizes = 2 * pair_tokens.as_sets().sizes - pair_tokens.sizes
        yield pairs.select(_LINE_KEY).filter(
            threshold.is_met(pair_tokens.sizes, 0, symmetric_diff_sizes)
        )
