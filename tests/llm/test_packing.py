"""Tests that packed sequences contain every token ID once, with minimal unused capacity."""

import math
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm import corpus
from tests.support.comparing import physical_plan, collect_dicts, collect_sorted_tuples
from tests.support.rows import make_df
from tillhouse.llm import jobs, packing
from tillhouse.llm.packing import BestFitPacker, assemble_sequences, pack_documents


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE)


def reference_packing(tokenizer_file: str, docs, capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_file)
    chunks = []
    for doc_id, text in docs:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk_tokens = np.array(ids[start : start + capacity], "<u4")
            chunks.append(
                (doc_id, chunk_index, start, len(chunk_tokens), chunk_tokens.tobytes())
            )
    return chunks


def sequence_lengths(packed_df) -> list[int]:
    length_by_sequence = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_tuples(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == length_by_sequence[sequence_id]
        length_by_sequence[sequence_id] += length
    return list(length_by_sequence.values())


@settings(database=None, deadline=None)
@given(st.lists(st.integers(1, 20), max_size=60), st.integers(1, 5))
def test_packer_uses_best_fit_and_closes_fullest_bin_first(lengths, max_open_bins):
    packer, open_fills = BestFitPacker(20, max_open_bins), []
    for length in lengths:
        fill = max((fill for fill in open_fills if fill + length <= 20), default=0)
        assert packer.place(length)[1] == fill
        if fill:
            open_fills.remove(fill)
        open_fills = sorted([*open_fills, fill + length])[:max_open_bins]


@pytest.mark.parametrize("by_word", [False, True])
def test_chunks_match_full_text_tokenization(
    spark, tokenizer_file, monkeypatch, by_word
):
    for name in ("MIN_BYTES_PER_TASK", "_LOOKAHEAD_BYTES", "_REMEMBERED_BYTES"):
        monkeypatch.setattr(packing, name, 3000)
    rng = random.Random(3)
    texts = [" ".join(corpus.words(rng, rng.randrange(40))) for _ in range(300)]
    texts += [
        *corpus.EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        "it's <|endoftext|>ΟΔΟΣ ́a\x1cb\x85c",
    ]
    docs = corpus.with_conflicting_columns(corpus.make_documents_df(spark, texts))
    packed_df = pack_documents(docs, tokenizer_file, 1, capacity=64, by_word=by_word)
    actual = collect_sorted_tuples(
        packed_df, "doc_id", "piece", "start", "length", "ids"
    )
    assert actual == reference_packing(tokenizer_file, enumerate(texts), 64)
    assert max(sequence_lengths(packed_df)) == 64


def test_job_packs_near_optimally_without_shuffle(spark, sample_dir, tokenizer_file):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    expected = reference_packing(
        tokenizer_file, zip(docs["doc_id"], docs["text"]), 4096
    )
    packed_df = jobs.packed_documents(spark, sample_dir)
    actual = collect_sorted_tuples(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    )
    assert actual == sorted((*metadata, zlib.crc32(ids)) for *metadata, ids in expected)
    lengths = sequence_lengths(packed_df)
    assert len(lengths) <= math.ceil(sum(lengths) / 4096) + 1
    assert "Exchange" not in physical_plan(packed_df)


def test_packs_duplicate_rows_and_null_ids(spark, tokenizer_file):
    docs = make_df(
        spark, [(1, "a"), (1, "a"), (None, None)], "doc_id long, text string"
    )
    (sequence,) = collect_dicts(
        assemble_sequences(pack_documents(docs, tokenizer_file, 1))
    )
    assert (sequence["doc_ids"], sequence["offsets"]) == ([1, 1, None], [0, 2, 4])
    token_id = Tokenizer.from_file(tokenizer_file).token_to_id("a</w>")
    assert np.frombuffer(sequence["ids"], "<u4").tolist() == [
        token_id,
        1,
        token_id,
        1,
        1,
    ]


def test_empty_input_returns_no_chunks(spark, tokenizer_file):
    assert pack_documents(
        corpus.make_documents_df(spark, []), tokenizer_file, 1
    ).isEmpty()
