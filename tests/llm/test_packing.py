"""Tests for sequence packing: tokenizer parity, the sum-of-squares placement rule and token round trips."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from holdfast.llm.packing import (
    Piece,
    SumOfSquaresPacker,
    assemble_sequences,
    pack_documents,
)
from holdfast.llm.queries import packed_pieces
from holdfast.llm.tokens import DEFAULT_TOKENIZER_FILE, Encoder
from tests.llm import samples

_FRAGMENTS = [
    *"  \n\t\r'.<1é \u0085 \x1c北🙂",
    "the",
    "'s",
    " cat",
    "\n\n",
    "<|endoftext|>",
]


def _tokenizer_path(filename: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


@pytest.fixture(scope="module")
def encoder() -> Encoder:
    return Encoder()


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(_tokenizer_path(DEFAULT_TOKENIZER_FILE))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_contiguous(pieces: list, capacity: int) -> Counter:
    """Assert that each sequence is contiguous from offset 0 and within capacity, and return the sequence lengths."""
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id] and piece.length > 0
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return sequence_lengths


@settings(max_examples=400, deadline=None, database=None)
@given(st.lists(st.lists(st.sampled_from(_FRAGMENTS)).map("".join), min_size=1))
def test_per_word_encoding_matches_reference_tokenizer(encoder, plain_ids, texts):
    assert encoder.encode(pa.array(texts)).to_pylist() == list(map(plain_ids, texts))


def test_tokenizer_with_normaliser_encodes_whole_texts():
    path = _tokenizer_path("word_bpe_49k.json")
    text = "Two  WORDS,\nor three"
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert Encoder(path).encode(pa.array([text, ""])).to_pylist() == [expected, []]


def test_placement_minimises_sum_of_squares():
    rng = random.Random(1)
    packer = SumOfSquaresPacker(30)

    def compute_placement_cost(level: int, size: int) -> int:
        counts = np.append(packer.levels, 0)
        counts[[level, level + size]] += [-1, 1]
        return (counts[1:-1] ** 2).sum()

    for size in rng.choices(range(1, 31), k=1000):
        open_levels = [
            level for level in range(31 - size) if not level or packer.levels[level]
        ]
        assert packer.best_level(size) == min(
            open_levels, key=lambda level: (compute_placement_cost(level, size), -level)
        )
        list(packer.place(Piece(0, size, 0, np.zeros(size))))


def test_job_packs_each_token_once_with_low_padding(spark, medium_dir, plain_ids):
    docs = pq.read_table(f"{medium_dir}/documents.parquet").to_pylist()
    tokens_by_doc = {
        doc["doc_id"]: np.array([*plain_ids(doc["text"]), 1], "<u4") for doc in docs
    }
    pieces = packed_pieces(spark, medium_dir).collect()
    packed_counts = Counter()

    for piece in sorted(pieces):
        token_ids = tokens_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(token_ids[piece.start :][: piece.length])
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert packed_counts.total() > 0.99 * 2048 * len(assert_contiguous(pieces, 2048))


def test_short_documents_pack_without_splitting_regardless_of_row_order(spark, encoder):
    rng = random.Random(2)
    docs_df = samples.make_documents(
        spark, [samples.generate_text(rng, rng.randint(1, 12)) for _ in range(300)]
    ).coalesce(1)
    asc_pieces, desc_pieces = (
        pack_documents(
            sorted_df, encoder, 1, 64, tolerated_gap=64, max_open_windows=8
        ).collect()
        for sorted_df in (
            docs_df.sortWithinPartitions("doc_id"),
            docs_df.sortWithinPartitions(docs_df.doc_id.desc()),
        )
    )
    assert asc_pieces == desc_pieces and len(asc_pieces) == 300
    assert_contiguous(asc_pieces, 64)


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    rows = [(0, 2, 1, [7]), (0, 0, 2, [5, 6]), (1, 0, 4, [1, 2, 3, 4])]
    pieces_df = samples.table(
        spark, rows, "sequence_id bigint, offset bigint, length bigint, ids array<int>"
    )
    actual = sorted(assemble_sequences(pieces_df, pad_id=0, capacity=8).collect())
    assert actual == [
        (0, 3, [5, 6, 7, 0, 0, 0, 0, 0], [0, 2]),
        (1, 4, [1, 2, 3, 4], [0]),
    ]


def test_handles_edge_case_rows(odd_docs, no_docs, encoder, plain_ids):
    pieces = pack_documents(odd_docs, encoder, 1).collect()
    actual = defaultdict(list)
    expected = defaultdict(list)
    for piece in pieces:
        actual[piece.doc_id] += enumerate(piece.ids, piece.start)
    for doc_id, text, *_ in samples.make_edge_case_rows():
        expected[doc_id] += enumerate([*plain_ids(text), 1])

    assert actual.keys() == expected.keys() and all(
        sorted(actual[doc_id]) == sorted(expected[doc_id]) for doc_id in actual
    )
    assert_contiguous(pieces, 2048)
    assert pack_documents(no_docs, encoder, 1).collect() == []
