import os
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from promptmill.llm import packing
from promptmill.llm.packing import (
    DEFAULT_TOKENIZER,
    assign_sequences,
    build_sequences,
    pack_documents,
    piece_lengths,
)
from promptmill.llm.queries import packed_pieces
from promptmill.llm.token_ids import TokenEncoder
from promptmill.sources.tables import read_table
from tests.llm.texts import (
    DOCUMENT_SCHEMA,
    documents,
    generate_text,
    with_conflicting_columns,
)

FRAGMENTS = [
    *"ab Z9 .,'\n\t\r!é漢😀 \u0085\x1c\0",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


def read_tokenizer_definition(name=DEFAULT_TOKENIZER):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def checked_sequence_lengths(pieces, capacity):
    """Return the piece lengths of each sequence, asserting no overlaps, gaps or overflow."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(sequences[piece.sequence_id])
        sequences[piece.sequence_id].append(piece.length)
    assert sorted(sequences) == list(range(len(sequences)))
    assert all(sum(lengths) <= capacity for lengths in sequences.values())
    return [sequences[sequence_id] for sequence_id in sorted(sequences)]


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_fast_path_matches_reference_tokenizer(name):
    encoder = TokenEncoder(read_tokenizer_definition(name))
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))

    @settings(deadline=None, database=None, max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1
        )
    )
    def assert_ids_match(texts):
        actual = [ids.tolist() for ids in encoder.encode(pa.array(texts))]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_ids_match()


def test_encoder_matches_reference_across_code_points_and_vocabulary(ids_of):
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    code_points = [*range(0x3100), *range(0x1F200, 0x1FC00)]
    texts = [f"a{c}b {c}1{c}. {c}{c}'s" for c in map(chr, code_points)]
    texts += [tokenizer.decode([n, n * 7 % 50_000]) for n in range(50_000)]
    actual = TokenEncoder(read_tokenizer_definition()).encode(pa.array(texts))
    assert [text for text, ids in zip(texts, actual) if [*ids, 1] != ids_of(text)] == []


def test_documents_are_split_only_to_reduce_padding():
    assert piece_lengths(1500, 2048, 0.02) == [1024, 409, 67]
    assert piece_lengths(4096 + 1000, 2048, 0.02) == [2048, 2048, 1000]
    assert all(piece_lengths(n, 2048, 1) == [n] for n in range(1, 2049))
    assert all(sum(piece_lengths(n, 2048, 0)) == n for n in range(1, 5000))


def test_size_class_sets_pieces_per_sequence_regardless_of_partitioning(spark):
    lengths = [60] * 3 + [34, 50] * 4 + [40] + [26, 30, 33] * 4 + [30] + [9] * 23
    pieces = spark.createDataFrame(list(enumerate(lengths)), "doc_id long, length long")
    pieces = with_conflicting_columns(pieces, "piece", "lane", "offset")
    assigned = assign_sequences(pieces, 100).collect()
    *full_sequences, remainder = checked_sequence_lengths(assigned, 100)
    assert [len(sequence) for sequence in full_sequences] == [1] * 3 + [2] * 4 + [
        3
    ] * 4 + [11] * 2
    assert all(
        100 // length == len(sequence)
        for sequence in full_sequences
        for length in sequence
    )
    assert sorted(100 // length for length in remainder) == [2, 3, 11]
    assert sorted(assign_sequences(pieces.repartition(3), 100).collect()) == sorted(
        assigned
    )


def test_duplicate_pieces_are_distributed_across_lanes(
    spark, split_hot_groups, results_of
):
    plans = results_of(packing, "_lane_plan")
    pieces = spark.range(0, 803, 1, 16).selectExpr("7L AS doc_id", "25L AS length")
    assigned = assign_sequences(pieces, 100).collect()
    assert checked_sequence_lengths(assigned, 100) == [[25] * 4] * 200 + [[25] * 3]
    lanes, _ = plans[0]
    assert lanes.count() >= 4


def test_edge_case_documents_round_trip_through_sequences(spark, ids_of):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, generate_text(1, 30_000)),
        *[(4, generate_text(2, 90))] * 2,
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), "length", "ids", "start"
    )
    packed_df = pack_documents(docs, capacity=128)
    sequences = {
        row.sequence_id: row
        for row in build_sequences(packed_df, 128, pad_id=7).collect()
    }
    pieces = packed_df.collect()
    assert [
        sequences[n].piece_lengths for n in sorted(sequences)
    ] == checked_sequence_lengths(pieces, 128)

    actual = Counter()
    for piece in pieces:
        ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")
        assert len(ids) == 128 and set(
            ids[sum(sequences[piece.sequence_id].piece_lengths) :]
        ) <= {7}
        piece_token_ids = ids[piece.offset : piece.offset + piece.length].tolist()
        actual.update(
            (piece.doc_id, *token) for token in enumerate(piece_token_ids, piece.start)
        )
    assert actual == Counter(
        (i, *token) for i, text in rows for token in enumerate(ids_of(text))
    )


def test_empty_input_returns_no_sequences(spark):
    assert build_sequences(pack_documents(documents(spark, []))).collect() == []


def test_packed_pieces_query_covers_all_tokens_with_little_padding(
    spark, tables, ids_of
):
    pieces = packed_pieces(spark, tables).collect()
    pieces_by_doc = defaultdict(list)
    for piece in sorted(pieces):
        pieces_by_doc[piece.doc_id].append(piece)
    for document in read_table(spark, tables, "documents").collect():
        ids, doc_pieces = (
            np.array(ids_of(document.text), "<u4"),
            pieces_by_doc[document.doc_id],
        )
        assert [*(p.start for p in doc_pieces), len(ids)] == [
            0,
            *accumulate(p.length for p in doc_pieces),
        ]
        for piece in doc_pieces:
            checksum = zlib.crc32(ids[piece.start : piece.start + piece.length])
            assert (piece.ids_crc32, piece.doc_tokens) == (checksum, len(ids))
    assert sum(p.length for p in pieces) > 0.985 * 2048 * len(
        checked_sequence_lengths(pieces, 2048)
    )
