"""Tests for bin-packing local search and the round trip from documents to packed sequences."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm import bins, queries
from skyledger.llm.packing import tokenize_and_chunk, pack, sequences
from skyledger.llm.tokenizer import get_tokenizer_path
from tests.llm.corpus import documents, edge_case_rows, random_text, sample_rows
from tests.llm.test_token_files import encode_text
from tests.support import collect_dicts, collect_tuples


def expected_pieces(rows, capacity):
    for doc_id, text in rows:
        ids = np.array(encode_text(text, 0), "<u4")
        for piece, end in enumerate(range(len(ids), 0, -capacity)[::-1]):
            start = max(end - capacity, 0)
            yield doc_id, piece, start, ids[start:end].tobytes()


def checked_sequence_lengths(packed_rows, capacity):
    """Assert that each sequence is contiguous and within capacity, and return the lengths."""
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row["offset"]):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


@pytest.mark.parametrize(
    ("lengths", "capacity"),
    [
        ([5, 4, 3, 3, 3, 2], 10),
        ([3, 3, 2, 2, 2, 2], 7),
        ([51, 27, 26, 23, 23] * 4, 100),
    ],
)
def test_improve_packing_finds_optimum_missed_by_best_fit(lengths, capacity):
    initial = bins.best_fit(lengths, capacity)
    assert (
        len(bins.improve_packing(initial, lengths, capacity))
        == sum(lengths) // capacity
        < len(initial)
    )


def test_local_search_escapes_local_optimum_with_equal_length_items():
    lengths = [330] * 600 + list(range(100, 600)) * 3
    initial = bins.best_fit(lengths, 2048)
    packed = bins.local_search(initial, lengths, 2048)
    assert (
        len(packed)
        == math.ceil(sum(lengths) / 2048)
        < len(bins.improve_packing(initial, lengths, 2048))
    )
    assert sorted(sum(packed, [])) == list(range(len(lengths)))
    assert max(sum(lengths[n] for n in items) for items in packed) == 2048


@settings(deadline=None)
@given(st.lists(st.integers(1, 30)), st.booleans())
def test_improve_packing_preserves_items_and_never_regresses(lengths, from_singles):
    initial = (
        [[n] for n in range(len(lengths))]
        if from_singles
        else bins.best_fit(lengths, 30)
    )
    packed = bins.improve_packing(initial, lengths, 30)
    before, after = (
        [sum(lengths[n] for n in items) for items in packing]
        for packing in (initial, packed)
    )
    assert sorted(sum(packed, [])) == list(range(len(lengths)))
    assert all(0 < load <= 30 for load in after)
    assert (
        len(after) <= len(before) and np.square(after).sum() >= np.square(before).sum()
    )


@pytest.mark.usefixtures("as_if_large")
def test_edge_case_rows_round_trip_through_sequences(spark):
    rows = (
        edge_case_rows()
        + [(n, random_text(n, n % 150)) for n in range(1, 200)]
        + [(None, "same")] * 50
    )
    pieces_df = tokenize_and_chunk(
        documents(spark, rows), get_tokenizer_path(), 0, capacity=512
    )
    packed_df = pack(pieces_df, capacity=512, group_size=60, regroupings=2)
    packed_rows = collect_dicts(packed_df)
    ids = {r["sequence_id"]: r["ids"] for r in collect_dicts(sequences(packed_df))}
    stored = [
        ids[r["sequence_id"]][r["offset"] * 4 :][: r["length"] * 4] for r in packed_rows
    ]
    actual = [
        (r["doc_id"], r["piece"], r["start"], piece_ids)
        for r, piece_ids in zip(packed_rows, stored)
    ]
    assert Counter(actual) == Counter(expected_pieces(rows, 512))
    assert (
        len(ids) <= math.ceil(sum(checked_sequence_lengths(packed_rows, 512)) / 512) + 3
    )


def test_tie_breaking_is_independent_of_partitioning(spark):
    pieces_df = spark.range(300).selectExpr(
        "id AS doc_id", "0 AS piece", "id % 3 + 3 AS length"
    )
    first_df, second_df = (
        pack(pieces_df.repartition(n), capacity=11, group_size=50) for n in (1, 5)
    )
    assert collect_tuples(first_df, *first_df.columns) == collect_tuples(
        second_df, *first_df.columns
    )


def test_empty_input(spark):
    assert pack(
        tokenize_and_chunk(documents(spark, []), get_tokenizer_path(), 0)
    ).isEmpty()


def test_matches_reference_on_sample_data(spark, sample_dir):
    packed_rows = collect_dicts(queries.packed_sequences(spark, sample_dir))
    expected = [
        (*p[:3], zlib.crc32(p[3]))
        for p in expected_pieces(sample_rows(sample_dir), 2048)
    ]
    actual = [
        (row["doc_id"], row["piece"], row["start"], row["ids_crc32"])
        for row in packed_rows
    ]
    assert sorted(actual) == sorted(expected)
    lengths = checked_sequence_lengths(packed_rows, 2048)
    assert len(lengths) <= math.ceil(sum(lengths) / 2048) + 1
