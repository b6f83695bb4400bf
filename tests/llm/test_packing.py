"""Test sequence packing against a per-piece best-fit decreasing reference and a token ID round trip."""

from __future__ import annotations

import struct
import zlib
from collections import Counter, defaultdict
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import to_multiset, make_docs_df, edge_case_rows, read_docs
from trackside.llm import queries
from trackside.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    assign_sequences,
    plan_slots,
)
from trackside.llm.tokenizing import load_tokenizer


def best_fit_loads(lengths, capacity):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    return sorted(loads)


def validated_sequence_loads(slots):
    """Assert that the ``(sequence, offset, length)`` slots are contiguous and return sorted sequence loads."""
    loads = defaultdict(int)
    for sequence, offset, length in sorted(slots):
        assert offset == loads[sequence]
        loads[sequence] += length
    assert sorted(loads) == list(range(len(loads)))
    return sorted(loads.values())


def expected_pieces(rows, capacity):
    tokenizer = load_tokenizer()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, start in enumerate(range(0, len(ids), capacity)):
            piece_ids = ids[start : start + capacity]
            yield doc_id, piece, start, len(piece_ids), struct.pack(
                f"<{len(piece_ids)}I", *piece_ids
            )


@settings(deadline=None, derandomize=True)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 15)))
def test_histogram_plan_matches_per_piece_best_fit(histogram):
    slots = [
        (
            slot_range.first_sequence + i // slot_range.per_sequence,
            slot_range.offset + i % slot_range.per_sequence * slot_range.length,
            slot_range.length,
        )
        for slot_range in plan_slots(histogram, 24)
        for i in range(slot_range.end_rank - slot_range.first_rank)
    ]
    assert Counter(length for *_, length in slots) == histogram
    assert validated_sequence_loads(slots) == best_fit_loads(
        Counter(histogram).elements(), 24
    )


def test_plan_stays_small_for_trillions_of_pieces():
    histogram = {length: 10**12 // length for length in range(1, 2049)}
    assert len(plan_slots(histogram, 2048)) < 20_000


def test_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError, match="between 1 and 8"):
        plan_slots({9: 1}, 8)


def test_packing_round_trips_tokens_of_edge_case_rows(spark):
    rows = [
        *edge_case_rows(),
        (1, "a " * 127),
        (2, "a " * 128),
        *[(3, "the same row")] * 200,
    ]
    assigned_df = assign_sequences(
        split_into_pieces(make_docs_df(spark, rows), capacity=128), capacity=128
    )
    expected = list(expected_pieces(rows, 128))
    assert to_multiset(
        assigned_df.select("doc_id", "piece", "start", "length", "ids")
    ) == to_multiset(expected)
    loads = validated_sequence_loads(
        assigned_df.select("sequence_id", "offset", "length").collect()
    )
    assert loads == best_fit_loads([piece[3] for piece in expected], 128)
    unpacked = [
        (doc_id, row.ids[4 * start : 4 * end])
        for row in assemble_sequences(assigned_df).collect()
        for doc_id, (start, end) in zip(
            row.doc_ids, pairwise([*row.offsets, 128]), strict=True
        )
    ]
    assert to_multiset(unpacked) == to_multiset(
        (piece[0], piece[4]) for piece in expected
    )


def test_empty_input_returns_no_sequences(spark):
    assert queries.packing_manifest(make_docs_df(spark, [])).collect() == []


def test_query_packs_all_pieces_with_high_utilization(spark, sample_dir):
    result = queries.best_fit_packing(spark, sample_dir).collect()
    expected = expected_pieces(read_docs(sample_dir), 2048)
    assert to_multiset(row[:5] for row in result) == to_multiset(
        (*row[:4], zlib.crc32(row[4])) for row in expected
    )
    loads = validated_sequence_loads(
        (row.sequence_id, row.offset, row.length) for row in result
    )
    assert loads[-1] <= 2048 and sum(loads) > 0.99 * 2048 * len(loads)
