"""Test removal of previously seen word sequences against a brute-force set of all n-grams."""

from __future__ import annotations

import hashlib
import random

import pytest
from xxhash import xxh64_digest

from tests.llm.corpora import (
    to_multiset,
    apply_random_edits,
    make_docs_df,
    edge_case_rows,
    random_text,
    read_docs,
    split_words,
)
from trackside.llm import queries, substring_dedup
from trackside.llm.substring_dedup import remove_repeated_words


def brute_force(rows, window):
    def sort_key(row):
        checksum = int.from_bytes(
            xxh64_digest((row[1] or "").encode(), 42), signed=True
        )
        return row[0] is None, row[0] or 0, checksum

    seen = set()
    for doc_id, text in sorted(rows, key=sort_key):
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        kept_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        yield doc_id, len(words), len(removed_positions), " ".join(kept_words)


def run_and_verify_dedup(spark, rows, window):
    result = remove_repeated_words(make_docs_df(spark, rows), window).collect()
    actual = [
        (r.doc_id, r.n_words, r.n_removed, " ".join(split_words(r.kept_text)))
        for r in result
    ]
    assert to_multiset(actual) == to_multiset(brute_force(rows, window))
    assert {(row["a.b c"], row.row, row.segment) for row in result} <= {
        ("own", "own", "own")
    }
    return {row.doc_id: row for row in result}


def test_handles_edge_case_rows_and_repeats_at_every_block_offset(spark):
    rng = random.Random(10)
    rows = edge_case_rows()
    for offset in range(11):
        for size in (19, 20, 45):
            shared_text = random_text(rng, size)
            doc_id = 2000 + 100 * offset + size
            rows += [
                (doc_id, f"{random_text(rng, offset)} {shared_text} x"),
                (doc_id + 50, f"y\n{shared_text} z"),
            ]
    result = run_and_verify_dedup(spark, rows, 20)
    assert (
        result[2395].repeats == [(1, 45, 2345, 3)] and result[2395].kept_text == "y\nz"
    )
    assert result[2345].repeats == [] and result[2345].kept_text == result[2345].text


@pytest.mark.parametrize("window", [7, 12])
def test_handles_frequent_blocks_across_contexts_and_segments(
    spark, monkeypatch, tiny_batches, window
):
    monkeypatch.setattr(substring_dedup, "SEGMENT_BITS", 10)
    rng = random.Random(window)
    base_text = random_text(rng, 30)
    rows = [(n, apply_random_edits(rng, base_text, 3)) for n in range(0, 200, 2)]
    rows += [(n, " ".join(rng.choices("aab", k=40))) for n in range(1, 200, 2)]
    result = run_and_verify_dedup(spark, rows, window)
    for row in result.values():
        for start, length, source_id, source_start in row.repeats:
            source_words = split_words(result[source_id].text)[
                source_start : source_start + length
            ]
            assert split_words(row.text)[start : start + length] == source_words
            assert (source_id, source_start) < (row.doc_id, start)


def test_empty_input_returns_no_rows(spark):
    assert run_and_verify_dedup(spark, [], 20) == {}


def test_query_matches_brute_force(spark, sample_dir):
    expected = brute_force(read_docs(sample_dir), 20)
    assert to_multiset(queries.substring_dedup(spark, sample_dir)) == to_multiset(
        (*row[:3], hashlib.sha256(row[3].encode()).hexdigest()) for row in expected
    )
