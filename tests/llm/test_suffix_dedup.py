"""Test suffix arrays against a naive sort, and deduplication against brute-force window counts."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    to_multiset,
    apply_random_edits,
    make_docs_df,
    edge_case_rows,
    random_text,
    read_docs,
)
from trackside.llm import queries, suffix_arrays, suffix_dedup
from trackside.llm.blocks import TextBlock
from trackside.llm.suffix_arrays import (
    SuffixArrayShard,
    build_lcp_array,
    build_suffix_array,
)
from trackside.llm.suffix_dedup import remove_repeated_bytes

REPETITIVE_BYTE_CHUNKS = st.lists(
    st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 9, b"\0" * 9]), max_size=60
)


def brute_force(rows, min_bytes):
    texts = [(text or "").encode() for _, text in rows]
    hashes_by_doc = [
        [hash(encoded[i : i + min_bytes]) for i in range(len(encoded) - min_bytes + 1)]
        for encoded in texts
    ]
    hash_counts = Counter(
        window_hash for doc_hashes in hashes_by_doc for window_hash in doc_hashes
    )
    for (doc_id, _), data, doc_hashes in zip(rows, texts, hashes_by_doc, strict=True):
        mask = bytearray(len(data))
        for start, window_hash in enumerate(doc_hashes):
            if hash_counts[window_hash] > 1:
                mask[start : start + min_bytes] = b"\1" * min_bytes
        spans = tuple(run.span() for run in re.finditer(b"\1+", mask))
        kept_parts = [data[slice(*run.span())] for run in re.finditer(b"\0+", mask)]
        yield doc_id, spans, b"".join(kept_parts), "".join(
            part.decode(errors="ignore") for part in kept_parts
        )


def assert_matches_brute_force(spark, rows, min_bytes):
    result = remove_repeated_bytes(make_docs_df(spark, rows), min_bytes).collect()
    actual = [
        (r.doc_id, tuple(r.removed_spans), r.kept_bytes, r.kept_text) for r in result
    ]
    assert to_multiset(actual) == to_multiset(brute_force(rows, min_bytes))
    assert {(row["a.b c"], row.spans, row.digest) for row in result} <= {
        ("own", "own", "own")
    }


@settings(max_examples=200, deadline=None, derandomize=True)
@given(REPETITIVE_BYTE_CHUNKS.map(b"".join), st.sampled_from([3, 12, 25, 10_000]))
def test_suffix_array_is_sorted_and_lcp_array_is_exact(text, depth):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data, depth)
    prefixes = [text[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(text))) and prefixes == sorted(
        prefixes
    )
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in pairwise([b"", *prefixes])
    ]
    assert build_lcp_array(data, suffix_array, depth).tolist() == expected_lcp


def test_sorts_shard_too_large_for_packed_keys():
    text = random.Random(0).randbytes(1 << 21) + b"ab" * 50
    suffix_array = build_suffix_array(np.frombuffer(text, np.uint8), 200)
    tail_suffixes = [text[start:] for start in suffix_array[suffix_array >= 1 << 21]]
    assert tail_suffixes == sorted(tail_suffixes)


def test_detects_cross_shard_repeats_only_after_merge(monkeypatch):
    monkeypatch.setattr(suffix_arrays, "_PROBES_AT_ONCE", 7)
    shared_bytes = bytes(range(100, 160))
    left = SuffixArrayShard(TextBlock(pa.array([b"x", b"abc" + shared_bytes])), 20)
    right = SuffixArrayShard(
        TextBlock(pa.array([shared_bytes + b"def", shared_bytes[:19]])), 20
    )
    assert np.size(left.repeated_runs()) == np.size(right.repeated_runs()) == 0
    left.merge(right)
    assert np.ravel(left.repeated_runs()).tolist() == [1, 3, 41]
    assert np.ravel(right.repeated_runs()).tolist() == [0, 0, 41]


def test_handles_edge_case_rows_and_repeats_near_min_bytes(spark):
    rng = random.Random(3)
    rows = edge_case_rows()
    long_text = random_text(rng, 3000)
    for size in (399, 400, 401):
        shared_text = "".join(rng.choices("abcdef", k=size))
        rows += [
            (size, f"{random_text(rng, 20)}<{shared_text}>"),
            (size + 10, f"[{shared_text}]{random_text(rng, 9)}"),
        ]
    # The repeat ends mid-character because the two accented letters share their first UTF-8 byte.
    rows += [
        (1, long_text[:500] + "é"),
        (2, long_text[:500] + "è"),
        (3, long_text[600:850]),
        (4, long_text[850:1100]),
    ]
    rows += [
        (5, long_text[600:]),
        (6, apply_random_edits(rng, long_text[1200:], 25)),
        (7, "q" * 400),
        (8, "r" * 401),
    ]
    assert_matches_brute_force(spark, rows, 400)


def test_finds_all_repeats_with_skewed_anchors(spark, monkeypatch, tiny_batches):
    monkeypatch.setattr(suffix_dedup, "CROWD", 3)
    monkeypatch.setattr(suffix_dedup, "SHARD_BYTES", 2000)
    rng = random.Random(4)
    base_text = random_text(rng, 25)
    rows = [
        (
            n,
            f"{random_text(rng, 3)} {apply_random_edits(rng, base_text, n % 3)} {random_text(rng, 3)}",
        )
        for n in range(60)
    ]
    rows += [
        (n, "".join(rng.choices(["ab", "a", "b" * 13], k=40))) for n in range(60, 120)
    ]
    assert_matches_brute_force(spark, rows, 60)


def test_removes_large_periodic_text_as_single_span(spark):
    text = "<" + "tick tock " * 300_000 + ">"
    result_df = remove_repeated_bytes(make_docs_df(spark, [(1, text)])).select(
        "removed_spans", "kept_text"
    )
    assert result_df.collect() == [([(1, len(text) - 1)], "<>")]


def expected_removal_masks(rows, min_bytes, min_words):
    """Yield a byte mask per row marking repeats of at least ``min_bytes`` bytes or ``min_words`` words."""
    texts = [(text or "").encode() for _, text in rows]

    def get_ngrams(text):
        words = text.split()
        return [
            b" ".join(words[n : n + min_words])
            for n in range(len(words) - min_words + 1)
        ]

    ngram_counts = Counter(ngram for text in texts for ngram in get_ngrams(text))
    for text, (_, spans, _, _) in zip(texts, brute_force(rows, min_bytes), strict=True):
        word_matches = list(re.finditer(rb"\S+", text))
        word_mask, byte_mask = bytearray(len(word_matches)), bytearray(len(text))
        for start_word, ngram in enumerate(get_ngrams(text)):
            if ngram_counts[ngram] > 1:
                word_mask[start_word : start_word + min_words] = b"\1" * min_words
        runs = [run.span() for run in re.finditer(b"\1+", word_mask)]
        passage_spans = [
            (word_matches[start_word].start(), word_matches[end_word - 1].end())
            for start_word, end_word in runs
        ]
        for start, end in [*spans, *passage_spans]:
            byte_mask[start:end] = b"\1" * (end - start)
        yield byte_mask


def test_removes_repeats_meeting_word_or_byte_threshold(spark):
    rng, rows = random.Random(5), edge_case_rows()
    for n_words in (50, 51, 52):
        shared_words = rng.choices(["a", "of", "né", "the"], k=n_words)
        rows += [
            (n_words, f"<{n_words} {' '.join(shared_words)} >"),
            (n_words + 10, "\n".join(shared_words)),
        ]
    long_word = "".join(rng.choices("abc", k=450))
    short_words = " ".join(rng.choices("xyz", k=60))
    rows += [
        (1, f"{long_word} {short_words} end"),
        (2, f"{long_word} "),
        (3, short_words),
    ]
    deduped_df = remove_repeated_bytes(make_docs_df(spark, rows), 400, min_words=51)
    result = deduped_df.select("doc_id", "strict_spans", "strict_text").collect()
    expected = [
        (doc_id, *[run.span() for run in re.finditer(b"\1+", mask)])
        for (doc_id, _), mask in zip(
            rows, expected_removal_masks(rows, 400, 51), strict=True
        )
    ]
    assert to_multiset(
        (row.doc_id, *map(tuple, row.strict_spans)) for row in result
    ) == to_multiset(expected)
    texts = {row.doc_id: row.strict_text for row in result}
    assert (texts[1], texts[50], texts[51]) == (" end", dict(rows)[50], "<51  >")


def test_empty_input_returns_no_rows(spark):
    assert_matches_brute_force(spark, [], 400)


def test_rejects_too_small_min_bytes(spark):
    with pytest.raises(ValueError, match="min_bytes"):
        remove_repeated_bytes(make_docs_df(spark, []), 15)


def test_query_matches_brute_force(spark, sample_dir):
    expected, rows = [], read_docs(sample_dir)
    masks = expected_removal_masks(rows, 400, 51)
    for (doc_id, spans, kept_bytes, _), mask in zip(
        brute_force(rows, 400), masks, strict=True
    ):
        n_removed = sum(end - start for start, end in spans)
        checksum = hashlib.sha256(kept_bytes).hexdigest()
        expected.append(
            (
                doc_id,
                len(kept_bytes) + n_removed,
                n_removed,
                len(spans),
                checksum,
                sum(mask),
            )
        )
    assert to_multiset(queries.suffix_array_dedup(spark, sample_dir)) == to_multiset(
        expected
    )
