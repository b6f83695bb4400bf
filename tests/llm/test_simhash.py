"""Test SimHash groups against an all-pairs comparison and verify the Golay key recall guarantee."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpora import (
    ascii_lower,
    to_multiset,
    apply_random_edits,
    make_docs_df,
    edge_case_rows,
    random_text,
    read_docs,
    split_words,
)
from trackside.llm import golay, queries, simhash
from trackside.llm.simhash import drop_near_duplicates, near_duplicate_groups


def fingerprint(text):
    words = split_words(ascii_lower(text))
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    set_bits = [
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    ]
    return sum(1 << bit for bit in set_bits)


def brute_force(rows):
    fingerprints = [fingerprint(text) for _, text in rows]
    groups = {fp: {fp} for fp in fingerprints}
    for left, right in combinations(groups, 2):
        if (left ^ right).bit_count() <= 3:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    for (doc_id, _), fp in zip(rows, fingerprints, strict=True):
        member_ids = [
            row[0]
            for row, other_fp in zip(rows, fingerprints, strict=True)
            if other_fp in groups[fp]
        ]
        yield doc_id, fp, min(
            (member_id for member_id in member_ids if member_id is not None),
            default=None,
        )


def test_golay_hamming_spheres_partition_all_23_bit_words():
    indices = golay.decode(np.arange(1 << 23, dtype=np.int32))
    assert set(np.bincount(indices)) == {2048} and indices.max() == 4095
    assert np.bitwise_count(np.flatnonzero(indices == 0)).max() == 3


@pytest.mark.parametrize("seed", range(3))
def test_fingerprints_within_hamming_distance_three_share_a_key(seed):
    flip_masks = [
        sum(1 << bit for bit in bits)
        for n in range(4)
        for bits in combinations(range(64), n)
    ]
    neighbors = (
        np.array(flip_masks, np.uint64) ^ np.uint64(random.Random(seed).getrandbits(64))
    ).view("i8")
    keys, source_indices = golay.fuzzy_keys(neighbors)
    assert len(set(source_indices[np.isin(keys, keys[source_indices == 0])])) == len(
        flip_masks
    )


def test_keys_of_unrelated_fingerprints_rarely_collide():
    keys, _ = golay.fuzzy_keys(
        np.random.default_rng(0).integers(-(2**63), 2**63, 10_000)
    )
    assert len(keys) < 60 * 10_000 and len(keys) - len(set(keys.tolist())) < 30


def test_groups_match_brute_force_with_sliced_keys(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SLICE_FINGERPRINTS", 4)
    rng = random.Random(5)
    rows = edge_case_rows()
    edited_text = random_text(rng, 400)
    base_text = random_text(rng, 600)
    for doc_id in rng.sample(range(200), 60):
        edited_text = apply_random_edits(rng, edited_text, 1)
        rows += [
            (doc_id, edited_text),
            (doc_id + 200, apply_random_edits(rng, base_text, 2).replace("a", "A")),
        ]
    groups = near_duplicate_groups(make_docs_df(spark, rows)).collect()
    expected = list(brute_force(rows))
    assert to_multiset(
        (r.doc_id, r.fingerprint % 2**64, r.component_id) for r in groups
    ) == to_multiset(expected)
    assert len({row[1] for row in expected}) > 2 * len({row[2] for row in expected})


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (None, "a b"),
        (9, "A  b"),
        (9, "a\nB"),
        (3, None),
        (2, " "),
        *[(None, "c d e f")] * 3,
    ]
    docs_df = make_docs_df(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert to_multiset(deduped_df.select("doc_id", "digest")) == to_multiset(
        [(9, "own"), (2, "own"), (None, "own")]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_docs_df(spark, [])).collect() == []


def test_rejects_max_distance_beyond_recall_guarantee(spark):
    with pytest.raises(ValueError, match="max_distance"):
        near_duplicate_groups(make_docs_df(spark, []), max_distance=4)


def test_query_matches_brute_force(spark, sample_dir):
    expected = [
        (doc_id, f"{fp:016x}", component_id)
        for doc_id, fp, component_id in brute_force(read_docs(sample_dir))
    ]
    assert to_multiset(queries.simhash_near_dedup(spark, sample_dir)) == to_multiset(
        expected
    )
