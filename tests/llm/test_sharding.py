"""Test sharding for balanced sizes, co-located groups, contiguous slots and a reduced edge cut."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import array, col, floor, lit

from tests.llm.corpora import (
    to_multiset,
    make_docs_df,
    edge_case_rows,
    random_text,
    read_docs,
)
from trackside.llm import queries
from trackside.llm.sharding import compute_admission_thresholds, assign_shards


def validated_shard_loads(result, rows, n_shards):
    """Assert that all rows are present in contiguous slots and return shard byte sizes relative to the mean."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [(doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in encoded]
    assert to_multiset(row[:3] for row in result) == to_multiset(expected)
    rows_by_shard = [
        [row for row in result if row.shard == shard] for shard in range(n_shards)
    ]
    assert sum(map(len, rows_by_shard)) == len(rows)
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in rows_by_shard
    )
    mean_size = sum(row[1] for row in expected) / n_shards
    return [
        sum(row.size for row in shard_rows) / mean_size for shard_rows in rows_by_shard
    ]


def shards_by_group(result, key_fn):
    shard_counts = defaultdict(Counter)
    for row in result:
        shard_counts[key_fn(row)][row.shard] += 1
    return shard_counts


def test_full_shard_limits_inflow_to_outflow():
    demand = [(0, 1, 5, 30), (0, 1, 2, 30), (2, 1, 1, 10), (1, 0, 7, 25)]
    assert compute_admission_thresholds(demand, [100, 100, 100], 105) == (
        [7, 3, 0],
        [95, 105, 100],
    )
    assert compute_admission_thresholds(demand, [100, 100, 100], 100) == (
        [8, 6, 0],
        [100, 100, 100],
    )
    assert compute_admission_thresholds([], [100, 200], 150) == ([0, 0], [100, 200])


def test_propagation_colocates_linked_documents_within_quotas(spark):
    rng = random.Random(11)
    rows = [(doc_id, random_text(rng, 8)) for doc_id in range(3000)]
    link_keys = array(floor(col("doc_id") / 5), lit(None))
    result = assign_shards(
        make_docs_df(spark, rows), 4, link_keys, slack=0.02
    ).collect()
    loads = validated_shard_loads(result, rows, 4)
    assert 0.94 <= min(loads) and max(loads) <= 1.02
    groups = shards_by_group(result, lambda row: row.doc_id // 5).values()
    # Random assignment would co-locate one group in 256.
    assert sum(len(shard_counts) == 1 for shard_counts in groups) > 0.9 * len(groups)


def test_colocates_long_documents_sharing_a_single_line(spark):
    rng = random.Random(13)
    rows = []
    for pair_id in range(400):
        shared_line = random_text(rng, 30)
        for doc_id in (2 * pair_id, 2 * pair_id + 1):
            lines = [random_text(rng, 30) for _ in range(20)]
            lines.insert(rng.randrange(21), shared_line)
            rows.append((doc_id, "\n".join(lines)))
    result = assign_shards(make_docs_df(spark, rows), 4, slack=0.05).collect()
    assert max(validated_shard_loads(result, rows, 4)) <= 1.05
    pairs = shards_by_group(result, lambda row: row.doc_id // 2).values()
    # Random assignment would co-locate one pair in four.
    assert sum(len(shard_counts) == 1 for shard_counts in pairs) > 0.95 * len(pairs)


def test_balances_edge_case_rows_and_splits_oversized_duplicate_group(spark):
    rng = random.Random(12)
    rows = (
        edge_case_rows()
        + [(7, random_text(rng, 150))] * 500
        + [(n, random_text(rng, 150)) for n in range(800)]
    )
    result = assign_shards(make_docs_df(spark, rows), 5, passes=2).collect()
    assert validated_shard_loads(result, rows, 5) == pytest.approx([1] * 5, abs=0.01)
    split_groups = [
        shard_counts
        for shard_counts in shards_by_group(result, lambda row: row.text_crc32).values()
        if len(shard_counts) > 1
    ]
    assert [shard_counts.total() for shard_counts in split_groups] == [500]


def test_empty_input_returns_no_shard_assignments(spark):
    assert assign_shards(make_docs_df(spark, [])).collect() == []


def test_rejects_too_many_shards(spark):
    with pytest.raises(ValueError, match="shards must lie"):
        assign_shards(make_docs_df(spark, []), 1000)


def test_query_colocates_duplicates_in_balanced_shards(spark, sample_dir):
    result = queries.balanced_sharding(spark, sample_dir).collect()
    assert validated_shard_loads(result, read_docs(sample_dir), 8) == pytest.approx(
        [1] * 8, abs=0.01
    )
    assert {
        len(shard_counts)
        for shard_counts in shards_by_group(result, lambda row: row.text_crc32).values()
    } == {1}
    assert {(row.law, row.grown_shard) for row in result} == {("bytes", None)}
