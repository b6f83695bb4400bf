"""Test shared helpers: hashing, tokenization, cross-batch grouping, workspaces and memory-mapped files."""

from __future__ import annotations

import pickle
import subprocess
import sys
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, floor, sqrt

from tests.llm.corpora import to_multiset, split_words
from trackside.llm.__main__ import main
from trackside.llm.arrays import HashGroups, argsort_hashes, rolling_hashes
from trackside.llm.blocks import TextBlock, Words, iter_blocks, normalized_words
from trackside.llm.decontamination import ItemIndex, Tolerance
from trackside.llm.grouped import map_whole_groups
from trackside.llm.hash_arrays import HashArrayStore
from trackside.llm.license_templates import TEMPLATES
from trackside.llm.licenses import TemplateIndex
from trackside.llm.ranking import with_exclusive_prefix_sum
from trackside.llm.shipping import PickleByValue
from trackside.llm.workspace import Workspace

TEXTS = st.lists(
    st.lists(st.sampled_from(["a", "\0", "b" * 15, " ", "\n", "é"])).map("".join)
)


@settings(deadline=None, derandomize=True)
@given(st.lists(st.integers(0, 9) | st.integers(2**64 - 9, 2**64 - 1)))
def test_stably_sorts_hashes_differing_only_in_low_bits(hashes):
    hashes = np.array(hashes, np.uint64)
    assert argsort_hashes(hashes).tolist() == np.argsort(hashes, kind="stable").tolist()
    groups = HashGroups(hashes)
    assert dict(zip(groups.keys, groups.sizes, strict=True)) == Counter(hashes)


@settings(max_examples=200, deadline=None, derandomize=True)
@given(TEXTS, st.integers(1, 5))
def test_rolling_hashes_are_equal_iff_ngrams_are_equal(texts, width):
    block_hashes = [
        Words(block).hashes()
        for block in iter_blocks(pa.array(texts, pa.string()), size=40)
    ]
    hashes = rolling_hashes(
        np.concatenate([np.zeros(0, np.uint64), *block_hashes]), width
    )
    words = [word for text in texts for word in split_words(text)]
    ngrams = [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
    assert (
        len(set(zip(ngrams, hashes, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )


def test_normalization_ignores_case_and_punctuation_and_preserves_offsets():
    text = "«İÉ», it’s—42 日本。"
    words = normalized_words(TextBlock(pa.array(["x", text])))
    spans = [words.character_span(1, i, i + 1) for i in range(1, len(words))]
    assert [text[start:end] for start, end in spans] == [
        "İÉ",
        "it",
        "s",
        "42",
        "日",
        "本",
    ]


def test_groups_are_not_split_at_batch_boundaries(spark, tiny_batches):
    def count_by_key(table):
        return table.group_by("key").aggregate([([], "count_all")]).to_batches()

    df = spark.range(400).select(floor(sqrt("id")).alias("key"))
    counts_df = map_whole_groups(df, "key", count_by_key, "key long, count_all long")
    assert to_multiset(counts_df) == to_multiset(
        (key, 2 * key + 1) for key in range(20)
    )


def test_prefix_sums_continue_across_range_partitions(spark):
    df = spark.range(300).withColumn("hot", col("id") % 3 > 0)
    totals = with_exclusive_prefix_sum(
        df, "before", ["hot"], ["id"], col("id")
    ).collect()
    for row in totals:
        assert row.before == sum(n for n in range(row.id) if (n % 3 > 0) == row.hot)


def test_workspace_deletes_tables_on_exit(spark):
    with Workspace(spark) as workspace:
        files = [
            Path(urlparse(uri).path)
            for uri in workspace.save(spark.range(3)).inputFiles()
        ]
        assert files and all(path.exists() for path in files)
    assert not any(path.exists() for path in files)


def test_broadcast_index_unpickles_without_package_installed(tmp_path):
    items = pa.table({"item_id": [1], "text": ["one two three four five"]})
    pickled_indexes = pickle.dumps(
        PickleByValue([ItemIndex(items, Tolerance()), TemplateIndex(TEMPLATES, 0.8)])
    )
    script = "import pickle, sys; sys.modules['trackside'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=pickled_indexes, cwd=tmp_path, check=True
    )


def test_stored_arrays_are_distributed_and_memory_mapped_on_workers(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("trackside.llm.hash_arrays._MOUNTED_SCHEME", "none")
    store = HashArrayStore(tmp_path.as_uri(), buckets=2, tag=tmp_path.name)
    Path(urlparse(store.path("words")).path).mkdir()
    hashes = np.array([5, 4, 3, 9], np.uint64) << np.uint64(60)
    store.write("words", 0, hashes[[2, 0]], {"count": np.array([7, 70_000])})
    store.distribute(spark, ["words"])

    def lookup_counts(batches):
        keys = HashGroups(hashes)
        yield pa.record_batch(
            {"count": keys.spread(store.lookup("words", keys, ["count"])[0])}
        )

    actual = (
        spark.range(1, numPartitions=1)
        .mapInArrow(lookup_counts, "count long")
        .collect()
    )
    assert actual == [(70_000,), (0,), (7,), (0,)]


def test_cli_writes_query_result(spark, sample_dir, tmp_path):
    main(["license_scans", sample_dir, f"{tmp_path}/licenses"], spark)
    documents = spark.read.parquet(f"{sample_dir}/documents.parquet")
    assert spark.read.parquet(f"{tmp_path}/licenses").count() == documents.count()
