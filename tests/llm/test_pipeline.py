"""Test that each corpus pipeline stage is applied and clean documents are preserved."""

from __future__ import annotations

import random

from pyspark.sql.functions import length, lit

import corpus_pipeline
from tests.llm.corpora import to_multiset, make_docs_df, edge_case_rows, random_text
from trackside.llm.corpus import DOCUMENT_SCHEMA
from trackside.llm.tokenizing import load_tokenizer


def documents(spark, rows):
    metadata_cols = {"lang": lit(None).cast("string"), "source": lit("web")}
    return make_docs_df(spark, rows).withColumns(
        metadata_cols | {"n_chars": length("text").cast("long")}
    )


def write_corpus(spark, data_dir, rows, benchmark_rows):
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = make_docs_df(spark, benchmark_rows).withColumnRenamed(
        "doc_id", "item_id"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_removes_its_target_content(spark, tmp_path):
    rng = random.Random(13)
    clean_text, long_text, passage, benchmark_text = (
        random_text(rng, n_words) for n_words in (200, 3000, 100, 30)
    )
    prefix = random_text(rng, 50) + "!"
    suffix = "?" + random_text(rng, 50)
    rows = [
        (1, clean_text),
        (2, "too short"),
        (3, long_text),
        (4, f"{long_text} and"),
        (5, prefix + passage),
        (6, passage + suffix),
        (7, f"{random_text(rng, 80)} {benchmark_text}"),
    ]
    packed_df = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, rows, [(0, benchmark_text)])
    )
    expected_texts = {1: clean_text, 3: long_text, 5: prefix, 6: suffix}
    tokenizer = load_tokenizer()
    expected = [
        (doc_id, len(tokenizer.encode(text).ids) + 1)
        for doc_id, text in expected_texts.items()
    ]
    assert to_multiset(packed_df.groupBy("doc_id").sum("length")) == to_multiset(
        expected
    )


def test_removes_repeated_passage_of_over_fifty_short_words(spark, tmp_path):
    rng = random.Random(14)
    passage = " ".join(rng.choices(["ba", "cedi", "fogu", "haje"], k=55))
    prefix, suffix, clean_text = (random_text(rng, 40) for _ in range(3))
    assert len(passage) < 400
    docs_df = documents(
        spark, [(1, f"{prefix} {passage}"), (2, f"{passage} {suffix}"), (3, clean_text)]
    )
    trimmed_df = corpus_pipeline.cut_repeated_passages(spark, docs_df, str(tmp_path))
    expected = [(1, f"{prefix} "), (2, f" {suffix}"), (3, clean_text)]
    assert to_multiset(trimmed_df.select("doc_id", "text")) == to_multiset(expected)


def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path):
    docs_df = documents(spark, edge_case_rows())
    data_dir = write_corpus(spark, tmp_path, [], [])
    filtered, deduped, trimmed, decontaminated, packed = (
        stage(spark, docs_df, data_dir).collect() for _, stage in corpus_pipeline.STAGES
    )
    assert all(
        list(row.asDict()) == DOCUMENT_SCHEMA.names
        for row in filtered + deduped + trimmed + decontaminated
    )
    assert (
        to_multiset(decontaminated)
        == to_multiset(docs_df.select(DOCUMENT_SCHEMA.names))
        >= to_multiset(filtered) | to_multiset(deduped)
    )
    assert {row.doc_id for row in filtered} == {None, 1004, 1005, 1008}
    assert [row.doc_id for row in deduped if not (row.text or "").strip()] == [1001]
    assert [row.doc_id for row in deduped].count(1004) == 1
    assert {row.doc_id for row in decontaminated} - {row.doc_id for row in trimmed} == {
        1004,
        1006,
        1007,
    }
    assert all(
        row.n_chars == (None if row.text is None else len(row.text)) for row in trimmed
    )
    assert sum(row.piece == 0 for row in packed) == len(edge_case_rows())


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
