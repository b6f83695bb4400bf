"""Queries that run each operator on a directory's ``documents`` table and summarize the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    col,
    crc32,
    format_string,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from trackside.llm import packing, quality
from trackside.llm.corpus import BENCHMARK, DOCUMENTS, WHITESPACE_PATTERN, text_bytes
from trackside.llm.decontamination import find_contamination
from trackside.llm.language_model import score_documents, train_model
from trackside.llm.licenses import scan_licenses
from trackside.llm.sharding import assign_shards
from trackside.llm.simhash import near_duplicate_groups
from trackside.llm.substring_dedup import remove_repeated_words
from trackside.llm.suffix_dedup import PASSAGE_WORDS, remove_repeated_bytes
from trackside.llm.token_counts import count_tokens


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 400-byte substrings and return per-document removal counts and output digests.

    ``n_removed_strict`` counts the bytes removed if repeated passages over 50 words are included.
    """
    docs = DOCUMENTS.read(spark, data_dir)
    n_bytes = length(text_bytes()).cast("long")
    n_removed_strict = aggregate(
        "strict_spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_repeated_bytes(docs, min_bytes=400, min_words=PASSAGE_WORDS).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        n_removed_strict.alias("n_removed_strict"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, failed rules, and base and standard policy outcomes."""
    quality_df = quality.evaluate_quality_rules(DOCUMENTS.read(spark, data_dir))
    return quality.apply_policy(quality_df, quality.STANDARD_POLICY).select(
        *[
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ],
        (~quality.BASE_POLICY.keeps()).alias("base_failed"),
        *["kept", "failed_rules", "policy_version"],
        *["n_lines", "n_finished_lines", "n_letters", "n_capitals", "n_insults"],
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 20-word sequences and return removal counts and output digests."""
    normalized_text = trim(regexp_replace("kept_text", WHITESPACE_PATTERN, " "))
    return remove_repeated_words(DOCUMENTS.scan(spark, data_dir), window=20).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def balanced_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by bytes. Shards cannot be added incrementally."""
    return assign_shards(DOCUMENTS.scan(spark, data_dir), shards=8).select(
        *["doc_id", "size", "text_crc32", lit("bytes").alias("law"), "shard", "slot"],
        lit(None).cast("int").alias("grown_shard"),
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id among its near-duplicates."""
    groups = near_duplicate_groups(
        DOCUMENTS.read(spark, data_dir), shingle_words=3, max_distance=3
    )
    fingerprint_hex = format_string("%016x", "fingerprint")
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find benchmark items in documents, with the position and edit distance of each match."""
    return find_contamination(
        DOCUMENTS.read(spark, data_dir), BENCHMARK.read(spark, data_dir)
    )


def license_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses, strictest license category and match positions."""
    return scan_licenses(DOCUMENTS.read(spark, data_dir)).select(
        "doc_id", "licenses", "license_category", "license_matches"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and its truncation point for a 2,048-token limit."""
    return count_tokens(DOCUMENTS.read(spark, data_dir), limit=2048).select(
        "doc_id", "n_bytes", "n_tokens", "over_limit", "fitting_chars", "fitting_tokens"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a trigram model trained on 6/7 of them. Null ids aren't held out."""
    is_held_out = (crc32(col("doc_id").cast("string")) % 7).eqNullSafe(2)
    docs = DOCUMENTS.read(spark, data_dir).withColumn("held_out", is_held_out)
    model = train_model(docs.filter(~col("held_out")), order=3)
    return score_documents(docs, model).select(
        *["doc_id", "held_out", "n_tokens", "n_known"],
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        *["base_score", "score", "perplexity"],
    )


def packing_manifest(docs: DataFrame) -> DataFrame:
    """Return each piece's position in a 2,048-token sequence, replacing its ids with a checksum."""
    pieces = packing.split_into_pieces(docs, capacity=2048, end_id=0)
    checksummed = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    assigned_pieces = packing.assign_sequences(checksummed, capacity=2048)
    return assigned_pieces.select(*checksummed.columns, "sequence_id", "offset")


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``packing_manifest`` for all documents."""
    return packing_manifest(DOCUMENTS.read(spark, data_dir))
