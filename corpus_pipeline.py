"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. All but the last return the five columns
of the ``documents`` table and drop any others. Null and duplicate ids pass through unchanged, and
empty input yields empty output. See the operator docstrings for other edge cases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from trackside.llm.corpus import BENCHMARK, DOCUMENT_SCHEMA, DOCUMENTS, WORD_PATTERN
from trackside.llm.decontamination import drop_contaminated
from trackside.llm.quality import STANDARD_POLICY, evaluate_quality_rules
from trackside.llm.queries import packing_manifest
from trackside.llm.simhash import drop_near_duplicates
from trackside.llm.suffix_dedup import PASSAGE_WORDS, remove_repeated_bytes
from trackside.llm.workspace import Workspace, saved


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the standard quality policy. Null and empty texts are dropped."""
    return (
        evaluate_quality_rules(docs)
        .filter(STANDARD_POLICY.keeps())
        .select(DOCUMENT_SCHEMA.names)
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near-duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(
        docs.select(DOCUMENT_SCHEMA.names), shingle_words=3, max_distance=3
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated 400-byte substrings and repeated passages of over 50 words.

    Documents left blank by the removal are dropped. Rows with nothing to remove pass through
    unchanged, even if their text is null or empty.
    """
    deduped_df = remove_repeated_bytes(
        docs.select(DOCUMENT_SCHEMA.names), min_bytes=400, min_words=PASSAGE_WORDS
    )
    is_unchanged = size("strict_spans") == 0
    updated_columns = {
        "text": when(is_unchanged, col("text")).otherwise(col("strict_text")),
        "n_chars": when(is_unchanged, col("n_chars")).otherwise(length("strict_text")),
    }
    filtered_df = deduped_df.filter(
        is_unchanged | col("strict_text").rlike(WORD_PATTERN)
    )
    return filtered_df.withColumns(updated_columns).select(DOCUMENT_SCHEMA.names)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item from ``sf_dir``. Null texts are kept."""
    return drop_contaminated(
        docs.select(DOCUMENT_SCHEMA.names), BENCHMARK.read(spark, sf_dir)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk's position in 2,048-token sequences. Null text counts as empty."""
    return packing_manifest(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, staging Parquet in the shared directory."""
    *cleaning_stages, (_, final_stage) = STAGES
    docs = DOCUMENTS.read(spark, sf_dir)
    with Workspace(spark) as workspace:
        for _, stage in cleaning_stages:
            docs = workspace.save(stage(spark, docs, sf_dir))
        return saved(final_stage(spark, docs, sf_dir))
