"""Best-fit packing of documents into training sequences, planned from a length histogram.

Pieces of equal length are interchangeable, so best-fit decreasing runs on piece and sequence
counts. Its cost depends only on the sequence length, not on the corpus size. Each piece is then
joined to its planned slot by its rank among pieces of the same length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
)

from trackside.llm.arrays import concat_ranges
from trackside.llm.blocks import binary_array, iter_blocks
from trackside.llm.corpus import temp_column_name, valid_utf8_text
from trackside.llm.ranking import with_exclusive_prefix_sum
from trackside.llm.shipping import shared
from trackside.llm.tokenizing import TOKEN_BLOCK_BYTES, Encoder, load_tokenizer
from trackside.llm.workspace import Workspace

SEQUENCE_TOKENS = 2048


class SlotRange(NamedTuple):
    """Slot assignment for pieces of a given ``length`` with ranks in ``[first_rank, end_rank)``.

    Each sequence from ``first_sequence`` on holds ``per_sequence`` pieces, starting at ``offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    offset: int


def split_into_pieces(
    docs: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
    tokenizer: str | None = None,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and return ``(doc_id, piece, start, length, ids)``.

    Only documents longer than ``capacity`` are split, into full pieces plus a remainder. ``start``
    is the piece's token offset in its document, and ``ids`` holds little-endian uint32 token ids.

    Every row is treated as a document, even with a null or duplicate id. Null or empty text yields
    a single piece containing only ``end_id``. Other columns are ignored.
    """
    encoder = shared(docs.sparkSession, Encoder(load_tokenizer(tokenizer)))

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in iter_blocks(batch["text"], TOKEN_BLOCK_BYTES):
                ids, token_counts = encoder.value.encode(block)
                ids = np.insert(ids, np.cumsum(token_counts), end_id).astype(
                    "<u4", copy=False
                )
                piece_counts = token_counts // capacity + 1
                doc_idx = np.repeat(np.arange(len(block)), piece_counts)
                piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
                lengths = np.minimum(
                    token_counts[doc_idx] + 1 - piece_idx * capacity, capacity
                )
                columns = {
                    "doc_id": batch["doc_id"][block.rows].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * capacity,
                    "length": lengths,
                    "ids": binary_array(ids, np.concatenate([[0], np.cumsum(lengths)])),
                }
                yield pa.record_batch(columns)

    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), valid_utf8_text().alias("text")
    )
    return texts.mapInArrow(
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Run best-fit decreasing on a histogram of piece lengths. Sequences are numbered from 0.

    Consecutive sequences with the same layout form a run. Each length splits at most one run into
    three, and a sequence holds fewer than ``sqrt(2 * capacity)`` distinct lengths, so the plan has
    fewer than ``3 * capacity ** 1.5`` rows.
    """
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"Every length must lie between 1 and {capacity}")
    # Sorted runs of (free space, first sequence, count). The initial run holds all empty sequences.
    runs = [(capacity, 0, sum(histogram.values()))]
    plan = []
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < count:
            free_space, first_seq, n_seqs = runs.pop(bisect_left(runs, (length,)))
            # The best-fit sequence remains the best fit until no more pieces of this length fit.
            per_seq = min(free_space // length, count - rank)
            n_filled = min(n_seqs, (count - rank) // per_seq)
            plan.append(
                SlotRange(
                    length,
                    rank,
                    rank + n_filled * per_seq,
                    first_seq,
                    per_seq,
                    capacity - free_space,
                )
            )
            rank += n_filled * per_seq
            insort(runs, (free_space - per_seq * length, first_seq, n_filled))
            if n_filled < n_seqs:
                insort(runs, (free_space, first_seq + n_filled, n_seqs - n_filled))
    return plan


def assign_sequences(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Pieces of equal length are assigned slots in order of id (nulls first), piece and content hash.
    Duplicate rows each get their own slot, and empty input yields no sequences. Input columns are
    preserved unless they share a name with an output column. They are shuffled twice, so drop any
    that are not needed first.
    """
    spark = pieces.sparkSession
    tie_col = temp_column_name()
    rank_col = temp_column_name()
    slot_col = temp_column_name()
    with Workspace(spark) as workspace:
        tiebreaker = struct(xxhash64(struct("*")), monotonically_increasing_id())
        pieces = workspace.save(pieces.withColumn(tie_col, tiebreaker))
        histogram = dict(pieces.groupBy("length").count().limit(capacity + 1).collect())
        plan = np.array(plan_slots(histogram, capacity), np.int64).reshape(
            -1, len(SlotRange._fields)
        )
        ranked = with_exclusive_prefix_sum(
            pieces, rank_col, ["length"], ["doc_id", "piece", tie_col]
        )
    plan_df = spark.createDataFrame(pa.table(list(plan.T), names=SlotRange._fields))
    slot = SlotRange(*[col(slot_col)[field] for field in SlotRange._fields])
    slot_idx = col(rank_col) - slot.first_rank
    join_condition = (
        (col("length") == slot.length)
        & (slot_idx >= 0)
        & (col(rank_col) < slot.end_rank)
    )
    assignment_cols = {
        "sequence_id": slot.first_sequence
        + call_function("div", slot_idx, slot.per_sequence),
        "offset": slot.offset + slot_idx % slot.per_sequence * slot.length,
    }
    joined = ranked.join(
        broadcast(plan_df.select(struct("*").alias(slot_col))), join_condition
    )
    return joined.withColumns(assignment_cols).drop(tie_col, rank_col, slot_col)


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Build ``(sequence_id, ids, doc_ids, offsets)`` from assigned pieces that include ``ids``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return assigned_pieces.groupBy("sequence_id").agg(
        aggregate(pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
    )
