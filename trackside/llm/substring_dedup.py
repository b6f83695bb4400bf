"""Word-level substring deduplication that uses fixed-size blocks as anchors.

Every document is split into blocks of half a window. A window therefore contains a complete block
of its document, and each later occurrence of the window has that block's words at the same offset.

1. Index the blocks, and probe the index with the rolling hash at every word position.
2. Extend each hit, and the block it matched, in both directions to the windows in which it could be
   the first block. Group equal windows and take the earliest as the source of the others. This
   checks a hit against all occurrences of a frequent block at once, without generating pairs.
3. Merge windows that are consecutive in both the document and its source into maximal repeats.

Words are compared by 64-bit hashes. A false match requires two different windows to collide on such
a hash and be assigned to the same bucket by a second hash: about once in 10^13 windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from trackside.llm.arrays import (
    MIX_MULTIPLIERS,
    HashGroups,
    InvertedIndex,
    change_mask,
    concat_ranges,
    rolling_hashes,
    run_bounds,
    segment_sums,
)
from trackside.llm.blocks import TextBlock, Words, binary_array, iter_blocks
from trackside.llm.corpus import with_struct_fields, temp_column_name, text_bytes
from trackside.llm.parcels import RecordCodec, bucket_count, assign_buckets
from trackside.llm.workspace import Workspace, compute_scalar, saved

# Rows whose global offsets differ only in this many low bits form a segment, processed as a unit.
SEGMENT_BITS = 22

_PROBE_CODEC = RecordCodec(key="u4", segment="i8", place="u4", role="u1")
_HIT_CODEC = RecordCodec(place="u4")
_WINDOW_CODEC = RecordCodec(key="u8", row="i8", start="i4")
_SOURCE_CODEC = RecordCodec(row="i8", start="i4", source="i8", source_start="i4")
# Bit flags for a probe's role: its n-gram occurs as an aligned block; it repeats in its segment.
_IS_BLOCK, _IS_REPEATED = 1, 2


def remove_repeated_words(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every sequence of ``window`` words that has an earlier occurrence.

    Occurrences are ordered by document id, then by word position. Windows are matched against the
    original input. Adds ``n_words``, ``n_removed``, ``kept_text`` (the text without the removed
    words and their trailing whitespace) and ``repeats``. Each repeat records that ``length`` words
    from word ``start`` already occurred in ``source_id`` at ``source_start``. Repeats with
    different sources may overlap.

    Null ids sort last. Rows that share an id are ordered by text hash, and ties between duplicate
    rows are broken arbitrarily. Null text is treated as empty, and texts are searched without
    truncation. Other columns are preserved unless an output column has the same name.
    """
    if window < 1:
        raise ValueError("window must be 1 or more")
    spark = docs.sparkSession
    offset_col = temp_column_name()
    repeats_col = temp_column_name()
    docs = saved(_with_global_offsets(docs, offset_col))

    def select_texts() -> DataFrame:
        segment = shiftright(offset_col, SEGMENT_BITS)
        return docs.select(segment, offset_col, text_bytes()).toDF(
            "segment", "row", "text"
        )

    with Workspace(spark) as workspace:
        sizes = workspace.save(
            docs.select(offset_col, "doc_id", F.length(text_bytes()).alias("size"))
        )
        search = _RepeatSearch(
            window, bucket_count(spark, compute_scalar(sizes, F.sum("size")))
        )
        probes = select_texts().mapInArrow(search.probes, _PROBE_CODEC.schema)
        hits = workspace.save(
            probes.groupBy("bucket").applyInArrow(_find_probe_hits, _HIT_CODEC.schema)
        )
        runs = workspace.save(
            select_texts()
            .groupBy("segment")
            .cogroup(hits.groupBy("bucket"))
            .applyInArrow(
                lambda rows, hit_rows: search.extensions(rows, hit_rows),
                _WINDOW_CODEC.schema,
            )
            .groupBy("bucket")
            .applyInArrow(_find_first_occurrences, _SOURCE_CODEC.schema)
            .groupBy("bucket")
            .applyInArrow(
                _merge_window_runs,
                "row long, start int, windows int, source long, source_start int",
            )
        )
        sources = sizes.select(
            col(offset_col).alias("source"), col("doc_id").alias("source_id")
        )
        length = (col("windows") + (window - 1)).alias("length")
        repeat = struct("start", length, "source_id", "source_start")
        repeat_list = sort_array(collect_list(repeat))
        doc_repeats = saved(
            runs.join(sources, "source")
            .groupBy("row")
            .agg(repeat_list.alias("repeats"))
        )

    # Force a sort-merge join: the repeats grow with the corpus and must not be broadcast.
    joined = docs.join(
        doc_repeats.toDF(offset_col, repeats_col).hint("merge"), offset_col, "left"
    )
    joined = joined.withColumn("repeats", coalesce(repeats_col, array())).drop(
        offset_col, repeats_col
    )
    remove_repeats_udf = arrow_udf(
        _remove_repeats, "n_words long, n_removed long, kept_text binary"
    )
    result = with_struct_fields(joined, remove_repeats_udf(text_bytes(), "repeats"))
    return result.withColumn("kept_text", col("kept_text").cast("string"))


def _with_global_offsets(docs: DataFrame, name: str) -> DataFrame:
    """Add an offset column that increases in document order by more than each row's word count."""

    @arrow_udf("long")
    def exclusive_prefix_sum(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        total = 0
        for sizes in batches:
            totals = total + np.cumulative_sum(
                sizes.to_numpy(), dtype="i8", include_initial=True
            )
            total = totals[-1]
            yield pa.array(totals[:-1])

    hash_col = temp_column_name()
    tiebreakers = {
        hash_col: xxhash64(text_bytes()),
        name: monotonically_increasing_id(),
    }
    sort_keys = asc_nulls_last("doc_id"), *tiebreakers
    ordered = (
        docs.withColumns(tiebreakers)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    base = shiftleft(spark_partition_id().cast("long"), 40)
    return ordered.withColumn(
        name, base + exclusive_prefix_sum(F.length(text_bytes()) + 1)
    ).drop(hash_col)


class _Segment:
    """Word hashes and positions for rows of one segment. Rows must be sorted by global offset."""

    def __init__(self, rows: pa.Table | pa.RecordBatch) -> None:
        words = Words(TextBlock(rows["text"]))
        self.number = rows["segment"][0].as_py()
        self.symbols = words.hashes()
        self.remaining = words.remaining()
        self.rows = np.repeat(rows["row"].to_numpy(), words.counts)
        self.starts = words.places()
        self.places = self.rows - (self.number << SEGMENT_BITS) + self.starts


class _RepeatSearch:
    """The search stages that scan document text: probe generation and hit extension."""

    def __init__(self, window: int, buckets: int) -> None:
        self._window = window
        self._block = (window + 1) // 2
        self._buckets = buckets

    def probes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit one probe record for each distinct block-length n-gram in a segment."""
        for batch in batches:
            segments = batch["segment"].to_numpy()
            row_offsets = batch["row"].to_numpy()
            is_run_start = change_mask(segments) | (np.diff(row_offsets, prepend=0) < 0)
            for start, end in zip(*run_bounds(is_run_start), strict=True):
                yield from self._probes_of(_Segment(batch[start:end])).to_batches()

    def _probes_of(self, words: _Segment) -> pa.Table:
        ngram_starts = np.flatnonzero(words.remaining >= self._block)
        ngrams = HashGroups(rolling_hashes(words.symbols, self._block)[ngram_starts])
        is_block = ngrams.sums(words.starts[ngram_starts] % self._block == 0) > 0
        return _PROBE_CODEC.pack(
            assign_buckets(ngrams.keys, self._buckets),
            ngrams.keys,
            np.full(len(ngrams.keys), words.number),
            words.places[ngram_starts][ngrams.firsts],
            is_block * _IS_BLOCK + (ngrams.sizes > 1) * _IS_REPEATED,
        )

    def extensions(self, rows: pa.Table, hits: pa.Table) -> pa.Table:
        """Return the candidate windows that start less than one block before a hit."""
        words = _Segment(rows.sort_by("row"))
        hashes = rolling_hashes(words.symbols, self._block)
        reported_idx = np.searchsorted(
            words.places, np.sort(_HIT_CODEC.unpack(hits)[0])
        )
        hit_idx, _ = InvertedIndex(HashGroups(hashes[reported_idx]).keys).matches(
            hashes
        )
        window_counts = np.minimum(np.diff(hit_idx, prepend=-1), self._block)
        starts = concat_ranges(hit_idx - window_counts + 1, window_counts)
        starts = starts[words.remaining[starts] >= self._window]

        keys = rolling_hashes(words.symbols, self._window)[starts]
        bucket_hashes = rolling_hashes(words.symbols, self._window, MIX_MULTIPLIERS[0])[
            starts
        ]
        # Hash-partition only a segment's first occurrence. Local duplicates use a per-segment bucket.
        windows = HashGroups(keys)
        local_duplicates = np.flatnonzero(windows.spread(windows.sizes > 1))
        buckets = assign_buckets(bucket_hashes[windows.firsts], self._buckets)
        buckets = np.append(buckets, np.full(len(local_duplicates), -1 - words.number))
        output_idx = np.append(windows.firsts, local_duplicates)
        word_idx = starts[output_idx]
        return _WINDOW_CODEC.pack(
            buckets, keys[output_idx], words.rows[word_idx], words.starts[word_idx]
        )


def _find_probe_hits(parcels: pa.Table) -> pa.Table:
    """Return probes that match a block at another position, and those blocks, bucketed by segment."""
    key, segment, position, role = _PROBE_CODEC.unpack(parcels)
    # 32-bit keys are enough, since a false positive only adds a few candidate windows.
    key = key.astype(np.uint64) << np.uint64(32)
    probe_idx, block_idx = InvertedIndex(
        HashGroups(key[role & _IS_BLOCK > 0]).keys
    ).matches(key)
    hit_idx = probe_idx[
        (np.bincount(block_idx)[block_idx] > 1) | (role[probe_idx] & _IS_REPEATED > 0)
    ]
    return _HIT_CODEC.pack(segment[hit_idx], position[hit_idx])


def _find_first_occurrences(parcels: pa.Table) -> pa.Table:
    """Pair each duplicate window with its first occurrence, bucketed by the duplicate's segment."""
    key, row, start = _WINDOW_CODEC.unpack(parcels)
    order = np.argsort(row + start)
    windows = HashGroups(key[order])
    first_idx = order[windows.spread(windows.firsts)]
    duplicate_idx = order[first_idx != order]
    source_idx = first_idx[first_idx != order]
    columns = (
        row[duplicate_idx],
        start[duplicate_idx],
        row[source_idx],
        start[source_idx],
    )
    return _SOURCE_CODEC.pack(row[duplicate_idx] >> SEGMENT_BITS, *columns)


def _merge_window_runs(parcels: pa.Table) -> pa.Table:
    """Merge windows that are consecutive in both the document and its source into maximal runs."""
    columns = _SOURCE_CODEC.unpack(parcels)
    order = np.argsort(columns[0] + columns[1])
    row, start, source, source_start = (column[order] for column in columns)
    indices = np.arange(len(row))
    run_starts, run_ends = run_bounds(
        change_mask(row, source, start - indices, source_start - indices)
    )
    lengths = (run_ends - run_starts).astype(np.int32)
    values = (
        row[run_starts],
        start[run_starts],
        lengths,
        source[run_starts],
        source_start[run_starts],
    )
    return pa.table(
        list(values), names=["row", "start", "windows", "source", "source_start"]
    )


def _remove_repeats(texts: pa.Array, repeats: pa.Array) -> pa.Array:
    """Remove the repeats from each text and return ``(n_words, n_removed, kept_text)`` structs."""
    results = []
    for block in iter_blocks(texts):
        words, block_repeats = Words(block), repeats[block.rows]
        start, length = (
            block_repeats.flatten().field(name).to_numpy()
            for name in ("start", "length")
        )
        repeat_starts = (
            np.repeat(words.bounds[:-1], block_repeats.value_lengths().to_numpy())
            + start
        )
        repeat_ends = np.zeros(len(words), np.int64)
        repeat_ends[repeat_starts] = repeat_starts + length
        removed_idx = np.flatnonzero(
            np.maximum.accumulate(repeat_ends) > np.arange(len(words))
        )

        bounds = np.searchsorted(removed_idx, words.bounds)
        next_word_starts = np.append(words.starts, len(block.data))[removed_idx + 1]
        ends = np.minimum(
            next_word_starts, np.repeat(block.bounds[1:], np.diff(bounds))
        )
        sizes = ends - words.starts[removed_idx]
        kept_bytes = np.delete(
            block.data, concat_ranges(words.starts[removed_idx], sizes)
        )
        offset_shifts = np.cumulative_sum(
            segment_sums(sizes, bounds), include_initial=True
        )
        fields = [
            words.counts,
            np.diff(bounds),
            binary_array(kept_bytes, block.bounds - offset_shifts),
        ]
        results.append(
            pa.StructArray.from_arrays(fields, ["n_words", "n_removed", "kept_text"])
        )
    return pa.concat_arrays(results)
