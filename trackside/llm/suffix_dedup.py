"""Exact substring deduplication with suffix arrays: remove every long byte string that repeats.

Merging each shard's suffix array with every other would be quadratic, so the data is partitioned
into independent pairs of shards:

1. Each window of ``min_bytes`` has an *anchor*, a substring determined only by the window's
   content. Equal windows have equal anchors, and a *run* of consecutive windows shares one.
2. One location of each anchor becomes its partition key, ``home``. Passages at that location form
   one shard, and the other passages with the same anchors form the paired shard. A run whose anchor
   is unique cannot be a duplicate and is not assigned to a shard.
3. A suffix array is built for both shards. The LCP arrays find duplicates within each shard, and a
   binary search finds duplicates between them. Both compare raw bytes rather than hashes.

A hot anchor, one that occurs in very many texts, would skew its partition. Its runs are instead
deduplicated and processed recursively with a longer anchor.

Repeated word sequences are found by the same steps, after encoding each word as a fixed-width
code.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    greatest,
    inline,
    lag,
    length,
    lit,
    monotonically_increasing_id,
    shiftleft,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from trackside.llm.arrays import (
    GOLDEN_RATIO_64,
    change_mask,
    mix64,
    chunk_ranges,
    run_bounds,
    sliding_argmin,
)
from trackside.llm.blocks import (
    TextBlock,
    Words,
    binary_array,
    iter_blocks,
    uint64_windows,
    map_text_blocks,
)
from trackside.llm.corpus import (
    with_struct_fields,
    digest,
    let,
    temp_column_name,
    text_bytes,
)
from trackside.llm.grouped import map_whole_groups
from trackside.llm.suffix_arrays import SuffixArrayShard
from trackside.llm.workspace import Workspace, saved

# An anchor with more runs than this is treated as a hot key.
CROWD = 256
# Bytes of one text per ``home`` key. Together with ``CROWD``, this bounds the size of a shard pair.
HOME_BYTES = 4096
# ``home`` groups are batched into shard pairs of about this size, so that they fit in CPU cache.
SHARD_BYTES = 512 << 10
_ANCHOR_BLOCK_BYTES = 64 << 10
# A repeat of more than fifty consecutive words counts as copied, regardless of its byte length.
PASSAGE_WORDS = 51
_CODE_BYTES = 4


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 400, min_words: int | None = None
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that occurs more than once in the corpus.

    All occurrences are removed, including repeats within one document. Substrings are matched
    against the original input and never cross document boundaries. Adds ``removed_spans`` (maximal
    UTF-8 byte ranges, as ``start`` and ``end``), ``kept_bytes`` (all other bytes) and ``kept_text``
    (the characters with no bytes removed).

    Setting ``min_words`` also adds ``strict_spans`` and ``strict_text``. These additionally remove
    every repeated sequence of that many words, regardless of spacing, along with the whitespace
    between any two such words. Words are compared by 32-bit hashes.

    Ids are not used, so they may be null or duplicated. A duplicate row counts as another
    occurrence of its text. Null text is treated as empty, and texts are searched without
    truncation. Other columns are preserved unless an output column has the same name.
    """
    if min_bytes < 16:
        raise ValueError("min_bytes must be 16 or more")
    if min_words is not None and min_words < 4:
        raise ValueError("min_words must be 4 or more")
    texts = docs.select(text_bytes().alias("data"))
    with Workspace(docs.sparkSession) as workspace:
        repeats = saved(_find_repeated_byte_spans(workspace, texts, min_bytes))

    key_col = temp_column_name()
    spans_col = temp_column_name()
    encoded_spans_col = temp_column_name()
    repeats = repeats.toDF(key_col, spans_col)
    if min_words:
        word_repeats = _find_repeated_word_spans(texts, min_words).toDF(
            key_col, encoded_spans_col
        )
        repeats = saved(repeats.join(word_repeats, key_col, "full"))
    # Force a sort-merge join: the spans grow with the corpus and must not be broadcast.
    joined = docs.withColumn(key_col, digest(text_bytes())).join(
        repeats.hint("merge"), key_col, "left"
    )
    removed_spans = coalesce(spans_col, array())
    output_cols = {
        "removed_spans": removed_spans,
        "kept_bytes": let(
            text_bytes(), lambda data: _remove_byte_spans(data, removed_spans)
        ).cast("binary"),
        "kept_text": _remove_text_spans(removed_spans),
    }
    if min_words:
        strict_spans = _merge_word_spans(removed_spans, col(encoded_spans_col)).alias(
            "strict_spans"
        )
        joined = with_struct_fields(joined, struct(strict_spans))
        output_cols["strict_text"] = _remove_text_spans(col("strict_spans"))
    return joined.withColumns(output_cols).drop(key_col, spans_col, encoded_spans_col)


def _find_repeated_byte_spans(
    workspace: Workspace, df: DataFrame, width: int
) -> DataFrame:
    """Return ``(digest, spans)`` for each distinct ``data`` with a repeat of ``width`` bytes."""
    anchor_widths = sorted({width // 2, width - width // 20, width})
    return _find_duplicate_spans(
        workspace, df.filter(length("data") >= width), width, anchor_widths
    )


def _find_repeated_word_spans(texts: DataFrame, words: int) -> DataFrame:
    """Like ``_find_repeated_byte_spans``, for ``words`` words. Spans index the encoded text."""
    codes = map_text_blocks(col("data"), _encode_words, "codes binary")["codes"]
    with Workspace(texts.sparkSession) as workspace:
        encoded = workspace.save(
            texts.select(digest("data").alias("text"), codes.alias("data"))
        )
        spans = workspace.save(
            _find_repeated_byte_spans(workspace, encoded, words * _CODE_BYTES)
        ).hint("merge")
        digest_lookup = encoded.select(
            "text", digest("data").alias("digest")
        ).distinct()
        return saved(
            digest_lookup.join(spans, "digest").select(
                col("text").alias("digest"), "spans"
            )
        )


def _encode_words(block: TextBlock) -> dict[str, pa.Array]:
    words = Words(block)
    return {
        "codes": binary_array(words.hashes().astype(f"<u{_CODE_BYTES}"), words.bounds)
    }


def _merge_word_spans(spans: Column, encoded_spans: Column) -> Column:
    """Merge ``spans`` with the byte ranges of words whose codes lie fully in ``encoded_spans``."""

    @arrow_udf("array<struct<start: long, end: long>>")
    def merge_spans_udf(
        texts: pa.Array, byte_spans: pa.Array, word_spans: pa.Array
    ) -> pa.Array:
        rows = zip(
            texts.to_pylist(),
            byte_spans.to_pylist(),
            word_spans.to_pylist(),
            strict=True,
        )
        merged = [_merge_spans_in_text(*row) if row[0] else None for row in rows]
        return pa.array(
            merged, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
        )

    matched_text = when(encoded_spans.isNotNull(), text_bytes())
    return coalesce(merge_spans_udf(matched_text, spans, encoded_spans), spans)


def _merge_spans_in_text(
    text: bytes, spans: list[dict], encoded_spans: list[dict]
) -> list[dict]:
    words = Words(TextBlock(pa.array([text], pa.large_binary())))
    intervals = [(span["start"], span["end"]) for span in spans]
    for span in encoded_spans:
        start_word = ceil(span["start"] / _CODE_BYTES)
        end_word = span["end"] // _CODE_BYTES
        intervals.append((words.starts[start_word], words.ends[end_word - 1]))
    merged = []
    for start, end in sorted(intervals):
        if merged and start <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], end)
        else:
            merged.append({"start": start, "end": end})
    return merged


def _remove_text_spans(spans: Column) -> Column:
    """Return the text without any character that overlaps the sorted byte ``spans``."""
    return let(
        text_bytes(),
        lambda data: _remove_byte_spans(data, _align_spans_to_utf8(data, spans)),
    )


def _remove_byte_spans(data: Column, spans: Column) -> Column:
    """Return the bytes outside the sorted ``spans`` as a string."""
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], length(data))
    parts = zip_with(
        starts, ends, lambda start, end: substring(data, start + 1, end - start)
    )
    return concat_ws("", parts.cast("array<string>"))


def _align_spans_to_utf8(data: Column, spans: Column) -> Column:
    """Expand the spans to UTF-8 character boundaries."""

    def find_boundary(offset: Column, direction: int) -> Column:
        def is_continuation_byte(steps: int) -> Column:
            return substring(data, offset + steps * direction + 1, 1).between(
                b"\x80", b"\xbf"
            )

        steps = coalesce(
            *[when(~is_continuation_byte(steps), steps) for steps in range(3)], lit(3)
        )
        return greatest(offset + steps * direction, lit(0))

    def expand_span(span: Column) -> Column:
        start = find_boundary(span["start"], -1)
        end = find_boundary(span["end"], 1)
        return struct(start.alias("start"), end.alias("end"))

    return transform(spans, expand_span)


def _find_duplicate_spans(
    workspace: Workspace, df: DataFrame, width: int, anchor_widths: Sequence[int]
) -> DataFrame:
    """Return ``(digest, spans)`` for each distinct ``data`` that contains duplicate windows."""
    anchor_width, *longer_widths = anchor_widths
    distinct = df.groupBy("data").agg(count("*").alias("copies"))
    metadata = {"digest": digest("data"), "size": length("data").cast("long")}
    strings = workspace.save(
        distinct.withColumns({"string": monotonically_increasing_id(), **metadata})
    )
    passages = workspace.save(
        _passages(
            strings, _assign_shards(workspace, strings, width, anchor_width), width
        )
    )

    assigned_passages = passages.filter("home IS NOT NULL")
    spans = map_whole_groups(
        assigned_passages,
        "home",
        partial(_find_spans_in_shards, width),
        "string long, start long, end long",
    )
    spans = spans.union(strings.filter("copies > 1").select("string", lit(0), "size"))
    hot_passages = passages.filter("home IS NULL")
    if not longer_widths:
        # The anchor is the whole window, so these windows are known duplicates.
        spans = spans.union(
            hot_passages.select("string", "start", col("start") + length("data"))
        )
    elif not hot_passages.isEmpty():
        hot_spans = workspace.save(
            _find_duplicate_spans(workspace, hot_passages, width, longer_widths)
        )
        passage_offsets = hot_passages.select(
            "string", col("start").alias("base"), digest("data")
        )
        joined = passage_offsets.toDF("string", "base", "digest").join(
            hot_spans, "digest"
        )
        relative_spans = joined.select("string", "base", inline("spans"))
        spans = spans.union(
            relative_spans.selectExpr("string", "base + start", "base + end")
        )

    spans_with_digest = _merge_spans(spans).join(
        strings.select("string", "digest"), "string"
    )
    return spans_with_digest.select("digest", "spans")


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Return ``(string, spans)``, with spans sorted and overlapping or adjacent ones merged."""
    window_spec = Window.partitionBy("string").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("run", count_if(col("start") > prev_max_end).over(window_spec))
        .groupBy("string", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("string")
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )


def _assign_shards(
    workspace: Workspace, strings: DataFrame, width: int, anchor_width: int
) -> DataFrame:
    """Return runs with a repeated anchor and their ``home`` key, which is null for hot anchors."""
    schema = "string long, first int, last int, anchor long, twice boolean"
    find_runs = partial(_find_anchor_runs, width, anchor_width)
    if anchor_width == width:
        find_runs = partial(_deduplicate_windows, width)
    runs = workspace.save(
        strings.select("string", "data").mapInArrow(find_runs, schema)
    )
    # Locations sort by hashed string id, so all anchors of a long repeat map to the same string.
    chunk_idx = (col("first") / HOME_BYTES).cast("long")
    location = shiftleft(xxhash64("string"), 20).bitwiseOR(chunk_idx)
    is_shared = ((count("*") > 1) | bool_or("twice")).alias("shared")
    shard_key = when(count("*") <= CROWD, F.min(location)).alias("home")
    anchors = (
        runs.filter("anchor IS NOT NULL").groupBy("anchor").agg(is_shared, shard_key)
    )
    shard_keys = workspace.save(anchors.filter("shared").select("anchor", "home"))
    is_local = (location == col("home")).alias("at_home")
    assignments = runs.join(shard_keys, "anchor").select(
        "string", "first", "last", "home", is_local
    )
    known_duplicates = runs.filter("anchor IS NULL").select("string", "first", "last")
    return assignments.unionByName(known_duplicates, allowMissingColumns=True)


def _find_anchor_runs(
    width: int, anchor_width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield runs of windows that share an anchor, with their ``first`` and ``last`` start offsets.

    An anchor starts at the minimizer, the eight bytes with the smallest hash. ``twice`` flags an
    anchor that repeats within a run. Periodic text has a single anchor throughout and is split into
    runs of about ``HOME_BYTES``.
    """
    for batch in batches:
        for block in iter_blocks(batch["data"], _ANCHOR_BLOCK_BYTES):
            u64_windows = uint64_windows(block.data)
            minimizers = sliding_argmin(
                (u64_windows + GOLDEN_RATIO_64) * GOLDEN_RATIO_64,
                width - anchor_width + 1,
            )
            is_run_start = change_mask(minimizers)
            is_run_start[block.bounds[:-1]] = True
            first, run_ends = run_bounds(is_run_start)
            text_idx = np.searchsorted(block.bounds, first, "right") - 1
            last = np.minimum(
                run_ends - 1, block.bounds.take(text_idx + 1, mode="clip") - width
            )
            first, last, text_idx = (
                column[first <= last] for column in (first, last, text_idx)
            )

            anchors = _hash_windows(u64_windows, minimizers[first], anchor_width)
            first, last = first - block.bounds[text_idx], last - block.bounds[text_idx]
            low, high = run_bounds(change_mask(text_idx, anchors, first // HOME_BYTES))
            columns = {
                "string": batch["string"][block.rows].take(text_idx[low]),
                "first": first[low].astype(np.int32),
                "last": last[high - 1].astype(np.int32),
                "anchor": anchors[low],
                "twice": high - low > 1,
            }
            yield pa.record_batch(columns)


def _deduplicate_windows(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Like ``_find_anchor_runs``, for the case where each window is its own anchor.

    Emitting a row per window would be too expensive, so each block is first deduplicated locally as
    a shard. Runs that repeat within it are known duplicates and get a null anchor. One
    representative of each distinct window is emitted for global matching.
    """
    for batch in batches:
        for block in iter_blocks(batch["data"], SHARD_BYTES):
            shard = SuffixArrayShard(block, width)
            passage_idx, starts, window_counts = shard.repeated_runs()
            text_idx = np.searchsorted(block.bounds, shard.examples, "right") - 1
            offsets = shard.examples - block.bounds[text_idx]
            anchors = pa.array(
                _hash_windows(uint64_windows(block.data), shard.examples, width)
            )
            columns = {
                "string": batch["string"][block.rows].take(
                    np.append(passage_idx, text_idx)
                ),
                "first": np.append(starts, offsets).astype(np.int32),
                "last": np.append(starts + window_counts - 1, offsets).astype(np.int32),
                "anchor": pa.concat_arrays(
                    [pa.nulls(len(passage_idx), pa.int64()), anchors]
                ),
                "twice": np.zeros(len(passage_idx) + len(text_idx), bool),
            }
            yield pa.record_batch(columns)


def _hash_windows(
    u64_windows: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for offset in [*range(0, width - 8, 8), width - 8]:
        hashes = (hashes ^ u64_windows[starts + offset]) * GOLDEN_RATIO_64
        hashes ^= hashes >> np.uint64(32)
    return mix64(hashes).view(np.int64)


def _passages(strings: DataFrame, assignments: DataFrame, width: int) -> DataFrame:
    """Extract the bytes of each run, merging adjacent runs with the same ``home`` into a passage."""
    window_spec = Window.partitionBy("string").orderBy("first")
    extends_previous = (lag("last").over(window_spec) + 1 == col("first")) & (
        lag("home").over(window_spec) == col("home")
    )
    passage_id = count_if(~coalesce(extends_previous, lit(False))).over(window_spec)
    extent_cols = F.min("first").alias("start"), (
        F.max("last") - F.min("first") + width
    ).alias("size")
    extents = (
        assignments.withColumn("passage", passage_id)
        .groupBy("string", "passage", "home")
        .agg(bool_or("at_home").alias("at_home"), *extent_cols)
        .groupBy("string")
        .agg(collect_list(struct("home", "at_home", "start", "size")).alias("extents"))
    )

    def extract_passages(data: Column) -> Column:
        return transform(
            "extents",
            lambda extent: extent.withField(
                "data", substring(data, extent["start"] + 1, extent["size"])
            ),
        )

    joined = strings.select("string", "data").join(extents, "string")
    return joined.select("string", inline(let(col("data"), extract_passages))).drop(
        "size"
    )


def _find_spans_in_shards(width: int, passages: pa.Table) -> Iterator[pa.RecordBatch]:
    """Yield the spans of duplicate windows. ``passages`` must contain complete ``home`` groups."""
    group_bounds = np.append(
        np.flatnonzero(change_mask(passages["home"].to_numpy())), len(passages)
    )
    for low, high in chunk_ranges(
        TextBlock(passages["data"]).bounds[group_bounds], SHARD_BYTES
    ):
        chunk = passages[group_bounds[low] : group_bounds[high]]
        is_local = chunk["at_home"].to_numpy()
        tables = [
            table
            for table in (chunk.filter(is_local), chunk.filter(~is_local))
            if len(table)
        ]
        shards = [SuffixArrayShard(TextBlock(table["data"]), width) for table in tables]
        for other_shard in shards[1:]:
            shards[0].merge(other_shard)
        for table, shard in zip(tables, shards, strict=True):
            passage_idx, starts, window_counts = shard.repeated_runs()
            starts = starts + table["start"].to_numpy()[passage_idx]
            string_ids = table["string"].to_numpy()[passage_idx]
            ends = starts + window_counts - 1 + width
            yield pa.record_batch({"string": string_ids, "start": starts, "end": ends})
