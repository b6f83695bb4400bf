"""Near-duplicate detection with SimHash, based on the Hamming distance of 64-bit fingerprints.

Fingerprints are deduplicated before the search, then bucketed by their Golay keys. The Hamming
distance is verified within each bucket, and each task emits only a spanning forest of its edges.
There are no false negatives, so the groups are exactly the connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    greatest,
    isnull,
    least,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from trackside.llm.arrays import concat_ranges
from trackside.llm.blocks import TextBlock, Words, ascii_lower, map_text_blocks
from trackside.llm.corpus import digest, temp_column_name, text_bytes
from trackside.llm.golay import MAX_DISTANCE, fuzzy_keys
from trackside.llm.grouped import map_whole_groups
from trackside.llm.workspace import Workspace, saved
from trackside.operators.graphs import connected_components
from trackside.operators.skew import SkewAwareLookup, explode_salts, salt
from trackside.session import shuffle_partitions

SEED = 42
# Hot keys are salted into slices of about this size; each pair of slices is compared separately.
SLICE_FINGERPRINTS = 2048
_MAX_PENDING_EDGES = 1 << 18
_BYTE_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


def fingerprint(shingle_words: int = 3) -> Column:
    """Return the text's SimHash as a long: the bits set in over half of its XXH64 shingle hashes.

    ASCII letters are lowercased, and the words of a shingle are joined by a single space. A text
    with fewer than ``shingle_words`` words is one shingle. Null and blank texts have fingerprint 0.
    """
    compute = partial(_compute_fingerprints, shingle_words)
    return map_text_blocks(text_bytes(), compute, "fingerprint long")["fingerprint"]


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return ``(doc_id, digest, fingerprint, component_id, is_first)`` for each row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``.
    ``component_id`` is the smallest id in the connected component, and is null only if all its ids
    are null. ``is_first`` flags that document, with ties broken by the smallest text ``digest``.

    Null and blank texts form one group, and duplicate rows get identical results. Texts are hashed
    without truncation. Other columns are ignored.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must lie between 0 and {MAX_DISTANCE}")
    hash_cols = digest(text_bytes()).alias("digest"), fingerprint(shingle_words).alias(
        "node"
    )
    with Workspace(docs.sparkSession) as workspace:
        hashed_docs = workspace.save(docs.select("doc_id", *hash_cols))
        nodes = workspace.save(hashed_docs.select("node").distinct())
        components = connected_components(nodes, _build_edges(nodes, max_distance))
        hashed_docs = workspace.save(hashed_docs.join(components, "node"))
        rank = struct(isnull("doc_id").alias("last"), "doc_id", "digest")
        first_docs = workspace.save(
            hashed_docs.groupBy("component").agg(F.min(rank).alias("first"))
        )
        return saved(
            hashed_docs.join(first_docs, "component").select(
                "doc_id",
                "digest",
                col("node").alias("fingerprint"),
                col("first.doc_id").alias("component_id"),
                (rank == col("first")).alias("is_first"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Keep the first row of each group from ``near_duplicate_groups``, with its columns unchanged.

    If several rows have the same id and text, an arbitrary one is kept.
    """
    key_col = temp_column_name()
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    first_keys = (
        groups.filter("is_first")
        .select(struct("doc_id", "digest").alias(key_col))
        .distinct()
    )
    keyed_docs = docs.withColumn(
        key_col, struct("doc_id", digest(text_bytes()).alias("digest"))
    )
    return (
        keyed_docs.dropDuplicates([key_col])
        .join(first_keys, key_col, "left_semi")
        .drop(key_col)
    )


def _compute_fingerprints(
    shingle_words: int, block: TextBlock
) -> dict[str, np.ndarray]:
    words = Words(ascii_lower(block))
    word_lengths = words.ends - words.starts
    normalized = np.insert(
        words.block.data[words.inside], np.cumsum(word_lengths), ord(" ")
    ).tobytes()
    offsets = np.concatenate([[0], np.cumsum(word_lengths + 1)])

    counts = np.maximum(words.counts - (shingle_words - 1), words.counts > 0)
    starts = concat_ranges(words.bounds[:-1], counts)
    text_idx = np.repeat(np.arange(len(block)), counts)
    ends = np.minimum(starts + shingle_words, words.bounds[text_idx + 1])
    spans = zip(offsets[starts].tolist(), (offsets[ends] - 1).tolist(), strict=True)
    hashes = np.array(
        [xxh64_intdigest(normalized[start:end], SEED) for start, end in spans], "<u8"
    )

    # Derive bit counts from per-text histograms of byte values to avoid unpacking every hash.
    majority_bits = np.empty((len(block), 8), np.uint8)
    for byte_idx, values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        histogram = np.bincount(
            text_idx * 256 + values, minlength=256 * len(block)
        ).reshape(-1, 256)
        is_set = 2 * (histogram @ _BYTE_BITS) > counts[:, None]
        majority_bits[:, byte_idx] = np.packbits(is_set, bitorder="little")
    return {"fingerprint": majority_bits.view("<i8").ravel()}


def _build_edges(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Return enough ``(node, target)`` edges to connect all fingerprints within ``max_distance``."""
    # Fingerprints are small but explode into many keys, so Spark must not coalesce their partitions.
    repartitioned = nodes.repartition(shuffle_partitions(nodes.sparkSession), "node")
    keyed_nodes = repartitioned.mapInArrow(_explode_fuzzy_keys, "key long, node long")
    num_slices = ceil(count("*") / SLICE_FINGERPRINTS).alias("slices")
    hot_keys = SkewAwareLookup(
        keyed_nodes.groupBy("key").agg(num_slices).filter("slices > 1"), ["key"]
    )
    node_salt = salt(["key", "node"], col("slices"))
    other_salt = col("other")
    candidates = (
        hot_keys.join_to(keyed_nodes, "left")
        .fillna({"slices": 1})
        .withColumn("other", explode_salts(col("slices")))
        .select(
            xxhash64(
                "key", least(node_salt, other_salt), greatest(node_salt, other_salt)
            ),
            "node",
        )
        .toDF("meeting", "node")
    )
    verify_candidates = partial(_spanning_edges, max_distance)
    return map_whole_groups(
        candidates, "meeting", verify_candidates, "node long, target long"
    )


def _explode_fuzzy_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes = batch["node"].to_numpy()
        keys, node_idx = fuzzy_keys(nodes)
        yield pa.record_batch({"key": keys, "node": nodes[node_idx]})


def _spanning_edges(max_distance: int, table: pa.Table) -> Iterator[pa.RecordBatch]:
    """Compare all pairs in each bucket and link each node to the smallest node of its component."""
    bucket_ids = np.append(table["meeting"].to_numpy(), 0)
    fingerprints = table["node"].to_numpy()
    bucket_ids[-1] = ~bucket_ids[-2]
    nodes, node_idx = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    rows = np.arange(len(fingerprints))
    offset = 0
    pending_edges = []
    num_pending = 0
    while len(rows):
        offset += 1
        rows = rows[bucket_ids[rows] == bucket_ids[rows + offset]]
        distance = np.bitwise_count(
            (fingerprints[rows] ^ fingerprints[rows + offset]).view(np.uint64)
        )
        matches = rows[distance <= max_distance]
        pending_edges.append(node_idx[np.stack([matches, matches + offset])])
        num_pending += len(matches)
        if num_pending > _MAX_PENDING_EDGES or not len(rows):
            roots = _union_pairs(roots, np.hstack(pending_edges))
            pending_edges = []
            num_pending = 0
    has_parent = roots != np.arange(len(nodes))
    yield pa.record_batch(
        {"node": nodes[has_parent], "target": nodes[roots[has_parent]]}
    )


def _union_pairs(roots: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Union each pair in a fully path-compressed union-find forest and return the new roots."""
    while (pairs := pairs[:, roots[pairs[0]] != roots[pairs[1]]]).size:
        np.minimum.at(roots, roots[pairs].max(axis=0), roots[pairs].min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
