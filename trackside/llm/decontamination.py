"""Detect benchmark contamination in documents, including near matches with a few edited words.

The benchmark is indexed in blocks of bounded size, and each block is matched against all documents
without a shuffle. Item-sized windows are hashed with CGK (random walk) embeddings, whose sampled
bits select candidate items. Candidates are then verified by edit distance to the full item.

Texts are compared as word sequences, ignoring case and punctuation.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, octet_length

from trackside.llm.alignment import find_closest_substring
from trackside.llm.arrays import (
    InvertedIndex,
    change_mask,
    merge_spans,
    concat_ranges,
    rolling_hashes,
    run_bounds,
)
from trackside.llm.blocks import TextBlock, normalized_words, map_text_blocks
from trackside.llm.cgk import PAD_SYMBOL, CgkEmbeddings, estimate_repetitions
from trackside.llm.corpus import valid_utf8_text
from trackside.llm.shipping import shared
from trackside.llm.workspace import compute_scalar, saved
from trackside.operators.skew import salt

# Target size of each benchmark block that is indexed and broadcast.
BENCHMARK_BLOCK_BYTES = 4 << 20
# Item lengths are rounded down to one of these sizes. Longer items are split into parts.
WINDOW_SIZES = np.array([2, 3, 4, 5, 6, 8, 10, 13, 16, 20, 25, 32, 40, 50, 64])
_SIGNATURE_BATCH_SIZE = 1 << 14
_MATCHES_SCHEMA = "matches array<struct<item_id: long, edits: int, item_words: int, start: int, end: int>>"


@dataclass(frozen=True)
class Tolerance:
    """Fuzzy matching thresholds and target recall.

    Up to ``edit_share`` of an item's words may be substituted, deleted or inserted. Matches with
    that many random edits are found with probability at least ``recall``. Closer matches have
    higher recall, and exact matches are always found. Items shorter than ``min_words`` words are
    ignored because they are too short to indicate leakage.
    """

    edit_share: float = 0.15
    recall: float = 0.98
    min_words: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 <= self.edit_share < 0.5 and 0 < self.recall < 1 and self.min_words >= 2
        ):
            raise ValueError(
                "Needed: 0 <= edit_share < 0.5, 0 < recall < 1 and min_words >= 2"
            )


DEFAULT_TOLERANCE = Tolerance()


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, tolerance: Tolerance = DEFAULT_TOLERANCE
) -> DataFrame:
    """Return ``(doc_id, item_id, edits, item_words, start, end)`` per item found in a document.

    ``benchmark`` must have ``item_id`` and ``text`` columns. ``start`` and ``end`` are the character
    offsets of the closest match, or the first one on a tie. Clean documents produce no rows.

    Each document is searched independently and in full, so ids may be null and duplicate rows are
    reported separately. Benchmark rows are deduplicated. Null texts, empty texts and empty tables
    on either side produce no matches. Other columns are ignored.
    """
    match_dfs = [
        docs.select("doc_id", inline(matches))
        for matches in _iter_match_columns(benchmark, tolerance)
    ]
    return reduce(DataFrame.union, match_dfs)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, tolerance: Tolerance = DEFAULT_TOLERANCE
) -> DataFrame:
    """Return the rows with no ``find_contamination`` match, leaving their columns unchanged."""
    for block_idx, matches in enumerate(_iter_match_columns(benchmark, tolerance)):
        # Materialize between passes so that a worker holds only one benchmark block at a time.
        docs = (saved(docs) if block_idx else docs).filter(F.size(matches) == 0)
    return docs


def _iter_match_columns(benchmark: DataFrame, tolerance: Tolerance) -> Iterator[Column]:
    """Yield one array column per benchmark block, holding each document's matches in that block."""
    items = benchmark.select(col("item_id").cast("long"), valid_utf8_text()).toDF(
        "item_id", "text"
    )
    num_blocks = (
        compute_scalar(items, F.sum(octet_length("text") + 16)) // BENCHMARK_BLOCK_BYTES
        + 1
    )
    for block_idx in range(num_blocks):
        block_items = (
            items.filter(salt(items.columns, num_blocks) == block_idx)
            .distinct()
            .toArrow()
        )
        broadcast_index = shared(
            benchmark.sparkSession, ItemIndex(block_items, tolerance)
        )
        result = map_text_blocks(
            valid_utf8_text(),
            lambda block, index=broadcast_index: index.value.search(block),
            _MATCHES_SCHEMA,
        )
        yield result["matches"]


class _WindowSignatures:
    """Signature index for the item parts that share a window size."""

    def __init__(
        self,
        embeddings: CgkEmbeddings,
        max_edits: int,
        symbols: np.ndarray,
        starts: np.ndarray,
        pairs: np.ndarray,
    ) -> None:
        self._walks = embeddings
        self._edits = max_edits
        self._starts = starts
        self._signatures = InvertedIndex(embeddings.signatures(symbols, starts).ravel())
        self._pairs = InvertedIndex(np.unique(pairs))

    def collisions(
        self, symbols: np.ndarray, remaining: np.ndarray, pairs: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the start offsets of windows and item parts that share a signature.

        An edit breaks at most two word bigrams. A window with fewer indexed bigrams than this bound
        allows cannot match any part, so it is filtered out before embedding.

        A match may have deletions, so a window may overrun the end of its text by one word per edit.
        """
        size = self._walks.size
        repetitions = self._walks.repetitions
        cumulative_hits = np.zeros(len(symbols), np.int32)
        np.cumsum(self._pairs.may_hold(pairs), dtype=np.int32, out=cumulative_hits[1:])
        bigram_hits = cumulative_hits[size - 1 :] - cumulative_hits[: -(size - 1)]
        starts = np.flatnonzero(bigram_hits >= size - 1 - 2 * self._edits)
        starts = starts[remaining[starts] >= size - self._edits]
        batch_size = _SIGNATURE_BATCH_SIZE // repetitions
        for offset in range(0, len(starts), batch_size):
            batch_starts = starts[offset : offset + batch_size]
            window, part = self._signatures.matches(
                self._walks.signatures(symbols, batch_starts).ravel()
            )
            pairs = np.unique(
                window // repetitions * len(self._starts) + part // repetitions
            )
            window, part = np.divmod(pairs, len(self._starts))
            yield np.stack([batch_starts[window], self._starts[part]])


class ItemIndex:
    """Fuzzy search index over one block of benchmark items."""

    def __init__(self, items: pa.Table, tolerance: Tolerance) -> None:
        words = normalized_words(TextBlock(items["text"]))
        self._ids = items["item_id"].to_pylist()
        self._symbols = words.hashes()
        self._bounds = words.bounds
        self._budgets = (words.counts * tolerance.edit_share + 1e-9).astype(np.int64)
        pairs = rolling_hashes(self._symbols, 2)

        # By the pigeonhole principle, some part of an item has at most the average number of edits.
        part_counts = -(-words.counts // WINDOW_SIZES[-1]) * (
            words.counts >= tolerance.min_words
        )
        item_idx = np.repeat(np.arange(len(part_counts)), part_counts)
        lengths = words.counts[item_idx] // part_counts[item_idx]
        edits = self._budgets[item_idx] // part_counts[item_idx]
        starts = words.bounds[item_idx] + lengths * concat_ranges(
            np.zeros_like(part_counts), part_counts
        )
        sizes = WINDOW_SIZES[np.searchsorted(WINDOW_SIZES, lengths, "right") - 1]
        self._margin = int(edits.max(initial=0))
        self._classes = []
        for size in np.unique(sizes).tolist():
            size_mask = sizes == size
            max_edits = int(edits[size_mask].max())
            repetitions = estimate_repetitions(
                size, max_edits, tolerance.recall, tolerance.seed
            )
            embeddings = CgkEmbeddings(size, repetitions, tolerance.seed)
            part_pairs = pairs[concat_ranges(starts[size_mask], lengths[size_mask] - 1)]
            self._classes.append(
                _WindowSignatures(
                    embeddings, max_edits, self._symbols, starts[size_mask], part_pairs
                )
            )

    def search(self, block: TextBlock) -> dict[str, list[list[tuple]]]:
        """Return each text's matches: item id, edit distance, item word count and character span."""
        words = normalized_words(block)
        symbols = words.hashes()
        matches: list[list[tuple]] = [[] for _ in range(len(block))]
        texts, window_starts, part_starts = self._collisions(symbols, words.bounds)
        items = np.searchsorted(self._bounds, part_starts, "right") - 1
        order = np.lexsort([items, texts])
        texts = texts[order]
        items = items[order]
        offsets = (window_starts - part_starts)[order]
        for low, high in zip(*run_bounds(change_mask(texts, items)), strict=True):
            text_idx, item_idx = texts[low], items[low]
            pattern = self._symbols[self._bounds[item_idx] : self._bounds[item_idx + 1]]
            # A colliding window may start anywhere within one item length of the actual match.
            candidate_starts = offsets[low:high] + self._bounds[item_idx]
            search_spans = np.stack(
                [candidate_starts - len(pattern), candidate_starts + 2 * len(pattern)]
            )
            regions = merge_spans(
                *np.clip(
                    search_spans, words.bounds[text_idx], words.bounds[text_idx + 1]
                )
            )
            edits, match_start, match_end = min(
                _find_closest_in_span(pattern, symbols, *region)
                for region in zip(*regions, strict=True)
            )
            if edits <= self._budgets[item_idx]:
                span = words.character_span(text_idx, match_start, match_end)
                matches[text_idx].append(
                    (self._ids[item_idx], edits, len(pattern), *span)
                )
        return {"matches": matches}

    def _collisions(
        self, symbols: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the text index, window start and item part start of each signature collision.

        Texts are padded so that a text shorter than the item it matches still produces windows.
        """
        symbols = np.insert(symbols, np.repeat(bounds, self._margin), PAD_SYMBOL)
        bounds = bounds + self._margin * np.arange(len(bounds))
        ends = np.pad(np.repeat(bounds[1:], np.diff(bounds)), (0, self._margin))
        remaining = ends - np.arange(len(symbols))
        pairs = rolling_hashes(symbols, 2)
        collisions = [np.zeros((2, 0), np.int64)]
        for size_class in self._classes:
            collisions += size_class.collisions(symbols, remaining, pairs)
        window_starts, part_starts = np.hstack(collisions)
        texts = np.searchsorted(bounds, window_starts, "right") - 1
        return texts, window_starts - self._margin * (texts + 1), part_starts


def _find_closest_in_span(
    pattern: np.ndarray, symbols: np.ndarray, start: int, end: int
) -> tuple[int, int, int]:
    edits, match_start, match_end = find_closest_substring(pattern, symbols[start:end])
    return edits, start + match_start, start + match_end
