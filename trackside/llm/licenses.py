"""Detect license texts and notices in documents.

Winnowing reduces each template to a few fingerprints, which are stored in an inverted index.
Fingerprint hits on nearby diagonals (document position minus template position) identify a
candidate, and a banded alignment around those diagonals measures the template's coverage.

Texts are compared as word sequences, ignoring case and punctuation.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    col,
    lit,
    sort_array,
    try_element_at,
)

from trackside.llm.alignment import MAX_PATTERN_SYMBOLS, banded_alignments
from trackside.llm.arrays import (
    InvertedIndex,
    change_mask,
    rolling_hashes,
    run_bounds,
    sliding_argmin,
)
from trackside.llm.blocks import TextBlock, normalized_words, map_text_blocks
from trackside.llm.corpus import with_struct_fields, valid_utf8_text
from trackside.llm.license_templates import CATEGORIES, TEMPLATES, Template
from trackside.llm.shipping import shared

NGRAM_WORDS = 3
# Each window of this many n-grams has a fingerprint, so six consecutive template words always hit.
WINNOW_GRAMS = 4
# Maximum distance, in words, that an alignment may drift from its seed fingerprints.
BAND_WORDS = 16
MAX_TEMPLATE_BYTES = 16 << 20
_DIAGONAL_BATCH_SIZE = 4096
_MATCHES_SCHEMA = (
    "license_matches array<struct<"
    "license: string, category: string, coverage: double, start: int, end: int>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Add ``license_matches``, their distinct ``licenses``, and the strictest ``license_category``.

    A match contains at least ``min_coverage`` of a template's words, in order, between the
    character offsets ``start`` and ``end``. Overlapping matches are resolved by highest alignment
    score, with ties broken by highest coverage, earliest position, then template order.

    Each row is scanned independently and in full, so null ids, duplicate ids and duplicate rows
    are preserved. Null or empty text yields no matches and a null category. Input columns are
    preserved unless they share a name with an output column.
    """
    if sum(len(template.text.encode()) for template in templates) > MAX_TEMPLATE_BYTES:
        raise ValueError(
            f"Scan for at most {MAX_TEMPLATE_BYTES} bytes of templates at a time"
        )
    index = shared(docs.sparkSession, TemplateIndex(templates, min_coverage))
    scan_result = map_text_blocks(
        valid_utf8_text(), lambda block: index.value.scan(block), _MATCHES_SCHEMA
    )
    matches = col("license_matches")
    matched_categories = array_intersect(lit(list(CATEGORIES)), matches["category"])
    summary_cols = {
        "licenses": sort_array(array_distinct(matches["license"])),
        "license_category": try_element_at(matched_categories, lit(-1)),
    }
    return with_struct_fields(docs, scan_result).withColumns(summary_cols)


def winnow(ngram_hashes: np.ndarray) -> np.ndarray:
    """Return a template's fingerprint positions. Short templates keep more or all n-grams."""
    return np.unique(
        sliding_argmin(ngram_hashes, min(max(len(ngram_hashes) // 8, 1), WINNOW_GRAMS))
    )


def _symbols(text: str) -> np.ndarray:
    return normalized_words(TextBlock(pa.array([text]))).hashes()


class _Match(NamedTuple):
    score: int
    coverage: float
    start: int
    end: int
    template: int


class TemplateIndex:
    """Tokenized license templates with an inverted index of their fingerprints."""

    def __init__(self, templates: Sequence[Template], min_coverage: float) -> None:
        self._names = [(template.license, template.category) for template in templates]
        self._patterns = [_symbols(template.text) for template in templates]
        self._marks = [set(_symbols(template.marks).tolist()) for template in templates]
        self._min_coverage = min_coverage
        lengths = [len(pattern) for pattern in self._patterns]
        if (
            not lengths
            or min(lengths) < NGRAM_WORDS
            or max(lengths) > MAX_PATTERN_SYMBOLS
        ):
            raise ValueError(
                f"Give templates of {NGRAM_WORDS} to {MAX_PATTERN_SYMBOLS} words"
            )

        ngram_hashes = [
            rolling_hashes(pattern, NGRAM_WORDS) for pattern in self._patterns
        ]
        positions = [winnow(hashes) for hashes in ngram_hashes]
        counts = np.array([len(template_positions) for template_positions in positions])
        self._postings = InvertedIndex(
            np.concatenate(list(map(np.take, ngram_hashes, positions)))
        )
        self._places = np.concatenate(positions)
        self._templates = np.repeat(np.arange(len(templates)), counts)
        # A candidate needs half of the fingerprints expected to match at the minimum coverage.
        self._needed = counts * (1 - NGRAM_WORDS * (1 - min_coverage)) / 2

    def scan(self, block: TextBlock) -> dict[str, list[list[tuple]]]:
        """Return each text's matches by position: license, category, coverage, character span."""
        words = normalized_words(block)
        symbols = words.hashes()
        raw_matches: list[set[_Match]] = [set() for _ in range(len(block))]
        for text_idx, template_idx, min_diag, max_diag in self._candidates(
            symbols, words.bounds
        ):
            text_symbols = symbols[words.bounds[text_idx] : words.bounds[text_idx + 1]]
            for start in range(min_diag, max_diag + 1, _DIAGONAL_BATCH_SIZE):
                band = (
                    start - BAND_WORDS,
                    min(start + _DIAGONAL_BATCH_SIZE, max_diag) + BAND_WORDS,
                )
                raw_matches[text_idx].update(
                    self._aligned(template_idx, text_symbols, *band)
                )

        def to_record(text_idx: int, match: _Match) -> tuple:
            offset = words.bounds[text_idx]
            span = words.character_span(
                text_idx, offset + match.start, offset + match.end
            )
            return *self._names[match.template], match.coverage, *span

        selected = map(_drop_overlapping_matches, raw_matches)
        matches = [
            [to_record(i, match) for match in group] for i, group in enumerate(selected)
        ]
        return {"license_matches": matches}

    def _candidates(self, symbols: np.ndarray, bounds: np.ndarray) -> list[list[int]]:
        """Return the text index, template index, and min and max diagonal of each hit cluster."""
        position, posting = self._postings.matches(rolling_hashes(symbols, NGRAM_WORDS))
        text_idx = np.searchsorted(bounds, position, "right") - 1
        diagonal = position - bounds[text_idx] - self._places[posting]
        hits = np.stack([diagonal, self._templates[posting], text_idx])
        diagonal, template_idx, text_idx = hits[:, np.lexsort(hits)]
        is_cluster_start = change_mask(text_idx, template_idx)
        is_cluster_start[1:] |= np.diff(diagonal) > BAND_WORDS
        starts, ends = run_bounds(is_cluster_start)
        clusters = np.stack(
            [
                text_idx[starts],
                template_idx[starts],
                diagonal[starts],
                diagonal[ends - 1],
            ]
        )
        return clusters.T[
            ends - starts >= np.floor(self._needed[template_idx[starts]])
        ].tolist()

    def _aligned(
        self, template_idx: int, symbols: np.ndarray, min_diag: int, max_diag: int
    ) -> Iterator[_Match]:
        pattern = self._patterns[template_idx]
        alignments = banded_alignments(pattern, symbols, min_diag, max_diag)
        meets_coverage = alignments.matched / len(pattern) >= self._min_coverage
        for score, matched, start, end in (
            np.stack(alignments).T[meets_coverage].tolist()
        ):
            if self._marks[template_idx].issubset(symbols[start:end].tolist()):
                yield _Match(score, matched / len(pattern), start, end, template_idx)


def _drop_overlapping_matches(matches: set[_Match]) -> list[_Match]:
    selected: list[_Match] = []
    for match in sorted(matches, key=lambda m: (-m.score, -m.coverage, *m[2:])):
        insert_idx = bisect(selected, match.start, key=lambda m: m.end)
        if insert_idx == len(selected) or match.end <= selected[insert_idx].start:
            selected.insert(insert_idx, match)
    return selected
