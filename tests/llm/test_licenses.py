"""Test license scanning on injected notices, and banded alignment against full Smith-Waterman."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    to_multiset,
    apply_random_edits,
    make_docs_df,
    edge_case_rows,
    random_text,
    read_docs,
)
from trackside.llm import queries
from trackside.llm.alignment import banded_alignments
from trackside.llm.blocks import TextBlock
from trackside.llm.license_templates import BSD_3, MIT, TEMPLATES, Template
from trackside.llm.licenses import WINNOW_GRAMS, TemplateIndex, scan_licenses, winnow

SYMBOLS = st.lists(st.integers(0, 3), min_size=1, max_size=14)


def scan(*texts):
    return TemplateIndex(TEMPLATES, 0.8).scan(TextBlock(pa.array(texts)))[
        "license_matches"
    ]


def best_local_score(pattern, text):
    row, best_score = [0] * (len(text) + 1), 0
    for pattern_symbol in pattern:
        prev_row, row = row, [0]
        for j, text_symbol in enumerate(text):
            diagonal_score = prev_row[j] + (2 if pattern_symbol == text_symbol else -1)
            row.append(max(0, diagonal_score, prev_row[j + 1] - 1, row[-1] - 1))
        best_score = max(best_score, *row)
    return best_score


@settings(max_examples=200, deadline=None, derandomize=True)
@given(SYMBOLS, SYMBOLS)
def test_full_width_banded_alignment_matches_reference(pattern, text):
    alignments = banded_alignments(
        np.array(pattern), np.array(text), -len(pattern), len(text)
    )
    best_index = alignments.score.argmax()
    assert alignments.score[best_index] == best_local_score(pattern, text)
    if alignments.score[best_index]:
        span = text[alignments.start[best_index] : alignments.end[best_index]]
        assert alignments.score[best_index] == best_local_score(pattern, span)


def test_winnowing_bounds_gaps_and_drops_most_ngrams():
    positions = winnow(
        np.random.default_rng(0).integers(1 << 64, size=1000, dtype=np.uint64)
    )
    assert (
        np.diff([-1, *positions, 1000]).max() <= WINNOW_GRAMS and len(positions) < 500
    )


def test_each_template_matches_only_its_own_license():
    rng = random.Random(8)
    matches = scan(
        *[
            f"{random_text(rng, 20)}\n{template.text}\n{random_text(rng, 20)}"
            for template in TEMPLATES
        ]
    )
    assert [[match[:3] for match in doc_matches] for doc_matches in matches] == [
        [(template.license, template.category, 1.0)] for template in TEMPLATES
    ]


def test_reports_coverage_for_modified_licenses_and_ignores_truncated_license():
    commented_license = "/* " + BSD_3.replace(
        "the copyright holder", "Example Corp"
    ).replace("\n", "\n * ")
    bsd_matches, mit_matches, truncated_matches = scan(
        commented_license,
        apply_random_edits(random.Random(9), MIT, 8),
        MIT[: len(MIT) // 2],
    )
    assert [match[0] for match in bsd_matches + mit_matches] == [
        "BSD-3-Clause",
        "MIT",
    ] and not truncated_matches
    assert 0.95 < bsd_matches[0][2] < 1 and 0.85 < mit_matches[0][2] < 1


def test_ignores_unknown_licenses_and_notices_spanning_documents():
    texts = (
        "Released under the Foo License",
        "under the GNU General Public License, version 7",
    )
    assert scan(*texts, "It has all rights", "reserved seats") == [[], [], [], []]


def test_handles_edge_cases_and_reports_spans_and_strictest_category(spark):
    text = "Ü😀 released under the MIT license.\nLicensed under CC BY-NC 4.0. Fin"
    rows = [
        *edge_case_rows(),
        (1, text),
        (1, text),
        (2, "All rights reserved. " * 5000),
    ]
    result = scan_licenses(make_docs_df(spark, rows)).collect()
    assert to_multiset((row.doc_id, row.text) for row in result) == to_multiset(rows)
    for row in result:
        spans = [row.text[match.start : match.end] for match in row.license_matches]
        assert (row.licenses, row.license_category, spans) == {
            1: (["CC-BY-NC-4.0", "MIT"], "restricted", [text[3:33], text[35:62]]),
            2: (["All-Rights-Reserved"], "reserved", ["All rights reserved"] * 5000),
        }.get(row.doc_id, ([], None, []))


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_docs_df(spark, [])).collect() == []


def test_rejects_template_too_short_to_fingerprint():
    with pytest.raises(ValueError, match="templates of 3 to"):
        TemplateIndex([Template("X", "permissive", "two words")], 0.8)


def test_query_matches_substring_search_for_license_names(spark, sample_dir):
    license_phrases = {
        "All-Rights-Reserved": "all rights reserved",
        "Apache-2.0": "under the apache license, version 2.0",
        "CC-BY-NC-4.0": "under cc by-nc 4.0",
        "GPL-3.0": "under the gnu general public license, version 3",
        "MIT": "under the mit license",
    }
    expected = {
        doc_id: [
            name for name, phrase in license_phrases.items() if phrase in text.lower()
        ]
        for doc_id, text in read_docs(sample_dir)
    }
    licenses_df = queries.license_scans(spark, sample_dir).select("doc_id", "licenses")
    assert any(expected.values()) and dict(licenses_df.collect()) == expected
