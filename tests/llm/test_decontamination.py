"""Test benchmark decontamination against brute-force edit distances between items and documents."""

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
from trackside.llm import decontamination, queries
from trackside.llm.alignment import find_closest_substring
from trackside.llm.blocks import TextBlock
from trackside.llm.cgk import MAX_REPETITIONS, estimate_repetitions
from trackside.llm.decontamination import (
    ItemIndex,
    Tolerance,
    drop_contaminated,
    find_contamination,
)


def edit_distances(pattern, text, anywhere=True):
    """Return the last row of the Levenshtein matrix: the distance for each end position in ``text``."""
    row = [0 if anywhere else end for end in range(len(text) + 1)]
    for i, pattern_symbol in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_symbol != text_symbol),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row


def make_benchmark_df(spark, items):
    return make_docs_df(spark, items).withColumnRenamed("doc_id", "item_id")


@settings(deadline=None, derandomize=True)
@given(
    st.lists(st.integers(0, 3), max_size=9), st.lists(st.integers(0, 3), max_size=20)
)
def test_closest_substring_has_minimum_edit_distance(pattern, text):
    edits, start, end = find_closest_substring(np.array(pattern), np.array(text))
    assert edits == min(edit_distances(pattern, text))
    assert edits == edit_distances(pattern, text[start:end], anywhere=False)[-1]


def test_repetitions_increase_with_edits_and_recall():
    cases = [(0, 0.9), (2, 0.9), (5, 0.9), (5, 0.99)]
    repetitions = [
        estimate_repetitions(32, edits, recall, 0) for edits, recall in cases
    ]
    assert repetitions[0] == 1 and repetitions == sorted(set(repetitions))


def test_warns_and_caps_repetitions_when_deletion_tolerance_is_too_high():
    with pytest.warns(UserWarning, match="12 deletions in 50 words"):
        assert estimate_repetitions(50, 12, 0.98, 0) == MAX_REPETITIONS


def test_meets_recall_target_at_max_distance_without_false_positives():
    rng = random.Random(6)
    items = [
        random_text(rng, rng.choice([rng.randint(7, 64)] * 5 + [150]))
        for _ in range(400)
    ]
    edit_budgets = [len(item.split()) * 15 // 100 for item in items]
    texts = [
        f"{random_text(rng, 9)} {apply_random_edits(rng, item, budget + (n % 4 == 0))} {random_text(rng, 9)}"
        for n, (item, budget) in enumerate(zip(items, edit_budgets, strict=True))
    ]
    index = ItemIndex(
        pa.table({"item_id": range(len(items)), "text": items}), Tolerance()
    )
    matches = index.search(TextBlock(pa.array(texts)))["matches"]
    actual = {
        (n, match[0], match[1])
        for n, doc_matches in enumerate(matches)
        for match in doc_matches
    }
    distances = [
        min(edit_distances(items[n].split(), texts[n].split())) for n in range(400)
    ]
    expected = {
        (n, n, edits) for n, edits in enumerate(distances) if edits <= edit_budgets[n]
    }
    assert (
        actual <= expected
        and len(actual) >= 0.98 * len(expected)
        and 280 < len(expected) < 380
    )


@pytest.mark.parametrize("lead_words", [0, 9])
@pytest.mark.parametrize("whole_budget", [False, True])
def test_finds_item_with_deleted_words_at_end_of_text(lead_words, whole_budget):
    rng = random.Random(8)
    items = [
        random_text(rng, num_words) for num_words in [*range(7, 65), 128, 150] * 10
    ]
    texts, expected = [], set()
    for n, item in enumerate(items):
        words = item.split()
        num_deletions = len(words) * 15 // 100 if whole_budget else 1
        for _ in range(num_deletions):
            del words[rng.randrange(len(words))]
        texts.append(" ".join([*map(str, range(lead_words)), *words]))
        expected.add((n, n, num_deletions))
    index = ItemIndex(
        pa.table({"item_id": range(len(items)), "text": items}), Tolerance()
    )
    matches = index.search(TextBlock(pa.array(texts)))["matches"]
    actual = {
        (n, match[0], match[1])
        for n, doc_matches in enumerate(matches)
        for match in doc_matches
    }
    assert actual <= expected and len(actual) >= 0.98 * len(expected)
    unbatched_matches = [
        index.search(TextBlock(pa.array([text])))["matches"][0] for text in texts[:60]
    ]
    assert unbatched_matches == matches[:60]


@pytest.mark.parametrize("block_bytes", [4 << 20, 300])
def test_handles_edge_case_documents_and_items_across_block_sizes(
    spark, monkeypatch, block_bytes
):
    monkeypatch.setattr(decontamination, "BENCHMARK_BLOCK_BYTES", block_bytes)
    rng = random.Random(7)
    question = "Où est la gare, s’il vous plaît? C'est tout droit"
    other_item = random_text(rng, 30)
    items = [
        (1, question),
        (1, question),
        (None, other_item),
        (3, None),
        (4, ""),
        (5, "one"),
    ]
    uppercase_question = question.upper().replace("’", "'").replace(" ", "\n ")
    contaminated_rows = [
        *[(1, f"é😀 {uppercase_question}! And again: {question}")] * 2,
        (None, f"{random_text(rng, 20_000)} {apply_random_edits(rng, other_item, 1)}"),
    ]
    clean_rows = [*edge_case_rows(), (2, question[:24]), (3, question[24:])]
    docs = make_docs_df(spark, contaminated_rows + clean_rows)
    benchmark = make_benchmark_df(spark, items)
    matches = find_contamination(docs, benchmark).collect()
    assert to_multiset(row[:4] for row in matches) == to_multiset(
        [(1, 1, 0, 12), (1, 1, 0, 12), (None, None, 1, 30)]
    )
    assert {
        contaminated_rows[0][1][row.start : row.end] for row in matches if row.doc_id
    } == {uppercase_question}
    assert to_multiset(drop_contaminated(docs, benchmark)) == to_multiset(
        make_docs_df(spark, clean_rows)
    )


def test_empty_tables_match_nothing(spark):
    rows = [(1, "one two three four five six")]
    assert (
        find_contamination(
            make_docs_df(spark, []), make_benchmark_df(spark, rows)
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            make_docs_df(spark, rows), make_benchmark_df(spark, [])
        ).count()
        == 1
    )


def test_rejects_invalid_tolerance():
    with pytest.raises(ValueError, match="edit_share"):
        Tolerance(edit_share=0.6)


def test_query_exact_matches_agree_with_substring_search(spark, sample_dir):
    items = read_docs(sample_dir, "benchmark", "item_id")
    expected = [
        (doc_id, item_id)
        for doc_id, text in read_docs(sample_dir)
        for item_id, item in items
        if item.lower() in text.lower()
    ]
    exact_matches_df = queries.benchmark_decontamination(spark, sample_dir).filter(
        "edits = 0"
    )
    assert expected and to_multiset(
        exact_matches_df.select("doc_id", "item_id")
    ) == to_multiset(expected)
