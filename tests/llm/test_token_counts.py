"""Test prefix token counts against encoding each prefix separately."""

from __future__ import annotations

import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.pre_tokenizers import ByteLevel

from tests.llm.corpora import to_multiset, make_docs_df, edge_case_rows, read_docs
from trackside.llm import queries
from trackside.llm.blocks import TextBlock
from trackside.llm.token_counts import (
    PrefixCounter,
    count_tokens,
    tokens_in_prefix,
    truncate_to_budget,
    with_prefix_counts,
)
from trackside.llm.tokenizing import Encoder, load_tokenizer

FRAGMENTS = [
    *[
        "the",
        "Unbelievable",
        "aaaa",
        "ing",
        "s",
        "re",
        "ll",
        "'",
        "''",
        "'s",
        "'RE",
        ".",
        "!?",
    ],
    *["<", "|>", "<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "Жук", "ǅ", "ª"],
    *[
        " ",
        "\n",
        "\u00a0",
        "\u3000" * 20,
        "\x1c",
        "\x00",
        "12",
        "é",
        "e\u0301",
        "\u0323\u0301",
    ],
    *["İ", "ΟΔΟΣ", "日本語", "。", "\u1112\u1161\u11ab", "😀"],
]


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer()


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tools(request):
    tokenizer = load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], request.param))
    return tokenizer, PrefixCounter(tokenizer), Encoder(tokenizer)


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text())
)
def test_prefix_counts_match_encoding_each_prefix(tools, texts):
    tokenizer, counter, encoder = tools
    block = TextBlock(pa.array(texts, pa.string()))
    counts, offsets = counter.prefix_counts(block)
    for text, start, end in zip(texts, offsets[:-1], offsets[1:], strict=True):
        expected = [
            len(encode_text(tokenizer, text[:size])) for size in range(len(text) + 1)
        ]
        assert counts[start:end].tolist() == expected
    ids, _ = encoder.encode(block)
    assert ids.tolist() == [
        token_id for text in texts for token_id in encode_text(tokenizer, text)
    ]


def test_reports_total_and_truncated_counts_for_edge_case_rows(spark, tokenizer):
    rows = [
        *edge_case_rows(),
        (1, "e\u0301" * 1500),
        (2, "'" * 3000),
        (3, "a " * 40),
        (4, "a " * 41),
    ]
    result = count_tokens(make_docs_df(spark, rows), limit=40).collect()
    assert to_multiset((row.doc_id, row.text) for row in result) == to_multiset(rows)
    for row in result:
        text = row.text or ""
        assert (row.n_bytes, row.n_tokens) == (
            len(text.encode()),
            len(encode_text(tokenizer, text)),
        )
        assert row.over_limit == (row.n_tokens > 40)
        assert (
            len(encode_text(tokenizer, text[: row.fitting_chars]))
            == row.fitting_tokens
            <= 40
        )
        longer_prefix_sizes = range(
            row.fitting_chars + 1, min(row.fitting_chars + 30, len(text)) + 1
        )
        assert all(
            len(encode_text(tokenizer, text[:size])) > 40
            for size in longer_prefix_sizes
        )


def test_precomputed_counts_support_prefix_lookup_and_truncation(spark, tokenizer):
    text = "Internationalization matters, doesn't it?"
    counts = [len(encode_text(tokenizer, text[:size])) for size in range(len(text) + 1)]
    assert counts != sorted(counts)
    counts_df = with_prefix_counts(make_docs_df(spark, [(1, text), (2, None)])).orderBy(
        "doc_id"
    )
    result_df = counts_df.select(
        "prefix_tokens", *map(tokens_in_prefix, [9, 99]), truncate_to_budget(2)
    )
    max_prefix_size = max(size for size, count in enumerate(counts) if count <= 2)
    assert result_df.collect() == [
        (counts, counts[9], counts[-1], text[:max_prefix_size]),
        ([0], 0, 0, ""),
    ]


def test_empty_input_returns_no_counts(spark):
    assert count_tokens(make_docs_df(spark, [])).collect() == []


def test_rejects_tokenizer_that_merges_across_words(tmp_path):
    cross_word_tokenizer = load_tokenizer()
    cross_word_tokenizer.pre_tokenizer = ByteLevel(
        add_prefix_space=False, use_regex=False
    )
    cross_word_tokenizer.save(f"{tmp_path}/unsplit.json")
    with pytest.raises(ValueError, match="word by word"):
        load_tokenizer(f"{tmp_path}/unsplit.json")


def test_query_matches_tokenizer(spark, tokenizer, sample_dir):
    expected = [
        (doc_id, len(encode_text(tokenizer, text)))
        for doc_id, text in read_docs(sample_dir)
    ]
    assert to_multiset(
        queries.token_counts(spark, sample_dir).select("doc_id", "n_tokens")
    ) == to_multiset(expected)
