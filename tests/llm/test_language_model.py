"""Test the n-gram model against a pure-Python reference implementation of Kneser-Ney smoothing."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from math import log10

import pytest

from tests.llm.corpora import (
    ascii_lower,
    to_multiset,
    make_docs_df,
    edge_case_rows,
    random_text,
    read_docs,
    split_words,
)
from trackside.llm import queries
from trackside.llm.language_model import LanguageModel, score_documents, train_model

START, END = "start token", "end token"


def tokenize(text):
    return [*split_words(ascii_lower(text)), END]


class ReferenceModel:
    def __init__(self, texts, order):
        self.order = order
        self.words = Counter(token for text in texts for token in tokenize(text))
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        self.kept = {}
        self.totals = Counter()
        self.freed = defaultdict(float)
        for _ in range(order):
            n, discounts = Counter(counts.values()), [0.5, 1, 1.5]
            if all(n[k] for k in (1, 2, 3, 4)):
                ratio = n[1] / (n[1] + 2 * n[2])
                estimates = [k - (k + 1) * ratio * n[k + 1] / n[k] for k in (1, 2, 3)]
                discounts = estimates if min(estimates) > 0 else discounts
            for ngram, count in counts.items():
                self.kept[ngram] = count - discounts[min(count, 3) - 1]
                self.totals[ngram[:-1]] += count
                self.freed[ngram[:-1]] += count - self.kept[ngram]
            counts = Counter(ngram[1:] for ngram in counts)

    def ngrams(self, text):
        padded = [START] * (self.order - 1) + tokenize(text)
        return [
            tuple(padded[i : i + self.order])
            for i in range(len(padded) - self.order + 1)
        ]

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.words) + 1)
        lower_order_prob = self.probability(ngram[1:])
        total = self.totals[ngram[:-1]]
        weight = self.kept.get(ngram, 0) + self.freed[ngram[:-1]] * lower_order_prob
        return weight / total if total else lower_order_prob

    def scores(self, text):
        counts = [self.words[token] for token in tokenize(text)]
        smoothed_total = self.words.total() + len(self.words) + 1
        base_score = sum(log10((count + 1) / smoothed_total) for count in counts)
        score = sum(log10(self.probability(ngram)) for ngram in self.ngrams(text))
        return len(counts), sum(count > 0 for count in counts), base_score, score


def extract_scores(row):
    return row.n_tokens, row.n_known, row.base_score, row.score


def generate_markov_texts(seed, count):
    """Yield texts in which each word depends on the previous word."""
    words = random_text(random.Random(0), 300).split()
    rng = random.Random(seed)
    for _ in range(count):
        word_indices = [0]
        for _ in range(rng.randint(0, 40)):
            word_indices.append(
                (word_indices[-1] * 7 + int(rng.paretovariate(0.8))) % len(words)
            )
        yield " ".join(words[i] for i in word_indices).capitalize()


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceModel(list(generate_markov_texts(1, 50)), 3)
    for context in [(START, START), ("never", "seen"), *list(model.totals)[:20]]:
        vocabulary = [*model.words, "unknown word"]
        assert sum(
            model.probability((*context, word)) for word in vocabulary
        ) == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 3, 5])
def test_reloaded_model_scores_match_reference(spark, tmp_path, order):
    training_rows = [*enumerate(generate_markov_texts(1, 300)), *edge_case_rows()]
    unseen_rows = list(enumerate(generate_markov_texts(2, 50), 5000))
    train_model(make_docs_df(spark, training_rows), order, str(tmp_path / "model"))
    model = LanguageModel.load(spark, str(tmp_path / "model"))
    rows = [*training_rows[250:], *unseen_rows, *edge_case_rows(seed=1)]
    result = score_documents(make_docs_df(spark, rows), model).collect()
    assert to_multiset((row.doc_id, row.text) for row in result) == to_multiset(rows)
    reference = ReferenceModel([text for _, text in training_rows], order)
    for row in result:
        assert extract_scores(row) == pytest.approx(
            reference.scores(row.text), rel=1e-9
        )
        assert log10(row.perplexity) == pytest.approx(-row.score / row.n_tokens)
    held_out = [row for row in result if (row.doc_id, row.text) in unseen_rows]
    gain = sum(row.score - row.base_score for row in held_out)
    assert order == 1 or gain > sum(row.n_tokens for row in held_out)


def test_model_trained_on_empty_corpus_has_no_known_tokens(spark):
    model = train_model(make_docs_df(spark, []), 3)
    assert score_documents(make_docs_df(spark, []), model).collect() == []
    assert extract_scores(
        score_documents(make_docs_df(spark, [(1, "a b")]), model).first()
    ) == (3, 0, 0, 0)


def test_rejects_non_empty_output_directory(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        train_model(make_docs_df(spark, []), 3, str(tmp_path))


def test_query_matches_reference_and_outperforms_baseline(spark, sample_dir):
    texts = dict(read_docs(sample_dir))
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2}
    reference = ReferenceModel(
        [text for doc_id, text in texts.items() if doc_id not in held_out], 3
    )
    result = queries.language_model_scores(spark, sample_dir).collect()
    assert {row.doc_id for row in result if row.held_out} == held_out and len(
        result
    ) == len(texts)
    assert {row.train_tokens for row in result} == {reference.words.total()}
    for row in result:
        assert extract_scores(row) == pytest.approx(
            reference.scores(texts[row.doc_id]), rel=1e-9
        )
    assert sum(row.score - row.base_score for row in result if row.held_out) > 0
