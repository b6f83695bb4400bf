"""Test quality rules against a pure Python reference and at their thresholds."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql.functions import avg, col, expr

from tests.llm.corpora import (
    to_multiset,
    make_docs_df,
    edge_case_rows,
    random_text,
    read_docs,
    split_words,
)
from trackside.llm import quality, queries
from trackside.llm.quality import (
    BASE_POLICY,
    STANDARD_POLICY,
    STRICT_POLICY,
    evaluate_quality_rules,
    rule_bits,
)

METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def expected_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    repeat_counts = len(lines) - len(set(lines)), len(repeated_positions)
    return doc_id, len(words), sum(map(len, words)), n_symbols, *repeat_counts


def test_metrics_match_python_reference(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "b ", "\n", "#", " \r\n", "é\t"]
    rows = [
        (n, "".join(rng.choices(fragments, k=n))) for n in range(80)
    ] + edge_case_rows()
    quality_df = evaluate_quality_rules(make_docs_df(spark, rows))
    assert to_multiset(quality_df.select(METRIC_COLUMNS)) == to_multiset(
        expected_metrics(*row) for row in rows
    )
    assert to_multiset(quality_df.select("`a.b c`", "size").distinct()) == to_multiset(
        [("own", "own")]
    )


def test_detects_repeats_half_a_million_words_apart(spark):
    text = " ".join(["a b c d e f", *map(str, range(500_000)), "a b c d e f"])
    quality_df = evaluate_quality_rules(make_docs_df(spark, [(1, text)]))
    assert to_multiset(quality_df.select("n_words", "n_repeat_words")) == to_multiset(
        [(500_012, 12)]
    )


def test_each_rule_can_fail_independently(spark):
    rng = random.Random(2)
    clean_text = random_text(rng, 60) + "."
    # All texts are synthetic test data, including the abusive one.
    texts_by_rule = {
        "repeated_windows": f"{clean_text} {clean_text[:80]}.",
        "symbols": "####### " + clean_text,
        "repeated_lines": f"yes.\nyes.\nyes.\n{clean_text}",
        "word_length": " ".join(word * 5 for word in random_text(rng, 60).split())
        + ".",
        "few_letters": " ".join(str(n * 7919) for n in range(60)) + ".",
        "shouting": clean_text.upper(),
        "insults": f"You Idiot, you fool! {clean_text}",
        "unfinished_lines": clean_text[:-1],
        "brief": random_text(rng, 49) + ".",
        "too_long": random_text(rng, 100_001) + ".",
    }
    rows = list(enumerate([*texts_by_rule.values(), clean_text]))
    failed_rules_by_doc = dict(
        evaluate_quality_rules(make_docs_df(spark, rows))
        .select("doc_id", "failed_rules")
        .collect()
    )
    assert [failed_rules_by_doc[doc_id] for doc_id, _ in rows] == [
        *map(rule_bits, texts_by_rule),
        0,
    ]


def test_base_policy_boundary_values(spark):
    def make_text(n_words, n_repeats):
        return " ".join(
            ["a b c d e"] * n_repeats
            + [f"w{n}" for n in range(n_words - 5 * n_repeats)]
        )

    rows = list(
        enumerate(
            [
                make_text(9, 0),
                make_text(10, 0),
                make_text(50, 2),
                make_text(49, 2),
                None,
            ]
        )
    )
    result_df = quality.apply_policy(
        evaluate_quality_rules(make_docs_df(spark, rows)), BASE_POLICY
    )
    assert to_multiset(
        result_df.where("kept").select("doc_id", "policy_version")
    ) == to_multiset([(1, 1), (2, 1)])


def test_ablations_and_policy_comparison_use_bitmask_without_text(spark):
    symbols, shouting, brief = map(rule_bits, ["symbols", "shouting", "brief"])
    rows = [
        (0, 1),
        (symbols, 10),
        (symbols | brief, 20),
        (symbols | shouting, 40),
        (brief, 80),
    ]
    quality_df = spark.createDataFrame(rows, "failed_rules long, n_words long")
    ablations = {
        row[0]: row[1:]
        for row in quality.rule_ablations(quality_df, STANDARD_POLICY).collect()
    }
    assert ablations["symbols"] == (True, 3, 2, 30, symbols)
    assert ablations["shouting"] == (True, 1, 0, 0, symbols | shouting)
    assert ablations["brief"] == (False, 2, 1, 80, brief)
    assert ablations["too_long"] == (False, 0, 0, 0, None)
    assert to_multiset(
        quality.compare_policies(quality_df, STANDARD_POLICY, STRICT_POLICY)
    ) == to_multiset(
        [
            (True, True, 1, 1, 0),
            (True, False, 1, 80, brief),
            (False, False, 3, 70, symbols | shouting | brief),
        ]
    )


def test_empty_input_returns_no_rule_results(spark):
    quality_df = evaluate_quality_rules(make_docs_df(spark, []))
    assert quality_df.count() == 0
    assert {row.n_failed for row in quality.rule_ablations(quality_df).collect()} == {0}


def test_kept_filter_splits_text_once_without_python_udfs(spark, sample_dir):
    filtered_df = queries.quality_rules(spark, sample_dir).where("kept")
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("split(") == 1 and not re.search("Python|Arrow|Pandas", plan)


def test_query_matches_python_reference_and_labels(spark, sample_dir):
    result_df = queries.quality_rules(spark, sample_dir)
    assert to_multiset(result_df.select(METRIC_COLUMNS)) == to_multiset(
        expected_metrics(*row) for row in read_docs(sample_dir)
    )
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    labeled_df = result_df.where(~col("base_failed")).join(labels_df, "doc_id")
    pass_rates_df = labeled_df.groupBy(expr("quality = 1 AND toxic = 0")).agg(
        avg(col("kept").cast("int"))
    )
    pass_rates = dict(pass_rates_df.collect())
    assert pass_rates[True] > 0.98 and pass_rates[False] < 0.2
