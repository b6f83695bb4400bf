"""Document quality rules evaluated to a failure bitmask, using only Spark SQL functions.

Scanning the text is the expensive step, so it happens once: ``evaluate_quality_rules`` records each
document's metrics and one bit per failed rule. Policies and ablations work from the bitmask, so
they can run on stored results without rereading the text.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    bit_and,
    bit_or,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from trackside.llm.corpus import WORD_PATTERN, with_struct_fields, let, text_or_empty

WINDOW_WORDS = 5

# Maps each rule to its failure condition. A rule's position determines its bit, and stored results
# depend on it: append new rules at the end, and never change an existing one.
RULES = {
    "too_short": "n_words < 10",
    "repeated_windows": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "100 * n_dup_lines > 40 * n_lines",
    "word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "few_letters": "2 * n_letters < word_chars",
    "shouting": "100 * n_capitals > 60 * n_letters",
    "insults": "n_insults >= 2 AND 200 * n_insults > n_words",
    "unfinished_lines": "2 * n_finished_lines < n_lines",
    "brief": "n_words < 50",
    "too_long": "n_words > 100000",
}

# Common English insults.
INSULTS = (
    "asshole bastard bitch clown cretin disgusting dumb dumbass fool idiot idiots imbecile jerk "
    "loser losers moron morons pathetic scum scumbag stupid trash vermin worthless"
).split()


def rule_bits(*rules: str) -> int:
    """Return the bitmask for the given rules."""
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of rules that a document must pass."""

    version: int
    mask: int

    def extended(self, *rules: str) -> QualityPolicy:
        """Return the next policy version, which also enforces ``rules``."""
        return QualityPolicy(self.version + 1, self.mask | rule_bits(*rules))

    def violations(self) -> Column:
        """Return the bitmask of enforced rules that a row fails."""
        return col("failed_rules").bitwiseAND(self.mask)

    def keeps(self) -> Column:
        """Return whether a row passes all enforced rules."""
        return self.violations() == 0


BASE_POLICY = QualityPolicy(1, rule_bits("too_short", "repeated_windows"))
STANDARD_POLICY = BASE_POLICY.extended(
    "symbols", "repeated_lines", "word_length", "few_letters", "shouting", "insults"
)
STRICT_POLICY = STANDARD_POLICY.extended("unfinished_lines", "brief", "too_long")


def evaluate_quality_rules(
    docs: DataFrame, insults: Sequence[str] = INSULTS
) -> DataFrame:
    """Add each document's quality metrics and a ``failed_rules`` bitmask.

    Each row is evaluated independently, so null ids, duplicate ids and duplicate rows are
    preserved. Null text is treated as empty: all metrics are 0 and it fails ``too_short``. Texts of
    any length are processed in full, in O(n log n) time. Input columns are preserved unless they
    share a name with an output column.
    """
    metrics_df = with_struct_fields(docs, _compute_metrics(text_or_empty(), insults))
    bits = [
        expr(condition).cast("long") * rule_bits(rule)
        for rule, condition in RULES.items()
    ]
    return metrics_df.withColumn(
        "failed_rules", reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    )


def apply_policy(
    quality_df: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add ``kept`` (whether the row passes the policy) and ``policy_version``."""
    return quality_df.withColumns(
        {"kept": policy.keeps(), "policy_version": lit(policy.version)}
    )


def rule_ablations(
    quality_df: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return one row per rule with the effect of toggling only that rule in the policy.

    ``n_decided`` and ``words_decided`` count the documents, and their words, that fail the rule but
    no other enforced rule. Disabling an ``enforced`` rule would keep them, and enabling an
    unenforced one would drop them. ``implied_rules`` is the bitmask of rules failed by all of the
    rule's ``n_failed`` documents, which helps identify redundant rules.
    """
    counts_by_mask = quality_df.groupBy("failed_rules").agg(
        count("*").alias("documents"), F.sum("n_words").alias("words")
    )

    def sum_if(column: str, condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col(column))), lit(0))

    def build_ablation(rule: str) -> Column:
        bit = rule_bits(rule)
        fails_rule = col("failed_rules").bitwiseAND(bit) != 0
        is_only_failure = fails_rule & (policy.violations().bitwiseAND(~bit) == 0)
        return struct(
            lit(rule).alias("rule"),
            lit(bool(policy.mask & bit)).alias("enforced"),
            sum_if("documents", fails_rule).alias("n_failed"),
            sum_if("documents", is_only_failure).alias("n_decided"),
            sum_if("words", is_only_failure).alias("words_decided"),
            bit_and(when(fails_rule, col("failed_rules"))).alias("implied_rules"),
        )

    return counts_by_mask.agg(array(*map(build_ablation, RULES)).alias("rules")).select(
        inline("rules")
    )


def compare_policies(
    quality_df: DataFrame, old: QualityPolicy, new: QualityPolicy
) -> DataFrame:
    """Aggregate document counts, word counts and violated rules by outcome under two policies."""
    outcome_cols = old.keeps().alias("kept_before"), new.keeps().alias("kept_after")
    return quality_df.groupBy(*outcome_cols).agg(
        count("*").alias("documents"),
        F.sum("n_words").alias("words"),
        bit_or(old.violations().bitwiseOR(new.violations())).alias("failed_rules"),
    )


def _compute_metrics(text: Column, insults: Sequence[str]) -> Column:
    def count_matches(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def is_insult(word: Column) -> Column:
        return lower(rtrim(word, lit(".,;:!?"))).isin(*insults)

    def build_metrics(words: Column, lines: Column, word_chars: Column) -> Column:
        metrics = {
            "n_words": size(words),
            "word_chars": word_chars,
            "n_symbols": count_matches("[#*$%&|<>]"),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_words_in_repeats(words),
            "n_lines": size(lines),
            "n_finished_lines": count_matches(r"""[.!?]["')]?[\x20\t\r]*+(?:\n|\z)"""),
            "n_letters": word_chars - count_matches(r"[^a-z\s\p{L}\p{M}]"),
            "n_capitals": count_matches(r"\p{Lu}"),
            "n_insults": size(F.filter(words, is_insult)),
        }
        return struct(
            *[value.cast("long").alias(name) for name, value in metrics.items()]
        )

    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    nonblank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def compute_from_words(words: Column) -> Column:
        word_chars = length(concat_ws("", words))
        return let(
            nonblank_lines,
            lambda lines: let(word_chars, lambda n: build_metrics(words, lines, n)),
        )

    return let(all_words, compute_from_words)


def _windows(words: Column, func: Callable[[list[Column], Column], Column]) -> Column:
    """Apply ``func`` to the words and start index of each sliding window.

    Words are fetched individually because a ``slice`` per window is many times more expensive.
    """
    n_windows = greatest(size(words) - (WINDOW_WORDS - 1), lit(0))

    def apply_to_window(first_word: Column, start: Column) -> Column:
        next_words = [get(words, start + offset) for offset in range(1, WINDOW_WORDS)]
        return func([first_word, *next_words], start)

    return transform(F.slice(words, 1, n_windows), apply_to_window)


def _count_words_in_repeats(words: Column) -> Column:
    """Count the words covered by windows that occur more than once.

    A hash check skips texts with no duplicates. For the rest, sorting makes equal windows adjacent.
    """

    def to_window_struct(ngram: list[Column], start: Column) -> Column:
        return struct(concat_ws(" ", *ngram).alias("window"), start.alias("start"))

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, idx: Column) -> Column:
            before, after = (
                get(sorted_windows, idx + offset)["window"] for offset in (-1, 1)
            )
            return (entry["window"] == before) | (entry["window"] == after)

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, idx: Column) -> Column:
            return least(start - get(starts, idx - 1), lit(WINDOW_WORDS))

        return aggregate(
            transform(starts, count_new_words), lit(0), lambda acc, x: acc + x
        )

    hashes = _windows(words, lambda ngram, _: xxhash64(*ngram))
    has_duplicates = size(array_distinct(hashes)) < size(words) - (WINDOW_WORDS - 1)
    starts = let(sort_array(_windows(words, to_window_struct)), find_duplicate_starts)
    return when(has_duplicates, let(starts, count_covered_words)).otherwise(0)
