"""Compare time-range counts with a brute-force check of all pairs."""

from __future__ import annotations

import random

import pytest

from tests.building import at, values
from trackside.operators.range_counts import count_events_in_range


def make_events_df(spark, rows):
    timestamped_rows = [(key, at(seconds), value) for key, seconds, value in rows]
    return spark.createDataFrame(
        timestamped_rows, "key string, at timestamp, value int"
    )


@pytest.mark.parametrize(
    ("from_s", "to_s"), [(180, 900), (0, 0), (-50, 50), (0, 1000), (9, 3)]
)
def test_range_counts_match_brute_force(spark, from_s, to_s):
    rng = random.Random(to_s)
    pre_epoch_offset_s = -1_704_067_900

    def make_random_row():
        seconds = rng.choice([0, pre_epoch_offset_s]) + 5 * rng.randrange(300)
        return (
            rng.choice("aab"),
            seconds + rng.choice([0, 0, 1, 0.25]),
            rng.randrange(6),
        )

    queries = [make_random_row() for _ in range(400)]
    events = [make_random_row() for _ in range(900)]
    expected = []
    for key, query_s, threshold in set(queries):
        candidates = [
            (seconds - query_s, value)
            for event_key, seconds, value in events
            if event_key == key
        ]
        in_range = [
            value for offset_s, value in candidates if from_s <= offset_s <= to_s
        ]
        if in_range:
            expected.append(
                (
                    key,
                    at(query_s),
                    threshold,
                    len(in_range),
                    sum(value < threshold for value in in_range),
                )
            )
    counts_df = count_events_in_range(
        make_events_df(spark, queries),
        make_events_df(spark, events),
        ["key"],
        from_s,
        to_s,
    )
    assert values(counts_df) == sorted(expected)


def test_empty_events_return_no_rows(spark):
    assert count_events_in_range(
        make_events_df(spark, [("a", 0, 1)]), make_events_df(spark, []), ["key"], 0, 60
    ).isEmpty()
