"""Check that partitioning windows by hour preserves results, including at hour boundaries."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tests.building import (
    arrival,
    at,
    departure,
    history,
    messages,
    observation,
    values,
)
from trackside.functions.times import HOUR_S
from trackside.operators.ordering import with_overlapping_periods
from trackside.operators.pairing import pair_nearest
from trackside.operators.parsing import explode_board_entries
from trackside.reports.payloads import half_row_causes


def times_near_hour_boundaries(seed: int) -> list[int]:
    rng = random.Random(seed)
    return sorted(
        {rng.randrange(60) * HOUR_S + 10 * rng.randint(-14, 14) for _ in range(200)}
    )


def test_only_rows_within_boundary_overlap_are_replicated(spark):
    history_df = history(
        spark, *[observation(seconds) for seconds in (59, 60, 3539, 3540)]
    )
    periods_df = with_overlapping_periods(history_df, "timestamp", 60)
    assert values(periods_df.filter("is_copy"), "timestamp") == [(at(59),), (at(3540),)]
    assert periods_df.filter("NOT is_copy").count() == 4


@pytest.mark.parametrize("tolerance_s", [0, 60, 4000])
def test_pair_nearest_matches_across_hour_boundaries(spark, tolerance_s):
    arrivals = times_near_hour_boundaries(1)
    departures = times_near_hour_boundaries(2)
    expected = set()
    for arrival_s in arrivals:
        _, nearest_s = max(
            (-abs(departure_s - arrival_s), departure_s) for departure_s in departures
        )
        expected.add(
            (
                at(arrival_s),
                at(nearest_s) if abs(nearest_s - arrival_s) <= tolerance_s else None,
            )
        )
    matched = {departure_ts for _, departure_ts in expected}
    expected |= {
        (None, at(departure_s))
        for departure_s in departures
        if at(departure_s) not in matched
    }

    messages_df = messages(spark, *map(arrival, arrivals), *map(departure, departures))
    paired_df = pair_nearest(explode_board_entries(messages_df), tolerance_s)
    assert Counter(values(paired_df, "arrival_seen", "departure_seen")) == Counter(
        expected
    )


def test_half_row_causes_are_classified_across_hour_boundaries(spark):
    rng = random.Random(0)
    arrivals, departures = (
        [
            (event_s, rng.choice(["1", "2", None]))
            for event_s in times_near_hour_boundaries(seed) * 2
        ]
        for seed in (3, 4)
    )

    def classify_entry(event_s, platform, candidates):
        platforms = {
            other_platform
            for other_s, other_platform in candidates
            if other_s // 60 == event_s // 60
        }
        if platform and platform in platforms:
            return "paired"
        if platforms:
            return (
                "null_platform"
                if None in {platform, *platforms}
                else "platform_differs"
            )
        has_nearby_entry = any(
            abs(other_s - event_s) <= 60 for other_s, _ in candidates
        )
        return "minute_boundary" if has_nearby_entry else "no_counterpart"

    expected = Counter(
        ("arrival", classify_entry(*entry, departures)) for entry in arrivals
    )
    expected += Counter(
        ("departure", classify_entry(*entry, arrivals)) for entry in departures
    )
    boards = [arrival(event_s, platform=platform) for event_s, platform in arrivals]
    boards += [
        departure(event_s, platform=platform) for event_s, platform in departures
    ]
    actual = values(
        half_row_causes(messages(spark, *boards)), "direction", "cause", "entries"
    )
    assert actual == sorted(
        (*group_key, count) for group_key, count in expected.items()
    )
    assert len(actual) == 10
