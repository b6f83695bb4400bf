"""Boundary tests for each report, using small inputs and hand-computed expected results."""

from __future__ import annotations

import json
from datetime import date

from tests.building import (
    START_S,
    arrival,
    at,
    make_board,
    departure,
    entry,
    make_df,
    history,
    messages,
    observation,
    values,
)
from trackside.functions.times import DAY_S, HOUR_S
from trackside.reports import (
    boards,
    journeys,
    payloads,
    platforms,
    polling,
    punctuality,
    stations,
    table_health,
    topic_health,
    traffic,
)
from trackside.reports.dashboard import monitoring_dashboard
from trackside.schemas import MESSAGE, POLL_RESPONSE, STATION_LIST


def day(day_of_month: int) -> date:
    return date(2024, 1, day_of_month)


def make_arrival(scheduled_s: int, delay: int | None = 0, **overrides: object) -> dict:
    """Build a single arrival observation, timestamped at its scheduled time."""
    return observation(scheduled_s, timearr=at(scheduled_s), delayarr=delay) | overrides


def make_departure(
    scheduled_s: int, delay: int | None = 0, **overrides: object
) -> dict:
    """Build a single departure observation, timestamped at its scheduled time."""
    return observation(scheduled_s, timedep=at(scheduled_s), delaydep=delay) | overrides


def make_platform_stop(
    vehicle: str, arrival_s: int, departure_s: int, **overrides: object
) -> dict:
    """Build an on-time stop at platform 1."""
    return (
        make_departure(departure_s)
        | make_arrival(arrival_s, vehicle=vehicle, platform="1")
        | overrides
    )


def attempts(spark, *row_overrides: dict):
    defaults = {
        "poller_id": 1,
        "cycle_no": 0,
        "station_id": "A",
        "direction": "arrival",
    }
    defaults |= {"requested_at": at(0), "elapsed_ms": 10, "status": 200, "body": "{}"}
    rows = [
        defaults | {"response_id": i} | overrides
        for i, overrides in enumerate(row_overrides)
    ]
    return make_df(spark, rows, POLL_RESPONSE)


def test_punctuality_uses_300_s_late_threshold_and_utc_boundaries(spark):
    superseded = make_arrival(DAY_S - 1, 900, timestamp=at(5))
    before_midnight = (
        superseded,
        make_arrival(DAY_S - 1, 299),
        make_arrival(DAY_S - 2, 300),
    )
    history_df = history(
        spark, *before_midnight, make_arrival(DAY_S), make_arrival(7, None)
    )
    assert values(punctuality.daily_punctuality(history_df)) == [
        (day(1), "ST.1", 2, 1, 599),
        (day(2), "ST.1", 1, 0, 0),
    ]
    assert values(punctuality.station_hourly_punctuality(history_df)) == [
        ("ST.1", "arrival", at(DAY_S - HOUR_S), 2, 1, 0.5, 299.5, 299, 300, 300),
        ("ST.1", "arrival", at(DAY_S), 1, 0, 1.0, 0.0, 0, 0, 0),
    ]


def test_most_delayed_trains_breaks_ties_by_id_and_keeps_earliest_arrival(spark):
    delays = [(10, 60, "B"), (20, 60, "B"), (30, 60, "A"), (40, 0, "C"), (50, 61, "D")]
    history_df = history(
        spark,
        *[
            make_arrival(time_s, delay, vehicle=train)
            for time_s, delay, train in delays
        ],
    )
    ranked = values(
        punctuality.most_delayed_trains(history_df), "rank_no", "vehicle", "timearr"
    )
    assert ranked == [(1, "D", at(50)), (2, "A", at(30)), (3, "B", at(10))]


def test_disruption_episode_allows_900_s_gaps_and_requires_three_arrivals(spark):
    history_df = history(
        spark, *[make_arrival(time_s, 300) for time_s in (0, 900, 1800, 2701, 2702)]
    )
    episodes = values(punctuality.disruption_episodes(history_df))
    assert episodes == [("ST.1", at(0), at(1800), 3, 1, 900, 300)]


def test_chronic_lateness_requires_three_consecutive_late_days(spark):
    delays = [300, 600, 300, 299, 300, 300]
    history_df = history(
        spark, *[make_arrival(n * DAY_S, delay) for n, delay in enumerate(delays)]
    )
    assert values(punctuality.chronic_late_trains(history_df)) == [
        ("TR.1", day(1), day(3), 3, 600, 400)
    ]


def test_dwell_report_includes_only_planned_dwells_from_0_to_3600_s(spark):
    valid_stops = make_platform_stop("A", 9, 9, delaydep=60), make_platform_stop(
        "B", 0, 3600, delayarr=20
    )
    history_df = history(
        spark,
        *valid_stops,
        make_platform_stop("C", 0, 3601),
        make_platform_stop("D", 9, 8),
    )
    dwell = values(punctuality.dwell_and_delay_gain(history_df))
    assert dwell == [("ST.1", 2, 1, 1, 1800, 1820, 20, 3580)]


def test_dashboard_includes_implausible_delays(spark):
    delays = [-601, -600, 1799, 1800, 21600, 21601, None]
    dashboard_df = monitoring_dashboard(
        history(spark, *[make_arrival(*timing) for timing in enumerate(delays)])
    )
    headline = dict(
        values(dashboard_df.filter("chart = 'headline'"), "metric", "value")
    )
    assert (headline["trains"], headline["late"], headline["implausible"]) == (6, 4, 2)
    bins_df = dashboard_df.filter("chart = 'delay_distribution' AND metric = 'trains'")
    assert values(bins_df, "label", "value") == [("00", 2), ("29", 1), ("30+", 3)]


def test_journeys_span_midnight_and_split_on_gaps_over_7200_s(spark):
    start, stop = DAY_S - 60, DAY_S + 7140
    first_leg = make_departure(start, None, id="A"), make_arrival(
        stop, 90, id="B"
    ) | make_departure(stop, 30, id="B")
    history_df = history(
        spark,
        *first_leg,
        make_arrival(stop + 9, 5, id="A"),
        make_departure(stop + 7210, None, id="A"),
    )
    assert values(journeys.train_journeys(history_df)) == [
        ("TR.1", at(start), at(stop + 9), ["A", "B", "A"], 4, None, 5, 90),
        ("TR.1", at(stop + 7210), at(stop + 7210), ["A"], 1, None, None, None),
    ]


def test_segment_is_timed_and_interpolated_over_half_open_interval(spark):
    origin = make_departure(0, 60, id="A", locationx=4.0, locationy=50.0)
    history_df = history(
        spark, origin, make_arrival(100, 80, id="B", locationx=6.0, locationy=51.0)
    )
    assert values(journeys.segment_performance(history_df)) == [
        ("A", "B", 1, 1, 100, 20, 120, 120)
    ]
    positions = values(
        journeys.train_positions(history_df), "minute_at", "locationx", "locationy"
    )
    assert positions == [(at(60), 4, 50), (at(120), 5, 50.5)]


def test_headways_flag_bunching_below_half_planned_gap_and_skip_gaps_over_an_hour(
    spark,
):
    times = [
        ("A", 0, 300),
        ("B", 600, 0),
        ("C", 1200, -301),
        ("D", 1100, 0),
        ("E", 4700, 0),
    ]
    times += [("F", 8301, 0)]
    departures = [
        make_departure(*timing, vehicle=train, iddep="Z") for train, *timing in times
    ]
    headways_df = traffic.headways(history(spark, *departures))
    assert values(
        headways_df, "vehicle", "actual_gap_s", "planned_gap_s", "bunched", "overtaken"
    ) == [
        ("B", 300, 600, False, False),
        ("C", 299, 600, True, False),
        ("D", 201, -100, False, True),
        ("E", 3600, 3600, False, False),
    ]


def test_connection_requires_different_train_departing_180_to_900_s_later(spark):
    times = [(179, 0), (180, 60), (239, 0), (900, 0), (901, 0), (500, None)]
    departures = [
        make_departure(time_s, delay, vehicle=f"T{time_s}") for time_s, delay in times
    ]
    history_df = history(spark, make_arrival(0, 60), make_departure(200), *departures)
    assert values(traffic.missed_connections(history_df)) == [
        (day(1), "ST.1", 3, 1, 1, 1 / 3)
    ]


def test_adjacent_platform_stops_do_not_conflict_and_occupancy_splits_by_hour(spark):
    valid_stops = (
        make_platform_stop("A", 0, 100),
        make_platform_stop("B", 100, 200),
        make_platform_stop("C", 199, 3660),
    )
    history_df = history(
        spark,
        *valid_stops,
        make_platform_stop("D", 0, 3601),
        make_platform_stop("E", 0, 99, platform="?"),
    )
    conflicts = values(platforms.platform_conflicts(history_df), "vehicle", "conflicts")
    assert conflicts == [("B", 1), ("C", 1)]
    assert values(platforms.platform_occupancy(history_df)) == [
        ("ST.1", "1", at(0), 3600, 3, 2),
        ("ST.1", "1", at(3600), 60, 1, 1),
    ]


def test_current_board_shows_latest_minute_ordered_by_expected_time(spark):
    entries = [
        (59, "GONE", 100, 0),
        (60, "B", 200, None),
        (61, "A", 140, 60),
        (119, "C", 199, 0),
    ]
    rows = [
        make_departure(*timing, timestamp=at(observed_s), vehicle=train)
        for observed_s, train, *timing in entries
    ]
    board_df = boards.current_board(history(spark, *rows, observation(70, vehicle="0")))
    assert values(board_df, "line_no", "vehicle") == [
        (1, "C"),
        (2, "A"),
        (3, "B"),
        (4, "0"),
    ]


def test_delay_and_platform_changes_ignore_unknown_values_and_formatting(spark):
    states = [(0, "3"), (None, "?"), (0, " 03"), (60, "2a")]
    observations = [
        make_departure(600, delay, timestamp=at(seconds), platform=label)
        for seconds, (delay, label) in enumerate(states)
    ]
    history_df = history(spark, *observations)
    delay_changes = values(
        boards.delay_changes(history_df), "previous_at", "changed_at", "change_s"
    )
    assert delay_changes == [(at(2), at(3), 60)]
    platform_changes = values(boards.platform_changes(history_df))
    assert platform_changes == [("ST.1", "TR.1", at(3), at(600), "3", "2A", 657)]
    assert values(boards.announced_delay_accuracy(history_df)) == [
        ("departure", minutes, 1, 1, -60, 60) for minutes in (9, 10)
    ]


def test_vanished_train_must_be_absent_after_60_s_and_120_s_before_departure(spark):
    departures = [
        make_departure(time_s, timestamp=at(0), vehicle=f"T{time_s}")
        for time_s in (180, 181)
    ]
    history_df = history(spark, *departures, observation(60), observation(61))
    assert values(boards.vanished_trains(history_df), "vehicle", "absent_at") == [
        ("T181", at(61))
    ]


def test_timetable_reports_handle_shift_across_midnight(spark):
    before_shift = [
        make_departure(n * DAY_S - 60, platform=label)
        for n, label in [(1, "5"), (2, "?"), (7, "4")]
    ]
    history_df = history(spark, *before_shift, make_departure(8 * DAY_S + 60))
    assert values(boards.timetable_changes(history_df), "service_date", "shift_s") == [
        (day(9), 120)
    ]
    assert [row[3:] for row in values(boards.observed_timetable(history_df))] == [
        ("00:01:00", 1, day(9), day(9), [2], None, None),
        ("23:59:00", 3, day(1), day(7), [1, 2, 7], "4", None),
    ]


def test_station_versions_use_daily_mode_and_directory_uses_latest_values(spark):
    names = [(0, "Old"), (1, "Old"), (2, "Odl"), (DAY_S, "Old"), (2 * DAY_S, "Old")]
    names += [(2 * DAY_S + 1, "New")]
    observations = [
        observation(time_s, name=name, locationx=4.0, locationy=50.0)
        for time_s, name in names
    ]
    history_df = history(
        spark,
        *observations,
        observation(3 * DAY_S, locationx=0.0, locationy=0.0, idarr="X"),
    )
    versions_df = stations.station_versions(history_df)
    assert values(versions_df, "version_no", "name", "valid_from", "valid_to") == [
        (1, "Old", day(1), day(3)),
        (2, "New", day(3), None),
    ]
    assert values(stations.station_directory(history_df)) == [
        ("ST.1", "New", 4, 50, True, 7),
        ("X", None, None, None, False, 1),
    ]


def test_history_quality_counts_values_just_outside_plausible_range(spark):
    delay_rows = [
        make_arrival(*timing) for timing in enumerate([-601, -600, 21600, 21601, None])
    ]
    future_rows = [
        make_arrival(DAY_S + 10, timestamp=at(observed_s)) for observed_s in (9, 10)
    ]
    report_df = table_health.history_quality(
        history(spark, *delay_rows, *future_rows, observation(20))
    )
    columns = (
        "observations",
        "half_rows",
        "no_times",
        "no_delay",
        "odd_delay",
        "odd_time",
    )
    assert values(report_df, *columns) == [(8, 7, 1, 1, 2, 1)]


def test_half_rows_are_classified_by_cause(spark):
    departures_by_cause = {
        "paired": departure(59),
        "platform_differs": departure(59, platform="4"),
        "null_platform": departure(59, platform=None),
        "minute_boundary": departure(60),
        "no_counterpart": departure(61),
    }
    cases = [
        (cause, doc)
        for cause, departure_doc in departures_by_cause.items()
        for doc in (arrival(0), departure_doc)
    ]
    messages_df = messages(
        spark, *[doc | {"stationinfo": {"id": cause}} for cause, doc in cases]
    )
    causes = values(payloads.half_row_causes(messages_df), "id", "cause", "entries")
    assert causes == sorted((cause, cause, 1) for cause, _ in cases)


def test_payload_reports_summarize_casts_flags_and_alerts(spark):
    delay_entries = [
        entry(delay=text) for text in ("7", "1.9", "x", "2147483648", None)
    ]
    alert_entry = entry(
        canceled="1", alerts={"alert": [{"header": "Works"}, {"description": "?"}]}
    )
    messages_df = messages(
        spark,
        make_board("arrival", 9, *delay_entries, alert_entry),
        arrival(8, isExtra="1"),
    )
    audit_df = payloads.cast_audit(messages_df).filter("field_name = 'delay'")
    assert values(audit_df, "verdict", "entries", "example") == [
        ("cut", 1, "1.9"),
        ("missing", 1, None),
        ("not_a_number", 1, "x"),
        ("ok", 3, "120"),
        ("out_of_range", 1, "2147483648"),
    ]
    assert values(payloads.cancellation_rates(messages_df)) == [
        ("ST.1", "arrival", 1, 1, 0, 0, 1)
    ]
    assert values(payloads.service_alerts(messages_df)) == [
        ("Works", "", 1, 1, 1, at(9), at(9))
    ]


def test_api_health_classifies_attempts_by_first_matching_failure(spark):
    successes = {"elapsed_ms": 30_000}, {"status": 299}
    timeouts = {"elapsed_ms": 30_001, "error": "reset"}, {"error": "timeout"}
    other_failures = (
        {"error": "reset", "status": 500},
        {"status": 300},
        {"status": 199},
        {"body": "null"},
    )
    health_df = polling.api_health(
        attempts(spark, *successes, *timeouts, *other_failures)
    )
    assert values(health_df) == [(0, "arrival", 8, 2, 1, 2, 1, 2, 10, 30_000)]


def test_coverage_and_outages_span_all_poll_cycles(spark):
    complete_cycle = {"cycle_no": 2}, {"cycle_no": 2, "direction": "departure"}
    attempts_df = attempts(
        spark, {"cycle_no": 0}, *complete_cycle, {"cycle_no": 3, "status": 503}
    )
    stations_df = make_df(spark, [{"poller_id": 1, "station_id": "A"}], STATION_LIST)
    assert values(polling.poll_coverage(stations_df, attempts_df)) == [
        (1, "A", 4, 1, 1, 1, 1, 0.25)
    ]
    expected_outages = [(1, "A", 0, 1, 2, False), (1, "A", 3, 3, 1, True)]
    assert values(polling.poll_outages(stations_df, attempts_df)) == expected_outages


def test_frozen_board_requires_same_snapshot_in_two_poll_cycles(spark):
    snapshots = [(0, 5), (2, 5), (3, 185), (3, 185)]
    first_cycle = START_S // 60
    responses = [
        {"cycle_no": first_cycle + offset, "body": json.dumps(arrival(time_s))}
        for offset, time_s in snapshots
    ]
    frozen_df = polling.frozen_boards(attempts(spark, *responses))
    assert values(frozen_df, "snapshot_at", "cycles", "age_s") == [(at(5), 2, 115)]


def test_topic_health_reports_idle_partitions_and_lost_or_expired_offsets(spark):
    positions = [(0, 5, 0), (0, 6, 59), (0, 9, 60), (1, 0, 60)]
    rows = [
        {"msg_partition": p, "msg_offset": o, "appended_at": at(s)}
        for p, o, s in positions
    ]
    messages_df = make_df(spark, rows, MESSAGE)
    assert values(topic_health.topic_partition_load(messages_df)) == [
        (0, at(0), 2, 0, 6, 1),
        (0, at(60), 1, 0, 9, 0.5),
        (1, at(0), 0, 0, None, 0),
        (1, at(60), 1, 0, 0, 0.5),
    ]
    assert values(topic_health.topic_offset_gaps(messages_df)) == [
        (0, 0, 5, None, at(0), True),
        (0, 7, 2, at(59), at(60), False),
    ]
