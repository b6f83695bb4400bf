"""Reports on the current state of the boards and their changes between polls and between days.

Plain windows here are partitioned by train and station, where the table's key guarantees at most
one row per snapshot time. Ordering across a whole station uses ``OrderedRows``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    first,
    floor,
    format_string,
    greatest,
    lag,
    least,
    lit,
    max_by,
    mode,
    pmod,
    size,
    sort_array,
    struct,
    trim,
    unix_micros,
    weekday,
    when,
)

from trackside.functions.labels import normalize_platform, is_assigned_platform
from trackside.functions.times import (
    DAY_S,
    HOUR_S,
    MINUTE_S,
    period_index,
    plus_seconds,
    second_of_day,
    seconds_between,
    utc_date,
    within_seconds,
)
from trackside.operators.ordering import MIN, OrderedRows
from trackside.operators.skew import SkewAwareLookup
from trackside.operators.stops import (
    EVENT_KEY,
    final_departures,
    last_seen,
    sightings,
    stop_events,
)


def _expected_time(time_col: str, delay_col: str) -> Column:
    return plus_seconds(time_col, coalesce(delay_col, lit(0)))


def current_board(history: DataFrame) -> DataFrame:
    """Return one row per train in each station's last polled minute, numbered by expected time."""

    def latest_non_null(*columns: str) -> Column:
        seen_at = when(col(columns[-1]).isNotNull(), col("timestamp"))
        return max_by(struct(*columns), seen_at)

    by_minute = history.withColumn("minute", period_index("timestamp", MINUTE_S))
    latest_minutes = by_minute.groupBy("id").agg(F.max("minute").alias("minute"))
    board_cols = [
        "platform",
        "idarr",
        "delayarr",
        "timearr",
        "iddep",
        "delaydep",
        "timedep",
    ]
    expected_at = coalesce(
        _expected_time("timedep", "delaydep"), _expected_time("timearr", "delayarr")
    )
    board_rows = (
        SkewAwareLookup(latest_minutes, ["id", "minute"])
        .join_to(
            by_minute.select("id", "minute", "vehicle", "timestamp", *board_cols),
            "left_semi",
        )
        .groupBy("id", "vehicle")
        .agg(
            F.max("timestamp").alias("seen_at"),
            *last_seen("platform"),
            latest_non_null("idarr", "delayarr", "timearr").alias("arrival"),
            latest_non_null("iddep", "delaydep", "timedep").alias("departure"),
        )
        .select("id", "vehicle", "seen_at", "platform", "arrival.*", "departure.*")
        .withColumn("expected_at", expected_at)
    )
    sort_keys = [col("expected_at").isNull(), "expected_at", "vehicle"]
    numbered = OrderedRows(board_rows, ["id"], sort_keys).with_number("line_no")
    line_no = col("line_no").cast("int")
    return numbered.select(
        "id", "vehicle", line_no, "seen_at", *board_cols, "expected_at"
    )


def delay_changes(history: DataFrame) -> DataFrame:
    """Return changes in announced delay between consecutive snapshots, skipping null delays."""
    event_window = Window.partitionBy(*EVENT_KEY).orderBy("timestamp")
    return (
        sightings(history)
        .filter(col("delay_s").isNotNull())
        .select(
            *EVENT_KEY,
            col("timestamp").alias("changed_at"),
            lag("timestamp").over(event_window).alias("previous_at"),
            lag("delay_s").over(event_window).alias("old_delay_s"),
            col("delay_s").alias("new_delay_s"),
        )
        .withColumn("change_s", col("new_delay_s").cast("long") - col("old_delay_s"))
        .filter(col("change_s") != 0)
    )


def platform_changes(history: DataFrame) -> DataFrame:
    """Return changes to a departure's normalized platform, with the notice given to passengers."""
    departure_window = Window.partitionBy("id", "vehicle", "timedep").orderBy(
        "timestamp"
    )
    return (
        history.filter(
            col("timedep").isNotNull() & is_assigned_platform(trim("platform"))
        )
        .withColumn("before", lag("platform").over(departure_window))
        # Equal labels stay equal after normalization, so only normalize the few that differ.
        .filter(col("before") != col("platform"))
        .select(
            "id",
            "vehicle",
            col("timestamp").alias("changed_at"),
            "timedep",
            normalize_platform(col("before")).alias("old_platform"),
            normalize_platform(col("platform")).alias("new_platform"),
            seconds_between("timestamp", _expected_time("timedep", "delaydep")).alias(
                "notice_s"
            ),
        )
        .filter(col("old_platform") != col("new_platform"))
    )


def vanished_trains(
    history: DataFrame, grace_s: int = 60, min_lead_s: int = 120
) -> DataFrame:
    """Find departures missing from an active board at least ``min_lead_s`` before they were due.

    A train counts as absent at the station's first snapshot more than ``grace_s`` after it was last
    seen. To find that snapshot, candidates are unioned with snapshot times and sorted newest first.
    """
    observations = history.withColumn("last_seen", col("timestamp"))
    candidates = (
        final_departures(observations, "last_seen", "delaydep")
        .withColumn("expected_at", _expected_time("timedep", "delaydep"))
        .filter(plus_seconds("last_seen", grace_s + min_lead_s) < col("expected_at"))
        .drop("delaydep")
    )
    snapshots = history.select("id", "timestamp").distinct()
    sort_time = coalesce("timestamp", plus_seconds("last_seen", grace_s))
    sort_keys = [
        -unix_micros(sort_time),
        col("timestamp").isNotNull(),
        "vehicle",
        "timedep",
    ]
    return (
        OrderedRows(
            candidates.unionByName(snapshots, allowMissingColumns=True),
            ["id"],
            sort_keys,
        )
        .with_earlier(MIN, absent_at=col("timestamp"))
        .filter(plus_seconds("absent_at", min_lead_s) <= col("expected_at"))
        .select("id", "vehicle", "timedep", "last_seen", "absent_at", "expected_at")
    )


def observed_timetable(history: DataFrame) -> DataFrame:
    """Summarize each train's calls by UTC time of day, with dates, weekdays and usual platform.

    Ties for the most frequent platform or ``other_id`` resolve to the smallest value. Listed times
    more than a day from their last observation are excluded as invalid.
    """
    seconds = second_of_day("listed_at")
    listed_date = utc_date("listed_at")
    time_parts = (
        floor(seconds / HOUR_S),
        floor(seconds % HOUR_S / MINUTE_S),
        seconds % MINUTE_S,
    )
    listed_time = format_string("%02d:%02d:%02d", *time_parts).alias("listed_time")
    platform = when(is_assigned_platform(col("platform")), col("platform"))
    return (
        stop_events(history)
        .filter(within_seconds("last_seen", "listed_at", DAY_S))
        .groupBy("id", "vehicle", "direction", listed_time)
        .agg(
            size(collect_set(listed_date)).cast("long").alias("days"),
            F.min(listed_date).alias("first_date"),
            F.max(listed_date).alias("last_date"),
            sort_array(collect_set(weekday(listed_date) + 1)).alias("weekdays"),
            mode(platform, deterministic=True).alias("platform"),
            mode("other_id", deterministic=True).alias("other_id"),
        )
    )


def timetable_changes(history: DataFrame) -> DataFrame:
    """Find the dates on which a train's first listed departure time at a station changed."""
    date_window = Window.partitionBy("vehicle", "id").orderBy("service_date")
    raw_shift_s = second_of_day("new_timedep") - second_of_day("old_timedep")
    wrapped_shift_s = pmod(raw_shift_s + DAY_S // 2, lit(DAY_S)) - DAY_S // 2
    return (
        history.filter(within_seconds("timestamp", "timedep", DAY_S))
        .groupBy("vehicle", "id", utc_date("timedep").alias("service_date"))
        .agg(F.min("timedep").alias("new_timedep"))
        .withColumn("old_timedep", lag("new_timedep").over(date_window))
        .select("vehicle", "id", "service_date", "old_timedep", "new_timedep")
        .withColumn("shift_s", wrapped_shift_s.cast("int"))
        .filter(col("shift_s") != 0)
    )


def announced_delay_accuracy(history: DataFrame) -> DataFrame:
    """Measure the error of announced delays against the final announced delay, by lead time.

    Lead times are whole minutes before the listed time, clamped to the range [-1, 60].
    """
    newest_first = Window.partitionBy(*EVENT_KEY).orderBy(desc("timestamp"))
    lead_minutes = floor(seconds_between("timestamp", "listed_at") / MINUTE_S)
    final_delay = first("delay_s").over(
        newest_first.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sightings(history)
        .filter(col("delay_s").isNotNull())
        .withColumn("error_s", col("delay_s").cast("long") - final_delay)
        .filter(col("error_s").isNotNull())
        .withColumn(
            "lead_minutes", greatest(lit(-1), least(lit(60), lead_minutes)).cast("int")
        )
        .groupBy("direction", "lead_minutes")
        .agg(
            count("*").alias("forecasts"),
            count_if(F.abs("error_s") <= MINUTE_S).alias("within_minute"),
            avg("error_s").alias("mean_error_s"),
            avg(F.abs("error_s")).alias("mean_abs_error_s"),
        )
    )
