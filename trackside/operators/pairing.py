"""Join each train's arrival and departure entries.

Entries match on station, train, platform and the calendar minute of their snapshot. Null keys
never match, so an unknown platform leaves an arrival-only row and a departure-only row.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    current_timestamp,
    desc,
    floor,
    greatest,
    last,
    least,
    lit,
    stack,
    struct,
    when,
)

from trackside.functions.times import MINUTE_S, period_index, seconds_between
from trackside.operators import skew
from trackside.operators.ordering import with_overlapping_periods
from trackside.operators.parsing import ENTRY_ID
from trackside.operators.upserts import ROW_PREFERENCE
from trackside.schemas import (
    ARRIVAL,
    BOARD_KEY,
    BOARD_ROW,
    DEPARTURE,
    DIRECTIONS,
    SHARED_COLUMNS,
    SIDE_FIELDS,
    side_column_mapping,
)
from trackside.scratch import scratch_folder, write_and_reload

JOIN_KEY = ("id", "vehicle", "platform", "minute")
_ENTRIES_PER_SALT = 1000
_MAX_SALTS_PER_SIDE = 1024


def _is_arrival() -> Column:
    return col("direction") == ARRIVAL


def with_minute(entries: DataFrame) -> DataFrame:
    """Add ``minute``, the index of the snapshot's calendar minute."""
    return entries.withColumn("minute", period_index("timestamp", MINUTE_S))


def join_sides(
    arrivals: DataFrame,
    departures: DataFrame,
    keys: Sequence[str] = JOIN_KEY,
    also: Column | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Full outer join arrivals and departures, recording which are present in ``sides``.

    Shared columns take the arrival's value, falling back to the departure's if null. ``also`` is an
    extra join condition and ``keep`` lists SQL expressions for extra columns. Both can use the
    aliases ``arrival`` and ``departure``.
    """
    # Give entries with a null key a unique surrogate key. This distributes them across tasks and
    # stops a streaming outer join, which compares keys as bytes, from matching two nulls.
    has_null_key = reduce(or_, [col(key).isNull() for key in keys])
    surrogate_key = when(has_null_key, concat_ws("/", *ENTRY_ID)).otherwise("")
    left = arrivals.withColumn("own_key", surrogate_key).alias(ARRIVAL)
    right = departures.withColumn("own_key", surrogate_key).alias(DEPARTURE)
    conditions = [
        col(f"arrival.{key}") == col(f"departure.{key}") for key in (*keys, "own_key")
    ]
    joined = left.join(
        right, conditions if also is None else [*conditions, also], "full_outer"
    )
    return joined.selectExpr(
        *[
            f"coalesce(arrival.{name}, departure.{name}) AS {name}"
            for name in SHARED_COLUMNS
        ],
        *_side_columns(),
        "CASE WHEN arrival.direction IS NULL THEN 'departure'"
        " WHEN departure.direction IS NULL THEN 'arrival' ELSE 'both' END AS sides",
        *keep,
    )


def _side_columns() -> list[str]:
    """Return SQL for the table's twelve side columns, from ``arrival.*`` and ``departure.*``."""
    return [
        f"{d}.{field} AS {name}"
        for d in DIRECTIONS
        for field, name in side_column_mapping(d).items()
    ]


def pair_entries(entries: DataFrame, keys: Sequence[str] = JOIN_KEY) -> DataFrame:
    """Return all matching pairs (m * n for m arrivals and n departures) and unmatched entries."""
    timestamped = with_minute(entries.dropna(subset=["timestamp"]))
    return pair_stored_entries(
        write_and_reload(timestamped, scratch_folder(entries.sparkSession, "entries")),
        keys,
    )


def pair_stored_entries(
    entries: DataFrame, keys: Sequence[str] = JOIN_KEY, keep: Sequence[str] = ()
) -> DataFrame:
    """Like ``pair_entries``, for stored ``with_minute`` output. ``keep`` is passed to ``join_sides``.

    Spark cannot split a skewed full outer join automatically, so hot keys are salted on both sides.
    Each entry gets one salt and is replicated across the other side's, so each pair matches once.
    """
    hot_key_salts = skew.SkewAwareLookup(_compute_hot_key_salts(entries, keys), keys)
    arrivals = entries.filter(_is_arrival())
    departures = entries.filter(~_is_arrival())
    if hot_key_salts.count:
        arrivals = _with_salts(
            hot_key_salts.join_to(arrivals, "left"), ARRIVAL, DEPARTURE
        )
        departures = _with_salts(
            hot_key_salts.join_to(departures, "left"), DEPARTURE, ARRIVAL
        )
        keys = [*keys, "arrival_salt", "departure_salt"]
    return join_sides(arrivals, departures, keys, keep=keep)


def _compute_hot_key_salts(entries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the number of salt buckets per side, for keys that need more than one.

    Buckets average at least a thousand entries, so none is left empty. An empty bucket would make
    an entry on the other side appear unmatched.
    """
    salt_counts = [
        least(
            floor(count_if(col("direction") == direction) / _ENTRIES_PER_SALT),
            lit(_MAX_SALTS_PER_SIDE),
        ).alias(f"{direction}_salts")
        for direction in DIRECTIONS
    ]
    salts_per_key = entries.dropna(subset=list(keys)).groupBy(*keys).agg(*salt_counts)
    return salts_per_key.filter(greatest("arrival_salts", "departure_salts") > 1)


def _with_salts(entries: DataFrame, own: str, other: str) -> DataFrame:
    own_salt_count, other_salt_count = (
        greatest(f"{side}_salts", lit(1)) for side in (own, other)
    )
    return entries.withColumn(
        f"{own}_salt", skew.salt(ENTRY_ID, own_salt_count)
    ).withColumn(f"{other}_salt", skew.explode_salts(other_salt_count))


def deduplicate_entries(
    entries: DataFrame, clock: Column | None = None, earlier: DataFrame | None = None
) -> DataFrame:
    """Deduplicate entries that differ only in side-specific fields, keeping the highest ranked.

    The others can never reach the table, and dropping them before the shuffle makes duplicate
    messages harmless. Rows from an ``earlier`` result are included. Both load timestamps come from
    ``clock`` (default: processing time), but an earlier row keeps its ``loaded_at_df``.
    """
    side = struct(col("listed_at").isNotNull().alias("is_listed"), *SIDE_FIELDS)
    now = current_timestamp() if clock is None else clock
    candidates = entries.select("direction", *SHARED_COLUMNS, side.alias("side"))
    candidates = candidates.withColumn("loaded_at_df", now)
    if earlier is not None:
        candidates = candidates.union(earlier.select(*candidates.columns))
    return (
        candidates.groupBy("direction", *SHARED_COLUMNS)
        .agg(F.max("side").alias("side"), F.min("loaded_at_df").alias("loaded_at_df"))
        .withColumn("loaded_at", now)
    )


_PAIR_DEDUPLICATED_ENTRIES_SQL = f"""
WITH described AS (
  SELECT *, struct(name IS NULL AS name, locationx IS NULL AS x, locationy IS NULL AS y) AS gaps
  FROM {{entries}}
),
asked AS (
  SELECT *, collect_set(CASE WHEN direction = 'arrival' AND platform IS NOT NULL THEN gaps END)
              OVER (PARTITION BY id, vehicle, minute, platform) AS gaps_of_arrivals
  FROM described
),
contests AS (
  SELECT *, explode_outer(if(direction = 'arrival', array(gaps), gaps_of_arrivals)) AS to_fill
  FROM asked
),
partnered AS (
  SELECT *, max(CASE WHEN direction = 'departure' AND to_fill IS NOT NULL THEN struct(
                  side.is_listed,
                  if(to_fill.name, name, NULL) AS name,
                  if(to_fill.x, locationx, NULL) AS locationx,
                  if(to_fill.y, locationy, NULL) AS locationy,
                  side) END)
              OVER (PARTITION BY id, vehicle, minute, platform, to_fill) AS partner
  FROM contests
),
candidates AS (
  SELECT loaded_at, loaded_at_df, timestamp, minute, id, vehicle, platform,
         coalesce(name, partner.name) AS name,
         coalesce(locationx, partner.locationx) AS locationx,
         coalesce(locationy, partner.locationy) AS locationy,
         if(direction = 'arrival', side, NULL) AS arrival,
         if(direction = 'arrival', partner.side, side) AS departure
  FROM partnered
  WHERE if(direction = 'arrival', partner IS NOT NULL OR is_due, to_fill IS NULL AND is_due)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id, vehicle, minute, timestamp
                               ORDER BY {" DESC, ".join(ROW_PREFERENCE)} DESC) AS choice
  FROM (SELECT *, {", ".join(_side_columns())} FROM candidates)
)
SELECT {", ".join(BOARD_ROW.names)} FROM ranked WHERE choice = 1
"""


def pair_deduplicated_entries(
    deduplicated: DataFrame, is_due: Column | bool = True
) -> DataFrame:
    """Build one table row per key from complete minutes of ``deduplicate_entries``, in one shuffle.

    Equivalent to joining all entries and ranking by ``ROW_PREFERENCE``, without generating the
    pairs. The best departure for an arrival depends only on which of the arrival's station fields
    are null, so departures are ranked once per null pattern.
    Unmatched entries are included only where ``is_due`` is true.
    """
    entries = with_minute(deduplicated).withColumn("is_due", lit(is_due))
    entries = entries.repartition("id", "vehicle", "minute")
    return deduplicated.sparkSession.sql(
        _PAIR_DEDUPLICATED_ENTRIES_SQL, entries=entries
    )


def board_rows(entries: DataFrame, clock: Column | None = None) -> DataFrame:
    """Build table rows from a batch of entries, dropping entries with an incomplete key."""
    return pair_deduplicated_entries(
        deduplicate_entries(entries.dropna(subset=BOARD_KEY), clock=clock)
    )


def pair_nearest(entries: DataFrame, tolerance_s: int = MINUTE_S) -> DataFrame:
    """Join each arrival to the nearest departure by snapshot time for the same train and station.

    Platforms and minute boundaries are ignored, ties go to the later departure, and unmatched
    departures are kept. Entries are deduplicated to one row per train, station and second before
    the windows run, and each window partition covers a single period.
    """
    entry = struct(*ENTRY_ID, "timestamp", "platform", "delay_s", "listed_at")
    per_second = (
        entries.dropna(subset=BOARD_KEY)
        .groupBy(*BOARD_KEY)
        .agg(*[F.min(when(col("direction") == d, entry)).alias(d) for d in DIRECTIONS])
    )
    # Double the overlap: a departure's match depends on nearby arrivals, and theirs on nearby departures.
    per_second = with_overlapping_periods(per_second, "timestamp", 2 * tolerance_s)
    period_window = Window.partitionBy("id", "vehicle", "period")
    frame = period_window.rowsBetween(Window.unboundedPreceding, 0)
    lookback = frame.orderBy("timestamp")
    lookahead = frame.orderBy(desc("timestamp"))

    nearest_departure = last(DEPARTURE, ignorenulls=True)
    prev_gap_s = seconds_between("earlier.timestamp", "timestamp")
    next_gap_s = seconds_between("timestamp", "later.timestamp")
    best_match = when(
        next_gap_s <= least(prev_gap_s, lit(tolerance_s)), col("later")
    ).when(prev_gap_s <= tolerance_s, col("earlier"))
    # If any arrival matches a departure, so does the closest arrival on that side of it.
    neighbour_match_ts = last("taken.timestamp", ignorenulls=True)
    is_matched = (neighbour_match_ts.over(lookahead) == col("timestamp")) | (
        neighbour_match_ts.over(lookback) == col("timestamp")
    )
    unmatched_departure = when(~coalesce("is_taken", lit(False)), col(DEPARTURE))
    pairs = stack(lit(2), ARRIVAL, "taken", lit(None), unmatched_departure).alias(
        "a", "d"
    )
    return (
        per_second.withColumn("earlier", nearest_departure.over(lookback))
        .withColumn("later", nearest_departure.over(lookahead))
        .withColumn("taken", when(col(ARRIVAL).isNotNull(), best_match))
        .withColumn("is_taken", is_matched)
        .filter(~col("is_copy"))
        .select("id", "vehicle", pairs)
        .filter(col("a").isNotNull() | col("d").isNotNull())
        .select(
            "id",
            "vehicle",
            col("a.timestamp").alias("arrival_seen"),
            col("d.timestamp").alias("departure_seen"),
            col("a.platform").alias("platformarr"),
            col("d.platform").alias("platformdep"),
            col("a.delay_s").alias("delayarr"),
            col("a.listed_at").alias("timearr"),
            col("d.delay_s").alias("delaydep"),
            col("d.listed_at").alias("timedep"),
        )
    )
