"""Upsert rules for the board table: type casting, key validation and deduplication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, unix_micros

from trackside.functions.casts import to_coordinate, parse_utc_timestamp
from trackside.functions.times import in_time_range
from trackside.operators.parsing import missing_key_reason
from trackside.schemas import (
    BOARD_KEY,
    BOARD_ROW,
    COORDINATE_COLUMNS,
    LISTED_TIME_COLUMNS,
    LOAD_TIME_COLUMNS,
)
from trackside.scratch import materialize_with_metrics

# SQL expressions that rank rows with the same key: the greatest is kept, and nulls rank lowest.
# Rows with an arrival take precedence, then rows with a departure. The remaining columns are only
# tiebreakers that make the result independent of row order.
ROW_PREFERENCE = (
    *[f"{name} IS NOT NULL" for name in LISTED_TIME_COLUMNS],
    *[name for name in BOARD_ROW.names if name not in BOARD_KEY + LOAD_TIME_COLUMNS],
)
# The same ranking for writes with a batch id, where the latest batch has top priority.
WRITE_PREFERENCE = ("batch_id", *ROW_PREFERENCE, *LOAD_TIME_COLUMNS)


def conform_to_schema(writes: DataFrame) -> DataFrame:
    """Cast string coordinates and scheduled times to the table's types, and add ``reject_reason``.

    The reason is null unless a key column is missing. Unparseable strings become null.
    """
    return writes.withColumns(
        {name: to_coordinate(name) for name in COORDINATE_COLUMNS}
        | {name: parse_utc_timestamp(name) for name in LISTED_TIME_COLUMNS}
        | {"reject_reason": missing_key_reason()}
    )


def find_rejected_writes(writes: DataFrame) -> DataFrame:
    """Return the writes with an incomplete key, unchanged apart from an added ``reject_reason``."""
    flagged = writes.withColumn("reject_reason", missing_key_reason())
    return flagged.filter(col("reject_reason").isNotNull())


def deduplicate_writes(writes: DataFrame) -> DataFrame:
    """Return the highest-ranked write per key, cast to the table's types, with its ``batch_id``.

    The ``writes`` column counts the writes per key. ``side_lost`` is true if the retained row lacks
    an arrival or departure that a discarded duplicate had.
    """
    deduplicated = (
        conform_to_schema(writes.dropna(subset=BOARD_KEY))
        .groupBy(*BOARD_KEY)
        .agg(
            expr(f"max(struct({', '.join(WRITE_PREFERENCE)}))").alias("winner"),
            count("*").alias("writes"),
            *[(count(name) > 0).alias(f"any_{name}") for name in LISTED_TIME_COLUMNS],
        )
        .select("*", "winner.*")
    )
    arrival_lost, departure_lost = (
        col(f"any_{name}") & col(name).isNull() for name in LISTED_TIME_COLUMNS
    )
    side_lost = (arrival_lost | departure_lost).alias("side_lost")
    return deduplicated.select(*BOARD_ROW.names, "batch_id", "writes", side_lost)


def materialize_with_time_filter(df: DataFrame) -> tuple[DataFrame, Column]:
    """Materialize ``df`` and return it with a predicate matching its ``timestamp`` range.

    The bounds are literals, so the predicate can be pushed down to scans of the board table.
    """
    snapshot_us = unix_micros("timestamp")
    df, bounds = materialize_with_metrics(
        df, first=F.min(snapshot_us), last=F.max(snapshot_us)
    )
    if bounds["first"] is None:
        return df, lit(False)
    return df, in_time_range(col("timestamp"), bounds["first"], bounds["last"])
