"""Re-key existing messages and serialize the history table into new ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    greatest,
    inline,
    size,
    sort_array,
    struct,
    to_json,
    when,
)

from trackside.functions.casts import format_coordinate, format_epoch_seconds
from trackside.functions.times import MINUTE_S, period_index
from trackside.operators.ordering import OrderedRows
from trackside.operators.parsing import with_header
from trackside.operators.skew import spread
from trackside.schemas import (
    BOARD_KEY,
    DIRECTIONS,
    MESSAGE_ID,
    SIDE_COLUMNS,
    STATION_DESCRIPTION,
)

# A station's boards within this interval are similar, so they compress well in the same partition.
_ALIKE_S = 15 * MINUTE_S


def keyed_by_station(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the messages re-keyed by station id, and those without one, with a ``reason``.

    ``sequence_no`` numbers each station's messages in the order they were appended.
    """
    parsed_df = with_header(messages, "id")
    by_station = OrderedRows(parsed_df, ["id"], ["appended_at", *MESSAGE_ID])
    has_station = col("id").isNotNull()
    rekeyed_df = (
        by_station.with_number("sequence_no")
        .filter(has_station)
        .select(
            col("id").cast("binary").alias("key"),
            "value",
            "sequence_no",
            col("msg_partition").alias("source_partition"),
            col("msg_offset").alias("source_offset"),
        )
    )
    reason = when(col("is_object"), "no_station").otherwise("bad_json").alias("reason")
    return rekeyed_df, by_station.rows.filter(~has_station).select(
        *messages.columns, reason
    )


def _place(id_col: str, name_col: str, lon_col: str, lat_col: str) -> Column:
    fields = {
        "locationX": format_coordinate(lon_col),
        "locationY": format_coordinate(lat_col),
        "id": col(id_col),
        "name": col(name_col),
    }
    has_any_field = (
        coalesce(id_col, name_col).isNotNull() | coalesce(lon_col, lat_col).isNotNull()
    )
    return when(
        has_any_field, struct(*[value.alias(field) for field, value in fields.items()])
    )


def _build_board_entry(direction: str) -> Column:
    """Build a row's board entry for ``direction``, or null if it has no data for that direction."""
    *other_station_cols, delay_col, time_col = SIDE_COLUMNS[direction]
    entry = struct(
        col(delay_col).cast("string").alias("delay"),
        _place(*other_station_cols).alias("stationinfo"),
        format_epoch_seconds(time_col).alias("time"),
        "vehicle",
        "platform",
    )
    has_direction = greatest(
        *[col(name).isNotNull() for name in SIDE_COLUMNS[direction]]
    )
    return when(
        has_direction, struct("vehicle", *STATION_DESCRIPTION, entry.alias("entry"))
    )


def history_to_messages(history: DataFrame) -> DataFrame:
    """Serialize one JSON board per snapshot time, station and direction, with trains sorted by id.

    Flattening the messages reproduces the stored values. Each message also includes
    ``timestamp``, ``id`` and ``vehicles`` as top-level columns.
    """
    direction_cols = [
        name for direction in DIRECTIONS for name in SIDE_COLUMNS[direction]
    ]
    period = period_index("timestamp", _ALIKE_S).alias("period")
    # Shuffle before serializing, since the text form is several times larger.
    projected_df = history.select(
        *BOARD_KEY, *STATION_DESCRIPTION, "platform", *direction_cols, period
    )
    # Use a generator so the entries are built with codegen rather than inside the aggregate.
    entries = inline(
        array(struct(*[_build_board_entry(d).alias(d) for d in DIRECTIONS]))
    )
    unpivot_expr = (
        "stack(2, 'arrival', arrival, 'departure', departure) AS (direction, lines)"
    )
    boards = (
        spread(projected_df, ["id", "period"])
        .select("id", "period", "timestamp", entries)
        .groupBy("id", "period", "timestamp")
        .agg(*[sort_array(collect_list(d)).alias(d) for d in DIRECTIONS])
        .selectExpr("timestamp", "id", unpivot_expr)
        .filter(size("lines") > 0)
        .withColumn("first", col("lines")[0])
    )
    direction_structs = [
        when(col("direction") == d, struct(col("lines.entry").alias(d))).alias(f"{d}s")
        for d in DIRECTIONS
    ]
    station = _place("id", "first.name", "first.locationx", "first.locationy")
    payload = struct(
        format_epoch_seconds("timestamp").alias("timestamp"),
        col("first.name").alias("station"),
        station.alias("stationinfo"),
        *direction_structs,
    )
    return boards.select(
        col("direction").cast("binary").alias("key"),
        to_json(payload, {"ignoreNullFields": "true"}).cast("binary").alias("value"),
        "timestamp",
        "id",
        col("lines.vehicle").alias("vehicles"),
    )
