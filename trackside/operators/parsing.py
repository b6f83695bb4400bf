"""Parse topic messages into typed rows. All functions support batch and streaming DataFrames.

Spark does not prune a JSON schema that feeds several columns. Callers therefore specify the columns
they need, and only the corresponding schema fields are parsed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    exists,
    explode,
    expr,
    greatest,
    inline,
    lit,
    octet_length,
    posexplode,
    posexplode_outer,
    struct,
    transform,
    when,
)

from trackside.functions.casts import epoch_to_instant, to_coordinate, to_delay, to_flag
from trackside.functions.documents import may_have_field, parse_object
from trackside.schemas import (
    ARRIVAL,
    BOARD_DOCUMENT_WITH_ALERTS,
    BOARD_KEY,
    DEPARTURE,
    DIRECTIONS,
    MESSAGE,
    MESSAGE_ID,
    SHARED_COLUMNS,
    SIDE_FIELDS,
    prune_schema,
    side_column_mapping,
)


class Field(NamedTuple):
    """A column's path in the payload and the function that converts its string value."""

    path: str
    convert: Callable[[str], Column] = col

    def read(self, parent: str) -> Column:
        """Extract and convert the field from the struct column named ``parent``."""
        return self.convert(f"{parent}.{self.path}")


BOARD_FIELDS = {
    "timestamp": Field("timestamp", epoch_to_instant),
    "timestamp_text": Field("timestamp"),
    "station": Field("station"),
    "id": Field("stationinfo.id"),
    "name": Field("stationinfo.name"),
    "locationx": Field("stationinfo.locationX", to_coordinate),
    "locationy": Field("stationinfo.locationY", to_coordinate),
    "locationx_text": Field("stationinfo.locationX"),
    "locationy_text": Field("stationinfo.locationY"),
}

ENTRY_FIELDS = {
    "vehicle": Field("vehicle"),
    "platform": Field("platform"),
    "other_id": Field("stationinfo.id"),
    "other_name": Field("stationinfo.name"),
    "other_x": Field("stationinfo.locationX", to_coordinate),
    "other_y": Field("stationinfo.locationY", to_coordinate),
    "delay_s": Field("delay", to_delay),
    "delay_text": Field("delay"),
    "listed_at": Field("time", epoch_to_instant),
    "time_text": Field("time"),
    "train_type": Field("vehicleinfo.type"),
    "train_number": Field("vehicleinfo.number"),
    "short_name": Field("vehicleinfo.shortname"),
    "vehicle_uri": Field("vehicleinfo.@id"),
    "connection_uri": Field("departureConnection"),
    "canceled": Field("canceled", to_flag),
    "has_left": Field("left", to_flag),
    "is_extra": Field("isExtra", to_flag),
    "usual_platform": Field("platforminfo.normal", to_flag),
    "alerts": Field("alerts.alert"),
}

ENTRY_ID = (*MESSAGE_ID, "direction", "entry_no")
TABLE_FIELDS = (*SHARED_COLUMNS, *SIDE_FIELDS)
ROUTES_WITH_ENTRIES = (*DIRECTIONS, "both")


def _array_path(direction: str) -> str:
    return f"{direction}s.{direction}"


def _parse_board_json(
    messages: DataFrame, columns: Sequence[str], directions: Sequence[str]
) -> DataFrame:
    """Add ``_board`` with the fields needed for ``columns``; null if the value is not a JSON object.

    Wrapping the parse in a generator blocks predicate pushdown. Each filter pushed through a plain
    projection would parse the message again.
    """
    if "_board" in messages.columns:
        return messages
    paths = [BOARD_FIELDS[name].path for name in columns if name in BOARD_FIELDS]
    entry_paths = [
        ENTRY_FIELDS[name].path for name in columns if name not in BOARD_FIELDS
    ]
    paths += [
        f"{_array_path(d)}.{path}" for d in directions for path in entry_paths or ["id"]
    ]
    board = parse_object("value", prune_schema(BOARD_DOCUMENT_WITH_ALERTS, paths))
    return messages.withColumn("_board", explode(array(board)))


def _extract_fields(
    fields: dict[str, Field], parent: str, names: Iterable[str]
) -> list[Column]:
    return [fields[name].read(parent).alias(name) for name in names]


def with_header(
    messages: DataFrame, *columns: str, count_entries: bool = False
) -> DataFrame:
    """Add ``is_object`` and the requested ``BOARD_FIELDS`` to every message.

    ``count_entries`` also adds ``arrivals`` and ``departures``, the entry counts of the two boards:
    0 for an empty board and null for a missing one.
    """
    directions = DIRECTIONS if count_entries else ()
    return _parse_board_json(messages, columns, directions).select(
        *messages.columns,
        col("_board").isNotNull().alias("is_object"),
        *_extract_fields(BOARD_FIELDS, "_board", columns),
        *_board_lengths(directions),
    )


def _board_lengths(directions: Iterable[str]) -> list[Column]:
    return [array_size(f"_board.{_array_path(d)}").alias(f"{d}s") for d in directions]


def explode_board_counts() -> Column:
    """Unpivot ``arrivals`` and ``departures`` into two rows of ``(direction, entries)``."""
    return expr(
        "stack(2, 'arrival', arrivals, 'departure', departures) AS (direction, entries)"
    )


def _explode_directions(directions: Iterable[str]) -> Column:
    sides = [
        f"struct('{d}' AS direction, _board.{_array_path(d)} AS _entries)"
        for d in directions
    ]
    return expr(f"inline(array({', '.join(sides)}))")


def explode_board_entries(
    messages: DataFrame,
    columns: Sequence[str] = TABLE_FIELDS,
    directions: Sequence[str] = DIRECTIONS,
    outer: bool = False,
) -> DataFrame:
    """Return one row per board entry, with ``ENTRY_ID`` and the requested board and entry fields.

    The direction comes from the payload, never the message key. Null and duplicate entries are kept.
    With ``outer``, an empty board produces one row with a null ``entry_no``.
    """
    explode_fn = posexplode_outer if outer else posexplode
    board_cols = [name for name in columns if name in BOARD_FIELDS]
    entry_cols = [name for name in columns if name not in BOARD_FIELDS]
    if len(directions) == 1 and "_board" not in messages.columns:
        messages = messages.filter(may_have_field("value", directions[0]))
    return (
        _parse_board_json(messages, columns, directions)
        .select(
            *MESSAGE_ID, "_board", *_extract_fields(BOARD_FIELDS, "_board", board_cols)
        )
        .select(*MESSAGE_ID, *board_cols, _explode_directions(directions))
        .filter(col("_entries").isNotNull())
        .select("*", explode_fn("_entries").alias("entry_no", "_entry"))
        .select(
            *ENTRY_ID, *board_cols, *_extract_fields(ENTRY_FIELDS, "_entry", entry_cols)
        )
    )


def flatten_board(messages: DataFrame, direction: str) -> DataFrame:
    """Return one direction's entries, using the stored table's column names."""
    entries = explode_board_entries(messages, directions=[direction])
    return entries.drop("direction").withColumnsRenamed(side_column_mapping(direction))


def entry_details(messages: DataFrame) -> DataFrame:
    """Return every entry with the train details and status flags that the stored table omits."""
    detail_cols = (
        "train_type",
        "train_number",
        "short_name",
        "vehicle_uri",
        "connection_uri",
    )
    flag_cols = ("canceled", "has_left", "is_extra", "usual_platform")
    return explode_board_entries(
        messages, [*BOARD_KEY, "listed_at", *detail_cols, *flag_cols]
    )


def parse_snapshots(messages: DataFrame) -> DataFrame:
    """Return one row per message, with its header fields as strings and its entry counts."""
    header_cols = (
        "timestamp_text",
        "station",
        "id",
        "name",
        "locationx_text",
        "locationy_text",
    )
    parsed = with_header(messages, *header_cols, count_entries=True)
    return parsed.select(*MESSAGE_ID, *header_cols, "arrivals", "departures")


def _classify_route(
    is_object: Column, arrival_count: Column, departure_count: Column
) -> Column:
    return (
        when((arrival_count > 0) & (departure_count > 0), "both")
        .when(arrival_count > 0, ARRIVAL)
        .when(departure_count > 0, DEPARTURE)
        .when((arrival_count == 0) | (departure_count == 0), "empty_board")
        .when(is_object, "no_board")
        .when(octet_length("value") > 0, "bad_json")
        .otherwise("no_value")
    )


def route_messages(messages: DataFrame) -> DataFrame:
    """Add ``route`` (the message's branch, or the reason it has no entries) and ``key_agrees``.

    For single-direction messages, ``key_agrees`` indicates whether the key matches that direction.
    """
    route = _classify_route(col("is_object"), col("arrivals"), col("departures"))
    key_matches_route = col("key").eqNullSafe(col("route").cast("binary"))
    return (
        with_header(messages, count_entries=True)
        .select(*messages.columns, route.alias("route"))
        .withColumn(
            "key_agrees", when(col("route").isin(*DIRECTIONS), key_matches_route)
        )
    )


def missing_key_reason() -> Column:
    """Return a reason code for the first null key column, such as ``null_id``; null if none."""
    return coalesce(*[when(col(name).isNull(), f"null_{name}") for name in BOARD_KEY])


def _has_null_key(entry: Column) -> Column:
    return col("timestamp").isNull() | col("id").isNull() | entry["vehicle"].isNull()


def _with_route_and_key(
    messages: DataFrame, columns: Sequence[str], is_late: Column | bool
) -> DataFrame:
    route = _classify_route(col("_board").isNotNull(), *_board_lengths(DIRECTIONS))
    has_entries = greatest(*_board_lengths(DIRECTIONS)) > 0
    return (
        _parse_board_json(messages, columns, DIRECTIONS)
        .select("*", *_extract_fields(BOARD_FIELDS, "_board", ["timestamp", "id"]))
        .withColumn("route", when(has_entries & is_late, "late").otherwise(route))
    )


def find_rejects(messages: DataFrame, is_late: Column | bool = False) -> DataFrame:
    """Return the messages and entries that cannot be loaded into the table, with a ``reason``.

    Messages that have no entries, or whose ``timestamp`` satisfies ``is_late``, are returned with
    their raw payload. Entries with an incomplete key are identified by position, and only the
    first rejected entry of each board includes the payload.
    """
    has_entries = col("route").isin(*ROUTES_WITH_ENTRIES)
    invalid_positions = transform(
        "_entries", lambda entry, pos: when(_has_null_key(entry), pos)
    )
    once_per_message = when(col("direction") == ARRIVAL, array(lit(None).cast("int")))
    positions = when(has_entries, array_compact(invalid_positions)).otherwise(
        once_per_message
    )

    def build_reject(pos: Column, index: Column) -> Column:
        return struct(
            when(index == 0, col("value")).alias("value"), pos.alias("entry_no")
        )

    envelope_cols = [name for name in MESSAGE.names if name != "value"]
    direction = when(has_entries, col("direction")).alias("direction")
    reason = (
        when(has_entries, missing_key_reason()).otherwise(col("route")).alias("reason")
    )
    return (
        _with_route_and_key(messages, BOARD_KEY, is_late)
        # If the board-level key columns are set, a rejected entry must be missing its vehicle.
        .select("*", _explode_directions(DIRECTIONS), lit(None).alias("vehicle"))
        .select(
            *envelope_cols,
            direction,
            reason,
            inline(transform(positions, build_reject)),
        )
        .select(*envelope_cols, "value", "direction", "entry_no", "reason")
    )


def preparse(messages: DataFrame, is_late: Column | bool = False) -> DataFrame:
    """Parse messages into a cacheable input for ``explode_board_entries`` and ``find_rejects``.

    The result holds the parsed ``TABLE_FIELDS`` and keeps the raw payload only where rejects need it.
    """
    null_key_checks = [
        exists(f"_board.{_array_path(d)}", _has_null_key) for d in DIRECTIONS
    ]
    has_rejects = (
        ~col("route").isin(*ROUTES_WITH_ENTRIES)
        | null_key_checks[0]
        | null_key_checks[1]
    )
    return (
        _with_route_and_key(messages, TABLE_FIELDS, is_late)
        .withColumn("value", when(has_rejects, col("value")))
        .select(*MESSAGE.names, "_board")
    )
