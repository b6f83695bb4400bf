"""Schemas for the API's board document, the topic and the stored tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ARRIVAL = "arrival"
DEPARTURE = "departure"
DIRECTIONS = (ARRIVAL, DEPARTURE)

# Minimum delay at which a train counts as late.
LATE_THRESHOLD_S = 300

TEXT = StringType()
BYTES = BinaryType()
INSTANT = TimestampType()
INT = IntegerType()
LONG = LongType()
FLOAT = FloatType()
DOUBLE = DoubleType()
BOOLEAN, DATE = BooleanType(), DateType()


def make_struct(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType([StructField(name, dtype) for name, dtype in fields.items()])


def extended(schema: StructType, **fields: DataType) -> StructType:
    """Return a copy of ``schema`` with ``fields`` appended."""
    return StructType(schema.fields + make_struct(**fields).fields)


def prune_schema(dtype: DataType, paths: Iterable[str]) -> DataType:
    """Prune a nested type to the fields at the dotted ``paths``, recursing into arrays."""
    paths = list(paths)
    if "" in paths:
        return dtype
    if isinstance(dtype, ArrayType):
        return ArrayType(prune_schema(dtype.elementType, paths))
    subpaths: dict[str, list[str]] = {}
    for path in paths:
        name, _, rest = path.partition(".")
        subpaths.setdefault(name, []).append(rest)
    return make_struct(
        **{
            name: prune_schema(dtype[name].dataType, rest)
            for name, rest in subpaths.items()
        }
    )


# Fields of the API's board document. Names are case-sensitive, and every leaf is a string.
PLACE = make_struct(locationX=TEXT, locationY=TEXT, id=TEXT, name=TEXT)
VEHICLE = make_struct(
    name=TEXT, shortname=TEXT, number=TEXT, type=TEXT, locationx=TEXT, locationy=TEXT
).add("@id", TEXT)
ENTRY = make_struct(
    id=TEXT,
    delay=TEXT,
    station=TEXT,
    stationinfo=PLACE,
    time=TEXT,
    vehicle=TEXT,
    vehicleinfo=VEHICLE,
    platform=TEXT,
    platforminfo=make_struct(name=TEXT, normal=TEXT),
    canceled=TEXT,
    left=TEXT,
    isExtra=TEXT,
    departureConnection=TEXT,
)
ALERTS = make_struct(
    alert=ArrayType(make_struct(id=TEXT, header=TEXT, description=TEXT))
)


def _board_document_schema(entry_schema: StructType) -> StructType:
    return make_struct(
        timestamp=TEXT,
        station=TEXT,
        stationinfo=PLACE,
        arrivals=make_struct(arrival=ArrayType(entry_schema)),
        departures=make_struct(departure=ArrayType(entry_schema)),
    )


BOARD_DOCUMENT = _board_document_schema(ENTRY)
# The API also returns alerts on request. They can be parsed, but are not in the declared schema.
BOARD_DOCUMENT_WITH_ALERTS = _board_document_schema(extended(ENTRY, alerts=ALERTS))

STATION_LIST = make_struct(station_id=TEXT, poller_id=LONG, description=TEXT)

POLL_RESPONSE = make_struct(
    response_id=LONG,
    poller_id=LONG,
    cycle_no=LONG,
    station_id=TEXT,
    direction=TEXT,
    requested_at=INSTANT,
    elapsed_ms=INT,
    status=INT,
    body=TEXT,
    error=TEXT,
)

MESSAGE = make_struct(
    msg_partition=LONG, msg_offset=LONG, appended_at=INSTANT, key=BYTES, value=BYTES
)
MESSAGE_ID = ("msg_partition", "msg_offset")

# Schema of the stored table, as exposed to SQL clients.
BOARD_ROW = make_struct(
    loaded_at=INSTANT,
    timestamp=INSTANT,
    id=TEXT,
    name=TEXT,
    locationx=FLOAT,
    locationy=FLOAT,
    vehicle=TEXT,
    platform=TEXT,
    idarr=TEXT,
    namearr=TEXT,
    locationxarr=FLOAT,
    locationyarr=FLOAT,
    delayarr=INT,
    timearr=INSTANT,
    iddep=TEXT,
    namedep=TEXT,
    locationxdep=FLOAT,
    locationydep=FLOAT,
    delaydep=INT,
    timedep=INSTANT,
    loaded_at_df=INSTANT,
)
BOARD_KEY = ("timestamp", "id", "vehicle")
LOAD_TIME_COLUMNS = ("loaded_at", "loaded_at_df")

# Attributes of the polled station, and the columns shared by both entries of a pair.
STATION_DESCRIPTION = ("name", "locationx", "locationy")
SHARED_COLUMNS = ("timestamp", "id", *STATION_DESCRIPTION, "vehicle", "platform")

# Fields specific to one entry of a pair, and their table column names for each direction.
SIDE_FIELDS = ("other_id", "other_name", "other_x", "other_y", "delay_s", "listed_at")
SIDE_COLUMNS = {
    ARRIVAL: (
        "idarr",
        "namearr",
        "locationxarr",
        "locationyarr",
        "delayarr",
        "timearr",
    ),
    DEPARTURE: (
        "iddep",
        "namedep",
        "locationxdep",
        "locationydep",
        "delaydep",
        "timedep",
    ),
}


def side_column_mapping(direction: str) -> dict[str, str]:
    """Map each of ``SIDE_FIELDS`` to its table column for ``direction``."""
    return dict(zip(SIDE_FIELDS, SIDE_COLUMNS[direction], strict=True))


# Struct types for the shared and direction-specific parts of an entry.
SHARED_STRUCT = make_struct(
    **{name: BOARD_ROW[name].dataType for name in SHARED_COLUMNS}
)
SIDE_STRUCT = make_struct(
    **{
        field: BOARD_ROW[name].dataType
        for field, name in side_column_mapping(ARRIVAL).items()
    }
)

# Writers may send coordinates and scheduled times as strings.
COORDINATE_COLUMNS = tuple(field.name for field in BOARD_ROW if field.dataType == FLOAT)
LISTED_TIME_COLUMNS = ("timearr", "timedep")
BOARD_WRITE = make_struct(
    batch_id=LONG,
    **{field.name: field.dataType for field in BOARD_ROW}
    | dict.fromkeys(COORDINATE_COLUMNS + LISTED_TIME_COLUMNS, TEXT),
)
