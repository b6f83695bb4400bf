"""Random low-cardinality datasets that make ties and boundary cases common.

All data is synthetic, including the deliberately corrupted messages and response bodies.
"""

from __future__ import annotations

import json
from datetime import datetime
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tests.building import START_S, at, to_arrow
from trackside import schemas

DAY_S = 86400
# Four minutes before European daylight saving time ends in 2024, in seconds since START_S.
_STREAM_START_S = 1_729_990_800 - 240 - START_S

_STATION_IDS = ["HUB", "HUB", "HUB", "A", "B", "b", "É", "😀", "ｚ", ""]
_VEHICLES = ["ZZ.IC1", "ZZ.IC1", "ZZ.IC2", "zz.ic1", " ZZ.RG3 ", "ZZ.44", "ZZ.RG5x", ""]
_PLATFORMS = ["1"] * 12 + ["2", "02", " 2", "2a", "2A", "0", "00", "", "?", " ? ", None]
_STATION_NAMES = ["North", "North", "north", "Nörth", None]
_DELAYS = [0, 0, 60, 120, 179, 180, 181, 299, 300, 300, 300, 301, -60, -600, -601, None]
_EXTREME_DELAYS = [900, 21600, 21601, 2**31 - 1, -(2**31)]
_COORDINATES = [4.125, 4.125, -0.0625, 0.0, 0.0, 0.00005, 90.0, 181.0, None]
_COORDINATE_TEXTS = [
    "4.125",
    "4.125",
    " -0.1 ",
    "+7",
    "0,5",
    "1e2",
    ".5",
    "5.",
    "",
    None,
]
_DELAY_TEXTS = [
    *(
        "0",
        "60",
        "180",
        "181",
        "240",
        "300",
        "300",
        "360",
        " 7 ",
        "+60",
        "-90.5",
        "-0.9",
        "x",
    ),
    *("1e2", "", "2147483648", "-2147483648", "5\n", "٣", 120, True, None),
]
_NON_OBJECT_PAYLOADS = [
    None,
    b"",
    b"null",
    b"[]",
    b'[{"timestamp":"1"}]',
    b"\xff\xfe",
    b"<html>",
    b"7",
]


def write_datasets(output_dir: Path, seed: int, scale: float = 1) -> str:
    """Write all five datasets to ``output_dir``. A ``scale`` of 0 makes them empty."""
    rng = Random(seed)
    history_rows = _generate_history(rng, int(450 * scale))
    tables = {
        "station_list": (
            _generate_station_list(rng, int(20 * scale)),
            schemas.STATION_LIST,
        ),
        "poll_responses": (
            _generate_responses(rng, int(500 * scale)),
            schemas.POLL_RESPONSE,
        ),
        "board_messages": (_generate_messages(rng, int(700 * scale)), schemas.MESSAGE),
        "board_history": (history_rows, schemas.BOARD_ROW),
        "board_writes": (
            _generate_writes(rng, history_rows, int(400 * scale)),
            schemas.BOARD_WRITE,
        ),
    }
    for name, (rows, schema) in tables.items():
        pq.write_table(to_arrow(rows, schema), output_dir / f"{name}.parquet")
    return str(output_dir)


def _biased_choice(
    rng: Random, default: object, *alternatives: object, odds: float = 0.08
) -> object:
    return rng.choice(alternatives) if rng.random() < odds else default


def _place(rng: Random) -> object:
    station_info = {
        "id": _biased_choice(rng, rng.choice(_STATION_IDS[:6]), *_STATION_IDS, None),
        "name": rng.choice(_STATION_NAMES),
        "locationX": rng.choice(_COORDINATE_TEXTS),
        _biased_choice(rng, "locationY", "locationy"): rng.choice(_COORDINATE_TEXTS),
    }
    return _biased_choice(rng, station_info, None, "text", [], odds=0.03)


def _entry(rng: Random) -> object:
    scheduled_epoch = START_S + _STREAM_START_S + rng.choice([-3000, 240, 600, 600])
    edge_case_times = [
        f"{scheduled_epoch}000",
        f"{scheduled_epoch}.9",
        "0",
        "-1",
        "4102444800",
    ]
    flags = ["0", "0", "1", "", " 1", 1, None]
    alerts = [
        {
            "header": rng.choice(_STATION_NAMES),
            "description": rng.choice(["", "a\nb", None]),
        }
    ]
    board_entry = {
        "vehicle": _biased_choice(rng, rng.choice(_VEHICLES[:4]), *_VEHICLES, None),
        "platform": rng.choice(["1", "1", 1, "2", None]),
        "delay": rng.choice(_DELAY_TEXTS),
        "time": _biased_choice(rng, str(scheduled_epoch), *edge_case_times),
        "stationinfo": _place(rng),
        "vehicleinfo": _biased_choice(
            rng, {"type": "IC", "@id": "a/b"}, None, {"Type": "IC"}, 3
        ),
        "platforminfo": {"normal": rng.choice(flags)},
        **{name: rng.choice(flags) for name in ("canceled", "left", "isExtra")},
        **_biased_choice(
            rng, {}, {"alerts": {"alert": [*alerts, None, *alerts]}}, odds=0.2
        ),
    }
    return _biased_choice(rng, board_entry, None, "text", {}, odds=0.05)


def _random_payload(rng: Random, snapshot_s: int, direction: str) -> bytes | None:
    epoch = START_S + snapshot_s
    document = {
        "timestamp": _biased_choice(
            rng, str(epoch), epoch, f" {epoch}.5", "0", "soon", None
        ),
        "stationinfo": _place(rng),
        **_biased_choice(rng, {}, {"version": None}),
    }
    for board_direction in _biased_choice(rng, [direction], schemas.DIRECTIONS, []):
        entries = [_entry(rng) for _ in range(rng.choice([0, 1, 2, 3, 5]))]
        document[f"{board_direction}s"] = {
            board_direction: _biased_choice(rng, entries, None, "none", odds=0.04)
        }
    payload = json.dumps(document, ensure_ascii=rng.random() < 0.5).encode()
    return _biased_choice(
        rng,
        payload,
        payload[:-9],
        payload + b"}",
        payload + payload,
        *_NON_OBJECT_PAYLOADS,
    )


def _random_snapshot_s(rng: Random) -> int:
    minute = rng.choice([0, 1, 2, 3, 4, 7, 8, 12, 13, 14])
    return _STREAM_START_S + 60 * minute + rng.choice([0, 0, 1, 30, 59])


def _generate_messages(rng: Random, count: int) -> list[dict]:
    rows = []
    for offset in range(count):
        snapshot_s = _random_snapshot_s(rng)
        direction = rng.choice(schemas.DIRECTIONS)
        payload = _random_payload(rng, snapshot_s, direction)
        rows.append(
            {
                "msg_partition": _biased_choice(rng, offset % 2, 5, odds=0.01),
                "msg_offset": offset,
                "appended_at": at(
                    snapshot_s + _biased_choice(rng, 0.5, 61, 125, 240, 900, odds=0.2)
                ),
                "key": _biased_choice(
                    rng, direction.encode(), b"arrival", b"Departure", None
                ),
                "value": _biased_choice(
                    rng, payload, *[row["value"] for row in rows[-3:]], payload
                ),
            }
        )
    return rows


def _generate_station_list(rng: Random, count: int) -> list[dict]:
    ids = [*_STATION_IDS[2:7], "", " A", "a b&c/*~", None]
    return [
        {"poller_id": rng.choice([1, 1, 2, 3]), "station_id": rng.choice(ids)}
        for _ in range(count)
    ]


def _generate_responses(rng: Random, count: int) -> list[dict]:
    rows = []
    for response_id in range(count):
        direction = _biased_choice(
            rng, rng.choice(schemas.DIRECTIONS), "both", odds=0.02
        )
        body = _random_payload(rng, _random_snapshot_s(rng), direction)
        response = {
            "response_id": response_id,
            "poller_id": rng.choice([1, 1, 1, 2, 2, 4]),
            "cycle_no": rng.choice([10, 11, 12, 13, 16, 17]),
            "station_id": rng.choice(_STATION_IDS[2:8]),
            "direction": direction,
            "requested_at": at(0),
            "elapsed_ms": _biased_choice(
                rng, rng.randrange(50), 30000, 30001, None, odds=0.2
            ),
            "status": _biased_choice(rng, 200, 199, 299, 300, 503, None, odds=0.15),
            "body": body and body.decode(errors="replace") or None,
            "error": _biased_choice(rng, None, "timeout", "reset", ""),
        }
        rows += [response] * _biased_choice(rng, 1, 2, 3)
    return rows


def _random_direction_fields(rng: Random, suffix: str, scheduled_s: int) -> dict:
    return {
        f"id{suffix}": _biased_choice(rng, rng.choice(["HUB", "FAR"]), "A", None),
        f"name{suffix}": rng.choice(_STATION_NAMES),
        f"locationx{suffix}": rng.choice(_COORDINATES),
        f"locationy{suffix}": rng.choice(_COORDINATES),
        f"delay{suffix}": _biased_choice(
            rng, rng.choice(_DELAYS), *_EXTREME_DELAYS, odds=0.03
        ),
        f"time{suffix}": _biased_choice(
            rng, at(scheduled_s), None, at(-START_S), odds=0.03
        ),
    }


def _random_observation(
    rng: Random, observed_s: int, arrival_s: int, departure_s: int
) -> dict:
    arrival_fields = _random_direction_fields(rng, "arr", arrival_s)
    departure_fields = _random_direction_fields(rng, "dep", departure_s)
    return {
        "timestamp": at(observed_s),
        "name": rng.choice(_STATION_NAMES),
        "locationx": rng.choice(_COORDINATES),
        "locationy": rng.choice(_COORDINATES),
        "platform": rng.choice(_PLATFORMS),
        "loaded_at": _biased_choice(
            rng, at(observed_s + rng.choice([2.0015, 90])), None
        ),
        "loaded_at_df": _biased_choice(
            rng, at(observed_s + rng.choice([-0.0005, 0, 1.25])), None
        ),
        **_biased_choice(
            rng,
            arrival_fields | departure_fields,
            arrival_fields,
            departure_fields,
            {},
            odds=0.2,
        ),
    }


def _generate_history(rng: Random, num_stops: int) -> list[dict]:
    rows_by_key = {}
    last_midnight_s = _STREAM_START_S // DAY_S * DAY_S
    for _ in range(num_stops):
        stop_key = {"id": rng.choice(_STATION_IDS), "vehicle": rng.choice(_VEHICLES)}
        day_s = last_midnight_s - DAY_S * rng.choice([0, 0, 1, 2, 3, 3, 5])
        minute = rng.choice([-15, -15, 60, 180, 720]) + rng.choice(
            [0, 2, 3, 10, 15, 18, 30]
        )
        arrival_s = day_s + 60 * minute + _biased_choice(rng, 0, 1, -1)
        departure_s = arrival_s + rng.choice([0, 60, 180, 180, 600, 3600, -60])
        for _ in range(rng.choice([1, 2, 4, 6])):
            observed_s = arrival_s - rng.choice(
                [-90, 0, 60, 120, 180, 240, 541, 900, 4000]
            )
            rows_by_key[observed_s, *stop_key.values()] = (
                stop_key | _random_observation(rng, observed_s, arrival_s, departure_s)
            )
    return list(rows_by_key.values())


def _random_timestamp_string(rng: Random, timestamp: datetime | None) -> str | None:
    text = timestamp and timestamp.strftime("%Y-%m-%d %H:%M:%S")
    return _biased_choice(
        rng, text, "2024-02-30 10:00:00", f"{text} ", "2024-10-26T10:00:00", ""
    )


def _generate_writes(rng: Random, history_rows: list[dict], count: int) -> list[dict]:
    rows = []
    for _ in range(count):
        target = rng.choice(history_rows[:120])
        observed_s = (
            int(target["timestamp"].timestamp())
            - START_S
            + _biased_choice(rng, 0, 7, odds=0.3)
        )
        scheduled_s = observed_s // 60 * 60 + rng.choice([0, 120, -2 * DAY_S])
        row = _random_observation(rng, observed_s, scheduled_s, scheduled_s + 60)
        row |= {
            name: _biased_choice(rng, target[name], None, odds=0.03)
            for name in ("id", "vehicle")
        }
        row |= {
            name: rng.choice(_COORDINATE_TEXTS) for name in schemas.COORDINATE_COLUMNS
        }
        row |= {
            name: _random_timestamp_string(rng, row.get(name))
            for name in schemas.LISTED_TIME_COLUMNS
        }
        row |= {name: at(rng.choice([1, 2.5])) for name in schemas.LOAD_TIME_COLUMNS}
        row |= {
            "batch_id": rng.choice([1, 2]),
            **_biased_choice(rng, {}, {"timestamp": None}),
        }
        rows += [row] * _biased_choice(rng, 1, 2)
    return rows
