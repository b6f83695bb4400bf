"""Tests for casts, date/time functions and JSON parsing. Malformed inputs are synthetic."""

from __future__ import annotations

import json
from datetime import date, datetime, timezone

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, sort_array, struct
from pyspark.sql.types import ArrayType, DataType, StructType

from tests.building import make_df, values
from trackside.functions import casts, documents, labels, times
from trackside.schemas import BYTES, FLOAT, INSTANT, INT, TEXT, make_struct

NESTED_SCHEMA = make_struct(
    a=TEXT, b=make_struct(a=TEXT, c=ArrayType(make_struct(a=TEXT)))
)


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def evaluate(spark, expression: Column, inputs, data_type: DataType = TEXT) -> dict:
    """Evaluate an expression over column ``x`` and map each input to its result."""
    inputs = list(inputs)
    df = make_df(
        spark,
        [{"n": n, "x": x} for n, x in enumerate(inputs)],
        make_struct(n=INT, x=data_type),
    )
    return {
        inputs[n]: result for n, result in values(df.select("n", expression.alias("y")))
    }


def test_to_delay_truncates_fractions_and_returns_null_for_invalid_input(spark):
    expected = {
        "1.9": 1,
        " 7 ": 7,
        "-60": -60,
        "+60": 60,
        "-90.5": -90,
        "-2147483648": -(2**31),
    }
    expected |= dict.fromkeys(
        ["x", "", "2147483648", "1e2", ".5", "5.", "5\n", "\t5", "٣", None]
    )
    assert evaluate(spark, casts.to_delay("x"), expected) == expected


def test_epoch_conversion_supports_years_1970_through_9999(spark):
    expected = {
        "0": utc(1970, 1, 1),
        "2147483648": utc(2038, 1, 19, 3, 14, 8),
        "253402300799.9": utc(9999, 12, 31, 23, 59, 59),
        **dict.fromkeys(
            ["-1", "253402300800", "9223372036854775807", "9" * 30, "soon"]
        ),
    }
    assert evaluate(spark, casts.epoch_to_instant("x"), expected) == expected


def test_timestamp_parsing_requires_exact_format_and_valid_datetime(spark):
    expected = {"2024-02-29 23:59:59": utc(2024, 2, 29, 23, 59, 59)}
    expected |= dict.fromkeys(
        ["2023-02-29 10:00:00", "2024-01-01 24:00:00", "2024-01-01 10:00:60"]
    )
    expected |= dict.fromkeys(
        ["2024-01-01T10:00:00", "2024-1-1 10:00:00", "0000-01-01 00:00:00"]
    )
    assert evaluate(spark, casts.parse_utc_timestamp("x"), expected) == expected


@settings(max_examples=5, deadline=None, derandomize=True)
@given(
    st.lists(st.floats(width=32, allow_nan=False, allow_infinity=False), min_size=50)
)
def test_coordinates_round_trip_through_strings(spark, coordinates):
    coordinates = [*coordinates, float(np.float32(5e-5)), float(np.float32(1e-45)), 1e7]
    df = make_df(spark, [{"x": x} for x in coordinates], make_struct(x=FLOAT))
    formatted_df = df.withColumn("text", casts.format_coordinate("x"))
    assert formatted_df.filter(casts.to_coordinate("text") == col("x")).count() == len(
        coordinates
    )


def test_dst_overlap_has_same_local_time_with_different_offsets(spark):
    expected = {
        utc(2024, 10, 27, 0, 30): "2024-10-27 02:30:00 7200",
        utc(2024, 10, 27, 1, 30): "2024-10-27 02:30:00 3600",
        utc(2100, 7, 1): "2100-07-01 02:00:00 7200",
    }
    zone = "Europe/Paris"
    formatted = concat_ws(
        " ", times.format_local_time("x", zone), times.utc_offset_s("x", zone)
    )
    assert evaluate(spark, formatted, expected, INSTANT) == expected


def test_utc_date_handles_timestamps_before_and_after_epoch(spark):
    expected = {
        utc(2024, 1, 1, 23, 59, 59): date(2024, 1, 1),
        utc(1969, 12, 31, 23, 59, 59, 500): date(1969, 12, 31),
    }
    assert evaluate(spark, times.utc_date("x"), expected, INSTANT) == expected


def test_platform_labels_are_normalized(spark):
    expected = {
        " 3": "3",
        "03": "3",
        "2a": "2A",
        "00": "0",
        "0a": "0A",
        "é": "é",
        None: None,
    }
    assert evaluate(spark, labels.normalize_platform(col("x")), expected) == expected


def test_train_type_extracts_letters_before_trailing_number(spark):
    expected = {
        "ZZ.VQR.rg1227 ": "RG",
        "S1X20": "X",
        "ZZ.44": "UNKNOWN",
        "RG5x": "UNKNOWN",
    }
    assert evaluate(spark, labels.train_type("x"), expected) == expected


def test_parsing_accepts_only_a_single_valid_utf8_json_object(spark):
    valid_inputs = [
        b"{}",
        b' {"a":1}\n',
        b'{"a":1,"a":2}',
        '{"a":"é"}'.encode(),
        b'{"_flaw":"x"}',
    ]
    invalid_inputs = [
        *(
            None,
            b"",
            b"null",
            b"[{}]",
            b'"{}"',
            b'{"a":"1',
            b"{} x",
            b"{}{}",
            b"{},{}",
            b"{}]}",
        ),
        *(
            b"{'a':1}",
            b'{"a":NaN}',
            b'{"a":1,}',
            b'{"a":01}',
            b'{"z":"\t"}',
            b'{"z":"\xff"}',
        ),
        *(b'{},{"_closing":""}', b'{},{"_closing":1}]} junk', b'{}],"_values":[{}'),
    ]
    expected = dict.fromkeys(valid_inputs, True) | dict.fromkeys(invalid_inputs, False)
    is_parsed = documents.parse_object("x", NESTED_SCHEMA).isNotNull()
    assert evaluate(spark, documents.is_json_object("x"), expected, BYTES) == expected
    assert evaluate(spark, is_parsed, expected, BYTES) == expected


def test_unquoted_literals_are_preserved_verbatim(spark):
    literals = ["1729986604.5", "1.50", "1e2", "-0", "0.00005", "true"]
    expected = {f'{{"z":"\\" 7","a": {text}}}': text for text in literals}
    assert (
        evaluate(spark, documents.parse_object("x", NESTED_SCHEMA)["a"], expected)
        == expected
    )


def project_to_schema(value: object, data_type: DataType) -> object:
    if isinstance(data_type, StructType) and isinstance(value, dict):
        return {
            field.name: project_to_schema(value.get(field.name), field.dataType)
            for field in data_type
        }
    if isinstance(data_type, ArrayType) and isinstance(value, list):
        return [project_to_schema(item, data_type.elementType) for item in value]
    return value if data_type == TEXT else None


LEAVES = (
    st.none() | st.integers() | st.floats(-1e12, 1e12) | st.text('a"\\1 {é', max_size=4)
)
NON_OBJECT_VALUES = LEAVES | st.lists(LEAVES, max_size=2)
ITEMS = st.fixed_dictionaries({}, optional={"a": LEAVES, "A": NON_OBJECT_VALUES})
INNER = st.fixed_dictionaries(
    {"c": st.lists(ITEMS | NON_OBJECT_VALUES, max_size=3) | ITEMS, "a": LEAVES}
)
DOCUMENTS = st.fixed_dictionaries(
    {}, optional={"b": INNER | NON_OBJECT_VALUES, "a": LEAVES}
)
PREAMBLES = st.sampled_from(
    ['"z":1,"z":2', f'"z":{"9" * 1200}', f'"z":{"[" * 1100}{"]" * 1100}']
)
TRAILERS = st.sampled_from(["", "", "\n", " x", ",{}", ',{"_closing":""}', "]}"])


@settings(max_examples=10, deadline=None, derandomize=True)
@given(st.lists(DOCUMENTS.map(json.dumps), min_size=20, max_size=40))
def test_type_mismatch_does_not_affect_other_fields(spark, json_strings):
    expected = {
        text: project_to_schema(
            json.loads(text, parse_int=str, parse_float=str), NESTED_SCHEMA
        )
        for text in json_strings
    }
    parsed = documents.parse_object("x", NESTED_SCHEMA)
    declared_fields = struct(
        *[parsed[name].alias(name) for name in NESTED_SCHEMA.names]
    )
    assert evaluate(spark, declared_fields, expected) == expected


@settings(max_examples=10, deadline=None, derandomize=True)
@given(st.lists(st.tuples(DOCUMENTS.map(json.dumps), PREAMBLES, TRAILERS), min_size=20))
def test_parsing_ignores_undeclared_fields_and_rejects_trailing_text(spark, cases):
    expected = {}
    for document, preamble, trailer in cases:
        text = f" {{{preamble}{', ' * (document != '{}')}{document[1:]}{trailer}"
        content = json.loads(document, parse_int=str, parse_float=str)
        expected[text] = (
            None if trailer.strip() else project_to_schema(content, NESTED_SCHEMA)
        )
    parsed = documents.parse_object("x", NESTED_SCHEMA).dropFields("_closing")
    assert evaluate(spark, parsed, expected) == expected


def test_parsing_with_duplicate_keys_nulls_only_mistyped_array_elements(spark):
    text = r'{"z":1,"z":2,"a":"=x","b":{"c":[{"a":"V"},"x","{\"a\":\"Q\"}",{"a":7}],"a":["y"]}}'
    items = [{"a": "V"}, None, None, {"a": "7"}]
    parsed = documents.parse_object("x", NESTED_SCHEMA).dropFields("_closing")
    assert evaluate(spark, parsed, [text]) == {
        text: {"a": "=x", "b": {"a": '["y"]', "c": items}}
    }


def test_undeclared_fields_are_reported_without_their_nested_fields(spark):
    expected = {
        '{"a":{"q":1},"z":{"y":1},"b":{"A":null,"c":[{"x":1},7,{"x":2}]}}': [
            "b.A",
            "b.c.x",
            "z",
        ],
        '{"z":1,"z":2,"b":{"y":1}}': ["b.y", "z"],
        '{"b":"{\\"y\\":1}"}': [],
        '{"z":1} x': None,
    }
    field_paths = sort_array(documents.undeclared_fields("x", NESTED_SCHEMA))
    assert evaluate(spark, field_paths, expected) == expected
