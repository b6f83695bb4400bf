"""JSON parsing that is strict about syntax and lenient about types.

``from_json`` alone does the opposite: it ignores trailing content after the first value, and it
discards an entire array if one element has the wrong type. It also reformats unquoted numbers,
turning ``1729986604.5`` into ``1.7299866045E9``.

The public functions take the name of a string or binary column.
"""

from __future__ import annotations

import secrets
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import array_distinct, expr, when
from pyspark.sql.types import ArrayType, DataType, StructType

from trackside.schemas import TEXT, extended, make_struct

_NO_LIMIT = 2**31 - 1
_BASE_JSON_OPTIONS = (
    "'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',"
    f" 'columnNameOfCorruptRecord', '_flaw', 'maxNestingDepth', '{_NO_LIMIT}'"
)
_STRICT_OPTIONS = f"{_BASE_JSON_OPTIONS}, 'maxNumLen', '{_NO_LIMIT}'"
_STRICT_NO_NUMBERS_OPTIONS = f"{_BASE_JSON_OPTIONS}, 'maxNumLen', '0'"
# The wrapper array's field name and end marker. Random, so a document cannot spoof either.
_SENTINEL_FIELD = f"_{secrets.token_hex(8)}"

# Matches the rest of a JSON string after its opening quote.
_STRING_TAIL_PATTERN = r'((?:[^"\\]++|\\.)*+")'
# Captures everything up to the next unquoted number, then the number itself.
_UNQUOTED_NUMBER_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)([0-9-][0-9.eE+-]*+)'
)


def _to_ddl(dtype: DataType) -> str:
    if isinstance(dtype, ArrayType):
        return f"array<{_to_ddl(dtype.elementType)}>"
    if isinstance(dtype, StructType):
        return f"struct<{', '.join(f'`{field.name}`: {_to_ddl(field.dataType)}' for field in dtype)}>"
    return dtype.simpleString()


def _let(name: str, value: str, body: str) -> str:
    """Build SQL that binds ``name`` to ``value`` in ``body``, evaluating ``value`` only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _parse_strict(text: str, schema: StructType, options: str) -> str:
    """Build SQL that parses the JSON object in ``text``, returning null on any error.

    The text is parsed as the first element of an array. It contains exactly one value if the
    next element is the sentinel.
    """
    wrapped = f"""concat('{{"{_SENTINEL_FIELD}":[', {text}, ',{{"_closing":"{_SENTINEL_FIELD}"}}]}}')"""
    envelope = make_struct(
        **{_SENTINEL_FIELD: ArrayType(extended(schema, _closing=TEXT))}, _flaw=TEXT
    )
    return _let(
        "parsed",
        f"from_json({wrapped}, '{_to_ddl(envelope)}', map({options}))",
        f"CASE WHEN parsed._flaw IS NULL AND get(parsed.{_SENTINEL_FIELD}, 1)._closing = '{_SENTINEL_FIELD}'"
        f" THEN parsed.{_SENTINEL_FIELD}[0] END",
    )


def _parse_by_level(prefixed: str, dtype: DataType) -> str:
    """Build SQL that parses valid JSON level by level, so a type mismatch nulls only that value.

    Each level is extracted as strings. To distinguish objects and arrays from strings containing
    JSON, every string value and field name in ``prefixed`` must be prefixed with ``=``.
    """
    if isinstance(dtype, ArrayType):
        items = f"from_json({prefixed}, 'array<string>', map({_STRICT_OPTIONS}))"
        parsed = (
            f"transform({items}, item -> {_parse_by_level('item', dtype.elementType)})"
        )
        return f"CASE WHEN startswith({prefixed}, '[') THEN {parsed} END"
    if isinstance(dtype, StructType):
        level_ddl = _to_ddl(make_struct(**{f"={name}": TEXT for name in dtype.names}))
        fields = [
            f"'{f.name}', {_parse_by_level(f'level.`={f.name}`', f.dataType)}"
            for f in dtype
        ]
        level = f"from_json({prefixed}, '{level_ddl}', map({_STRICT_OPTIONS}))"
        parsed = _let("level", level, f"named_struct({', '.join(fields)})")
        return f"CASE WHEN startswith({prefixed}, '{{') THEN {parsed} END"
    return f"""regexp_replace({prefixed}, r'(?s)^=(.*)|(")={_STRING_TAIL_PATTERN}', '$1$2$3')"""


def _is_object(text: str) -> str:
    return f"{_parse_strict(text, make_struct(), _STRICT_OPTIONS)} IS NOT NULL"


def is_json_object(column: str) -> Column:
    """Return whether the value is valid UTF-8 and exactly one JSON object; never null."""
    text = f"string({column})"
    return expr(f"{_is_object(text)} AND is_valid_utf8({text})")


def parse_object(column: str, schema: StructType) -> Column:
    """Parse exactly one JSON object, returning null for any other input.

    All leaf fields in ``schema`` must be strings. Unquoted values are read as their literal text,
    and a type mismatch nulls only the affected value. Documents that match the schema are parsed
    once; only the rest use the slower fallback. The result has one internal field in addition to
    those in ``schema``, which callers should ignore.
    """
    text = f"string({column})"
    result_schema = extended(schema, _closing=TEXT)
    quoted = f"""regexp_replace({text}, r'{_UNQUOTED_NUMBER_PATTERN}', '$1"$2"')"""
    # A variant cast nulls only mismatched values, but variants reject duplicate keys and very
    # deep nesting. Those documents are parsed level by level instead.
    trimmed = "substring(quoted, instr(quoted, '{'))"
    prefixed = f"""regexp_replace({trimmed}, r'"{_STRING_TAIL_PATTERN}', '"=$1')"""
    by_level = _let("marked", prefixed, _parse_by_level("marked", result_schema))
    by_variant = f"try_cast(try_parse_json(quoted) AS {_to_ddl(result_schema)})"
    fallback = _let("quoted", quoted, f"coalesce({by_variant}, {by_level})")
    return expr(
        f"CASE WHEN is_valid_utf8({text}) THEN coalesce("
        f"  {_parse_strict(text, schema, _STRICT_NO_NUMBERS_OPTIONS)},"
        f"  CASE WHEN {_is_object(text)} THEN {fallback} END) END"
    )


def may_have_field(column: str, name: str) -> Column:
    """Cheaply check for a field. No false negatives if ``name`` has only lowercase letters."""
    substrings = (f'"{name}"', r"\u006", r"\u007")
    return expr(
        " OR ".join(f"contains(string({column}), r'{part}')" for part in substrings)
    )


class _JsonAccessor(NamedTuple):
    """SQL templates that extract object keys and array items at a JSON path."""

    names: str
    items: str


# The empty struct keeps Spark from copying the fields' values along with their names.
_VARIANT_ACCESSOR = _JsonAccessor(
    names="map_keys(try_variant_get({value}, '{path}', 'map<string, struct<>>'))",
    items="try_variant_get({value}, '{path}', 'array<variant>')",
)
_STRING_ACCESSOR = _JsonAccessor(
    names="json_object_keys(get_json_object({value}, '{path}'))",
    items="from_json(get_json_object({value}, '{path}'), 'array<string>')",
)


def undeclared_fields(column: str, schema: StructType) -> Column:
    """Return the distinct dotted paths of JSON fields that are not declared in ``schema``.

    Nested objects are inspected only where the schema declares a struct.
    """
    text = f"string({column})"
    by_variant = _undeclared_fields_sql(_VARIANT_ACCESSOR, "root", "$", schema, "")
    by_string = _undeclared_fields_sql(_STRING_ACCESSOR, text, "$", schema, "")
    # Variants are faster, but a document with duplicate keys cannot be parsed as one.
    paths = _let(
        "root",
        f"try_parse_json({text})",
        f"if(root IS NULL, {by_string}, {by_variant})",
    )
    return when(is_json_object(column), array_distinct(expr(paths)))


def _undeclared_fields_sql(
    accessor: _JsonAccessor, value: str, path: str, dtype: DataType, prefix: str
) -> str:
    """Build SQL that lists undeclared fields at and below ``path``, whose type is ``dtype``."""
    if isinstance(dtype, ArrayType):
        items = accessor.items.format(value=value, path=path)
        item_paths = _undeclared_fields_sql(
            accessor, "item", "$", dtype.elementType, prefix
        )
        return f"coalesce(flatten(transform({items}, item -> {item_paths})), array())"
    names = f"coalesce({accessor.names.format(value=value, path=path)}, array())"
    declared = ", ".join(f"'{name}'" for name in dtype.names)
    undeclared = f"filter({names}, name -> name NOT IN ({declared}))"
    direct_paths = f"transform({undeclared}, name -> '{prefix}' || name)"
    nested_paths = [
        _undeclared_fields_sql(
            accessor,
            value,
            f"{path}.{field.name}",
            field.dataType,
            f"{prefix}{field.name}.",
        )
        for field in dtype
        if field.dataType != TEXT
    ]
    return f"concat({', '.join([direct_paths, *nested_paths])})"
