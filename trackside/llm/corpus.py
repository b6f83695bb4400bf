"""Corpus dataset definitions and column helpers shared by the operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    sha2,
    substring,
    transform,
    unhex,
)
from pyspark.sql.types import StructType

from trackside.sources.datasets import Dataset

DOCUMENT_SCHEMA = (
    StructType()
    .add("doc_id", "long")
    .add("text", "string")
    .add("lang", "string")
    .add("source", "string")
    .add("n_chars", "long")
)
DOCUMENTS = Dataset("documents", DOCUMENT_SCHEMA, spread_by=("doc_id",))
BENCHMARK = Dataset(
    "benchmark", StructType().add("item_id", "long").add("text", "string")
)

# Words are delimited by ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating nulls as empty."""
    return text_or_empty().cast("binary")


def valid_utf8_text() -> Column:
    """Return ``text_or_empty()`` with invalid UTF-8 bytes replaced by U+FFFD."""
    return make_valid_utf8(text_or_empty())


def digest(data: Column | str) -> Column:
    """Return the first 16 bytes of the SHA-256 hash of ``data``, for use as a join key."""
    return unhex(substring(sha2(data, 256), 1, 32))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it in a lambda."""
    return transform(array(value), lambda x: func(x))[0]


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of ``struct_col`` as top-level columns, replacing any with the same name.

    The struct is passed through a generator (``explode``) to stop Spark from re-evaluating it for
    every filter on one of its fields.
    """
    temp_col = temp_column_name()
    df = docs.select("*", explode(array(struct_col)).alias(temp_col))
    field_names = df.schema[temp_col].dataType.names
    return df.withColumns({name: col(temp_col)[name] for name in field_names}).drop(
        temp_col
    )
