"""Parsing, normalization and validation of platform labels, train ids and coordinates."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    regexp_extract,
    regexp_replace,
    translate,
    trim,
    upper,
    when,
)

UNKNOWN_TRAIN_TYPE = "UNKNOWN"


def is_assigned_platform(label: Column) -> Column:
    """Return false for null and for the placeholders shown before a platform is assigned."""
    return label.isNotNull() & ~label.isin("", "?")


def normalize_label(label: Column) -> Column:
    """Trim surrounding spaces and convert ASCII letters to uppercase."""
    return translate(trim(label), ascii_lowercase, ascii_uppercase)


def normalize_platform(label: Column) -> Column:
    """Normalize a platform label: `` 3`` and ``03`` become ``3``, and ``2a`` becomes ``2A``."""
    return regexp_replace(normalize_label(label), "^0+(?=[0-9])", "")


def train_type(vehicle: Column | str) -> Column:
    """The letters before the number that ends a train id: ``RG`` for ``ZZ.VQR.rg1227``."""
    type_code = regexp_extract(vehicle, r"([A-Za-z]+)[0-9]+ *\z", 1)
    return when(type_code != "", upper(type_code)).otherwise(UNKNOWN_TRAIN_TYPE)


def is_valid_position(longitude: Column, latitude: Column) -> Column:
    """Return whether the coordinates are in range and are not the placeholder (0, 0)."""
    in_range = longitude.between(-180, 180) & latitude.between(-90, 90)
    return in_range & ((longitude != 0) | (latitude != 0))
