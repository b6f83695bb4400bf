"""Broadcast read-only objects that each Python worker loads once and reuses across tasks."""

from __future__ import annotations

import pickle
from typing import TypeVar

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

Value = TypeVar("Value")


class PickleByValue:
    """Wrapper that unpickles to ``value``, even where this package is not installed."""

    def __init__(self, value: object) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def shared(spark: SparkSession, value: Value) -> Broadcast[Value]:
    """Broadcast a bounded-size value along with its classes, which Spark pickles by reference."""
    return spark.sparkContext.broadcast(PickleByValue(value))
