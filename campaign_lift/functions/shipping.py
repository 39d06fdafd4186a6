"""Serialization helpers for shipping Python code to executors."""

from __future__ import annotations

import pickle
import sys
from typing import TypeVar

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

Value = TypeVar("Value")


def register_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def broadcast_with_code(spark: SparkSession, value: Value) -> Broadcast[Value]:
    """Broadcast a value of bounded size together with its class definitions."""
    return spark.sparkContext.broadcast(_PickleByValueWrapper(value))


class _PickleByValueWrapper:
    """Wrapper that serializes with cloudpickle and unpickles as the wrapped value.

    A plain broadcast would pickle the value's classes by reference.
    """

    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)
