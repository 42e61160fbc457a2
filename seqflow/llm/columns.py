"""Helpers for column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` worked out once, not once for each element
    that a function inside ``body`` goes through."""
    return F.transform(F.array(value), body)[0]


def broadcast_if_small(rows: DataFrame, most: int) -> DataFrame:
    """Broadcast a written table of at most ``most`` rows; a larger one is left
    for Spark to join by shuffle."""
    return F.broadcast(rows) if rows.count() <= most else rows
