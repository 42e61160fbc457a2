"""Column expressions shared by the jobs. All stay JVM-side (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Alert texts. The id follows the first two directly, with no space.
FREEZING_ALARM_PREFIX = "Freezing Alarm for"
LATE_READING_PREFIX = "*** late reading ***"
FIRE_ALERT_MESSAGE = "Risk of fire!"
RISING_ALERT_TEMPLATE = ("Temperature of sensor '", "' monotonically increased for 0.5 second.")

# Multiplier of the repeatable timestamp jitter (a Knuth multiplicative hash).
JITTER_MULTIPLIER = 2654435761


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def fahrenheit_to_celsius(temperature: Column | str = "temperature") -> Column:
    """(t - 32) * (5 / 9), with 5 / 9 as a double."""
    return (_c(temperature) - F.lit(32)) * F.lit(5.0 / 9.0)


def window_end_ms(ts_ms: Column | str, size_ms: int) -> Column:
    """End of the epoch-aligned tumbling window holding ts_ms:
    (floor(ts / size) + 1) * size, in exact integer arithmetic (pmod floors
    negative and 1970 times correctly)."""
    ts = _c(ts_ms)
    return ts - F.pmod(ts, F.lit(size_ms)) + F.lit(size_ms)


def epoch_ms_to_timestamp(ts_ms: Column | str) -> Column:
    """The UTC instant ts_ms milliseconds after the epoch (zone independent)."""
    return F.timestamp_millis(_c(ts_ms))


def jitter_offset(seq: Column | str, bound_ms: int,
                  multiplier: int = JITTER_MULTIPLIER) -> Column:
    """(seq * multiplier) mod bound, taken exactly: reducing both factors
    modulo the bound first keeps every intermediate far inside 64 bits."""
    return F.pmod(F.pmod(_c(seq), F.lit(bound_ms)) * F.lit(multiplier % bound_ms),
                  F.lit(bound_ms))


def id_tokens(sensor_id: Column | str) -> Column:
    """Split an id at every '_' and drop trailing empty pieces.

    The empty id gives one empty token; an id made only of '_' gives none;
    leading and inner empty pieces stay.
    """
    sid = _c(sensor_id)
    stripped = F.regexp_replace(sid, r"_+\z", "")
    return (F.when(sid == F.lit(""), F.array(F.lit("")))
            .when(stripped == F.lit(""), F.array().cast("array<string>"))
            .otherwise(F.split(stripped, "_", -1)))


def array_text(arr: Column | str) -> Column:
    """An array printed as [1, 9, 2], null elements as null."""
    parts = F.transform(_c(arr), lambda x: F.coalesce(x.cast("string"), F.lit("null")))
    return F.concat(F.lit("["), F.array_join(parts, ", "), F.lit("]"))


def freezing_message(sensor_id: Column | str = "sensor_id") -> Column:
    return F.concat(F.lit(FREEZING_ALARM_PREFIX), _c(sensor_id))


def late_reading_message(sensor_id: Column | str = "sensor_id") -> Column:
    return F.concat(F.lit(LATE_READING_PREFIX), _c(sensor_id))


def rising_message(sensor_id: Column | str = "sensor_id") -> Column:
    head, tail = RISING_ALERT_TEMPLATE
    return F.concat(F.lit(head), _c(sensor_id), F.lit(tail))
