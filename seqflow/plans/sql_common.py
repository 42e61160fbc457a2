"""SQL building blocks shared by the reference statements of the jobs.

The statements are written for DuckDB over views named after the input
tables. They state what each job returns, in the simplest (unscalable) form:
whole-log windows with no partitioning.
"""

# One row per valid distinct seq (copies of a seq are identical rows).
VALID_READINGS = """
valid AS (
  SELECT DISTINCT seq, sensor_id, ts_ms, recv_ms, temperature
  FROM sensor_readings
  WHERE sensor_id IS NOT NULL AND ts_ms IS NOT NULL
    AND temperature IS NOT NULL AND NOT isnan(temperature)
)"""

# Valid smoke rows with their level.
SMOKE_LEVELS = """
smoke AS (
  SELECT seq, ts_ms, recv_ms,
         CASE WHEN measurement > 0.8 THEN 'HIGH' ELSE 'LOW' END AS level
  FROM smoke_levels
  WHERE measurement IS NOT NULL AND NOT isnan(measurement)
)"""


def window_end(ts: str, size: int) -> str:
    """(floor(ts / size) + 1) * size in exact integer arithmetic."""
    return f"({ts} - ((({ts}) % {size}) + {size}) % {size} + {size})"


def watermark(ts: str, delay: int, source: str = "valid") -> str:
    return (f"max({ts}) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING "
            f"AND 1 PRECEDING) - {delay}")


CELSIUS = "((temperature - 32) * (5.0::DOUBLE / 9.0::DOUBLE))"


def jitter(ts: str, seq: str, bound: int, multiplier: int = 2654435761) -> str:
    """ts + (seq * multiplier) mod bound, with the product taken exactly."""
    return (f"({ts} + CAST(((CAST({seq} AS HUGEINT) * {multiplier}) % {bound} + {bound}) "
            f"% {bound} AS BIGINT))")
