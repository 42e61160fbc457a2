"""seqflow: operators for ordered event data (sensor readings, control streams,
card transactions) as Spark DataFrame functions, in batch and streaming form.

Layout:
  sources    typed readers and ingest (dedup of replayed rows, reject routing)
  functions  column expressions (unit conversion, window ends, id tokens, ...)
  operators  reusable DataFrame -> DataFrame operators (ordered prefix scans,
             late-data classification, latest-value join, alerts, windows)
  plans      end-to-end jobs over a folder of input tables
  streaming  Structured Streaming forms of the jobs, with checkpointed state
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's Python functions and state handlers by value
    when Spark sends them to executors, so executors need no installed copy
    of the package (only numpy, pandas and pyarrow)."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
