"""End-to-end jobs. Each job is a function ``(spark, root) -> DataFrame`` that
reads its input tables from the folder ``root`` (``<root>/<table>.parquet``).

Where a job's result can be stated in SQL, the module beside it holds that
statement as a constant (``*_SQL``) written for DuckDB over views named after
the input tables; the tests compare the job with it.
"""
