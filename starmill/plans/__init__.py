"""Batch jobs. Each is a function of ``(spark, base, config)`` that returns a DataFrame.

``base`` is the directory or URI of the input tables. Each job writes any other outputs (tables,
models, reports) to its own directory; see ``starmill.sources.outputs``. Each module has a matching
``_sql`` module with the DuckDB reference queries that the tests compare against.
"""
