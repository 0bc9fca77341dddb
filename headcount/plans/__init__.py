"""Predefined queries over a folder of input tables. Each takes ``(spark, folder)``.

Queries that persist data write to a new folder under ``spark.checkpoint.dir`` and return the data
read back from it. Constants ending in ``_SQL`` are independent reference implementations in DuckDB
SQL, which the tests compare with the Spark results.
"""
