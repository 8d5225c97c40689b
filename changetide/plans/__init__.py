"""Ready-to-run queries: each takes ``(spark, data_dir)`` and runs a job on the tables in a data directory.

Queries that write output use a new directory under ``spark.checkpoint.dir`` and return the data
read back from it. Where the result can be expressed in SQL, a query ``name`` has a matching
``NAME_SQL``: an independent reference implementation in DuckDB SQL that the tests compare it against.
"""
