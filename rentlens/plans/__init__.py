"""Named queries and batch jobs.

A query takes ``(spark, data_dir)`` and returns a DataFrame. A job, named ``run_...``, also takes an output directory.
Modules ending in ``_sql`` hold DuckDB SQL equivalents of the corresponding module's queries, for use in tests.
"""
