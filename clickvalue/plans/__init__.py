"""Runnable jobs.

Each job takes a Spark session and an input path, and returns its result as a DataFrame.
``data_dir`` is the directory containing the tables listed in ``inputs``. Jobs that write output
also take ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

Each job module has a matching ``*_sql`` module with reference queries in DuckDB SQL. The tests
compare the results of the two.
"""
