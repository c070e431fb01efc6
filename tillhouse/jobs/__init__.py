"""Runnable jobs. Each takes a Spark session and a data directory and returns a DataFrame.

A data directory contains ``<table>.parquet`` for each input table. Jobs that read only the star
schema also accept the location of a loaded warehouse. Jobs that write output take a ``target``
location, which defaults to a new directory under ``spark.checkpoint.dir``.

Each module has a companion ``<module>_sql`` with equivalent DuckDB SQL, used as a reference in tests.
"""
