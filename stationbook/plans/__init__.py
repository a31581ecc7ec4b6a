"""Predefined queries, each taking a Spark session and a directory of input tables.

Queries never modify their inputs. Those that write output take a ``store_path`` or ``model_path``,
which defaults to a new directory under ``spark.checkpoint.dir``. Rerunning with the same path either
resumes the previous run or overwrites its output. Each query needs its own store.

Where a query can be expressed in SQL, an accompanying ``*_SQL`` constant holds the DuckDB
equivalent, and the tests compare the two results.
"""
