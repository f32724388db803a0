"""Built-in reports and jobs that run on a directory of passenger tables.

Each is a function of ``(spark, data_dir)`` that returns a DataFrame, where ``data_dir`` holds one
``<table>.parquet`` per table. Where the result can be expressed in plain SQL, a ``*_SQL`` constant
next to the function holds the equivalent DuckDB query, and the tests compare the two results.
"""
