"""Predefined queries over a directory of the shop's standard tables.

Each query takes `(spark, data_dir)`, runs with the default settings and returns a DataFrame.
Any output is written to a new directory under `spark.checkpoint.dir`. Each module has a companion
`_sql` module with DuckDB SQL versions of the exact queries, used as reference implementations in tests.
"""
