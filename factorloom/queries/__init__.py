"""Predefined queries over a directory of tables, each a function of (spark, data_dir).

Queries run the operators and jobs with default settings. Jobs write to a new directory under
spark.checkpoint.dir; call them via `factorloom.plans` or `factorloom.streaming` to set the paths.
Each query module has a matching `*_sql` module with the DuckDB reference SQL used by the tests.
"""
