"""Predefined pipelines over a data directory, each a function of `(spark, data_dir)` that returns a DataFrame.

The data directory contains the tables defined in `shelfpick.sources.tables` and is also the live model's
directory. Plans treat it as read-only: jobs write to a new scratch directory, and streams replay a table until
all rows are consumed. Each module has a companion `_sql` module that defines the exact results in DuckDB SQL.
"""
