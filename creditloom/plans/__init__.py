"""Predefined queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the six source tables. Queries that run a job write its output to a temporary directory
and return that output. Call the job directly to persist its output or to use different parameters.

The ``.sql`` files next to the queries contain equivalent implementations in plain DuckDB SQL.
"""

from datetime import date

# Snapshot date of the source tables.
REPORTING_DATE = date(2021, 1, 1)
