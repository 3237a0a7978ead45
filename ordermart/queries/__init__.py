"""Predefined reports and trial runs, each taking a SparkSession and a directory of tables.

The data directory is never modified. A query that exercises a job runs it in a scratch warehouse
seeded from the directory's tables and returns what the job wrote. Dates and run times are keyword
arguments with defaults based on a fixed date, so results are reproducible.

Where a query can be expressed in SQL, ``sql/`` has an independent DuckDB reference implementation.
"""

from datetime import UTC, datetime

RUN_TIME = datetime(2025, 2, 8, tzinfo=UTC)
