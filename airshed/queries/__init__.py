"""Predefined queries. Each takes a session and a directory of input tables and returns a DataFrame.

A query that wraps a job runs it in a fresh scratch workspace and returns the job's output. If a result can be
expressed in SQL, the sibling ``<module>_sql`` holds the DuckDB equivalent, and the tests compare the two.
"""

from datetime import datetime

# Default ``now`` for queries: the time the tables were exported.
SNAPSHOT_TIME = datetime(2025, 3, 1)
