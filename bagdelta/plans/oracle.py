"""Reference SQL for the queries, as DuckDB runs it over the raw tables.

Each ``<query>.sql`` file beside the job modules states in plain SQL what a
query returns; the tests run it on DuckDB, with every table registered as a
view under its own name, and compare the rows with the Spark job's.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent
_FOLDERS = (_HERE, _HERE.parent / "streaming")

# Streaming jobs whose final result is, by definition, a batch job's result.
SAME_AS = {
    "stream_new_keys": "snapshot_new_keys",
    "stream_changed_counts": "snapshot_changed_counts",
    "stream_surplus_counts": "snapshot_surplus_counts",
    "stream_series_surplus": "series_surplus_chain",
}


def reference_sql(name: str) -> str | None:
    """The reference SQL of query ``name``, or None if the query has none."""
    name = SAME_AS.get(name, name)
    for folder in _FOLDERS:
        path = folder / f"{name}.sql"
        if path.exists():
            return path.read_text()
    return None
