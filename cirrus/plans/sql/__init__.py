"""Reference SQL (DuckDB dialect) stating what a query returns.

Each ``<query>.sql`` file is a standalone SELECT over the input tables
registered as views under their own names (``cities``, ``crawl_runs``,
``responses``, ``reading_history``, ``forecast_history``). The tests run it
beside the Spark query and compare the results; it is written from the
query's definition, independently of the Spark code.

Several start with the same common table expressions. These are kept once, in
``shared``; the first line of such a file names them.
"""

from __future__ import annotations

from importlib import resources

SHARED_START = "-- starts with "


def reference_sql() -> dict[str, str]:
    """Query name to its reference SQL."""
    found, folder = {}, resources.files(__name__)
    for entry in folder.iterdir():
        if entry.name.endswith(".sql"):
            sql = entry.read_text(encoding="utf-8")
            if sql.startswith(SHARED_START):
                shared, sql = sql[len(SHARED_START):].split("\n", 1)
                sql = folder.joinpath(shared).read_text(encoding="utf-8") + sql
            found[entry.name[:-4]] = sql
    return dict(sorted(found.items()))
