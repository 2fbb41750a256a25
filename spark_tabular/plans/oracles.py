"""DuckDB SQL stating what some jobs return, over the tables as views.

Each ``sql/<job>.sql`` file is the plain-SQL statement of one job's result,
used by the tests to check the Spark job against an independent engine.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    folder = resources.files("spark_tabular.plans") / "sql"
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return out
