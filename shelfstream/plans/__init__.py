"""Ready-made jobs over the shop's tables, and reference SQL for checking them.

Every job is a function of (spark, folder) returning a DataFrame, where
``folder`` holds the tables as ``<name>.parquet``.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """DuckDB SQL stating what some jobs return, keyed by job name.

    Each ``<job>.sql`` file beside the job modules reads the tables as views
    named after them.
    """
    folder = resources.files(__name__)
    return {p.name[:-4]: p.read_text(encoding="utf-8")
            for p in sorted(folder.iterdir(), key=lambda p: p.name) if p.name.endswith(".sql")}
