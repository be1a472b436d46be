"""Plain SQL statements of what some queries return, kept beside their code.

Each ``{name}.sql`` file in this folder states the result of the query of the
same name over the warehouse tables registered as views under their table
names.  The test suite runs them in DuckDB and compares with the Spark plans.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))


def sql_text(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()
