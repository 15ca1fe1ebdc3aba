"""Independent DuckDB statements that state what some queries return.

Each file in ``sql/`` is named after the query it describes and runs over the
input tables registered as views under their table names. They are written
in the plain shape (row numbering, event-grain joins, a single range
window) so they check the distributed rewrites used by the Spark plans.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files("funnelkit.plans").joinpath("sql", f"{name}.sql").read_text()


def all_reference_sql() -> dict[str, str]:
    folder = resources.files("funnelkit.plans").joinpath("sql")
    return {p.name[:-4]: p.read_text() for p in sorted(folder.iterdir(), key=lambda p: p.name)
            if p.name.endswith(".sql")}
