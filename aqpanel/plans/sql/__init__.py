"""Reference SQL for the queries whose result plain SQL can state over the delivered tables.

Each `<query>.sql` file computes the same rows as the query of that name in `aqpanel.plans.catalog`,
written for DuckDB over views named after the tables. Tests compare the two.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
