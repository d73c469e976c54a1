"""Reference SQL definitions for the queries with exact results.

The ``sql`` folders next to the queries define each result in straightforward DuckDB SQL that is not
optimized for scale. They document the results and let the tests verify the Spark plans
independently. A ``-- uses: a, b`` line declares the other definitions that a file reads as tables.
"""

import re
from importlib.resources import files
from importlib.resources.abc import Traversable

_PACKAGES = ("bounceback.plans", "bounceback.streaming")
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def _find_sql_files() -> dict[str, Traversable]:
    sql_files = (
        path for package in _PACKAGES for path in (files(package) / "sql").iterdir()
    )
    return {path.name.removesuffix(".sql"): path for path in sql_files}


def list_definitions() -> list[str]:
    """Return the sorted names of all defined queries and shared relations."""
    return sorted(_find_sql_files())


def build_sql(name: str) -> str:
    """Build a self-contained SQL statement over the input tables, with all dependencies included as CTEs."""
    sql_files, ctes = _find_sql_files(), {}

    def add_cte(relation: str) -> None:
        sql = sql_files[relation].read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(relation, sql)

    add_cte(name)
    cte_sql = ",\n".join(f"{relation} AS (\n{sql})" for relation, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
