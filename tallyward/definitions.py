"""Reference SQL definitions of the job outputs.

The `sql` directories next to the jobs hold one DuckDB statement per result, written for clarity rather than scale.
Tests compare each job against its statement, and auditors can use them to recompute a figure without Spark.
A statement references by name the input tables and the dependencies listed in its `-- uses:` line.
"""

from __future__ import annotations

from functools import cache
from importlib.resources import files

_PACKAGES = ("tallyward.plans", "tallyward.streaming")
_DEPENDENCY_PREFIX = "-- uses:"


@cache
def _load_statements() -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in _PACKAGES
        for file in files(package).joinpath("sql").iterdir()
    }


def list_definitions() -> list[str]:
    """List the jobs and intermediate results that have a SQL definition."""
    return sorted(_load_statements())


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep.strip()
        for line in _load_statements()[name].splitlines()
        if line.startswith(_DEPENDENCY_PREFIX)
        for dep in line.removeprefix(_DEPENDENCY_PREFIX).split(",")
    ]
    return list(
        dict.fromkeys(
            [
                *(
                    resolved
                    for dep in direct_deps
                    for resolved in _resolve_dependencies(dep)
                ),
                name,
            ]
        )
    )


def build_sql(name: str) -> str:
    """Build the query for `name` with its dependencies as CTEs, so that it needs only the input tables."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_statements()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
