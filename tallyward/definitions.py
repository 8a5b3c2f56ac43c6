"""Reference SQL definitions of job outputs, for validating jobs against DuckDB on small tables.

Each definition is in the ``sql`` directory of its job's package. It references source tables by name and
declares dependencies on other definitions in a ``-- Uses: a, b`` line.
"""

import re
from pathlib import Path

DEPENDENCY_PATTERN = re.compile(r"^-- Uses: (.+)$", re.MULTILINE)


def build_definition_query(name: str) -> str:
    """Build a self-contained DuckDB query for the named definition, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def get_definition_files() -> dict[str, Path]:
    """Return the path of each SQL definition, keyed by name."""
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def _resolve_dependencies(name: str) -> dict[str, str]:
    """Return the SQL for a definition and its transitive dependencies, keyed by name in topological order."""
    sql = get_definition_files()[name].read_text(encoding="utf-8")
    resolved = {}
    for dependencies in DEPENDENCY_PATTERN.findall(sql):
        for dependency in dependencies.split(", "):
            resolved |= _resolve_dependencies(dependency)
    return resolved | {name: sql}
