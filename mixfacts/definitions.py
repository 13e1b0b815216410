"""Reference SQL definitions, in DuckDB's dialect, that the Spark jobs are tested against.

Each package keeps them in its ``sql`` folder, one file per result. They work at row level from
the raw tables and share none of the jobs' optimizations. A file declares its dependencies on
other results with a ``-- uses: first, second`` directive and then queries them as tables.
"""

from pathlib import Path

_USES_DIRECTIVE = "-- uses:"
_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql_definition(name: str) -> bool:
    """Return whether the named result has an exact SQL definition."""
    return name in _SQL_FILES


def get_sql_definition(name: str) -> str:
    """Return a self-contained query that computes the named result from the input tables."""
    return prepend_dependencies(_SQL_FILES[name].read_text())


def prepend_dependencies(statement: str) -> str:
    """Prepend the statement's direct and transitive dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for line in sql.splitlines():
            if line.startswith(_USES_DIRECTIVE):
                for name in map(
                    str.strip, line.removeprefix(_USES_DIRECTIVE).split(",")
                ):
                    if name not in ctes:
                        dependency_sql = _SQL_FILES[name].read_text()
                        collect_dependencies(dependency_sql)
                        ctes[name] = dependency_sql

    collect_dependencies(statement)
    if not ctes:
        return statement
    clauses = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql})" for name, sql in ctes.items()
    )
    return f"WITH {clauses}\nSELECT * FROM (\n{statement})"
