"""Reference implementations of the queries, in DuckDB SQL over a snapshot's tables.

The files in ``sql/`` share no code with the Spark plans, which makes them an independent check.
The directive ``-- uses: a, b as c`` exposes the results of files a and b as tables a and c.
"""

from __future__ import annotations

from importlib.resources import files
from importlib.resources.abc import Traversable

USES_DIRECTIVE = "-- uses:"


def has_definition(name: str) -> bool:
    """Return whether ``sql/`` contains a definition for the named query."""
    return _file(name).is_file()


def build_definition_sql(name: str) -> str:
    """Build a self-contained SQL statement for the named query."""
    ctes = (f"{alias} AS (\n{sql})" for alias, sql in _collect_ctes(name, name).items())
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def _file(name: str) -> Traversable:
    return files(__package__) / "sql" / f"{name}.sql"


def _collect_ctes(name: str, alias: str) -> dict[str, str]:
    """Map CTE names to SQL: the file's transitive dependencies, then the file as ``alias``."""
    sql, ctes = _file(name).read_text("utf-8"), {}
    for line in sql.splitlines():
        if line.startswith(USES_DIRECTIVE):
            for dependency in line.removeprefix(USES_DIRECTIVE).split(","):
                ctes |= _collect_ctes(dependency.split()[0], dependency.split()[-1])
    return ctes | {alias: sql}
