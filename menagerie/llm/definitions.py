"""DuckDB SQL equivalents of selected corpus queries, written against a ``documents`` view."""

from __future__ import annotations

from collections.abc import Callable
from importlib import resources


def get_query_sql(query: Callable) -> str:
    """Return the SQL equivalent of a function in ``menagerie.llm.queries``."""
    return (resources.files(__package__) / "sql" / f"{query.__name__}.sql").read_text(
        "utf-8"
    )
