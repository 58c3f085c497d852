"""Access to the DuckDB reference SQL used to validate query results on small datasets."""

from __future__ import annotations

from collections.abc import Callable
from importlib import resources
from importlib.resources.abc import Traversable


def has_sql(query: Callable) -> bool:
    """Return whether the query has reference SQL. Queries that use estimates, models or random keys do not."""
    return _get_sql_file(query).is_file()


def read_query_sql(query: Callable) -> str:
    """Read `sql/<function name>.sql` from the package that defines `query`."""
    return _get_sql_file(query).read_text(encoding="utf-8")


def _get_sql_file(query: Callable) -> Traversable:
    return (
        resources.files(query.__module__.rpartition(".")[0])
        / "sql"
        / f"{query.__name__}.sql"
    )
