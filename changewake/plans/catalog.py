"""Registry of named queries and their independent SQL reference implementations."""

import inspect
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from changewake.plans import (
    capture,
    estimates,
    ingest,
    live,
    loading,
    monitoring,
    orders,
    reports,
    upkeep,
)

QUERY_MODULES = (
    capture,
    ingest,
    loading,
    reports,
    orders,
    monitoring,
    upkeep,
    live,
    estimates,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
    and "folder" in inspect.signature(member).parameters
}

_SQL_DIR = files("changewake.plans") / "sql"


def has_sql(name: str) -> bool:
    """Return whether the query has reference SQL.

    Estimates and queries whose results include the run timestamp have none.
    """
    return (_SQL_DIR / f"{name}.sql").is_file()


def equivalent_sql(name: str) -> str:
    """Return a DuckDB statement over the dataset's tables that is equivalent to the named query."""
    return with_shared_ctes(_read_sql(name))


def with_shared_ctes(statement: str) -> str:
    """Prepend the CTEs in ``_terms.sql`` and expand the ``$amount`` and ``$event_time`` macros."""
    full_sql = f"{_read_sql('_terms')}\nSELECT * FROM (\n{statement}\n)"
    return full_sql.replace("$amount", _read_sql("_amount")).replace(
        "$event_time", _read_sql("_event_time")
    )


def _read_sql(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8").strip()
