"""Catalog of named queries, with reference SQL for those that return exact results."""

import inspect
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "sources",
    "operators",
    "plans",
    "reports",
    "incremental",
    "streaming",
    "models",
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    queries = {}
    for package in _PACKAGES:
        module = import_module(f"promptmill.{package}.queries")
        for name, member in vars(module).items():
            is_local_function = (
                inspect.isfunction(member) and member.__module__ == module.__name__
            )
            if is_local_function and not name.startswith("_"):
                queries[name] = member
    return queries


def get_reference_sql(query: Query) -> str | None:
    """Return the DuckDB SQL equivalent of ``query`` over the input tables, or None if absent.

    The statement is read from ``sql/<name>.sql`` in the query's package and prefixed with the
    shared CTEs. If the file starts with ``-- log: <relation>``, the CTEs read from that relation
    instead of ``prompt_logs``.
    """
    package = query.__module__.rpartition(".")[0]
    sql_file = (
        resources.files(package or "promptmill") / "sql" / f"{query.__name__}.sql"
    )
    if not sql_file.is_file():
        return None
    statement = sql_file.read_text(encoding="utf-8")
    first_line = statement.partition("\n")[0]
    log = first_line.partition("-- log: ")[2] or "prompt_logs"
    inputs, stages = (
        (resources.files("promptmill") / "sql" / name).read_text(encoding="utf-8")
        for name in ("inputs.sql", "stages.sql")
    )
    return f"WITH\n{inputs},\nlog AS (FROM {log}),\n{stages}\nSELECT * FROM (\n{statement})"
