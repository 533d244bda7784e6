"""Discover jobs by name and load their reference SQL queries."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from tillsight.plans import (
    batch_run,
    ingestion,
    live,
    marketing,
    monitoring,
    prediction,
    products,
    reports,
    segmentation,
    updates,
)

JOB_MODULES = (
    batch_run,
    ingestion,
    updates,
    segmentation,
    prediction,
    monitoring,
    marketing,
    products,
    reports,
    live,
)

_SQL_FOLDER = resources.files("tillsight.plans") / "sql"


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions that take ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def load_sql_statement(name: str) -> str:
    """Load the DuckDB query in ``sql/<name>.sql``, resolving each ``{other}`` reference to a CTE.

    These queries are reference implementations for verifying job results, so they favour
    simplicity over scalability.
    """
    ctes: dict[str, str] = {}

    def load_query(cte_name: str) -> str:
        sql = (_SQL_FOLDER / f"{cte_name}.sql").read_text(encoding="utf-8")
        return re.sub(
            r"\{([a-z_]+)\}", lambda match: register_cte(match[1]), sql
        ).strip()

    def register_cte(cte_name: str) -> str:
        if cte_name not in ctes:
            ctes[cte_name] = load_query(cte_name)
        return cte_name

    final_cte = register_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql}\n)" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {final_cte}"


def load_sql_statements() -> dict[str, str]:
    """Load the reference query of every job that has one, keyed by job name."""
    return {
        name: load_sql_statement(name)
        for name in discover_jobs()
        if (_SQL_FOLDER / f"{name}.sql").is_file()
    }
