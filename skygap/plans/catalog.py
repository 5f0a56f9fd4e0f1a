"""Registry of plans by name, with reference SQL for those that have exact results."""

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from skygap.plans import detection, ingest, map_views, meetings, runs, streams, traffic

Plan = Callable[[SparkSession, str], DataFrame]

PLANS: dict[str, Plan] = {
    name: plan
    for module in (ingest, detection, runs, map_views, meetings, traffic, streams)
    for name, plan in vars(module).items()
    if inspect.isfunction(plan)
    and plan.__module__ == module.__name__
    and not name.startswith("_")
}

_SQL_FOLDER = resources.files(__package__) / "sql"


def has_sql(name: str) -> bool:
    """Return whether the plan has a reference SQL file."""
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def build_reference_sql(name: str) -> str:
    """Build a single DuckDB query that computes a plan's expected result from views of the input tables.

    Each SQL file declares its dependencies in a ``-- uses:`` line, and they become common table
    expressions. ``a as b`` includes file ``a`` under the alias ``b``; the first definition of a name takes precedence.
    """
    ctes: dict[str, str] = {}

    def add_cte(entry: str) -> None:
        file_stem, _, alias = entry.partition(" as ")
        sql = (_SQL_FOLDER / f"{file_stem}.sql").read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(alias or file_stem, sql)

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
