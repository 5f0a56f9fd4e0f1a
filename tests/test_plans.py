"""Compare each exact plan with its reference SQL, using the small tables plus edge-case rows."""

from pathlib import Path

import pytest

from skygap.plans.catalog import PLANS, has_sql, build_reference_sql
from tests.comparison import assert_matches_sql

PLANS_WITH_SQL = [name for name in PLANS if has_sql(name)]


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_plan_matches_reference_sql(spark, awkward_dir, name):
    assert_matches_sql(
        PLANS[name](spark, awkward_dir), build_reference_sql(name), awkward_dir
    )


def test_every_plan_has_docstring():
    assert all(plan.__doc__ for plan in PLANS.values())


def test_readme_lists_every_plan():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in PLANS if f"| `{name}` |" not in readme] == []
