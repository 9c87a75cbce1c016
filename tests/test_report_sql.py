"""Every query with reference SQL returns exactly the rows its SQL states."""

from __future__ import annotations

import importlib

import pytest
from compare import assert_same_rows
from conftest import data_dir

from matchday.plans import sql

PLAN_MODULES = ("matchday.plans.standings", "matchday.plans.reports", "matchday.plans.jobs", "matchday.plans.refresh")


def plan(name: str):
    for module in PLAN_MODULES:
        fn = getattr(importlib.import_module(module), name, None)
        if fn is not None:
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sql.names())
def test_query_matches_its_sql(spark, name, folder):
    path = data_dir(folder)
    assert_same_rows(plan(name)(spark, path), path, sql.load(name))
