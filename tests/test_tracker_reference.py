"""Tracker jobs against reference SQL written independently for DuckDB."""

import pytest

from bizlens.plans import tracker
from tests.compare import assert_same_rows, duck_rows, read_sql
from tests.conftest import PROJECT_TABLES, data_dir

SETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("which", SETS)
@pytest.mark.parametrize("name", ["task_assignee_names", "clean_task_descriptions"])
def test_task_columns(spark, which, name):
    base = data_dir(which)
    assert_same_rows(getattr(tracker, name)(spark, base), duck_rows(base, read_sql(name), PROJECT_TABLES))


@pytest.mark.parametrize("which", SETS)
def test_latest_versions(spark, which):
    base = data_dir(which)
    got = tracker.latest_task_versions(tracker.Tables(spark, base).tasks)
    assert_same_rows(got, duck_rows(base, read_sql("task_latest_versions"), PROJECT_TABLES))
