"""Lead scoring against reference SQL written independently for DuckDB."""

import pytest

from bizlens.plans import leads
from tests.compare import assert_same_rows, duck_rows, read_sql
from tests.conftest import PROJECT_TABLES, data_dir

SETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("which", SETS)
def test_current_month_leads(spark, which):
    base = data_dir(which)
    assert_same_rows(leads.current_month_leads(spark, base), duck_rows(base, read_sql("current_month_leads"), PROJECT_TABLES))


@pytest.mark.parametrize("which", SETS)
def test_matched_interactions(spark, which):
    base = data_dir(which)
    assert_same_rows(leads.matched_interactions(spark, base),
                     duck_rows(base, read_sql("matched_interactions"), PROJECT_TABLES))


@pytest.mark.parametrize("which", SETS)
def test_lead_scores(spark, which):
    base = data_dir(which)
    got = leads.lead_scores(spark, base).select(*leads.SCORE_COLUMNS)
    assert_same_rows(got, duck_rows(base, read_sql("lead_scores"), PROJECT_TABLES))
