"""The billing chain against reference SQL written independently for DuckDB."""

import pytest

from bizlens.plans import billing
from tests.compare import assert_same_rows, duck_rows, read_sql
from tests.conftest import PROJECT_TABLES, data_dir

SETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("which", SETS)
def test_feature_deltas_match_reference(spark, which):
    base = data_dir(which)
    got = with_cols = billing.with_feature_deltas(billing.final_bill_backfill(spark, base))
    want = duck_rows(base, read_sql("billing_deltas"), PROJECT_TABLES)
    assert_same_rows(got, want)
    assert with_cols.columns[-1] == "diff_features"


@pytest.mark.parametrize("which", SETS)
def test_summary_matches_reference(spark, which):
    base = data_dir(which)
    sql = read_sql("billing_summary")
    assert_same_rows(billing.billing_summary(spark, base), duck_rows(base, sql, PROJECT_TABLES))
