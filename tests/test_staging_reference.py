"""Lead staging against reference SQL written independently for DuckDB."""

import pytest

from bizlens.plans import staging
from tests.compare import assert_same_rows, duck_rows, read_sql
from tests.conftest import PROJECT_TABLES, data_dir

SETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("which", SETS)
def test_customer_rollups(spark, which):
    base = data_dir(which)
    assert_same_rows(staging.customer_sales_rollups(spark, base),
                     duck_rows(base, read_sql("customer_sales_rollups"), PROJECT_TABLES))


@pytest.mark.parametrize("which", SETS)
def test_staging_rows(spark, which):
    base = data_dir(which)
    sql = read_sql("lead_staging")
    assert_same_rows(staging.lead_staging_load(spark, base), duck_rows(base, sql, PROJECT_TABLES))


def test_staging_scans_leads_twice(spark):
    base = data_dir("sf0.001")
    names = ("leads", "opportunities", "campaigns", "customers", "product_sales")
    staged = staging.staged_leads(*(spark.read.parquet(f"{base}/{name}.parquet") for name in names))
    plan = staged._jdf.queryExecution().executedPlan().toString()
    assert sum("FileScan" in line and "leads.parquet" in line for line in plan.splitlines()) == 2
