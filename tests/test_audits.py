"""Source checks, the revenue bridge and due dates: reference SQL on whole tables, and worked cases."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from bizlens.plans import audits, billing, customers, deadlines
from bizlens.plans.interactions import LOG_COLUMNS
from tests.compare import assert_same_rows, duck_rows, read_sql
from tests.conftest import PROJECT_TABLES, data_dir

JOBS = {
    "billing_restated": audits.billing_restated,
    "source_link_check": audits.source_link_check,
    "overlapping_calls": audits.overlapping_calls,
    "revenue_bridge": customers.revenue_bridge,
    "due_date_record": deadlines.due_date_record,
}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference(spark, which, name):
    base = data_dir(which)
    got = JOBS[name](spark, base)
    assert_same_rows(got, duck_rows(base, read_sql(name), [*PROJECT_TABLES, "task_due_dates"]))


def call_log(spark, calls):
    """Made-up answered calls from (agent, start, seconds)."""
    rows = spark.createDataFrame(calls, "admin_user_name string, date timestamp_ntz, duration int").withColumns(
        {"interaction": F.lit("call"), "status": F.lit("answered")})
    return rows.select(*[F.col(c) if c in rows.columns else F.lit(None).cast("string").alias(c) for c in LOG_COLUMNS])


def test_calls_overlap_across_midnight_but_not_end_to_start(spark):
    def at(day, hour, minute=0):
        return dt.datetime(2026, 2, day, hour, minute)

    calls = [("a", at(1, 23, 50), 1200), ("a", at(2, 0, 5), 60), ("a", at(2, 9), 600), ("a", at(2, 9, 10), 60),
             ("b", at(1, 8), 3600), ("b", at(1, 9), 60), ("c", at(1, 8), 60), ("c", at(1, 8), 90), ("c", at(1, 8), 90)]
    got = {(r.agent, r.day.day): (r.calls, r.overlapping, r.most_at_once) for r in audits.concurrent_calls(call_log(spark, calls)).collect()}
    assert got == {("a", 1): (1, 1, 1), ("a", 2): (3, 1, 2), ("c", 1): (2, 2, 2)}
    assert audits.concurrent_calls(call_log(spark, calls).limit(0)).count() == 0


def test_links_of_empty_tables_are_listed(spark):
    none = spark.createDataFrame([], "id int")
    some = spark.createDataFrame([(1,), (1,), (2,), (3,), (None,)], "id int")
    got = {r.link: tuple(r)[1:] for r in audits.link_counts({"none": ((none, "id"), (some, "id")), "some": ((some, "id"), (some.limit(3), "id"))}).collect()}
    assert got == {"none": (0, 0, 0, 0, 0, 0), "some": (5, 1, 1, 1, 2, 7)}


def test_a_line_counts_once_whatever_its_customer_has_in_sales_records(spark):
    lines = spark.createDataFrame(
        [(i, dt.date(2026, 1, 5), "d", "7", "n", "pbx", "f", 10, "PAID", False) for i in (1, 2, 2)],
        "invoice_id long, invoice_date date, domain string, customer_id string, customer_name string, customer_type string, "
        "feature_name string, feature_total_price int, customerinvoicestatus string, is_deleted boolean")
    invoices = spark.createDataFrame([(1, 1, 7, False), (2, 9, 8, False)], "invoice_id long, invoice_num int, customer_id long, is_deleted boolean")
    sales = spark.createDataFrame([(7, "Support"), (7, "Sales"), (7, "Support"), (8, None), (8, "Sales")], "customer_id long, createdbydepartment string")
    assert billing.eligible_billing_lines(lines, invoices, sales).count() == 6
    assert billing.eligible_billing_lines(lines, invoices, sales, dedupe=True).count() == 3


def test_revenue_bridge_adds_up(spark):
    rows = customers.revenue_bridge(spark, data_dir("sf0.01")).orderBy("month").collect()
    closing = 0
    for r in rows:
        assert r.opening == closing
        assert r.opening + r.new_revenue + r.returned + r.expansion - r.contraction - r.lost == r.closing
        closing = r.closing


def weeks_by_steps(open_tasks, past, chance):
    """Week by week, the whole distribution of what is done."""
    done = {0: 1.0}
    for week in range(1, 10_000):
        after = {}
        for total, p in done.items():
            for n in past:
                after[min(total + n, open_tasks)] = after.get(min(total + n, open_tasks), 0) + p / len(past)
        done = after
        if done.get(open_tasks, 0) >= chance - 1e-9:
            return week
    return None


def test_weeks_needed_equal_a_week_by_week_count():
    draw = np.random.default_rng(4)
    for _ in range(60):
        past = draw.integers(0, draw.integers(2, 9), draw.integers(1, 8))
        open_tasks = int(draw.integers(1, 40))
        counts, weeks = np.unique(past, return_counts=True)
        want = [weeks_by_steps(open_tasks, past.tolist(), c) if past.any() else None for c in deadlines.CHANCES]
        assert deadlines.weeks_needed(open_tasks, counts, weeks) == want


def test_forecast_covers_unfinished_projects_only(spark):
    monday = dt.date(2026, 2, 2)
    weeks = [(1, 3, 0), (1, 2, 1), (2, 1, 0), (2, 0, 1), (None, 4, 0), (None, 4, 0)]
    rows = [(project, monday + dt.timedelta(7 * (i % 2)), still, done) for i, (project, still, done) in enumerate(weeks)]
    burndown = spark.createDataFrame(rows, "project_id long, week date, open_tasks long, completed_tasks long")
    got = {r.project_id: tuple(r)[1:] for r in deadlines.finish_forecast(burndown).collect()}
    # Two tasks at even odds each week: 1/2 after three weeks, 13/16 after five and 57/64 after six.
    assert got == {1: (2, 3, 6, dt.date(2026, 3, 2), dt.date(2026, 3, 23)), None: (4, None, None, None, None)}
    assert deadlines.project_finish_forecast(spark, data_dir("odd")).count() > 0
