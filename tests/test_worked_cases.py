"""Hand-worked cases for business hours, lead scoring rules, billing backfill, staging and tasks."""

import datetime as dt
import decimal

from pyspark.sql import functions as F

from bizlens.functions.calendar import business_hours
from bizlens.functions.sql import business_hours_sql, register_sql_functions
from bizlens.plans import billing, staging, tracker

D = dt.datetime
# January 2024; the 7th is a Sunday.
HOURS_CASES = [
    (D(2024, 1, 8, 10), D(2024, 1, 8, 12), 2, 2),
    (D(2024, 1, 8, 10), D(2024, 1, 8, 14, 29), 4, 4),
    (D(2024, 1, 8, 10), D(2024, 1, 8, 14, 30), 5, 5),
    (D(2024, 1, 8, 7), D(2024, 1, 8, 10), 1, 1),
    (D(2024, 1, 8, 17), D(2024, 1, 9, 10), 2, 2),
    (D(2024, 1, 8, 19), D(2024, 1, 9, 8), 0, 0),
    (D(2024, 1, 11, 17), D(2024, 1, 14, 10), 2, 2),
    (D(2024, 1, 12, 10), D(2024, 1, 13, 15), 0, 0),
    (D(2024, 1, 7, 9), D(2024, 1, 14, 9), 45, 45),
    (D(2024, 1, 8, 17), D(2024, 1, 9, 8), 1, 1),
    (D(2024, 1, 8, 12), D(2024, 1, 8, 10), 0, 0),
    (D(2024, 1, 8, 2), D(2024, 1, 8, 3), -6, 0),
    (None, D(2024, 1, 8, 3), 0, 0),
]


def test_business_hours_cases(spark):
    df = spark.createDataFrame([(s, e) for s, e, _, _ in HOURS_CASES], "s timestamp_ntz, e timestamp_ntz")
    register_sql_functions(spark)
    df.createOrReplaceTempView("hours_cases")
    got = df.select(
        business_hours("s", "e").alias("h"), business_hours("s", "e", clamp=True).alias("c"),
        F.expr(business_hours_sql("s", "e")).alias("sql"),
        F.expr("business_hours(s, e)").alias("fn"),
    ).collect()
    for row, (_, _, want, want_clamped) in zip(got, HOURS_CASES):
        assert (row.h, row.c, row.sql, row.fn) == (want, want_clamped, want, want)


def test_business_hours_column_and_sql_agree(spark):
    base = D(2023, 12, 28)
    rows = [(base + dt.timedelta(minutes=37 * i), base + dt.timedelta(minutes=37 * i + 13 * j))
            for i in range(60) for j in (0, 1, 5, 40, 300, 1000)]
    df = spark.createDataFrame(rows, "s timestamp_ntz, e timestamp_ntz")
    bad = df.filter(business_hours("s", "e") != F.expr(business_hours_sql("s", "e"))).count()
    assert bad == 0


def _lines(spark, rows):
    lines = spark.createDataFrame(
        [(i, d, dom, cid, "name-" + cid, "pbx", "f", decimal.Decimal(str(p)), st, False)
         for i, (d, dom, cid, p, st) in enumerate(rows)],
        "invoice_id bigint, invoice_date date, domain string, customer_id string, customer_name string, "
        "customer_type string, feature_name string, feature_total_price decimal(18,2), "
        "customerinvoicestatus string, is_deleted boolean",
    )
    invoices = spark.createDataFrame([(i, 5, 1, False) for i in range(len(rows))],
                                     "invoice_id bigint, invoice_num int, customer_id bigint, is_deleted boolean")
    sales = spark.createDataFrame([], "customer_id bigint, createdbydepartment string")
    return lines, invoices, sales


def test_billing_backfill_accounts(spark):
    m = {1: dt.date(2025, 1, 5), 2: dt.date(2025, 2, 5), 3: dt.date(2025, 3, 5), 4: dt.date(2025, 4, 5)}
    fb = "FINAL BILL"
    history = {
        "a": [(1, 100), (2, 120), (3, 90), (4, None)],
        "b": [(1, 100), (2, 120), (3, -5), (4, None)],
        "c": [(1, 100), (2, 0), (3, 0), (4, None)],
        "d": [(4, None)],
        "e": [(1, 0), (4, None)],
        "f": [(1, 0), (2, 50)],
    }
    rows = []
    for acct, months in history.items():
        for month, price in months:
            if price is None:
                rows.append((m[month], f" {acct.upper()}.example ", f" {ord(acct)} ", 10, fb))
            else:
                rows.append((m[month], f"{acct}.example", str(ord(acct)), price, "PAID"))
    lines, invoices, sales = _lines(spark, rows)
    eligible = billing.eligible_billing_lines(lines, invoices, sales, "2025-04-15")
    deltas = billing.with_feature_deltas(billing.backfill_final_bills(billing.account_month_totals(eligible)))
    got = {(r.domain[0], r.month.month): r for r in deltas.collect()}
    assert [float(got[(a, 4)].final_bill) for a in "abcde"] == [90, 120, 100, 10, 10]
    assert [float(got[("a", k)].diff_features) for k in (2, 3)] == [20, -30]
    assert [float(got[("b", k)].diff_features) for k in (2, 3)] == [20, 0]
    assert [float(got[("c", k)].diff_features) for k in (2, 3)] == [0, 0]
    assert float(got[("f", 2)].diff_features) == 0
    assert got[("a", 4)].diff_features is None and got[("a", 1)].diff_features is None
    summary = {r.invoice_date.month: r for r in billing.summarize_billing(
        billing.monthly_update_rows(deltas, "2025-04-15")).collect()}
    assert float(summary[1].total_features) == 300 and summary[1].total_features_difference is None
    assert float(summary[2].total_features) == 290 and float(summary[2].total_features_difference) == 40
    assert float(summary[3].total_decreasing_features) == -30
    assert float(summary[4].final_bill) == 330 and float(summary[4].total_features) == 0


def test_staging_buckets_and_sales(spark):
    def lead(leadid, product, customer_id=0, accountid=None):
        return (leadid, product, accountid, customer_id)

    leads = spark.createDataFrame(
        [lead("B", "product_b"), lead("A", "product_a", 0, "acc1"), lead("A2", "product_a", 0, "acc2"),
         lead("C5a", "product_a", 5), lead("C5b", "product_b", 5), lead("C5c", "product_c", 5),
         lead("C5d", "product_d", 5)],
        "leadid string, product string, accountid string, customer_id bigint",
    )
    opps = spark.createDataFrame(
        [("B", "SetupEnded", False, "features", 2, decimal.Decimal("10")),
         ("B", "Failed", False, "features", 1, decimal.Decimal("5")),
         ("B", "Quote", False, "features", 3, decimal.Decimal("7")),
         ("B", "SetupEnded", True, "features", 9, decimal.Decimal("9")),
         ("B", None, False, "features", 4, decimal.Decimal("4")),
         ("A2", "Quote", False, "features", 1, decimal.Decimal("1")),
         ("A2", "Quote", False, "features", 1, decimal.Decimal("1"))],
        "leadid string, opportunity_mid_status string, is_deleted boolean, product_type_c string, "
        "product_amount int, product_price decimal(18,2)",
    )
    customers = spark.createDataFrame(
        [("acc1", 1, decimal.Decimal("100"), "SMB", "x", 0), ("acc2", 2, decimal.Decimal("100"), "SMB", "x", 0)],
        "accountid string, customer_id bigint, estimated_profit decimal(18,2), `group` string, groupcategory string, "
        "temporary int",
    )
    values = {r.leadid: r for r in staging.opportunity_values(leads, opps, customers).collect()}
    assert (values["B"].opportunity_sale, values["B"].opportunity_failed, values["B"].open_opportunity) == (20, 5, 21)
    assert values["A"].opportunity_sale == 100 and values["A"].opportunity_failed is None
    assert values["A2"].opportunity_sale == 200
    once = {r.leadid: r for r in staging.opportunity_values(leads, opps, customers.union(customers), dedupe=True).collect()}
    assert once["A2"].opportunity_sale == 100 and once["A"].opportunity_sale == 100 and once["B"].opportunity_sale == 20
    sales = spark.createDataFrame([], "customer_id bigint, product_line string, `group` string, saley_n string, "
                                      "sale_date timestamp_ntz")
    figures = {r.leadid: r for r in staging.product_sales_figures(
        leads, staging.customer_rollups(customers, sales)).collect()}
    assert figures["B"].sales_yes_or_no == "No" and figures["B"].total_sales == 0
    assert [figures[k].total_sales for k in ("C5a", "C5b", "C5c", "C5d")] == [None, 0, None, 1]


def test_task_cases(spark):
    # Made-up people and task texts for the test.
    people = spark.createDataFrame([(1, "Al", "Kim", None), (2, "Bo", "Ray", None)],
                                   "id bigint, first_name string, last_name string, email string")
    long_text = "x" * 4000
    tasks = spark.createDataFrame(
        [(1, "[2, 99, 1]", "&lt;p&gt;Hi&lt;/p&gt; <b>x</b> &amp;", "2.5"),
         (2, "[]", long_text, None), (3, None, None, None), (4, "7", "a &lt; b and c &gt; d", None)],
        "id bigint, assigned string, description string, estimated_hours string",
    ).select(
        F.col("id").cast("decimal(20,0)").alias("id"), "assigned", "description",
        F.col("estimated_hours").cast("decimal(10,2)").alias("estimated_hours"),
        F.lit("2025-01-01T00:00:00Z").alias("updated_at"),
    )
    names = {r.task_id: r for r in tracker.assignee_names(
        tasks.select(F.col("id").cast("bigint").alias("task_id"), "assigned"), ["task_id"], "assigned",
        tracker.people_names(people)).collect()}
    assert names[1].assigned_users == "Bo Ray, Al Kim" and names[1].assignee_count == 3
    assert names[2].assigned_users is None and names[3].assigned_users is None and names[4].assignee_count == 0
    desc = {r.task_id: r.description for r in tracker.description_rows(tasks).collect()}
    assert desc[1] == "Hi x &amp;"
    assert desc[2] == "x" * 3800
    assert desc[3] is None
    assert desc[4] == "a  d"
    rounded = tasks.select(F.round("estimated_hours", 0).cast("int").alias("h")).filter("h is not null").first()
    assert rounded.h == 3
