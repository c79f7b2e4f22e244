"""Survival of accounts, shared campaign credit and merged customer sketches, on hand-worked and stored rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from bizlens.plans import customers, staging
from tests.conftest import data_dir

LINES = ("invoice_id bigint, invoice_date date, domain string, customer_id string, customer_type string, feature_total_price decimal(18,2), "
         "customerinvoicestatus string, is_deleted boolean")


def test_survival_by_hand(spark):
    # Durations: a leaves after 2 months, b after 0, c and d are unfinished after 2 and 4; e has no account.
    bills = [("a", 1, None), ("a", 3, "FINAL BILL"), ("a", 5, None), ("b", 2, "FINAL BILL"), ("c", 1, "PAID"), ("c", 3, None), ("d ", 1, None), ("D", 5, None), (None, 1, None)]
    rows = [(i, dt.date(2025, month, 9), domain, "7", "pbx", Decimal(0), status, False) for i, (domain, month, status) in enumerate(bills)]
    rows += [(90, dt.date(2020, 1, 1), "a", "7", "sip", Decimal(1), None, False), (91, dt.date(2020, 1, 1), "a", "7", "pbx", Decimal(1), None, True)]
    invoices = spark.createDataFrame([(r[0], 1, 7, False) for r in rows], "invoice_id bigint, invoice_num int, customer_id bigint, is_deleted boolean")
    lines = spark.createDataFrame(rows, LINES)
    got = [(r.months_since, r.at_risk, r.departed, r.unfinished, round(r.survival, 9)) for r in customers.survival(lines, invoices).orderBy("months_since").collect()]
    assert got == [(0, 4, 1, 0, 0.75), (1, 3, 0, 0, 0.75), (2, 3, 1, 1, 0.5), (3, 1, 0, 0, 0.5), (4, 1, 0, 1, 0.5)]
    assert customers.survival(lines.limit(0), invoices).count() == 0


def test_survival_of_stored_accounts_adds_up(spark):
    rows = customers.account_survival(spark, data_dir("sf0.01")).orderBy("months_since").collect()
    assert [r.months_since for r in rows] == list(range(len(rows))) and len(rows) > 3
    for row, following in zip(rows, rows[1:], strict=False):
        assert row.at_risk - row.departed - row.unfinished == following.at_risk and row.survival >= following.survival


def test_credit_is_shared_by_hand(spark):
    day = dt.datetime(2026, 1, 5)
    names = "leadid string, product string, accountid string, customer_id bigint, campaignnum bigint, date_entered timestamp_ntz, status string"
    leads = spark.createDataFrame([
        ("a", "pbx", None, 5, 1, day, "New"), ("b", "pbx", None, 5, 2, day, "New"), ("c", "product_a", "A1", 5, 3, day + dt.timedelta(1), "New"),
        ("d", "product_a", "A1", 5, 4, day + dt.timedelta(2), "New"), ("e", "pbx", None, 0, 5, day, "New"), ("f", "pbx", None, None, None, day, "New"),
        ("g", "pbx", None, 6, 6, day, "New"), ("h", "pbx", None, 6, 7, day, "New"), ("x", "pbx", None, 6, 7, day, "Invalid_test")], names)
    opportunities = spark.createDataFrame(
        [("a", "SetupEnded", False, "features", 1, Decimal("10.01")), ("a", "Quote", False, "features", 1, Decimal(99)), ("e", "Support_Sale", False, "features", 2, Decimal(4)),
         ("g", "SetupEnded", False, "features", 1, Decimal("-0.03")), ("c", "SetupEnded", False, "features", 1, Decimal(50))],
        "leadid string, opportunity_mid_status string, is_deleted boolean, product_type_c string, product_amount int, product_price decimal(18,2)")
    accounts = spark.createDataFrame([("A1", Decimal(3)), ("A1", Decimal(5))], "accountid string, estimated_profit decimal(18,2)")
    costs = spark.createDataFrame([(1, 2026, 1, Decimal(2), Decimal(8)), (1, 2026, 1, Decimal(3), None), (2, 2026, 1, Decimal(0), Decimal(1))],
                                  "campaignid bigint, year int, month int, cost_per_lead_usd decimal(18,2), cost_per_lead_ils decimal(18,2)")
    got = {r.campaignnum: r for r in customers.shared_credit(leads, opportunities, accounts, costs).collect()}
    # Customer 5 won 15.01: 6.00 for the last lead, 1.50 for each inner one, and 6.01 for the first.
    assert {k: str(r.credited) for k, r in got.items()} == {1: "6.01", 2: "1.50", 3: "1.50", 4: "6.00", 5: "8.00", None: "0.00", 6: "-0.02", 7: "-0.01"}
    assert got[1].return_usd == (6.01 - 3) / 3 and got[1].cost_ils == 8 and got[2].return_usd is None and got[3].cost_usd is None


def test_stored_credit_adds_up_to_the_value_won(spark):
    base = data_dir("sf0.01")
    tables = {name: spark.read.parquet(f"{base}/{name}.parquet") for name in ("leads", "opportunities", "customers")}
    live = staging.distinct_leads(tables["leads"].filter(F.col("status") != staging.EXCLUDED_STATUS))
    keyed = live.withColumn("customer", F.when(F.col("customer_id") != 0, F.col("customer_id").cast("string")).otherwise(F.concat(F.lit("l"), "leadid")))
    total = customers._won_values(keyed, tables["opportunities"], tables["customers"]).agg(F.sum("cents")).first()[0]
    got = customers.campaign_credit(spark, base)
    assert got.agg(F.sum("credited")).first()[0] * 100 == total and got.agg(F.sum("leads")).first()[0] == live.count()


def test_quarters_come_from_stored_months(spark, scratch_dir):
    leads = spark.read.parquet(f"{data_dir('sf0.1')}/leads.parquet")
    path, last = f"{scratch_dir}/sketches", F.col("date_entered") >= F.lit("2026-02-01").cast("timestamp_ntz")
    staging.store_customer_sketches(leads.filter(~last), path)
    before = {(r.quarter, r.product): r.customers for r in staging.customers_by_quarter(spark.read.parquet(path)).collect()}
    staging.store_customer_sketches(leads.filter(last), path)
    known = leads.filter("customer_id <> 0").groupBy(F.trunc("date_entered", "quarter").alias("quarter"), "product")
    want = {(r.quarter, r.product): r for r in known.agg(F.count_distinct("customer_id").alias("customers"), F.count("*").alias("lead_rows")).collect()}
    got = {(r.quarter, r.product): r for r in staging.customers_by_quarter(spark.read.parquet(path)).collect()}
    assert got.keys() == want.keys() and all(got[k].lead_rows == want[k].lead_rows for k in want)
    assert all(abs(got[k].customers - want[k].customers) <= 0.05 * want[k].customers for k in want)
    assert all(got[k].customers == n for k, n in before.items() if k[0] < dt.date(2026, 1, 1))
    assert staging.quarterly_customers_approx(spark, data_dir("sf0.1")).count() == len(want)
