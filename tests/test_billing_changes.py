"""The incremental billing run gives the table of a full run."""

from pyspark.sql import functions as F

from bizlens.plans import billing, billing_changes
from bizlens.sources.sinks import published
from bizlens.sources.tables import Tables
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def _full(lines, t, as_of="2026-02-26"):
    eligible = billing.eligible_billing_lines(lines, t.invoices, t.sales_records, as_of)
    deltas = billing.with_feature_deltas(billing.backfill_final_bills(billing.account_month_totals(eligible)))
    return [tuple(r) for r in billing.monthly_update_rows(deltas, as_of).collect()]


def test_added_changed_and_removed_lines(spark, scratch_dir):
    t = Tables(spark, data_dir("sf0.01"))
    number = F.col("invoice_id") % 101
    # The lines are corrected for the test: some invoices appear, some go, and some get another price or status.
    before = t.feature_lines.filter(number != 0)
    now = t.feature_lines.filter(number != 1).withColumn("feature_total_price", F.when(number == 2, 7).otherwise(F.col("feature_total_price")).cast("decimal(18,2)"))

    def refresh(lines, as_of="2026-02-26"):
        return billing_changes.refresh_changed_accounts(lines, t.invoices, t.sales_records, scratch_dir, as_of)

    first = refresh(before)
    assert_same_rows(first.drop("account_changed"), _full(before, t))
    assert first.filter(~F.col("account_changed")).isEmpty()
    second = refresh(now)
    assert_same_rows(second.drop("account_changed"), _full(now, t))
    touched = billing.clean_account(billing.eligible_billing_lines(t.feature_lines, t.invoices, t.sales_records).filter(number < 3))
    want = {(r.domain, r.customer_id) for r in touched.select("domain", "customer_id").collect()}
    flags = {(r.domain, r.customer_id, r.account_changed) for r in second.select("domain", "customer_id", "account_changed").collect()}
    assert flags == {(domain, customer, (domain, customer) in want) for domain, customer, _ in flags} and {x[2] for x in flags} == {True, False}
    runs = len(published(spark, scratch_dir))
    again = refresh(now)
    assert again.filter("account_changed").isEmpty() and len(published(spark, scratch_dir)) == runs
    assert_same_rows(again.drop("account_changed"), _full(now, t))
    assert_same_rows(refresh(now, "2026-01-31").drop("account_changed"), _full(now, t, "2026-01-31"))


def test_fingerprints_tell_columns_and_copies_apart(spark):
    def prints(rows):
        lines = spark.createDataFrame(rows, "domain string, customer_id string, a string, b string")
        return {tuple(r) for r in billing_changes.account_fingerprints(lines).collect()}

    one = ("x", "1", "k", None)
    assert prints([one, ("x", "1", None, "k")]) == prints([("x", "1", None, "k"), one])
    assert prints([one]) != prints([("x", "1", None, "k")]) and prints([one, one]) != prints([one]) and len(prints([(None, None, "k", "k"), one])) == 2
