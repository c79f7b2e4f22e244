"""Stored-table jobs: backfill slices, rolling refresh restarts, JSON landing round trip."""

import datetime as dt
import json
import os
import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from bizlens.plans import billing, leads
from bizlens.sources.tables import Tables, land_json
from tests.compare import assert_same_rows
from tests.conftest import data_dir

BACKFILL_COLS = ["leadid", "first_response_hours", "is_returning", "previous_leadids", "total_interactions",
                 "lead_quality", "lead_total_score"]


def test_backfill_last_month_equals_current_scores(spark):
    base = data_dir("sf0.01")
    backfill = leads.lead_score_backfill(spark, base)
    feb = backfill.filter(F.col("score_month") == F.lit(dt.date(2026, 2, 1))).select(*BACKFILL_COLS)
    assert_same_rows(feb, [tuple(r) for r in leads.lead_scores(spark, base).select(*BACKFILL_COLS).collect()])
    assert backfill.select("score_month").distinct().count() == 14


def test_rolling_refresh_restarts_to_the_same_table(spark, scratch_dir):
    base = data_dir("sf0.01")
    runs = billing.month_end_schedule(dt.date(2025, 3, 1), dt.date(2026, 1, 1), dt.date(2026, 2, 26))
    location = os.path.join(scratch_dir, "rolling")
    tables = Tables(spark, base)
    billing.rolling_refresh(spark, tables, location, runs[:5])
    first = billing.rolling_refresh(spark, tables, location, runs)
    rows = [tuple(r) for r in first.collect()]
    again = billing.rolling_refresh(spark, tables, location, runs)
    assert_same_rows(again, rows)
    latest = first.filter(F.col("invoice_date") >= F.lit(dt.date(2025, 8, 1))).drop("run_as_of")
    want = billing.billing_monthly_update(spark, base).select(*latest.columns)
    assert_same_rows(latest, [tuple(r) for r in want.collect()])
    owners = {r.invoice_date: r.run_as_of for r in first.select("invoice_date", "run_as_of").distinct().collect()}
    assert owners[dt.date(2025, 7, 1)] == dt.date(2026, 1, 31)


def test_land_json_round_trip(spark, scratch_dir):
    # Made-up tracker records; the last line is deliberately not JSON.
    lines = [json.dumps({"id": 1, "category": {"id": 3, "name": "Ops"}, "assigned": [7, 8]}),
             json.dumps({"id": 2, "category": None, "assigned": []}), "{broken"]
    path = os.path.join(scratch_dir, "projects.jsonl")
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")
    schema = "id bigint, category struct<id: bigint, name: string>, assigned array<bigint>, _corrupt_record string"
    got = {r.id: r for r in land_json(spark, path, schema).collect()}
    assert got[1].category.name == "Ops" and got[1].assigned == [7, 8]
    assert got[2].assigned == [] and got[None]._corrupt_record == "{broken"


def test_backfill_rerun_of_one_month_keeps_the_others(spark):
    base = data_dir("sf0.01")
    full = leads.lead_score_backfill(spark, base)
    before = {r.score_month: r["count"] for r in full.groupBy("score_month").count().collect()}
    one = leads.lead_score_backfill(spark, base, as_of="2026-01-31", first_month=dt.date(2026, 1, 1))
    assert {r.score_month for r in one.select("score_month").distinct().collect()} == {dt.date(2026, 1, 1)}
    from bizlens.sources.sinks import dataset_namespace, table_location

    stored = spark.read.parquet(table_location(spark, leads.BACKFILL_TABLE, dataset_namespace(base)))
    after = {r.score_month: r["count"] for r in stored.groupBy("score_month").count().collect()}
    assert after == before


def test_a_month_emptied_in_the_input_disappears(spark, scratch_dir):
    for name in ["feature_lines", "invoices", "sales_records"]:
        shutil.copyfile(os.path.join(data_dir("sf0.001"), f"{name}.parquet"), os.path.join(scratch_dir, f"{name}.parquet"))
    before = billing.billing_monthly_update(spark, scratch_dir, "2025-12-31").select("invoice_date").distinct().collect()
    lines = pq.read_table(os.path.join(scratch_dir, "feature_lines.parquet"))
    february = pc.and_(pc.equal(pc.year(lines["invoice_date"]), 2026), pc.equal(pc.month(lines["invoice_date"]), 2))
    pq.write_table(lines.filter(pc.invert(february)), os.path.join(scratch_dir, "feature_lines.parquet"))
    spark.catalog.clearCache()
    after = billing.billing_monthly_update(spark, scratch_dir).select("invoice_date").distinct().collect()
    months = {r.invoice_date for r in after}
    assert dt.date(2026, 2, 1) in {r.invoice_date for r in before} and dt.date(2026, 2, 1) not in months
    stored = {r.invoice_date for r in spark.table(billing.BILLING_TABLE).select("invoice_date").distinct().collect()}
    assert stored == {r.invoice_date for r in before} - {dt.date(2026, 2, 1)} and min(stored) < min(months)
    assert billing.billing_summary(spark, scratch_dir).count() == len(months)
