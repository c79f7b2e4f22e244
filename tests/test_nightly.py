"""The nightly run publishes five tables together or none."""

import dataclasses

import pytest
from pyspark.sql import functions as F

from bizlens.plans import billing, leads, nightly, staging, tracker
from bizlens.sources.sinks import dataset_namespace
from tests.compare import assert_same_rows, norm_rows
from tests.conftest import data_dir


def _rows(tables):
    return {name: norm_rows([tuple(r) for r in table.collect()]) for name, table in tables.items()}


def test_tables_and_report_equal_the_single_loads(spark):
    base = data_dir("sf0.001")
    report = {r.load: (r.loaded_rows, r.entities, r.latest) for r in nightly.nightly_warehouse_refresh(spark, base).collect()}
    together = _rows(nightly.warehouse_tables(spark, base))
    single = {
        "lead_score_load": (leads.lead_score_load(spark, base), "leadid", "date_entered"),
        "lead_staging_load": (staging.lead_staging_load(spark, base), "leadid", "date_entered"),
        "billing_monthly_update": (billing.billing_monthly_update(spark, base), "customer_id", "invoice_date"),
        "projects_lake_load": (tracker.projects_lake_load(spark, base), "project_id", "updated_at"),
        "tasks_lake_load": (tracker.tasks_lake_load(spark, base), "task_id", "updated_at"),
    }
    for name, (table, entity, latest) in single.items():
        want = table.agg(F.count("*"), F.count_distinct(entity), F.max(latest).cast("timestamp_ntz")).first()
        assert report[name] == tuple(want), name
    assert _rows(nightly.warehouse_tables(spark, base)) == together  # the single loads wrote the same tables again


def test_a_failed_load_changes_no_table(spark):
    base = data_dir("sf0.001")
    billing.billing_monthly_update(spark, base, "2025-10-31")
    nightly.nightly_warehouse_refresh(spark, base)
    before = _rows(nightly.warehouse_tables(spark, base))
    loads = nightly.nightly_loads(spark, base, "2026-01-31")
    last = loads["tasks_lake_load"]
    broken = last.rows.withColumn("title", F.when(F.col("task_id") > 0, F.raise_error(F.lit("made to fail"))).otherwise(F.col("title")))
    with pytest.raises(Exception, match="made to fail"):
        nightly.load_together(spark, loads | {"tasks_lake_load": dataclasses.replace(last, rows=broken)}, dataset_namespace(base), None)
    assert _rows(nightly.warehouse_tables(spark, base)) == before
    # Billing keeps the months that only the older run stored.
    months = {r.invoice_date for r in spark.table(billing.BILLING_TABLE).select("invoice_date").distinct().collect()}
    assert min(months) < billing.output_cut("2026-02-26")


def test_readers_of_one_log_see_one_run(spark, scratch_dir):
    from bizlens.sources import sinks

    def numbers(n):
        return [sinks.write_snapshot(spark.range(n), f"{scratch_dir}/{name}") for name in ("a", "b")]

    sinks.publish(spark, numbers(1))
    log = sinks.published(spark, scratch_dir)
    sinks.publish(spark, numbers(2))
    assert [sinks.read_snapshot(spark, f"{scratch_dir}/{name}", log).count() for name in ("a", "b")] == [1, 1]
    assert [sinks.read_snapshot(spark, f"{scratch_dir}/{name}").count() for name in ("a", "b")] == [2, 2]
    unpublished = sinks.write_snapshot(spark.range(3), f"{scratch_dir}/a")
    assert sinks.read_snapshot(spark, f"{scratch_dir}/a").count() == 2 and unpublished.name


def test_empty_tables_give_zeros(spark, scratch_dir):
    base = data_dir("sf0.001")
    for name in ["leads", "interactions", "customers", "opportunities", "campaigns", "product_sales", "feature_lines", "invoices",
                 "sales_records", "projects", "tasks", "people"]:
        spark.read.parquet(f"{base}/{name}.parquet").limit(0).write.parquet(f"{scratch_dir}/{name}.parquet")
    got = nightly.nightly_warehouse_refresh(spark, scratch_dir)
    assert_same_rows(got, [(name, 0, 0, None) for name in nightly.nightly_loads(spark, scratch_dir)])
