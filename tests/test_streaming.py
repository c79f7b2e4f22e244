"""Streaming jobs equal their batch computations when the input arrives in several files."""

import os
import shutil

import pyarrow.parquet as pq
import pytest

from bizlens.plans import billing, leads
from bizlens.sources.tables import Tables
from bizlens.streaming import billing_totals, interaction_counts
from tests.compare import assert_same_rows
from tests.conftest import data_dir

STATIC = ["leads", "customers", "invoices", "sales_records"]


@pytest.fixture(scope="module")
def split_source(tmp_path_factory):
    """Copy sf0.01 with the streamed tables cut into four files, read in order, last rows last."""
    src = data_dir("sf0.01")
    dst = str(tmp_path_factory.mktemp("stream-src"))
    for name in STATIC:
        shutil.copy(os.path.join(src, f"{name}.parquet"), os.path.join(dst, f"{name}.parquet"))
    for name in ["interactions", "feature_lines"]:
        table = pq.read_table(os.path.join(src, f"{name}.parquet"))
        n = table.num_rows
        cuts = [0, n // 4, n // 2, 3 * n // 4, n]
        for i in range(4):
            pq.write_table(table.slice(cuts[i], cuts[i + 1] - cuts[i]), os.path.join(dst, f"{name}-{i:03d}.parquet"))
            os.utime(os.path.join(dst, f"{name}-{i:03d}.parquet"), (1_700_000_000 + i, 1_700_000_000 + i))
    return dst


def test_interaction_counts_equal_batch(spark, split_source):
    got = interaction_counts.interaction_stream_counts(spark, split_source)
    full = spark.read.parquet(os.path.join(data_dir("sf0.01"), "interactions.parquet"))
    assert_same_rows(got, [tuple(r) for r in interaction_counts.running_counts(full).collect()])
    again = interaction_counts.interaction_stream_counts(spark, split_source)
    assert again.count() == got.count()


def test_billing_totals_equal_batch(spark, split_source):
    got = billing_totals.billing_stream_totals(spark, split_source)
    batch = billing.monthly_account_totals(spark, data_dir("sf0.01")).select(
        *billing.ROW_KEY, "raw_total", "final_bill", "if_final_bill"
    )
    assert_same_rows(got, [tuple(r) for r in batch.collect()])
