"""Properties: business hours against a day-by-day loop, and invariants of the score tables."""

import datetime as dt
import decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from bizlens.functions.calendar import business_hours
from bizlens.plans import leads
from tests.conftest import data_dir


def loop_hours(start, end):
    """Working hours by walking day by day (Sunday-Thursday 09:00-18:00), rounded half away from zero."""
    if start is None or end is None or start >= end:
        return 0.0
    total = dt.timedelta(0)
    cur = start
    while cur < end:
        if cur.isoweekday() % 7 < 5:  # Sunday=0 .. Thursday=4
            day = dt.datetime(cur.year, cur.month, cur.day)
            opening, closing = day + dt.timedelta(hours=9), day + dt.timedelta(hours=18)
            if cur < opening:
                cur = opening
            if cur < closing:
                total += min(end, closing) - cur
        cur = dt.datetime(cur.year, cur.month, cur.day) + dt.timedelta(days=1, hours=9)
    hours = decimal.Decimal(total // dt.timedelta(microseconds=1)) / decimal.Decimal(3_600_000_000)
    return float(hours.quantize(decimal.Decimal(1), rounding=decimal.ROUND_HALF_UP))


moments = st.datetimes(min_value=dt.datetime(2023, 12, 1), max_value=dt.datetime(2024, 3, 1))


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(moments, st.timedeltas(min_value=dt.timedelta(0), max_value=dt.timedelta(days=20))),
                min_size=300, max_size=300))
def test_business_hours_equal_day_loop(spark, pairs):
    rows = [(s, s + d) for s, d in pairs] + [(s + d, s) for s, d in pairs[:50]]
    df = spark.createDataFrame(rows, "s timestamp_ntz, e timestamp_ntz")
    got = [r.h for r in df.select(business_hours("s", "e").alias("h")).collect()]
    assert got == [loop_hours(s, e) for s, e in rows]


def test_results_ignore_partitioning(spark):
    from bizlens.plans import billing, staging

    base = data_dir("sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        narrow = [tuple(r) for r in billing.feature_deltas(spark, base).collect()]
        narrow_rollups = [tuple(r) for r in staging.customer_sales_rollups(spark, base).collect()]
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        wide = billing.feature_deltas(spark, base)
        wide_rollups = staging.customer_sales_rollups(spark, base)
        from tests.compare import assert_same_rows

        assert_same_rows(wide, narrow)
        assert_same_rows(wide_rollups, narrow_rollups)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_repeated_reload_gives_the_same_table(spark):
    from bizlens.plans import staging
    from tests.compare import assert_same_rows

    base = data_dir("sf0.01")
    first = [tuple(r) for r in staging.lead_staging_load(spark, base).collect()]
    assert_same_rows(staging.lead_staging_load(spark, base), first)
    again = [tuple(r) for r in leads.lead_score_load(spark, base).collect()]
    assert_same_rows(leads.lead_score_load(spark, base), again)
