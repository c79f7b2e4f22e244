"""Revenue forecasts: quality on a month they have not seen, and no look ahead."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bizlens.plans import billing, forecast
from tests.conftest import data_dir

FEBRUARY, MARCH = dt.date(2026, 2, 1), dt.date(2026, 3, 1)
TOTALS = "month date, domain string, customer_id bigint, total_features double, if_final_bill string"


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_february_beats_repeating_january(spark, size):
    base = data_dir(size)
    rows = forecast.account_revenue_forecast(spark, base).collect()
    totals = billing.monthly_account_totals(spark, base).filter("if_final_bill = 'N'").groupBy("month", "domain", "customer_id").agg(F.sum("total_features").alias("x"))
    actual = {(r.month, r.domain, r.customer_id): r.x for r in totals.collect()}
    pairs = [(r.forecast, r.last_total, actual.get((FEBRUARY, r.domain, r.customer_id))) for r in rows if r.forecast_month == FEBRUARY]
    known = [(guess, float(last), float(real)) for guess, last, real in pairs if real is not None and last is not None]
    assert len(known) >= 100
    assert sum(abs(guess - real) for guess, _, real in known) <= 0.95 * sum(abs(last - real) for _, last, real in known)
    assert {r.forecast_month for r in rows} == {FEBRUARY, MARCH} and all(r.forecast >= 0 for r in rows)
    assert len(rows) == sum(month in (dt.date(2026, 1, 1), FEBRUARY) and None not in key for month, *key in actual)


def test_gain_follows_the_accounts_and_never_looks_ahead(spark):
    def rows(series):
        return [(dt.date(2025, 8 + i, 1) if i < 5 else dt.date(2026, i - 4, 1), name, 1, value, "N") for name, values in series.items() for i, value in enumerate(values)]

    trend = rows({"a": [10., 20., 30., 40., 50., 60., 5.], "b": [80., 70., 60., 50., 40., 30., 900.]})
    got = {(r.domain, r.forecast_month): r.forecast for r in forecast.forecast_totals(spark.createDataFrame(trend, TOTALS), [FEBRUARY, MARCH]).collect()}
    assert got["a", FEBRUARY] == 60 and got["b", FEBRUARY] == 30  # drifting accounts: the last month is best
    steady = rows({"a": [40., 60., 40., 60., 40., 60.]}) + [(FEBRUARY, "a", 1, 7.0, "N"), (FEBRUARY, "gone", 1, 7.0, "Y"), (FEBRUARY, None, 1, 7.0, "N")]
    got = forecast.forecast_totals(spark.createDataFrame(steady, TOTALS), [FEBRUARY]).collect()
    assert [(r.domain, round(r.forecast), r.last_total) for r in got] == [("a", 50, 60)]  # accounts around a level: the mean is best
