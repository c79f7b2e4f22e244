"""Working hours under a calendar, against a loop over days."""

import datetime as dt
import random

from pyspark.sql import functions as F

from bizlens.functions.calendar import business_hours, with_business_hours
from bizlens.plans import leads
from tests.conftest import data_dir


def _hours_of(day, calendar):
    """Opening and closing minute of a day; equal when it is not worked."""
    if day in calendar:
        opens, closes = calendar[day]
        if opens is None or closes is None:
            return 0, 0
        opens, closes = min(max(opens, 0), 1440), min(max(closes, 0), 1440)
        return (opens, closes) if opens < closes else (0, 0)
    return (540, 1080) if day.weekday() in (6, 0, 1, 2, 3) else (0, 0)


def _loop(start, end, calendar):
    if start is None or end is None or start >= end:
        return 0.0
    opens, closes = _hours_of(end.date(), calendar)
    midnight = dt.datetime.combine(end.date(), dt.time())
    seconds = (end - midnight).total_seconds() - opens * 60
    if not (start.date() == end.date() and opens < closes and seconds < 0):
        seconds, day = 0, start.date()
        while day <= end.date():
            opens, closes = _hours_of(day, calendar)
            midnight = dt.datetime.combine(day, dt.time())
            first, last = midnight + dt.timedelta(minutes=opens), midnight + dt.timedelta(minutes=closes)
            seconds += max(0, (min(end, last) - max(start, first)).total_seconds())
            day += dt.timedelta(days=1)
    return float((abs(seconds) * 2 + 3600) // 7200 * (1 if seconds >= 0 else -1))


def _times(spark, count=1500):
    draw, rows = random.Random(4), []
    for i in range(count):
        start = dt.datetime(2025, 12, 20) + dt.timedelta(minutes=draw.randrange(60 * 24 * 40))
        rows.append((i, start, start + dt.timedelta(minutes=draw.choice([-30, 0, 5, 90, 600, draw.randrange(60 * 24 * 30)]))))
    rows += [(count, None, rows[0][1]), (count + 1, rows[0][1], None)]
    return rows, spark.createDataFrame(rows, "id int, a timestamp_ntz, b timestamp_ntz")


def test_calendar_equals_a_loop_over_days(spark):
    calendar = {
        dt.date(2025, 12, 25): (None, None), dt.date(2025, 12, 26): (600, 840), dt.date(2026, 1, 1): (None, 900), dt.date(2026, 1, 4): (540, 780),
        dt.date(2026, 1, 5): (0, 1440), dt.date(2026, 1, 6): (-60, 2000), dt.date(2026, 1, 7): (900, 800), dt.date(2026, 1, 10): (1380, 1440)}
    listed = spark.createDataFrame([(day, *hours, None) for day, hours in calendar.items()], "day date, opens int, closes int, reason string")
    rows, times = _times(spark)
    got = {r.id: r.hours for r in with_business_hours(times, "a", "b", "hours", listed).collect()}
    assert got == {i: _loop(a, b, calendar) for i, a, b in rows}
    assert any(hours < 0 for hours in got.values())


def test_an_empty_calendar_is_the_regular_week(spark):
    empty = spark.createDataFrame([], "day date, opens int, closes int")
    rows, times = _times(spark, 300)
    both = with_business_hours(times.withColumn("regular", business_hours("a", "b")), "a", "b", "hours", empty)
    assert both.filter(F.col("regular") != F.col("hours")).count() == 0 and both.count() == len(rows)


def test_responses_under_the_stored_calendar(spark):
    base = data_dir("sf0.01")
    calendar = {r.day: (r.opens, r.closes) for r in spark.read.parquet(f"{base}/work_calendar.parquet").collect()}
    got = leads.calendar_response_hours(spark, base).collect()
    changes = set()
    for r in got:
        want = None if r.first_interaction_at is None else _loop(r.date_entered, r.first_interaction_at, calendar)
        assert r.calendar_hours == want
        late = (r.regular_hours or 0) > 4, (want or 0) > 4
        assert r.breach_change == {(True, False): "lifted", (False, True): "added"}.get(late)
        changes.add(r.breach_change)
    assert len(changes) > 1 and len(got) == leads.response_hours_history(spark, base).count()
