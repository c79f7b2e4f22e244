"""Calendar expressions: month starts, weeks, wall-clock parsing, business hours."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizlens.operators.sizing import broadcast_if_small

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 24 * _MICROS_PER_HOUR

# The regular week: Sunday to Thursday, 09:00 to 18:00 wall-clock time.  Day 0 of the
# week is Sunday.  Holidays and special hours come from a calendar table.
WORKDAY_START_HOUR = 9
WORKDAY_END_HOUR = 18
WORKDAYS_PER_WEEK = 5
_EPOCH_SUNDAY = "1970-01-04 00:00:00"


def month_start(c: Column | str) -> Column:
    """First day of the month of a date or timestamp, as a DATE (no zone shift)."""
    return F.trunc(F.to_date(c), "MM")


def quarter_start(c: Column | str) -> Column:
    return F.trunc(F.to_date(c), "quarter")


def week_monday(c: Column | str) -> Column:
    """The Monday on or before the date of ``c``."""
    d = F.to_date(c)
    # dayofweek: Sunday 1 .. Saturday 7; days since Monday = (dow + 5) % 7
    return F.date_sub(d, F.pmod(F.dayofweek(d) + 5, 7))


def wall_clock(text: Column | str) -> Column:
    """Wall-clock TIMESTAMP_NTZ from ISO-8601 text, ignoring any ``Z`` or offset.

    ``2025-09-30T18:04:12.000+02:00`` reads as 2025-09-30 18:04:12; text that
    does not start with a date and time reads as NULL.
    """
    c = F.col(text) if isinstance(text, str) else text
    stamp = F.regexp_extract(c, r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?", 0)
    return stamp.try_cast("timestamp_ntz")


def _micros_since_epoch_sunday(ts: Column) -> Column:
    """Microseconds from Sunday 1970-01-04 00:00 to a wall-clock timestamp."""
    return F.timestamp_diff("MICROSECOND", F.expr(f"TIMESTAMP_NTZ'{_EPOCH_SUNDAY}'"), ts.cast("timestamp_ntz"))


def _cumulative_work_micros(micros: Column) -> Column:
    """Working microseconds from the epoch Sunday up to the instant ``micros``."""
    day = F.floor(micros / F.lit(_MICROS_PER_DAY))
    time_of_day = micros - day * F.lit(_MICROS_PER_DAY)
    dow = F.pmod(day, F.lit(7))
    weeks = F.floor(day / F.lit(7))
    open_micros = F.lit(WORKDAY_START_HOUR * _MICROS_PER_HOUR)
    span = F.lit((WORKDAY_END_HOUR - WORKDAY_START_HOUR) * _MICROS_PER_HOUR)
    full_days = weeks * F.lit(WORKDAYS_PER_WEEK) + F.least(dow, F.lit(WORKDAYS_PER_WEEK))
    today = F.when(dow < WORKDAYS_PER_WEEK, F.least(F.greatest(time_of_day - open_micros, F.lit(0)), span)).otherwise(0)
    return full_days * span + today


def business_hours(start: Column | str, end: Column | str, clamp: bool = False) -> Column:
    """Working hours between two wall-clock timestamps, rounded half away from zero.

    Counts Sunday-Thursday 09:00-18:00.  0 when ``start >= end`` or either is NULL.
    The closed form is the difference of cumulative working time, so the cost per
    row is constant however far apart the two instants are.

    Unless ``clamp`` is set, it keeps a quirk of the original day-by-day loop: when
    both instants fall on the same working day and ``end`` is before opening time,
    the result is ``round((end - 09:00) / 1 h)``, which is negative.
    """
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    ms = _micros_since_epoch_sunday(s)
    me = _micros_since_epoch_sunday(e)
    worked = _cumulative_work_micros(me) - _cumulative_work_micros(ms)
    hours = F.round(worked.cast("decimal(38,6)") / F.lit(_MICROS_PER_HOUR), 0)
    result = F.when(s.isNull() | e.isNull() | (s >= e), F.lit(0)).otherwise(hours)
    if not clamp:
        day_s = F.floor(ms / F.lit(_MICROS_PER_DAY))
        day_e = F.floor(me / F.lit(_MICROS_PER_DAY))
        tod_e = me - day_e * F.lit(_MICROS_PER_DAY)
        open_micros = F.lit(WORKDAY_START_HOUR * _MICROS_PER_HOUR)
        early = (
            (s < e) & (day_s == day_e) & (F.pmod(day_e, F.lit(7)) < WORKDAYS_PER_WEEK) & (tod_e < open_micros)
        )
        result = F.when(early, F.round((tod_e - open_micros).cast("decimal(38,6)") / F.lit(_MICROS_PER_HOUR), 0)).otherwise(result)
    return result.cast("double")


def _special_days(calendar: DataFrame) -> DataFrame:
    """(day, opens, closes, change): hours of the listed days in minutes, equal when closed, against the regular week."""
    opens, closes = (F.least(F.greatest(F.col(c), F.lit(0)), F.lit(24 * 60)) for c in ("opens", "closes"))
    works = F.col("opens").isNotNull() & F.col("closes").isNotNull() & (opens < closes)
    hours = F.struct(F.when(works, opens).otherwise(0).alias("opens"), F.when(works, closes).otherwise(0).alias("closes"))
    days = calendar.filter(F.col("day").isNotNull()).groupBy("day").agg(F.max(hours).alias("hours")).select("day", "hours.*")
    regular = F.when(F.dayofweek("day") <= WORKDAYS_PER_WEEK, (WORKDAY_END_HOUR - WORKDAY_START_HOUR) * 60).otherwise(0)
    return days.withColumn("change", F.col("closes") - F.col("opens") - regular)


def with_business_hours(df: DataFrame, start: str, end: str, out: str, calendar: DataFrame) -> DataFrame:
    """Add ``out``: working hours from ``start`` to ``end``, as ``business_hours`` gives them, under a calendar.

    ``calendar`` lists the days that depart from the regular week, with day, opens and
    closes in minutes after midnight; either is NULL on a day off.  If a day is listed
    more than once, its latest hours count.  Running totals of what the listed days add
    or take are looked up by day, so a long wait costs no more than a short one.
    """
    special = _special_days(calendar)
    last, total = special.agg(F.max("day"), F.coalesce(F.sum("change"), F.lit(0))).first()
    in_order = Window.orderBy("day")  # one row for each listed day
    until = F.coalesce(F.date_sub(F.lead("day").over(in_order), 1), F.col("day"))
    sums = special.select("*", F.sum("change").over(in_order).alias("through"), until.alias("until"))
    own = F.col("each") == F.col("day")
    days = sums.withColumn("each", F.explode(F.sequence("day", "until"))).select(
        "each", F.when(own, F.col("opens")).alias("opens"), F.when(own, F.col("closes")).alias("closes"),
        (F.col("through") - F.when(own, F.col("change")).otherwise(0)).alias("extra"))
    minute = F.lit(_MICROS_PER_HOUR // 60).cast("bigint")
    names = {side: {c: f"{out}__{side}_{c}" for c in ("each", "opens", "closes", "extra")} for side in ("start", "end")}
    joined = df
    for side, ts in (("start", start), ("end", end)):
        looked_up = broadcast_if_small(days.select(*[F.col(c).alias(name) for c, name in names[side].items()]))
        joined = joined.join(looked_up, F.to_date(ts) == F.col(names[side]["each"]), "left")

    def worked(side: str, ts: str) -> tuple[Column, Column, Column, Column]:
        """Working time up to an instant, its day, its time after opening, and whether the day is worked."""
        micros = _micros_since_epoch_sunday(F.col(ts))
        day = F.floor(micros / F.lit(_MICROS_PER_DAY))
        regular = F.pmod(day, F.lit(7)) < WORKDAYS_PER_WEEK
        opens, closes = (F.coalesce(names[side][c], F.when(regular, hour * 60).otherwise(0)) * minute
                         for c, hour in (("opens", WORKDAY_START_HOUR), ("closes", WORKDAY_END_HOUR)))
        extra = F.coalesce(names[side]["extra"], F.when(F.to_date(ts) > F.lit(last).cast("date"), F.lit(total)).otherwise(0)) * minute
        since_opening = micros - day * F.lit(_MICROS_PER_DAY) - opens
        today = F.least(F.greatest(since_opening, F.lit(0)), closes - opens)
        return _cumulative_work_micros(day * F.lit(_MICROS_PER_DAY)) + extra + today, day, since_opening, opens < closes

    before, first_day, _, _ = worked("start", start)
    after, last_day, since_opening, works = worked("end", end)
    early = (first_day == last_day) & works & (since_opening < 0)
    hours = F.round(F.when(early, since_opening).otherwise(after - before).cast("decimal(38,6)") / F.lit(_MICROS_PER_HOUR), 0)
    none = F.col(start).isNull() | F.col(end).isNull() | (F.col(start) >= F.col(end))
    return joined.select(*df.columns, F.when(none, F.lit(0)).otherwise(hours).cast("double").alias(out))


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def add_months(day: dt.date, months: int) -> dt.date:
    """Calendar month arithmetic on a Python date, clamping the day (Jan 31 + 1 = Feb 28/29)."""
    index = day.year * 12 + (day.month - 1) + months
    year, month = divmod(index, 12)
    month += 1
    for d in (day.day, 30, 29, 28):
        try:
            return dt.date(year, month, min(day.day, d))
        except ValueError:
            continue
    raise ValueError(day)
