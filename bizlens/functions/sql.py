"""SQL surface: the business-hours scalar function and the matched-interactions table function.

``register_sql_functions`` lets analysts write, in Spark SQL,

    SELECT business_hours(date_entered, first_interaction_at) FROM ...
    SELECT * FROM matched_interactions(DATE'2026-02-26')

The scalar function is the same closed form as ``calendar.business_hours``,
written as one SQL expression.  The table function reads a list index built
with the containment join, so it plans as an equi-join like the DataFrame job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.functions.calendar import WORKDAY_END_HOUR, WORKDAY_START_HOUR, WORKDAYS_PER_WEEK
from bizlens.functions.calendar import month_start
from bizlens.operators.idlists import containment_bridge

_HOUR = 3_600_000_000
_DAY = 24 * _HOUR


def _cumulative_sql(m: str) -> str:
    day = f"floor(({m}) / {_DAY})"
    tod = f"(({m}) - {day} * {_DAY})"
    dow = f"pmod({day}, 7)"
    span = (WORKDAY_END_HOUR - WORKDAY_START_HOUR) * _HOUR
    today = (
        f"CASE WHEN {dow} < {WORKDAYS_PER_WEEK} "
        f"THEN least(greatest({tod} - {WORKDAY_START_HOUR * _HOUR}, 0), {span}) ELSE 0 END"
    )
    return f"(({span}) * (floor({day} / 7) * {WORKDAYS_PER_WEEK} + least({dow}, {WORKDAYS_PER_WEEK})) + {today})"


def business_hours_sql(start: str, end: str, clamp: bool = False) -> str:
    """SQL text of the working-hours expression over two TIMESTAMP_NTZ expressions."""
    ms = f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-04 00:00:00', {start})"
    me = f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-04 00:00:00', {end})"
    open_micros = WORKDAY_START_HOUR * _HOUR
    worked = f"round(CAST({_cumulative_sql(me)} - {_cumulative_sql(ms)} AS DECIMAL(38,6)) / {_HOUR}, 0)"
    early = ""
    if not clamp:
        day_e = f"floor(({me}) / {_DAY})"
        tod_e = f"(({me}) - {day_e} * {_DAY})"
        early = (
            f"WHEN floor(({ms}) / {_DAY}) = {day_e} AND pmod({day_e}, 7) < {WORKDAYS_PER_WEEK} "
            f"AND {tod_e} < {open_micros} "
            f"THEN round(CAST({tod_e} - {open_micros} AS DECIMAL(38,6)) / {_HOUR}, 0) "
        )
    return (
        f"CAST(CASE WHEN {start} IS NULL OR {end} IS NULL OR {start} >= {end} THEN 0 "
        f"{early}ELSE {worked} END AS DOUBLE)"
    )


INTERACTIONS_VIEW = "bizlens_interactions"
LIST_INDEX_VIEW = "bizlens_lead_list_index"


def lead_list_index(leads: DataFrame, interactions: DataFrame, product: str = "product_a",
                    tag: str = "lead - product_a") -> DataFrame:
    """(customer_ids, leadid, entry_month) for every tagged list naming a lead of ``product``."""
    tagged = interactions.filter(F.col("products") == tag).select("customer_ids")
    product_leads = leads.filter(F.col("product") == product).select(
        "leadid", month_start("date_entered").alias("entry_month")
    ).distinct()
    return containment_bridge(tagged, product_leads.select("leadid")).join(product_leads, "leadid")


def register_sql_functions(spark: SparkSession, leads: DataFrame | None = None,
                           interactions: DataFrame | None = None) -> None:
    """Register ``business_hours`` and, given the tables, ``matched_interactions`` as SQL functions."""
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION business_hours(start_ts TIMESTAMP_NTZ, end_ts TIMESTAMP_NTZ) "
        f"RETURNS DOUBLE RETURN {business_hours_sql('start_ts', 'end_ts')}"
    )
    if leads is None or interactions is None:
        return
    interactions.createOrReplaceTempView(INTERACTIONS_VIEW)
    lead_list_index(leads, interactions).createOrReplaceTempView(LIST_INDEX_VIEW)
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION matched_interactions(as_of DATE)
        RETURNS TABLE (customer_ids STRING, interaction_type STRING, date TIMESTAMP_NTZ, duration INT,
                       direction STRING, status STRING, phone_number STRING, user_name STRING,
                       department STRING, from_email STRING, to_email STRING)
        RETURN
        SELECT i.customer_ids, i.interaction, i.date, i.duration, coalesce(i.direction, 'NONE'),
               CASE WHEN i.interaction = 'email' THEN 'Sent' ELSE i.status END,
               i.phone_number, i.admin_user_name, i.department, i.from_email, i.to_email
        FROM {INTERACTIONS_VIEW} i
        LEFT SEMI JOIN (SELECT DISTINCT customer_ids FROM {LIST_INDEX_VIEW}
                        WHERE entry_month = trunc(as_of, 'MM')) m
          ON i.customer_ids = m.customer_ids
        WHERE i.products = 'lead - product_a'
    """)
