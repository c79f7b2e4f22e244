"""Interaction-log housekeeping and volume reports, and person-level lead groups.

* ``dedup_rows`` - one row per distinct log row with its copy count; rows that
  name no lead go to a quarantine.
* ``daily_volume`` - interactions per day, channel and product tag.
* ``identity_groups`` - leads of the same person: leads named together in one
  interaction's id list, directly or through other leads, form one group.  Each
  list links its leads to the list's smallest lead (a star, never all pairs),
  and connected components are found by iterative label propagation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.functions.text import stripped
from bizlens.operators.graph import connected_components
from bizlens.operators.idlists import split_members
from bizlens.session import checkpointed
from bizlens.sources.sinks import dataset_namespace, replace_table
from bizlens.sources.tables import Tables

LOG_COLUMNS = [
    "customer_ids", "interaction", "date", "duration", "direction", "status", "phone_number", "admin_user_name",
    "department", "from_email", "to_email", "products",
]
NO_LEAD = r"^[\s,]*$"


def dedup_rows(interactions: DataFrame) -> DataFrame:
    """Distinct log rows over all columns (NULLs equal) with ``copies`` and a ``names_lead`` flag."""
    counted = interactions.groupBy(*LOG_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    ids = F.col("customer_ids")
    return counted.withColumn("names_lead", ~(ids.isNull() | ids.rlike(NO_LEAD)))


def daily_volume(interactions: DataFrame) -> DataFrame:
    grouped = interactions.groupBy(F.to_date("date").alias("day"), "interaction", "products").agg(
        F.count(F.lit(1)).alias("interactions"),
        F.count_if(F.col("status") == "answered").alias("answered"),
        F.sum("duration").cast("bigint").alias("total_duration"),
    )
    return grouped.select(
        "day", "interaction", "products", "interactions", "answered",
        (F.lit(100.0) * F.col("answered") / F.col("interactions")).alias("answered_pct"), "total_duration",
    )


def identity_groups(leads: DataFrame, interactions: DataFrame) -> DataFrame:
    """Per lead: the smallest lead id of its group, the group's size and its earliest entry."""
    known = leads.select("leadid", "date_entered").dropDuplicates(["leadid"])
    lists = interactions.select("customer_ids").filter(F.col("customer_ids").isNotNull()).distinct()
    pieces = F.array_distinct(F.filter(F.transform(F.split("customer_ids", ",", -1), stripped),
                                       lambda x: x != ""))
    members = lists.select("customer_ids", F.explode(pieces).alias("leadid")).join(known.select("leadid"), "leadid")
    anchors = members.groupBy("customer_ids").agg(F.min("leadid").alias("anchor"))
    edges = members.join(anchors, "customer_ids").filter(F.col("leadid") != F.col("anchor")).select(
        F.col("leadid").alias("src"), F.col("anchor").alias("dst")
    )
    components = connected_components(known.select(F.col("leadid").alias("node")), edges)
    labelled = known.join(components.withColumnRenamed("node", "leadid"), "leadid")
    groups = labelled.groupBy("component").agg(
        F.count(F.lit(1)).alias("group_size"), F.min("date_entered").alias("first_entered")
    )
    return labelled.join(groups, "component").select(
        "leadid", F.col("component").alias("group_id"), "group_size", "first_entered"
    )


def workload_balance(leads: DataFrame, interactions: DataFrame) -> DataFrame:
    """Per agent and working week (from Sunday): leads assigned, interactions handled, and the agent's share of each."""
    def week(date: str) -> Column:
        return F.date_sub(F.to_date(date), F.dayofweek(date) - 1).alias("week")

    assigned = leads.filter("leadid IS NOT NULL").groupBy(F.col("assign_to").alias("agent"), week("date_entered")).agg(
        F.count_distinct("leadid").alias("leads_assigned"))
    handled = interactions.groupBy(F.col("admin_user_name").alias("agent"), week("date")).agg(F.count("*").alias("interactions_handled"))
    numbers = ["leads_assigned", "interactions_handled"]
    rows = assigned.unionByName(handled, allowMissingColumns=True).filter("week IS NOT NULL").groupBy("agent", "week").agg(
        *[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in numbers])
    in_week = Window.partitionBy("week")
    lead_pct, interaction_pct = [F.try_divide(100.0 * F.col(n), F.sum(n).over(in_week)) for n in numbers]
    return rows.select(
        "agent", "week", *numbers, F.try_divide("interactions_handled", "leads_assigned").alias("interactions_per_lead"),
        lead_pct.alias("lead_pct"), interaction_pct.alias("interaction_pct"))


def list_timelines(interactions: DataFrame, leads: DataFrame) -> DataFrame:
    """(customer_ids, timeline): for each distinct id list its leads by entry, as (date_entered, leadid).

    Of leads that entered at the same time, the smallest id stands for all.
    """
    lists = interactions.select("customer_ids").filter(F.col("customer_ids").isNotNull()).distinct()
    entries = leads.groupBy(F.col("leadid").alias("member")).agg(F.min("date_entered").alias("date_entered"))
    moments = split_members(lists, trim=True).join(entries, "member").groupBy("customer_ids", "date_entered").agg(F.min("member").alias("leadid"))
    return moments.groupBy("customer_ids").agg(F.sort_array(F.collect_list(F.struct("date_entered", "leadid"))).alias("timeline"))


def credited_interactions(interactions: DataFrame, leads: DataFrame) -> DataFrame:
    """Each interaction with the latest lead of its id list at that time, and its place among that lead's contacts.

    Few lists may hold much of the log.  The list side of the join is stored and has
    one row per list, so Spark can split a large list among tasks; contacts are
    numbered within each hour of a lead and continue from the hours before.
    """
    timelines = checkpointed(list_timelines(interactions, leads))
    so_far = F.filter("timeline", lambda lead: lead["date_entered"] <= F.col("date"))
    hour = F.timestamp_diff("HOUR", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), F.col("date"))
    rows = checkpointed(interactions.join(timelines, "customer_ids", "left").select(
        F.try_element_at(so_far, F.lit(-1)).alias("lead"), "customer_ids", "interaction", "date", "status", "admin_user_name", hour.alias("hour"),
    ).select("lead.leadid", "lead.date_entered", "*").drop("lead"))
    credited = rows.filter("leadid IS NOT NULL")
    before = F.sum("contacts").over(Window.partitionBy("leadid").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1))
    hours = credited.groupBy("leadid", "hour").agg(F.count("*").alias("contacts")).select("leadid", "hour", F.coalesce(before, F.lit(0)).alias("before"))
    place = F.rank().over(Window.partitionBy("leadid", "hour").orderBy("date"))
    numbered = credited.withColumn("place", place).join(hours, ["leadid", "hour"]).withColumn("contact_number", F.col("place") + F.col("before"))
    columns = ["leadid", "date_entered", "customer_ids", "interaction", "date", "status", "admin_user_name", "contact_number"]
    others = rows.filter("leadid IS NULL").withColumn("contact_number", F.lit(None).cast("bigint"))
    return numbered.select(*columns).unionByName(others.select(*columns))


def interaction_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the deduplicated log and quarantine the rows that name no lead; return the log."""
    ns = dataset_namespace(source_dir)
    rows = dedup_rows(Tables(spark, source_dir).interactions)
    stored = replace_table(rows, "interactions_dedup_all", namespace=ns)
    replace_table(stored.filter(~F.col("names_lead")).drop("names_lead"), "interactions_quarantine", namespace=ns)
    kept = replace_table(stored.filter(F.col("names_lead")).drop("names_lead"), "interactions_dedup", namespace=ns)
    return kept.select(*LOG_COLUMNS, "copies")


def interaction_daily_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_volume(Tables(spark, source_dir).interactions)


def lead_identity_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return identity_groups(t.leads, t.interactions)


def agent_workload_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return workload_balance(t.leads, t.interactions)


def interaction_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credit every interaction to the lead it was about: the person's latest one at that time."""
    t = Tables(spark, source_dir)
    return credited_interactions(t.interactions, t.leads)
