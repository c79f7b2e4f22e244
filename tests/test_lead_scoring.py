"""Lead scoring on six hand-worked leads, and the shape of its plan."""

import datetime as dt

from bizlens.plans.leads import LeadScoring, ScoringScope, one_per_lead, response_hours_history
from bizlens.sources.schemas import SCHEMAS
from tests.conftest import data_dir

D = dt.datetime


def table(spark, name, rows):
    """A table with the declared columns of ``name``; columns that a row leaves out are NULL."""
    schema = spark.createDataFrame([], SCHEMAS[name]).schema
    return spark.createDataFrame([tuple(row.get(column) for column in schema.names) for row in rows], schema)


def lead(leadid, **differs):
    usual = {
        "product": "product_a", "first_name": "Ann", "last_name": "Lee", "date_entered": D(2024, 1, 8, 10),
        "assign_to": "agent", "status": "In Process", "lead_source": "Other", "leadlifetime": 1,
    }
    return {"leadid": leadid, **usual, **differs}


def contact(lists, interaction, date, status="answered"):
    return {"customer_ids": lists, "interaction": interaction, "date": date, "status": status, "products": "lead - product_a"}


# Made-up leads and contacts, each showing one rule.
LEADS = [
    lead("L01", status="Converted", accountid="a1"), lead("L02", status="New", leadlifetime=2), lead("L03"),
    lead("L04", status="Not Interested"), lead("L05", date_entered=D(2024, 1, 10, 9)),
    lead("L06", assign_to="unassigned", lead_source="Internet Site", leadlifetime=5),
    lead("L07", first_name="Test", last_name="User"), lead("L08", last_name=None), lead("L09", date_entered=D(2023, 12, 8, 10)),
]
CONTACTS = [
    contact("L01", "call", D(2024, 1, 8, 11)), contact("L03", "call", D(2024, 1, 8, 13), "not_answered"),
    contact("L04,L05", "email", D(2024, 1, 8, 10, 30)), contact("L04,L05", "call", D(2024, 1, 10, 15)),
]


def score_rows(spark, contacts, **options):
    return LeadScoring(
        table(spark, "leads", LEADS), table(spark, "customers", [{"accountid": "a1"}]),
        table(spark, "interactions", contacts), ScoringScope.current("2024-01-30"), **options).scores


def scored(spark, contacts, **options):
    return score_rows(spark, contacts, **options).collect()


def test_scores_of_hand_worked_leads(spark):
    flags = ["sla_breach", "stale_new", "zero_contact", "unassigned", "returning_lost", "no_outbound_calls", "overdue_lifetime"]
    got = {
        r.leadid: (r.entry_channel, r.first_response_hours, {f for f in flags if r[f] == "Y"}, r.is_returning,
                   r.previous_leadids, r.total_interactions, r.lead_quality, r.lead_total_score)
        for r in scored(spark, CONTACTS)
    }
    assert got == {
        "L01": ("Phone", 1, set(), "N", "", 1, "Excellent", 10),
        "L02": ("Unknown", None, {"stale_new", "zero_contact", "no_outbound_calls"}, "N", "None", 0, "Problematic", 2),
        "L03": ("Phone", 3, set(), "N", "", 1, "Good", 3),
        "L04": ("Email", 1, {"no_outbound_calls"}, "Y", "L05", 1, "Problematic", 2),
        "L05": ("Phone", 6, {"sla_breach", "returning_lost"}, "Y", "L04", 1, "Critical", 1),
        "L06": ("Unknown", None, {"unassigned", "overdue_lifetime", "no_outbound_calls"}, "N", "None", 0, "Critical", 1),
    }


def test_each_list_of_a_lead_gives_a_row(spark):
    scores = score_rows(spark, CONTACTS + [contact("L04", "sms", D(2024, 1, 12, 12))])
    rows = scores.filter("leadid = 'L04'").collect()
    # Alone in a list, the lead keeps every later contact; beside L05 only those before L05 entered.
    assert sorted((r.previous_leadids, r.total_interactions) for r in rows) == [("", 3), ("L05", 1)]
    assert [r.total_interactions for r in one_per_lead(scores).collect() if r.leadid == "L04"] == [3]


def test_lists_can_be_matched_by_whole_ids(spark):
    contacts = [contact("L011, L03", "call", D(2024, 1, 9, 11))]
    for match, named in (("substring", {"L01", "L03"}), ("token", {"L03"})):
        assert {r.leadid for r in scored(spark, contacts, match=match) if r.first_interaction_at} == named


def planned(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_interactions_are_joined_once_by_list_text(spark):
    base = data_dir("sf0.001")
    kept = {name: spark.conf.get(name) for name in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        read = [spark.read.parquet(f"{base}/{name}.parquet") for name in ("leads", "customers", "interactions")]
        plans = [planned(LeadScoring(*read, ScoringScope.current("2026-02-26")).scores), planned(response_hours_history(spark, base))]
    finally:
        for name, value in kept.items():
            spark.conf.set(name, value)
    for plan in plans:
        # Only the rows that are added up carry the type of contact; they meet the leads in one join, on the list.
        joins = [line for line in plan.splitlines() if "SortMergeJoin [customer_ids" in line]
        scans = [line for line in plan.splitlines() if "FileScan" in line and "interaction:string" in line]
        assert joins and len(scans) == 1
