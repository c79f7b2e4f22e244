"""Interactions credited to leads, against a plain search for each row."""

import datetime as dt
import random
from collections import Counter

from bizlens.plans.interactions import credited_interactions, interaction_attribution
from tests.conftest import data_dir

SPACE = " \t\n\x0b\f\r"
LOG = "customer_ids string, interaction string, date timestamp_ntz, status string, admin_user_name string"


def _plain(interactions, entries):
    credited = []
    for row in interactions:
        named = {piece.strip(SPACE) for piece in (row[0] or "").split(",")} & set(entries)
        earlier = [(-entries[x].timestamp(), x) for x in named if entries[x] <= row[2]]
        credited.append(min(earlier)[1] if earlier else None)
    times = {}
    for lead, row in zip(credited, interactions, strict=True):
        times.setdefault(lead, []).append(row[2])
    return Counter(
        (lead, lead and entries[lead], *row, lead and 1 + sum(at < row[2] for at in times[lead])) for lead, row in zip(credited, interactions, strict=True))


def test_one_list_with_half_the_log(spark):
    draw = random.Random(9)
    start = dt.datetime(2026, 1, 1)
    entries = {f"L{i}": start + dt.timedelta(hours=draw.randrange(200)) for i in range(40)}
    lists = ["L1, L2,\tL3\n", "L2,L1", "l1", "", None, ",", " L7", "L8,unknown", *(f"L{i},L{i + 1}" for i in range(10, 30))]
    rows = [(draw.choice(["L4,L5,L6", draw.choice(lists)]), "call", start + dt.timedelta(minutes=30 * draw.randrange(800)), None, "ann") for _ in range(3000)]
    leads = spark.createDataFrame([*entries.items(), *list(entries.items())[:3], (None, start)], "leadid string, date_entered timestamp_ntz")
    got = credited_interactions(spark.createDataFrame(rows, LOG).repartition(5), leads)
    assert Counter(tuple(r) for r in got.collect()) == _plain(rows, entries)
    assert credited_interactions(spark.createDataFrame([], LOG), leads).count() == 0


def test_stored_log(spark):
    base = data_dir("sf0.001")
    entries = {r.leadid: r.date_entered for r in spark.read.parquet(f"{base}/leads.parquet").select("leadid", "date_entered").collect()}
    rows = [tuple(r) for r in spark.read.parquet(f"{base}/interactions.parquet").select("customer_ids", "interaction", "date", "status", "admin_user_name").collect()]
    assert Counter(tuple(r) for r in interaction_attribution(spark, base).collect()) == _plain(rows, entries)
