"""Small hand-built inputs, odd rows included, for jobs whose logic sits around an operator."""

import datetime as dt
import decimal

from bizlens.plans.interactions import identity_groups
from bizlens.plans.tracker import landing_rows
from bizlens.sources.schemas import INTERACTIONS, PROJECTS, TASKS


def test_identity_groups(spark):
    # Made-up lead ids and contact lists, with padding, empty pieces and ids of no lead.
    D = dt.datetime
    leads = spark.createDataFrame(
        [("L1", D(2025, 1, 5)), ("L2", D(2025, 1, 3)), ("L3", D(2025, 2, 1)), ("L4", D(2025, 3, 1)),
         ("L5", D(2025, 3, 2)), ("L1", D(2025, 1, 5))],
        "leadid string, date_entered timestamp_ntz",
    )
    rows = [" L2 , L1", "L3,,L2,", "L4", "L5,X9", "X9,L4", None, ""]
    inter = spark.createDataFrame([(r,) + (None,) * 11 for r in rows], INTERACTIONS)
    got = {r.leadid: (r.group_id, r.group_size, r.first_entered) for r in identity_groups(leads, inter).collect()}
    assert got == {
        "L1": ("L1", 3, D(2025, 1, 3)), "L2": ("L1", 3, D(2025, 1, 3)), "L3": ("L1", 3, D(2025, 1, 3)),
        "L4": ("L4", 1, D(2025, 3, 1)), "L5": ("L5", 1, D(2025, 3, 2)),
    }


def test_landing_flags_bad_records(spark):
    # Made-up tracker records; the second one is deliberately broken (invalid JSON, a fractional id).
    projects = spark.createDataFrame(
        [(1, "p", None, "2025-01-01T10:00:00Z", "2025-01-02T10:00:00+02:00", None, None,
          '{"id": 3, "name": "Ops"}', '{"id": "7"}', None, '[7, "8", 9]'),
         (2, "q", None, "2025-01-01T10:00:00Z", "2025-01-02", None, None,
          "{not json", '{"id": 7}', '{"id": 1.5}', "12")],
        PROJECTS,
    )
    tasks = spark.createDataFrame([], TASKS)
    got = {r.id: r for r in landing_rows(projects, tasks).collect()}
    assert got[1].valid and got[1].assigned_ids == [7, 8, 9] and got[1].creator_id == 7
    assert got[1].category_name == "Ops" and got[1].updated_ts == dt.datetime(2025, 1, 2, 10)
    assert not got[2].valid and got[2].assigned_ids == [] and got[2].updated_ts is None


def test_conform_casts_by_name(spark):
    from bizlens.sources.tables import conform

    raw = spark.createDataFrame([(" 12 ", "10.456", "x"), ("abc", None, "y")], "customer_id string, price string, extra string")
    got = conform(raw, "price decimal(18,2), customer_id bigint, missing int").collect()
    assert [tuple(r) for r in got] == [(decimal.Decimal("10.46"), 12, None), (None, None, None)]
