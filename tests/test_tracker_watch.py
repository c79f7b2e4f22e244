"""Types in the tracker's JSON columns, and projects that run at once."""

import datetime as dt
import json

from bizlens.functions.json import json_id
from bizlens.plans import tracker_watch
from tests.conftest import data_dir


def _kinds(value, path, found):
    kind = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}.get(type(value), "number")
    found.add((path, kind))
    for key, inner in value.items() if kind == "object" else ():
        _kinds(inner, f"{path}.{key}", found)
    for inner in value if kind == "array" else ():
        _kinds(inner, f"{path}[]", found)


def _plain(rows):
    """(source, path, type) -> [records, first, last] over rows of (source, updated_at, {column: text})."""
    out = {}
    for source, seen, columns in rows:
        found = set()
        for column, text in columns.items():
            try:
                if text is not None:
                    _kinds(json.loads(text), column, found)
            except ValueError:
                found.add((column, "invalid"))
        at = dt.datetime.fromisoformat(seen[:19])
        for path, kind in found:
            entry = out.setdefault((source, path, kind), [0, at, at])
            out[source, path, kind] = [entry[0] + 1, min(entry[1], at), max(entry[2], at)]
    return out


def _got(df):
    return {(r.source, r.path, r.type): [r.records, r.first_seen.replace(microsecond=0), r.last_seen.replace(microsecond=0)] for r in df.collect()}


def test_planted_fields_show_up(spark):
    # Made-up records; two are deliberately not JSON.
    texts = ['{"id": 1}', '{"id": "1", "Id": null}', '{"a": {"b": [1, "x", {"c": [[true]]}, {"c": 2.5}]}}', "[]", "[1, 2]", "null", "7", "", "{broken", None, '"text"', "{}"]
    rows = [(f"2026-01-{i + 1:02d}T08:00:00Z", text, "[3]") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "updated_at string, left string, right string")
    got = _got(tracker_watch.json_types(tracker_watch.json_values(docs, "s", ["left", "right"])))
    want = _plain([("s", seen, {"left": left, "right": right}) for seen, left, right in rows])
    assert got == want and ("s", "left.a.b[].c[][]", "boolean") in got


def test_stored_tracker_columns(spark):
    base = data_dir("sf0.01")
    rows = []
    for source, columns in tracker_watch.JSON_COLUMNS.items():
        for r in spark.read.parquet(f"{base}/{source}.parquet").distinct().collect():
            rows.append((source, r.updated_at, {c: r[c] for c in columns}))
    assert _got(tracker_watch.tracker_schema_drift(spark, base)) == _plain(rows)


def test_parallel_projects_equal_a_count_by_day(spark):
    base = data_dir("sf0.1")
    as_of, per_manager = dt.date(2026, 2, 26), {}
    for r in spark.read.parquet(f"{base}/projects.parquet").select("start_date", "end_date", json_id("manager").alias("manager")).collect():
        last = r.start_date and (r.end_date or max(as_of, r.start_date))
        if last and last >= r.start_date:
            days = per_manager.setdefault(r.manager, [0, {}])
            days[0] += 1
            for n in range((last - r.start_date).days + 1):
                day = r.start_date + dt.timedelta(days=n)
                days[1][day] = days[1].get(day, 0) + 1
    want = {}
    for manager, (count, days) in per_manager.items():
        top = max(days.values())
        want[manager] = count, top, min(d for d, n in days.items() if n == top), sum(n == top for n in days.values())
    got = tracker_watch.parallel_projects(spark, base).collect()
    assert {r.manager_id: (r.projects, r.most_at_once, r.first_day, r.days_at_peak) for r in got} == want and len(got) == len(want)
    assert any(r.manager_name for r in got)
