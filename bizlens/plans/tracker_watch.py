"""Watching the project tracker: changes in its JSON columns, and managers with too many projects at once."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens import DEFAULT_AS_OF
from bizlens.functions.calendar import as_date, wall_clock
from bizlens.functions.json import json_id
from bizlens.functions.text import truncate
from bizlens.plans.tracker import TEXT_LIMIT, distinct_tasks, people_names
from bizlens.session import checkpointed
from bizlens.sources.tables import Tables

JSON_COLUMNS = {
    "projects": ["category", "creator", "manager", "assigned"],
    "tasks": ["project", "list", "stage", "creator", "assigned"],
}


def json_values(rows: DataFrame, source: str, columns: list[str]) -> DataFrame:
    """(source, path, seen, values): one row for each JSON column of each row that is not NULL, parsed; NULL if it is not JSON."""
    texts = F.explode(F.array(*[F.struct(F.lit(c).alias("path"), F.col(c).alias("text")) for c in columns])).alias("field")
    fields = rows.select(wall_clock("updated_at").alias("seen"), texts).filter("field.text IS NOT NULL")
    return fields.select(F.lit(source).alias("source"), "field.path", "seen", F.array(F.try_parse_json("field.text")).alias("values"))


def _kind(value: Column) -> Column:
    """JSON type of a parsed value."""
    found = F.schema_of_variant(value)
    return (
        F.when(value.isNull(), "invalid").when(found == "VOID", "null").when(found.startswith("OBJECT"), "object")
        .when(found.startswith("ARRAY"), "array").when(found == "STRING", "string").when(found == "BOOLEAN", "boolean").otherwise("number")
    )


def _inner_values(level: DataFrame) -> DataFrame:
    """The values one level further in, again one row for each path within a source row."""
    def within(kind: str, as_type: str) -> Column:
        chosen = F.filter("values", lambda value: _kind(value) == kind)
        return F.flatten(F.transform(chosen, lambda value: value.try_cast(as_type) if kind == "array" else F.map_entries(value.try_cast(as_type))))

    fields, elements = within("object", "map<string,variant>"), within("array", "array<variant>")
    opened = level.select("source", "path", "seen", fields.alias("fields"), elements.alias("elements"))
    keys = opened.select("*", F.explode(F.array_distinct("fields.key")).alias("key"))
    of_key = F.transform(F.filter("fields", lambda field: field["key"] == F.col("key")), lambda field: field["value"])
    return keys.select("source", F.concat_ws(".", "path", "key").alias("path"), "seen", of_key.alias("values")).unionByName(
        opened.filter(F.size("elements") > 0).select("source", F.concat("path", F.lit("[]")).alias("path"), "seen", F.col("elements").alias("values")))


def json_types(values: DataFrame) -> DataFrame:
    """Per source and path: each JSON type found there, in how many rows, and when first and last.

    ``values`` is as ``json_values`` gives it.  A value counts once for each row, whatever
    the number of array elements that have its type.  Each round goes one level further
    in, until nothing holds inner values, so new fields show up without being declared.
    """
    found, level = [], values
    while True:
        kinds = level.select("source", "path", "seen", F.explode(F.array_distinct(F.transform("values", _kind))).alias("type"))
        found.append(checkpointed(kinds.groupBy("source", "path", "type").agg(
            F.count("*").alias("records"), F.min("seen").alias("first_seen"), F.max("seen").alias("last_seen"))))
        if found[-1].filter(F.col("type").isin("object", "array")).isEmpty():
            return reduce(DataFrame.unionByName, found)
        level = _inner_values(level)


def tracker_schema_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fields and value types in the tracker's JSON columns, and since when they occur."""
    t = Tables(spark, source_dir)
    rows = {"projects": t.projects.distinct(), "tasks": distinct_tasks(t.tasks)}
    return json_types(reduce(DataFrame.unionByName, [json_values(rows[source], source, columns) for source, columns in JSON_COLUMNS.items()]))


def most_at_once(runs: DataFrame, group: str) -> DataFrame:
    """Per ``group``: how many rows run on the same day at most, the first such day, and the number of such days.

    ``runs`` has first_day and last_day, both included.  Starts and ends are summed by
    day before they are put in order, so a group takes no more rows than it has days.
    """
    events = runs.select(group, F.col("first_day").alias("day"), F.lit(1).alias("change")).union(
        runs.select(group, F.date_add("last_day", 1), F.lit(-1)))
    days = events.groupBy(group, "day").agg(F.sum("change").alias("change"))
    in_order = Window.partitionBy(group).orderBy("day")
    levels = days.select(group, "day", F.sum("change").over(in_order).alias("level"), F.datediff(F.lead("day").over(in_order), "day").alias("days"))
    top = F.max("level").over(Window.partitionBy(group))
    return levels.withColumn("top", top).filter("level = top AND level > 0").groupBy(group).agg(
        F.first("top").alias("most_at_once"), F.min("day").alias("first_day"), F.sum("days").alias("days_at_peak"))


def manager_load(projects: DataFrame, people: DataFrame, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per project manager: projects, and the most that run on one day.  A project without an end runs until ``as_of``."""
    until = F.coalesce("end_date", F.greatest("start_date", F.lit(as_date(as_of))))
    # Group numbers may be NULL, which joins as a value of its own here.
    runs = projects.select(json_id("manager").alias("manager_id"), F.col("start_date").alias("first_day"), until.alias("last_day")).filter("first_day <= last_day")
    peaks = most_at_once(runs, "manager_id").withColumnRenamed("manager_id", "peak_id")
    counts = runs.groupBy("manager_id").agg(F.count("*").alias("projects"))
    return counts.join(peaks, F.col("manager_id").eqNullSafe(F.col("peak_id"))).join(
        people_names(people), F.col("manager_id") == F.col("person_id"), "left"
    ).select("manager_id", truncate("person_name", TEXT_LIMIT).alias("manager_name"), "projects", "most_at_once", "first_day", "days_at_peak")


def parallel_projects(spark: SparkSession, source_dir: str, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per project manager: the most projects that run at once, and when."""
    t = Tables(spark, source_dir)
    return manager_load(t.projects, t.people, as_of)
