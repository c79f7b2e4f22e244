"""Project operations: who is on which project and task, and how far along is it?

Tracker records arrive as rows whose references are JSON text: ``{"id": n,
"name": ".."}`` objects and arrays of person ids.  The jobs here

* flatten projects and tasks into typed warehouse rows with people's names
  resolved (``project_rows``, ``task_rows``),
* land the raw records with parsed, typed nested fields and a quarantine of
  records that do not parse (``landing_rows``),
* merge repeated task fetches into one current row per task
  (``latest_task_versions``), and
* compute the dashboard tables: workload, completion, work time, overdue tasks,
  timeline and sub-task roll-ups.

The people table is a fixed, small directory; it is broadcast after a size
check, so resolving names never shuffles the task rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens import DEFAULT_AS_OF
from bizlens.functions.calendar import as_date, wall_clock, week_monday
from bizlens.functions.json import id_array, is_valid_json, json_field, json_id
from bizlens.functions.text import clean_description, full_name, truncate
from bizlens.operators.graph import chain_depths, subtree_sums
from bizlens.operators.sizing import broadcast_if_small
from bizlens.session import checkpointed
from bizlens.sources.sinks import (
    current_snapshot_path,
    dataset_namespace,
    publish_snapshot,
    read_snapshot,
    replace_table,
    table_location,
)
from bizlens.sources.tables import Tables

TEXT_LIMIT = 1000
DESCRIPTION_LIMIT = 3800
PEOPLE_BROADCAST_ROWS = 1_000_000
_MICROS_PER_HOUR = 3_600_000_000


def people_names(people: DataFrame) -> DataFrame:
    """(person_id, person_name) with the name NULL when either part is NULL; broadcast when small."""
    return broadcast_if_small(
        people.select(F.col("id").alias("person_id"), full_name("first_name", "last_name").alias("person_name")),
        PEOPLE_BROADCAST_ROWS,
    )


def with_person(df: DataFrame, id_col: Column, names: DataFrame, alias: str) -> DataFrame:
    """Left-join the person name for ``id_col`` as column ``alias``."""
    p = names.select(F.col("person_id").alias(f"{alias}__id"), F.col("person_name").alias(alias))
    return df.withColumn(f"{alias}__key", id_col).join(p, F.col(f"{alias}__key") == F.col(f"{alias}__id"), "left").drop(
        f"{alias}__key", f"{alias}__id"
    )


def assignee_names(df: DataFrame, key: list[str], assigned_col: str, names: DataFrame) -> DataFrame:
    """Per ``key``: assigned people's names in array order joined with ', ', and the element count.

    Elements are numbers or numeric text; unmatched ids and people with a NULL
    name part are skipped; NULL when no name remains.  Rows are unnested,
    matched against the broadcast people table and folded back per key.
    """
    elements = df.select(*key, F.posexplode_outer(id_array(assigned_col)).alias("pos", "element"))
    matched = elements.join(
        names, F.trim(F.col("element")).try_cast("bigint") == F.col("person_id"), "left"
    )
    ordered = F.array_sort(F.collect_list(F.when(F.col("person_name").isNotNull(),
                                                 F.struct("pos", "person_name"))))
    folded = matched.groupBy(*key).agg(
        ordered.alias("named"), F.count("element").cast("int").alias("assignee_count")
    )
    joined = F.array_join(F.transform("named", lambda s: s["person_name"]), ", ")
    return folded.select(
        *key, F.when(F.size("named") > 0, joined).alias("assigned_users"), "assignee_count"
    )


def distinct_tasks(tasks: DataFrame) -> DataFrame:
    """One row per task version.  Rows sharing id and updated_at are exact copies."""
    return tasks.dropDuplicates(["id", "updated_at"])


def project_rows(projects: DataFrame, people: DataFrame) -> DataFrame:
    """One flattened row per project with category, creator, manager and assignee names."""
    names = people_names(people)
    base = projects.select(
        F.col("id").alias("project_id"), truncate("title", TEXT_LIMIT).alias("title"),
        wall_clock("created_at").alias("created_at"), wall_clock("updated_at").alias("updated_at"),
        "creator", "manager", "assigned", truncate(json_field("category", "name"), TEXT_LIMIT).alias("category"),
        "start_date", "end_date", "description",
    )
    base = with_person(base, json_id("creator"), names, "creator_name")
    base = with_person(base, json_id("manager"), names, "manager_name")
    assigned = assignee_names(base.select("project_id", "assigned"), ["project_id"], "assigned", names)
    return base.join(assigned, "project_id", "left").select(
        "project_id", "title", "created_at", truncate("creator_name", TEXT_LIMIT).alias("creator"),
        truncate("manager_name", TEXT_LIMIT).alias("manager"), "assigned_users", "category", "start_date",
        "end_date", "updated_at", "description",
    )


def _round_int(c: str) -> Column:
    return F.round(F.col(c), 0).cast("int")


def task_rows(tasks: DataFrame, people: DataFrame) -> DataFrame:
    """One typed row per task version with project, list, stage, people names and clean description."""
    names = people_names(people)
    base = distinct_tasks(tasks).select(
        F.col("id").cast("bigint").alias("task_id"), F.col("ticket").alias("ticket_number"),
        json_field("project", "id").alias("project_id"), json_field("list", "name").alias("list_name"),
        json_field("stage", "name").alias("stage_name"), "title", "creator", "assigned",
        _round_int("comments").alias("comments"), "percent_progress",
        F.col("parent_id").cast("bigint").alias("parent_task"), _round_int("sub_tasks").alias("sub_tasks"),
        wall_clock("created_at").alias("created_at"), "start_date", F.col("updated_at").alias("updated_raw"),
        wall_clock("updated_at").alias("updated_at"), clean_description("description", DESCRIPTION_LIMIT).alias("description"),
        "completed", wall_clock("completed_at").alias("completed_at"), "completed_by",
        _round_int("estimated_mins").alias("estimated_mins"), _round_int("estimated_hours").alias("estimated_hours"),
    )
    base = with_person(base, json_id("creator"), names, "creator_name")
    base = with_person(base, F.col("completed_by"), names, "completed_by_name")
    assigned = assignee_names(base.select("task_id", "updated_raw", "assigned"), ["task_id", "updated_raw"],
                              "assigned", names)
    return base.join(assigned, ["task_id", "updated_raw"], "left").select(
        "task_id", "ticket_number", "project_id", "list_name", "stage_name", "title",
        F.col("creator_name").alias("creator"), "assigned_users", "comments", "percent_progress", "parent_task",
        "sub_tasks", "created_at", "start_date", "updated_at", "description", "completed", "completed_at",
        F.col("completed_by_name").alias("completed_by"), "estimated_mins", "estimated_hours",
    )


def description_rows(tasks: DataFrame) -> DataFrame:
    return distinct_tasks(tasks).select(
        F.col("id").cast("bigint").alias("task_id"), "updated_at",
        clean_description("description", DESCRIPTION_LIMIT).alias("description"),
        F.char_length("description").cast("int").alias("raw_length"),
    )


_INTEGER_TEXT = r"^\s*-?\d+\s*$"


def _json_int(c: str, field: str = "id") -> tuple[Column, Column]:
    """(value, ok) for an integer id field: ok is false when present but not an integer."""
    raw = json_field(c, field)
    ok = raw.isNull() | raw.rlike(_INTEGER_TEXT)
    return F.when(ok, F.trim(raw).try_cast("bigint")), ok


def _id_list(c: str) -> tuple[Column, Column]:
    elements = id_array(c)
    values = F.transform(elements, lambda x: F.trim(x).try_cast("bigint"))
    ok = F.forall(elements, lambda x: F.coalesce(x.rlike(_INTEGER_TEXT), F.lit(False)))
    return F.filter(values, lambda x: x.isNotNull()), ok


def _json_ok(c: str) -> Column:
    return F.coalesce(is_valid_json(c), F.lit(True))


LANDING_COLUMNS = [
    "kind", "id", "project_id", "category_id", "category_name", "list_name", "stage_name", "creator_id",
    "manager_id", "assigned_ids", "created_ts", "updated_ts", "valid",
]


def landing_rows(projects: DataFrame, tasks: DataFrame) -> DataFrame:
    """Raw project and task records with JSON fields parsed into typed columns and a validity flag."""
    p_cat, p_cat_ok = _json_int("category")
    p_creator, p_creator_ok = _json_int("creator")
    p_manager, p_manager_ok = _json_int("manager")
    p_assigned, p_assigned_ok = _id_list("assigned")
    p_valid = (
        _json_ok("category") & _json_ok("creator") & _json_ok("manager") & _json_ok("assigned")
        & p_cat_ok & p_creator_ok & p_manager_ok & p_assigned_ok
    )
    proj = projects.distinct().select(
        F.lit("project").alias("kind"), F.col("id").cast("bigint").alias("id"),
        F.lit(None).cast("bigint").alias("project_id"), p_cat.alias("category_id"),
        json_field("category", "name").alias("category_name"), F.lit(None).cast("string").alias("list_name"),
        F.lit(None).cast("string").alias("stage_name"), p_creator.alias("creator_id"), p_manager.alias("manager_id"),
        p_assigned.alias("assigned_ids"), wall_clock("created_at").alias("created_ts"),
        wall_clock("updated_at").alias("updated_ts"), p_valid.alias("valid"),
        F.to_json(F.struct(*projects.columns)).alias("raw"),
    )
    t_project, t_project_ok = _json_int("project")
    t_creator, t_creator_ok = _json_int("creator")
    t_assigned, t_assigned_ok = _id_list("assigned")
    t_valid = (
        _json_ok("project") & _json_ok("list") & _json_ok("stage") & _json_ok("creator") & _json_ok("assigned")
        & t_project_ok & t_creator_ok & t_assigned_ok
    )
    task = distinct_tasks(tasks).select(
        F.lit("task").alias("kind"), F.col("id").cast("bigint").alias("id"), t_project.alias("project_id"),
        F.lit(None).cast("bigint").alias("category_id"), F.lit(None).cast("string").alias("category_name"),
        json_field("list", "name").alias("list_name"), json_field("stage", "name").alias("stage_name"),
        t_creator.alias("creator_id"), F.lit(None).cast("bigint").alias("manager_id"),
        t_assigned.alias("assigned_ids"), wall_clock("created_at").alias("created_ts"),
        wall_clock("updated_at").alias("updated_ts"), t_valid.alias("valid"),
        F.to_json(F.struct(*tasks.columns)).alias("raw"),
    )
    return proj.unionByName(task)


LATEST_COLUMNS = [
    "id", "ticket", "title", "project", "assigned", "percent_progress", "parent_id", "created_at", "updated_at",
    "completed_at", "completed", "completed_by",
]


def latest_task_versions(tasks: DataFrame) -> DataFrame:
    """One current row per task id: newest wall-clock updated_at, then larger progress, then completed_at.

    A single max over a struct ordered by (updated time, progress, completion
    text, row) picks the winner; it combines partially on each task before the
    shuffle, and merging the result with the same or older records again
    returns it unchanged.
    """
    ranked = tasks.select(
        "id",
        F.struct(
            wall_clock("updated_at").alias("u"), F.col("percent_progress").alias("p"),
            F.col("completed_at").alias("c"), F.struct(*[c for c in LATEST_COLUMNS if c != "id"]).alias("row"),
        ).alias("k"),
    )
    return ranked.groupBy("id").agg(F.max("k").alias("k")).select("id", "k.row.*").select(*LATEST_COLUMNS)


def merge_task_versions(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    incoming = batch.select(*LATEST_COLUMNS)
    return latest_task_versions(incoming if stored is None else stored.select(*LATEST_COLUMNS).unionByName(incoming))


def task_project_id(c: str = "project") -> Column:
    return json_id(c)


def workload_rows(latest: DataFrame, people: DataFrame) -> DataFrame:
    """Open and total tasks per assignee and week of creation."""
    names = people_names(people)
    pairs = latest.select(
        "id", "completed", week_monday(wall_clock("created_at")).alias("week"),
        F.explode(id_array("assigned")).alias("element"),
    ).join(names, F.trim(F.col("element")).try_cast("bigint") == F.col("person_id"))
    per_task = pairs.select("person_id", "person_name", "week", "id", "completed").dropDuplicates(["person_id", "id"])
    return per_task.groupBy("person_id", "week").agg(
        F.first("person_name").alias("person_name"),
        F.count(F.lit(1)).alias("tasks"),
        F.count_if(F.col("completed") == F.lit(False)).alias("open_tasks"),
    ).select("person_id", "person_name", "week", "tasks", "open_tasks")


def completion_by_project(latest: DataFrame) -> DataFrame:
    grouped = latest.groupBy(task_project_id().alias("project_id")).agg(
        F.count(F.lit(1)).alias("tasks"),
        F.count_if(F.col("completed") == F.lit(True)).alias("done"),
        F.count_if(F.col("completed") == F.lit(False)).alias("open"),
        F.avg("percent_progress").alias("mean_progress"),
    )
    return grouped.select(
        "project_id", "tasks", "done", "open",
        (F.lit(100.0) * F.col("done") / F.col("tasks")).alias("pct_done"), "mean_progress",
    )


def work_time_rows(latest: DataFrame, tasks: DataFrame) -> DataFrame:
    """Completed tasks: wall-clock hours from creation to completion against the estimate."""
    estimates = tasks.select("id", "updated_at", "estimated_hours").dropDuplicates(["id", "updated_at"])
    done = latest.filter((F.col("completed") == F.lit(True)) & F.col("completed_at").isNotNull())
    joined = done.join(estimates, ["id", "updated_at"], "left")
    micros = F.timestamp_diff("MICROSECOND", wall_clock("created_at"), wall_clock("completed_at"))
    actual = micros.cast("double") / F.lit(float(_MICROS_PER_HOUR))
    est = F.col("estimated_hours")
    return joined.select(
        F.col("id").cast("bigint").alias("task_id"), task_project_id().alias("project_id"),
        actual.alias("actual_hours"), est.alias("estimated_hours"),
        F.when(est.isNull(), F.lit(None).cast("boolean")).otherwise(actual > est.cast("double")).alias("over_estimate"),
    )


def overdue_rows(latest: DataFrame, projects: DataFrame, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    day = as_date(as_of)
    open_tasks = latest.filter(F.col("completed") == F.lit(False)).select(
        F.col("id").cast("bigint").alias("task_id"), task_project_id().alias("project_id")
    )
    ended = projects.filter(F.col("end_date").isNotNull() & (F.col("end_date") < F.lit(day))).select(
        F.col("id").alias("project_id"), "end_date"
    )
    return open_tasks.join(ended, "project_id").select(
        "task_id", "project_id", "end_date", F.datediff(F.lit(day), F.col("end_date")).alias("days_overdue")
    )


def timeline_rows(projects: DataFrame, latest: DataFrame) -> DataFrame:
    rates = completion_by_project(latest).select("project_id", "tasks", "done", "pct_done")
    base = projects.select(F.col("id").alias("project_id"), "start_date", "end_date")
    return base.join(rates, "project_id", "left").select(
        "project_id", "start_date", "end_date", F.datediff("end_date", "start_date").alias("duration_days"),
        F.coalesce("tasks", F.lit(0)).cast("bigint").alias("tasks"),
        F.coalesce("done", F.lit(0)).cast("bigint").alias("done"), "pct_done",
    )


# ---------------------------------------------------------------------------
# Jobs over a folder of extracts
# ---------------------------------------------------------------------------

PROJECTS_TABLE = "projects_lake"
TASKS_TABLE = "tasks_lake"


def flat_projects(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return project_rows(t.projects, t.people)


def flat_tasks(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return task_rows(t.tasks, t.people)


def projects_lake_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flatten projects and replace the warehouse projects table with them."""
    return replace_table(flat_projects(spark, source_dir), PROJECTS_TABLE, namespace=dataset_namespace(source_dir))


def tasks_lake_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flatten tasks and replace the warehouse tasks table with them."""
    return replace_table(flat_tasks(spark, source_dir), TASKS_TABLE, namespace=dataset_namespace(source_dir))


def clean_task_descriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    return description_rows(Tables(spark, source_dir).tasks)


def task_assignee_names(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    rows = distinct_tasks(t.tasks).select(F.col("id").cast("bigint").alias("task_id"), "updated_at", "assigned")
    return assignee_names(rows, ["task_id", "updated_at"], "assigned", people_names(t.people))


def tracker_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land parsed tracker records as a table and set aside the ones that do not parse."""
    t = Tables(spark, source_dir)
    ns = dataset_namespace(source_dir)
    rows = landing_rows(t.projects, t.tasks)
    landed = replace_table(rows, "tracker_landing", namespace=ns)
    replace_table(landed.filter(~F.col("valid")).select("kind", "id", "raw"), "tracker_quarantine", namespace=ns)
    return landed.select(*LANDING_COLUMNS)


LATEST_TABLE = "tracker_tasks_current"


def upsert_task_versions(spark: SparkSession, batch: DataFrame, location: str) -> DataFrame:
    """Merge a batch of task records into the stored current-task table by id and publish it."""
    stored = read_snapshot(spark, location) if current_snapshot_path(spark, location) else None
    merged = merge_task_versions(stored, batch)
    publish_snapshot(merged, location)
    return read_snapshot(spark, location)


def task_latest_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    location = table_location(spark, LATEST_TABLE, dataset_namespace(source_dir))
    return upsert_task_versions(spark, Tables(spark, source_dir).tasks, location)


def _latest(spark: SparkSession, source_dir: str) -> DataFrame:
    return latest_task_versions(Tables(spark, source_dir).tasks)


def task_workload(spark: SparkSession, source_dir: str) -> DataFrame:
    return workload_rows(_latest(spark, source_dir), Tables(spark, source_dir).people)


def completion_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    return completion_by_project(_latest(spark, source_dir))


def task_work_time(spark: SparkSession, source_dir: str) -> DataFrame:
    return work_time_rows(_latest(spark, source_dir), Tables(spark, source_dir).tasks)


def overdue_tasks(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return overdue_rows(_latest(spark, source_dir), Tables(spark, source_dir).projects, as_of)


def project_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    return timeline_rows(Tables(spark, source_dir).projects, _latest(spark, source_dir))


def burndown_rows(latest: DataFrame) -> DataFrame:
    """Per project and week, without gaps: tasks created, completed, and open at the week's end."""
    created = week_monday(wall_clock("created_at"))
    finished = week_monday(wall_clock(F.coalesce("completed_at", "updated_at")))
    tasks = latest.select(
        task_project_id().alias("project_id"), created.alias("created"),
        F.when(F.col("completed"), F.greatest(created, finished)).alias("finished"),
    ).filter("created IS NOT NULL")
    one, none = F.lit(1), F.lit(0)
    changes = tasks.select("project_id", F.col("created").alias("week"), one.alias("new"), none.alias("done")).union(
        tasks.filter("finished IS NOT NULL").select("project_id", "finished", none, one)
    ).groupBy("project_id", "week").agg(F.sum("new").alias("created_tasks"), F.sum("done").alias("completed_tasks"))
    last = changes.agg(F.max("week")).scalar()
    # Each week with a change also stands for the quiet weeks after it.
    by_week = Window.partitionBy("project_id").orderBy("week")
    until = F.coalesce(F.date_sub(F.lead("week").over(by_week), 7), last)
    still_open = F.sum(F.col("created_tasks") - F.col("completed_tasks")).over(by_week)
    spans = changes.select("*", still_open.alias("open_tasks"), until.alias("until"))
    weeks = spans.select("*", F.explode(F.sequence("week", "until", F.expr("INTERVAL 7 DAYS"))).alias("each"))
    changed = F.col("each") == F.col("week")
    return weeks.select(
        "project_id", F.col("each").alias("week"), F.when(changed, F.col("created_tasks")).otherwise(0).alias("created_tasks"),
        F.when(changed, F.col("completed_tasks")).otherwise(0).alias("completed_tasks"), "open_tasks")


def subtree_rollup(latest: DataFrame) -> DataFrame:
    """Per task: tasks below it, its depth, done tasks below it and mean progress of its subtree.

    Sums rise from the leaves to the top, one row per task.  A parent that is not
    a known task ends the chain; a task whose chain enters a cycle has no depth,
    and tasks in a cycle count each other but never themselves.
    """
    done = (F.coalesce("completed", F.lit(False))).cast("bigint")
    progress = F.col("percent_progress")
    tasks = latest.select(
        F.col("id").cast("bigint").alias("node"), F.col("parent_id").cast("bigint").alias("parent"),
        F.lit(1).cast("bigint").alias("tasks"), done.alias("done"), done.alias("own_done"),
        F.coalesce(progress, F.lit(0)).cast("bigint").alias("progress"), progress.isNotNull().cast("bigint").alias("measured"),
    )
    sums = ["tasks", "done", "progress", "measured"]
    places = checkpointed(chain_depths(tasks.select("node", "parent").join(tasks.select(F.col("node").alias("parent")), "parent"))
                          .withColumn("parent_known", F.lit(True)))
    placed = tasks.join(places, "node", "left")
    # A cycle has no top: each of its tasks is summed as a root first, then gets the sum of them all.
    trees = subtree_sums(placed.withColumn("parent", F.when(F.col("cycle").isNull(), F.col("parent"))), sums)
    rows = placed.select("node", "parent", "own_done", "depth", "cycle", "parent_known").join(trees, "node", "left")
    rings = rows.filter("cycle IS NOT NULL").groupBy("cycle").agg(*[F.sum(name).alias(f"ring_{name}") for name in sums])
    whole = {name: F.coalesce(f"ring_{name}", name) for name in sums}
    return rows.join(rings, "cycle", "left").select(
        F.col("node").alias("task_id"),
        F.coalesce(whole["tasks"] - 1, F.lit(0)).alias("descendants"),
        F.when(F.col("parent_known"), F.col("depth")).otherwise(0).cast("int").alias("depth"),
        F.coalesce(whole["done"] - F.col("own_done"), F.lit(0)).alias("subtree_done"),
        F.when(whole["measured"] > 0, whole["progress"].cast("double") / whole["measured"]).alias("subtree_mean_progress"),
    )


def task_subtree_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return subtree_rollup(_latest(spark, source_dir))


def project_burndown(spark: SparkSession, source_dir: str) -> DataFrame:
    return burndown_rows(_latest(spark, source_dir))
