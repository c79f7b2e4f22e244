"""Deadlines of tracker work: were due dates kept, and when will a project be done?"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from bizlens import DEFAULT_AS_OF
from bizlens.functions.calendar import as_date, wall_clock
from bizlens.plans.tracker import burndown_rows, latest_task_versions, task_project_id
from bizlens.sources.tables import Tables

CHANCES = (0.5, 0.85)


def kept_due_dates(latest: DataFrame, due_dates: DataFrame, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per project: tasks finished in time and late, overdue and ahead, by each task's own due date.

    A finished task is judged by the due date that held when it was finished.
    """
    finish = F.when(F.col("completed"), wall_clock(F.coalesce("completed_at", "updated_at")))
    tasks = latest.select(F.col("id").cast("bigint").alias("task_id"), task_project_id().alias("project_id"),
                          F.coalesce("completed", F.lit(False)).alias("done"), finish.alias("finish"))
    held = due_dates.join(tasks.select("task_id", "done", "finish"), "task_id").filter(~F.col("done") | (F.col("set_at") <= F.col("finish")))
    due = held.groupBy("task_id").agg(F.max(F.struct("set_at", "due_date"))["due_date"].alias("due"))
    today = F.lit(as_date(as_of))
    days_late = F.datediff(F.when(F.col("done"), F.to_date("finish")).otherwise(today), "due")
    late = F.col("days_late") > 0
    return tasks.join(due, "task_id", "left").withColumn("days_late", days_late).groupBy("project_id").agg(
        F.count("*").alias("tasks"), F.count("due").alias("with_due_date"),
        F.count_if(F.col("done") & ~late).alias("done_in_time"), F.count_if(F.col("done") & late).alias("done_late"),
        F.count_if(~F.col("done") & late).alias("overdue"), F.count_if(~F.col("done") & ~late).alias("ahead"),
        F.avg(F.when(late, F.col("days_late"))).alias("mean_days_late"))


def due_date_record(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per project: how well the due dates of its tasks are kept."""
    t = Tables(spark, source_dir)
    return kept_due_dates(latest_task_versions(t.tasks), t.task_due_dates, as_of)


def weeks_needed(open_tasks: int, completed: np.ndarray, weeks: np.ndarray, chances: tuple[float, ...] = CHANCES) -> list[int | None]:
    """For each chance, the fewest weeks after which all open tasks are done with that probability.

    Past weeks with ``completed`` tasks occurred ``weeks`` times, and every coming week
    repeats one of them at random.  The distribution of the sum over 1, 2, 4, ... weeks
    is kept as far as it leaves tasks open; the answer is put together from these.
    """
    if completed.max() <= 0:
        return [None] * len(chances)

    def together(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        size = 2 * open_tasks
        return np.fft.irfft(np.fft.rfft(a, size) * np.fft.rfft(b, size), size)[:open_tasks].clip(0)

    unfinished = completed < open_tasks
    sums = [np.bincount(completed[unfinished], weeks[unfinished] / weeks.sum(), minlength=open_tasks)]
    while sums[-1].sum() > 1 - max(chances):
        sums.append(together(sums[-1], sums[-1]))
    found = []
    for chance in chances:
        so_far, passed = np.eye(1, open_tasks)[0], 0
        for power in range(len(sums) - 1, -1, -1):
            longer = together(so_far, sums[power])
            if longer.sum() > 1 - chance + 1e-9:
                so_far, passed = longer, passed + (1 << power)
        found.append(passed + 1)
    return found


@F.pandas_udf(StructType().add("weeks_50", IntegerType()).add("weeks_85", IntegerType()))
def _weeks_needed(open_tasks: pd.Series, completed: pd.Series, weeks: pd.Series) -> pd.DataFrame:
    found = [weeks_needed(*row) for row in zip(open_tasks, completed, weeks, strict=True)]
    return pd.DataFrame(found, columns=["weeks_50", "weeks_85"], dtype="Int32")


def finish_forecast(burndown: DataFrame) -> DataFrame:
    """Per unfinished project: weeks until all is done if it goes on at its past pace, at 50% and at 85% certainty."""
    state = F.max(F.struct("week", "open_tasks")).alias("state")
    paces = burndown.groupBy("project_id", "completed_tasks").agg(F.count("*").alias("weeks"), state)
    projects = paces.groupBy("project_id").agg(
        F.max("state").alias("state"), F.collect_list(F.struct("completed_tasks", "weeks")).alias("pace")).filter("state.open_tasks > 0")
    rows = projects.select("project_id", "state.*", _weeks_needed("state.open_tasks", "pace.completed_tasks", "pace.weeks").alias("needed"))
    return rows.select("project_id", "open_tasks", "needed.*", *[
        F.date_add("week", F.col(f"needed.weeks_{c}") * 7).alias(f"finish_{c}") for c in ("50", "85")])


def project_finish_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """When each unfinished project will be done, at even odds and with 85% certainty."""
    return finish_forecast(burndown_rows(latest_task_versions(Tables(spark, source_dir).tasks)))
