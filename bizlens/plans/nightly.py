"""The nightly run: lead scores, lead staging, billing, projects and tasks, loaded together.

Each table is computed as in its own job and written to a new version.  Only when
all five are written does one entry in the version log publish them.  Readers so see
all tables of one run or all of the run before, and a failed load changes none.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens import DEFAULT_AS_OF
from bizlens.functions.calendar import as_date
from bizlens.plans import billing, leads, staging, tracker
from bizlens.sources.sinks import (
    Version,
    dataset_namespace,
    publish,
    published,
    read_since,
    read_snapshot,
    table_location,
    version_path,
    write_since,
    write_snapshot,
)


@dataclass(frozen=True)
class Load:
    """Rows for a warehouse table, with the columns that the report counts and dates them by.

    With ``since``, only rows dated from then on are replaced, and ``latest`` is their date.
    """

    table: str
    rows: DataFrame
    entity: str
    latest: str
    since: dt.date | None = None


def nightly_loads(spark: SparkSession, source_dir: str, as_of: str | dt.date = DEFAULT_AS_OF) -> dict[str, Load]:
    """The five loads of one night, by the name of the job that each stands for."""
    return {
        "lead_score_load": Load(leads.SCORE_TABLE, leads.lead_scores(spark, source_dir, as_of), "leadid", "date_entered"),
        "lead_staging_load": Load(staging.STAGING_TABLE, staging.staging_rows(spark, source_dir, as_of), "leadid", "date_entered"),
        "billing_monthly_update": Load(
            billing.BILLING_TABLE, billing.monthly_rows(spark, source_dir, as_of), "customer_id", "invoice_date", billing.output_cut(as_of)),
        "projects_lake_load": Load(tracker.PROJECTS_TABLE, tracker.flat_projects(spark, source_dir), "project_id", "updated_at"),
        "tasks_lake_load": Load(tracker.TASKS_TABLE, tracker.flat_tasks(spark, source_dir), "task_id", "updated_at"),
    }


def load_together(spark: SparkSession, loads: dict[str, Load], namespace: str, run: dt.date) -> dict[str, Version]:
    """Write all ``loads`` and publish them in one step; nothing is published if one of them fails."""
    written = {}
    for name, load in loads.items():
        location = table_location(spark, load.table, namespace)
        written[name] = (write_snapshot(load.rows, location) if load.since is None
                         else write_since(load.rows, location, load.latest, load.since, run))
    publish(spark, list(written.values()))
    return written


def load_report(spark: SparkSession, loads: dict[str, Load], written: dict[str, Version]) -> DataFrame:
    """Per load: rows, distinct entities and latest time of what was written, zeros for a load without rows."""
    def line(name: str, load: Load) -> DataFrame:
        stored = spark.read.schema(load.rows.schema).parquet(version_path(written[name]))
        return stored.agg(
            F.count(F.lit(1)).alias("loaded_rows"), F.count_distinct(load.entity).alias("entities"),
            F.max(load.latest).cast("timestamp_ntz").alias("latest")).select(F.lit(name).alias("load"), "*")

    return reduce(DataFrame.unionByName, [line(name, load) for name, load in loads.items()])


def warehouse_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The five tables as of one moment: the version log is read once for all of them."""
    namespace = dataset_namespace(source_dir)
    folder = table_location(spark, "", namespace)
    log = published(spark, folder)
    names = [leads.SCORE_TABLE, staging.STAGING_TABLE, tracker.PROJECTS_TABLE, tracker.TASKS_TABLE]
    tables = {name: read_snapshot(spark, table_location(spark, name, namespace), log) for name in names}
    location = table_location(spark, billing.BILLING_TABLE, namespace)
    return tables | {billing.BILLING_TABLE: read_since(spark, location, "invoice_date", billing.stored_schema(), log)}


def nightly_warehouse_refresh(spark: SparkSession, source_dir: str, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Load all five warehouse tables together, show them as SQL views, and report what each received."""
    loads = nightly_loads(spark, source_dir, as_of)
    written = load_together(spark, loads, dataset_namespace(source_dir), as_date(as_of))
    for name, table in warehouse_tables(spark, source_dir).items():
        table.createOrReplaceTempView(name)
    return load_report(spark, loads, written)
