"""Writing results: full replacement, refresh since a date, partition refresh, JDBC.

Stored tables behave like a transactional truncate-and-load on plain files.  A run
writes each table to a new, never-reused folder.  The tables of one folder share a
version log, and new versions count once the log names them.  One entry may name
several tables, so a run that loads many publishes them all in one step, and one
that fails leaves all of them as they were.  Readers look versions up in the log, so
they never see an empty or half-written table.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import re
import time
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from bizlens.session import warehouse_root

_VERSIONS = "_versions"
_DATA = "data"
_LOG_SCHEMA = "table string, version string, since date, run date"


def dataset_namespace(source_dir: str) -> str:
    """Stable folder name for the tables derived from one set of extracts; a URI is taken as it stands."""
    norm = (source_dir if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:", source_dir) else os.path.abspath(source_dir)).rstrip("/")
    digest = hashlib.sha1(norm.encode("utf-8")).hexdigest()[:10]
    return f"{os.path.basename(norm) or 'root'}-{digest}"


def table_location(spark: SparkSession, name: str, namespace: str | None = None) -> str:
    """Location of stored table ``name`` under the session's warehouse.

    ``namespace`` keeps tables derived from different extract sets apart.
    """
    parts = [warehouse_root(spark), "bizlens"] + ([namespace] if namespace else []) + [name]
    return os.path.join(*parts)


@dataclass(frozen=True)
class Version:
    """A written version of the table at ``location``; readers see it once it is published.

    It replaces the whole table, or all rows dated ``since`` or later if that is set;
    ``run`` is the date that the load stands for, if that matters.
    """

    location: str
    name: str
    since: dt.date | None = None
    run: dt.date | None = None


def _new_version(location: str, since: dt.date | None = None, run: dt.date | None = None) -> Version:
    return Version(location.rstrip("/"), f"v{time.time_ns():020d}-{uuid.uuid4().hex[:12]}", since, run)


def publish(spark: SparkSession, versions: list[Version]) -> None:
    """Make all ``versions``, of tables in one folder, the current ones in one step: one file of the log names them all."""
    folder, = {os.path.dirname(version.location) for version in versions}
    rows = [(os.path.basename(v.location), v.name, v.since, v.run) for v in versions]
    spark.createDataFrame(rows, _LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/{_VERSIONS}")


def published(spark: SparkSession, folder: str) -> list[Row]:
    """(table, version, since, run) of everything published in ``folder``, oldest first; one small row for each load.

    Pass one such list to all readers that must see the same run.
    """
    try:
        return sorted(spark.read.schema(_LOG_SCHEMA).parquet(f"{folder.rstrip('/')}/{_VERSIONS}").collect(), key=lambda row: row.version)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return []
        raise


def _log_of(spark: SparkSession, location: str, log: list[Row] | None) -> list[Row]:
    location = location.rstrip("/")
    log = published(spark, os.path.dirname(location)) if log is None else log
    return [row for row in log if row.table == os.path.basename(location)]


def write_snapshot(df: DataFrame, location: str, run: dt.date | None = None) -> Version:
    """Write ``df`` as a version that replaces the whole table at ``location`` once it is published."""
    version = _new_version(location, run=run)
    df.write.mode("errorifexists").parquet(version_path(version))
    return version


def version_path(version: Version) -> str:
    """Folder that holds the rows of ``version``."""
    return f"{version.location}/{_DATA}/version={version.name}"


def publish_snapshot(df: DataFrame, location: str) -> str:
    """Write ``df`` as the new current version of the table at ``location``; returns its folder."""
    version = write_snapshot(df, location)
    publish(df.sparkSession, [version])
    return version_path(version)


def current_snapshot_path(spark: SparkSession, location: str, log: list[Row] | None = None) -> str | None:
    """Folder of the newest published version, or None when nothing is published."""
    found = _log_of(spark, location, log)
    return version_path(Version(location.rstrip("/"), found[-1].version)) if found else None


def read_snapshot(spark: SparkSession, location: str, log: list[Row] | None = None) -> DataFrame:
    """The current rows of a table written as a whole."""
    path = current_snapshot_path(spark, location, log)
    if path is None:
        raise FileNotFoundError(f"no published version under {location}")
    return spark.read.parquet(path)


def replace_table(df: DataFrame, name: str, view: str | None = None,
                  namespace: str | None = None) -> DataFrame:
    """Publish ``df`` as warehouse table ``name``; return it read back, optionally as a view."""
    spark = df.sparkSession
    location = table_location(spark, name, namespace)
    publish_snapshot(df, location)
    stored = read_snapshot(spark, location)
    if view:
        stored.createOrReplaceTempView(view)
    return stored


def overwrite_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Replace only the partitions present in ``df``; other partitions stay.

    Spark's dynamic partition overwrite swaps each written partition when the job
    commits, so a re-run of the same months converges to the same table.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def write_since(df: DataFrame, location: str, date_col: str, since: dt.date, run: dt.date) -> Version:
    """Write ``df`` as a version that replaces all rows dated ``since`` or later once it is published.

    Earlier rows stay, and a month that ``df`` no longer has keeps nothing.  The rows
    are partitioned by ``date_col``.  ``run`` is noted as the date the load stands for.
    """
    version = _new_version(location, since, run)
    df.write.mode("errorifexists").partitionBy(date_col).parquet(version_path(version))
    return version


def publish_since(df: DataFrame, location: str, date_col: str, since: dt.date, run: dt.date) -> None:
    """Replace all rows of the table at ``location`` dated ``since`` or later by ``df``, in one step."""
    publish(df.sparkSession, [write_since(df, location, date_col, since, run)])


def published_runs(spark: SparkSession, location: str, log: list[Row] | None = None) -> list[Row]:
    """(version, since, run) of every load of a table refreshed since a date, oldest first."""
    return [Row(version=row.version, since=row.since, run=row.run) for row in _log_of(spark, location, log)]


def read_since(spark: SparkSession, location: str, date_col: str, schema: StructType, log: list[Row] | None = None) -> DataFrame:
    """The current rows of a table refreshed since a date: each date's from the newest run that covers it."""
    live, until = [], dt.date.max
    for version, since, _ in reversed(published_runs(spark, location, log)):
        if since < until:
            live.append((version, until))
            until = since
    paths = [f"{location}/{_DATA}/version={version}" for version, _ in live]
    stored = StructType([*schema.fields, StructField("version", StringType())])
    rows = spark.read.schema(stored).option("basePath", f"{location}/{_DATA}").parquet(*paths)
    bounds = spark.createDataFrame(live, "version string, until date")
    return rows.join(bounds, "version").filter(F.col(date_col) < F.col("until")).select(*schema.names)


def read_remote(spark: SparkSession, url: str, query: str, properties: dict[str, str] | None = None,
                partition_column: str | None = None, lower: int | None = None,
                upper: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read the result of ``query`` from another database over JDBC.

    With ``partition_column`` and bounds, the read is split into ``num_partitions``
    range queries that run in parallel on the executors; otherwise it is one query.
    """
    reader = spark.read.format("jdbc").option("url", url)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (
            reader.option("dbtable", f"({query}) src")
            .option("partitionColumn", partition_column)
            .option("lowerBound", str(lower))
            .option("upperBound", str(upper))
            .option("numPartitions", str(num_partitions or 8))
        )
    else:
        reader = reader.option("query", query)
    return reader.load()


def write_remote(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Truncate-and-load a table in another database over JDBC (keeps its definition)."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("truncate", "true")
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.mode("overwrite").save()
