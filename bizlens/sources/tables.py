"""Scans of the raw extracts (one Parquet table per extract)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from bizlens.sources.schemas import SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan extract ``name`` under ``base_dir`` with its declared schema.

    The declared schema is applied at the scan, so Parquet column pruning and
    filter pushdown apply to every job that reads through here.
    """
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


class Tables:
    """Lazy accessor: ``Tables(spark, base).leads`` scans leads.parquet on use."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)


def land_json(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read raw JSON-lines records with a declared schema.

    Nested objects and arrays stay nested as declared; a record that does not
    parse keeps its raw line in ``_corrupt_record`` (which must be declared) so
    it can be set aside instead of failing the load.
    """
    return (
        spark.read.schema(schema)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt_record")
        .json(path)
    )


def conform(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast ``df``'s columns to a declared DDL schema, matched by name.

    Text with padding spaces that should be a number is trimmed first, and a
    value that does not convert becomes NULL instead of failing the load
    (money to DECIMAL(18,2), padded ids to BIGINT and so on).  Columns missing
    from ``df`` become NULL of the declared type.
    """
    from pyspark.sql import functions as F
    from pyspark.sql.types import StringType

    target = df.sparkSession.createDataFrame([], schema).schema
    present = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in target.fields:
        if field.name not in present:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        value = F.col(field.name)
        if isinstance(present[field.name], StringType) and not isinstance(field.dataType, StringType):
            value = F.trim(value)
        cols.append(value.try_cast(field.dataType).alias(field.name))
    return df.select(*cols)
