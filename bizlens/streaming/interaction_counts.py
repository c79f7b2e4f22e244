"""Running interaction counts per lead id and channel, maintained as the log streams in.

A stateful streaming aggregation keeps the count, answered count and latest
date per (lead id, interaction type); each micro-batch's changed groups are
upserted into the results table.  Late rows (old dates arriving last) are
counted like any other: there is no watermark, because no row may be dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.functions.text import stripped
from bizlens.sources.sinks import dataset_namespace, table_location
from bizlens.streaming.common import read_upserted, stream_checkpoint, stream_table, upsert

KEYS = ["leadid", "interaction"]


def lead_mentions(interactions: DataFrame) -> DataFrame:
    """One row per (interaction row, lead id it mentions); pieces trimmed, empty ones dropped."""
    pieces = F.array_distinct(
        F.filter(F.transform(F.split("customer_ids", ",", -1), stripped), lambda x: x != "")
    )
    return interactions.select(F.explode(pieces).alias("leadid"), "interaction", "status", "date")


def running_counts(interactions: DataFrame) -> DataFrame:
    return lead_mentions(interactions).groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("interactions"),
        F.count_if(F.col("status") == "answered").alias("answered"),
        F.max("date").alias("last_date"),
    )


def interaction_stream_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    ns = dataset_namespace(source_dir)
    target = table_location(spark, "interaction_counts", ns)
    query = (
        running_counts(stream_table(spark, source_dir, "interactions"))
        .writeStream.outputMode("update")
        .option("checkpointLocation", stream_checkpoint(spark, "interaction_counts", ns))
        .foreachBatch(lambda batch, _id: upsert(batch, target, KEYS))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_upserted(spark, target).select("leadid", "interaction", "interactions", "answered", "last_date")
