"""Account-month billing totals maintained as feature lines stream in.

Streamed feature lines are joined to the invoice and sales tables (stream-static
joins), filtered exactly as the monthly job does, and summed per account-month
in a stateful aggregation whose changed groups are upserted into the results
table.  The results equal the batch roll-up of all lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens import DEFAULT_AS_OF
from bizlens.functions.calendar import month_start
from bizlens.plans.billing import FINAL_BILL, MONEY, ROW_KEY, clean_account, eligible_billing_lines
from bizlens.sources.sinks import dataset_namespace, table_location
from bizlens.sources.tables import Tables
from bizlens.streaming.common import read_upserted, stream_checkpoint, stream_table, upsert


def streaming_totals(lines: DataFrame, invoices: DataFrame, sales_records: DataFrame, as_of) -> DataFrame:
    eligible = eligible_billing_lines(lines, invoices, sales_records, as_of)
    is_final = F.col("customerinvoicestatus") == FINAL_BILL
    return (
        clean_account(eligible).withColumn("month", month_start("invoice_date"))
        .groupBy(*ROW_KEY)
        .agg(
            F.sum("feature_total_price").alias("raw_total"),
            F.sum(F.when(is_final, F.col("feature_total_price"))).alias("final_sum"),
            F.count_if(is_final).alias("final_lines"),
        )
    )


def _finish(batch: DataFrame) -> DataFrame:
    return batch.select(
        *ROW_KEY, "raw_total",
        F.coalesce(F.col("final_sum"), F.lit(0)).cast(MONEY).alias("final_bill"),
        F.when(F.col("final_lines") > 0, F.lit("Y")).otherwise(F.lit("N")).alias("if_final_bill"),
    )


def billing_stream_totals(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    ns = dataset_namespace(source_dir)
    target = table_location(spark, "billing_stream_totals", ns)
    t = Tables(spark, source_dir)
    totals = streaming_totals(stream_table(spark, source_dir, "feature_lines"), t.invoices, t.sales_records, as_of)
    query = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", stream_checkpoint(spark, "billing_stream_totals", ns))
        .foreachBatch(lambda batch, _id: upsert(_finish(batch), target, ROW_KEY))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_upserted(spark, target).select(*ROW_KEY, "raw_total", "final_bill", "if_final_bill")
