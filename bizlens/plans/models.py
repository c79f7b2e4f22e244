"""Predictive scores: lead conversion propensity and account churn risk (Spark ML).

Both train distributed Spark ML pipelines, store each trained model as a new,
never-reused version folder with a version log (as the table snapshots do), and
score with the newest stored model, so scoring never retrains.

* Conversion propensity learns, from leads entered before this year, which
  attributes known at entry (product, source, media, campaign, country, who
  created and owns the lead, do-not-call, entry hour and weekday) go with a
  conversion, and scores this month's leads.
* Churn risk learns, from account-month billing history, which accounts get a
  final bill in the following month (level, change and history of their
  monthly feature totals), and scores the accounts of the latest month.
"""

from __future__ import annotations

import datetime as dt
import os
import time
import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens import DEFAULT_AS_OF
from bizlens.functions.calendar import add_months, as_date
from bizlens.plans.billing import final_bill_backfill, with_feature_deltas
from bizlens.sources.sinks import dataset_namespace, table_location
from bizlens.sources.tables import Tables

LEAD_CATEGORIES = ["product", "activity", "lead_source", "media", "country", "created_by", "assign_to",
                   "do_not_call_text", "has_campaign"]
LEAD_NUMERIC = ["entry_hour", "entry_weekday"]
MISSING = "(missing)"


def save_model(model: PipelineModel, location: str) -> str:
    spark = SparkSession.getActiveSession()
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"
    path = os.path.join(location, "versions", version)
    model.save(path)
    spark.createDataFrame([(version,)], "version string").coalesce(1).write.mode("append").parquet(
        os.path.join(location, "_versions")
    )
    return path


def latest_model(spark: SparkSession, location: str) -> PipelineModel | None:
    try:
        row = spark.read.parquet(os.path.join(location, "_versions")).agg(F.max("version").alias("v")).first()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    if row is None or row.v is None:
        return None
    return PipelineModel.load(os.path.join(location, "versions", row.v))


def lead_features(leads: DataFrame) -> DataFrame:
    """Attributes known when a lead is entered; NULL and blank become an explicit category."""
    rows = leads.dropDuplicates(["leadid"])
    cats = {
        c: F.coalesce(F.nullif(F.trim(F.col(c)), F.lit("")), F.lit(MISSING))
        for c in ["product", "activity", "lead_source", "media", "country", "created_by", "assign_to"]
    }
    return rows.select(
        "leadid", "status", "date_entered",
        *[expr.alias(c) for c, expr in cats.items()],
        F.coalesce(F.col("do_not_call").cast("string"), F.lit(MISSING)).alias("do_not_call_text"),
        F.when(F.col("campaignnum").isNull(), "no").otherwise("yes").alias("has_campaign"),
        F.hour("date_entered").cast("double").alias("entry_hour"),
        F.dayofweek("date_entered").cast("double").alias("entry_weekday"),
    ).fillna(0.0, subset=LEAD_NUMERIC)


def conversion_pipeline() -> Pipeline:
    indexed = [f"{c}_idx" for c in LEAD_CATEGORIES]
    onehot = [f"{c}_vec" for c in LEAD_CATEGORIES]
    return Pipeline(stages=[
        StringIndexer(inputCols=LEAD_CATEGORIES, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=onehot, handleInvalid="keep"),
        VectorAssembler(inputCols=onehot + LEAD_NUMERIC, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=25),
    ])


def train_conversion_model(leads: DataFrame, before: dt.date) -> PipelineModel:
    train = lead_features(leads).filter(
        (F.col("date_entered") < F.lit(before).cast("timestamp_ntz")) & F.col("status").isNotNull()
    ).withColumn("label", (F.col("status") == "Converted").cast("double"))
    return conversion_pipeline().fit(train)


def score_leads(model: PipelineModel, leads: DataFrame, since: dt.date) -> DataFrame:
    rows = lead_features(leads).filter(F.col("date_entered") >= F.lit(since).cast("timestamp_ntz"))
    return model.transform(rows).select(
        "leadid", vector_to_array("probability")[1].alias("conversion_probability")
    )


def lead_conversion_propensity(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Train on leads before 1 January of ``as_of``'s year, then score this month's leads.

    A model is stored under the date up to which it has learnt, and used again for that year only.
    """
    day = as_date(as_of)
    before = dt.date(day.year, 1, 1)
    leads = Tables(spark, source_dir).leads
    location = table_location(spark, f"models/lead_conversion/before-{before}", dataset_namespace(source_dir))
    if latest_model(spark, location) is None:
        save_model(train_conversion_model(leads, before), location)
    return score_leads(latest_model(spark, location), leads, day.replace(day=1))


CHURN_FEATURES = ["total", "prev", "diff", "months_billed", "months_since_first", "decreases_3m",
                  "zero_months_3m", "rel_change"]


def account_history(deltas: DataFrame) -> DataFrame:
    """One row per account and month with history features and the next month's final-bill label."""
    am = deltas.filter(F.col("domain").isNotNull() & F.col("customer_id").isNotNull()).groupBy(
        "domain", "customer_id", "month"
    ).agg(
        F.sum(F.when(F.col("if_final_bill") == "N", F.col("total_features"))).cast("double").alias("total"),
        F.max(F.col("prev_month_total")).cast("double").alias("prev"),
        F.sum("diff_features").cast("double").alias("diff"),
        F.max((F.col("if_final_bill") == "Y").cast("int")).alias("final"),
    ).withColumn("idx", F.year("month") * 12 + F.month("month"))
    acct = Window.partitionBy("domain", "customer_id").orderBy("idx")
    last3 = acct.rangeBetween(-2, 0)
    return am.select(
        "domain", "customer_id", "month", "final", "total",
        F.coalesce("prev", F.lit(0.0)).alias("prev"), F.coalesce("diff", F.lit(0.0)).alias("diff"),
        F.count(F.lit(1)).over(acct.rowsBetween(Window.unboundedPreceding, 0)).cast("double").alias("months_billed"),
        (F.col("idx") - F.min("idx").over(acct.rowsBetween(Window.unboundedPreceding, 0))).cast("double")
        .alias("months_since_first"),
        F.sum((F.col("diff") < 0).cast("int")).over(last3).cast("double").alias("decreases_3m"),
        F.sum((F.coalesce(F.col("total"), F.lit(0.0)) == 0).cast("int")).over(last3).cast("double").alias("zero_months_3m"),
        F.when(F.col("prev") > 0, F.col("diff") / F.col("prev")).otherwise(0.0).alias("rel_change"),
        F.max("final").over(acct.rangeBetween(1, 1)).alias("next_final"),
    ).fillna(0.0, subset=CHURN_FEATURES)


def churn_pipeline() -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=CHURN_FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=25),
    ])


def account_churn_risk(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Probability that each account active in the latest month gets a final bill next month.

    Trained on account-months whose next month is already known; the latest month's
    active accounts are scored.  The model is stored and used again for the same month only.
    """
    day = as_date(as_of)
    latest = day.replace(day=1)
    history = account_history(with_feature_deltas(final_bill_backfill(spark, source_dir, as_of)))
    location = table_location(spark, f"models/account_churn/before-{latest}", dataset_namespace(source_dir))
    if latest_model(spark, location) is None:
        train = history.filter(
            (F.col("month") < F.lit(add_months(latest, -1))) & (F.col("final") == 0)
        ).withColumn("label", F.coalesce(F.col("next_final"), F.lit(0)).cast("double"))
        save_model(churn_pipeline().fit(train), location)
    active = history.filter((F.col("month") == F.lit(latest)) & (F.col("final") == 0))
    return latest_model(spark, location).transform(active).select(
        "domain", "customer_id", "month", vector_to_array("probability")[1].alias("churn_probability")
    )
