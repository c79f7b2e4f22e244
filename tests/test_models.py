"""Held-out accuracy of the predictive scores."""

import datetime as dt
import random

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from bizlens.plans import models
from tests.conftest import data_dir


def _auc(df, score, label):
    return BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label,
                                         metricName="areaUnderROC").evaluate(df)


def test_conversion_propensity_beats_chance_on_later_leads(spark):
    base = data_dir("sf0.1")
    scored = models.lead_conversion_propensity(spark, base)
    leads = spark.read.parquet(f"{base}/leads.parquet").dropDuplicates(["leadid"]).filter(F.col("status").isNotNull())
    joined = scored.join(leads.select("leadid", (F.col("status") == "Converted").cast("double").alias("label")), "leadid")
    assert scored.filter((F.col("conversion_probability") < 0) | (F.col("conversion_probability") > 1)).count() == 0
    assert scored.count() == scored.select("leadid").distinct().count()
    assert _auc(joined, "conversion_probability", "label") >= 0.65


def test_churn_risk_finds_a_planted_pattern(spark):
    # Made-up accounts: those whose total fell twice in a row get a final bill in the month after.
    draw, rows = random.Random(6), []
    months = [dt.date(2025, 6 + i, 1) for i in range(6)]
    for account in range(600):
        leaves = account % 5 == 0
        total = draw.randrange(500, 900)
        for i, month in enumerate(months):
            change = draw.randrange(-20, 60) if not leaves or i < 3 else -150
            final = leaves and i == 5
            rows.append((month, f"d{account}", account, "Y" if final else "N", max(total + change, 1), total, None if final else change))
            total = max(total + change, 1)
    deltas = spark.createDataFrame(rows, "month date, domain string, customer_id bigint, if_final_bill string, total_features int, prev_month_total int, diff_features int")
    history = models.account_history(deltas).filter("final = 0 AND month < DATE'2025-11-01'").withColumn("label", F.coalesce("next_final", F.lit(0)).cast("double"))
    model = models.churn_pipeline().fit(history.filter("customer_id % 2 = 0"))
    assert _auc(model.transform(history.filter("customer_id % 2 = 1")), "rawPrediction", "label") >= 0.9


def test_churn_risk_is_a_probability_for_each_active_account(spark):
    out = models.account_churn_risk(spark, data_dir("sf0.1"))
    assert out.filter((F.col("churn_probability") < 0) | (F.col("churn_probability") > 1)).count() == 0
    assert out.count() == out.select("domain", "customer_id").distinct().count()
