"""On-demand views and the referral model."""

import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from riskloom.functions.rating import coverage_factor, deductible_credit
from riskloom.plans import referral
from tests.support import spark_rows
from tests.conftest import data_root


def test_referral_model_ranks_held_out_claims(spark):
    d = os.path.join(data_root(), "sf0.1")
    scores = referral.siu_referral_model(spark, d)
    labels = spark.read.parquet(os.path.join(d, "claims_history.parquet")).select(
        "claim_id", F.col("siu_referral").cast("double").alias("label")
    )
    joined = scores.join(labels, "claim_id")
    assert joined.where((F.col("referral_score") < 0) | (F.col("referral_score") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="referral_score", labelCol="label").evaluate(
        joined.where(F.col("label").isNotNull())
    )
    assert auc >= 0.72
    again = referral.siu_referral_model(spark, d)
    assert sorted(spark_rows(scores)) == sorted(spark_rows(again))
