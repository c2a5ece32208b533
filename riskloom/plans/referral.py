"""Special-investigations referral model for claims.

A logistic regression learns from claims before a cut-off date whether a
claim is referred to the special investigations unit, and scores every claim
from the cut-off on. Features are the claim's own columns: fraud score and
suspicious indicators, amounts, handling times, flags, parties, priority and
adjuster workload (numeric, with a missing-value indicator each) and claim
type, subtype and status (one-hot). Training and scoring are MLlib pipeline
stages, distributed over the claims; the result depends only on the input.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.latest import ts_lit
from riskloom.session import use_utc
from riskloom.sources.tables import read_table

CUTOFF = datetime(2025, 7, 1)

NUMERIC = (
    "fraud_score", "suspicious_indicators_count", "claim_amount_requested", "days_to_first_contact",
    "num_parties_involved", "priority_score", "adjuster_workload",
)
FLAGS = ("injury_flag", "fatality_flag", "litigation_flag", "attorney_represented")
CATEGORIES = ("claim_type", "claim_subtype", "claim_status")


def claim_features(claims: DataFrame) -> DataFrame:
    """Numeric model inputs: each numeric column with nulls as 0 plus a
    missing indicator; flags as 0/1 (null as 0); amounts on a log scale."""
    cols = []
    for c in NUMERIC:
        v = F.col(c).cast("double")
        if c == "claim_amount_requested":
            v = F.log1p(F.greatest(v, F.lit(0.0)))
        cols += [F.coalesce(v, F.lit(0.0)).alias(f"x_{c}"), F.col(c).isNull().cast("double").alias(f"m_{c}")]
    cols += [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"x_{c}") for c in FLAGS]
    cols += [F.coalesce(F.col(c), F.lit("unknown")).alias(f"c_{c}") for c in CATEGORIES]
    return claims.select("claim_id", "event_timestamp", "siu_referral", *cols)


def referral_pipeline(numeric_inputs: list[str]) -> Pipeline:
    indexers = [StringIndexer(inputCol=f"c_{c}", outputCol=f"i_{c}", handleInvalid="keep") for c in CATEGORIES]
    encoder = OneHotEncoder(
        inputCols=[f"i_{c}" for c in CATEGORIES], outputCols=[f"o_{c}" for c in CATEGORIES], handleInvalid="keep"
    )
    assembler = VectorAssembler(inputCols=numeric_inputs + [f"o_{c}" for c in CATEGORIES], outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=False, withStd=True)
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, elasticNetParam=0.0, maxIter=100)
    return Pipeline(stages=[*indexers, encoder, assembler, scaler, model])


def siu_referral_model(spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF) -> DataFrame:
    """Referral scores in [0, 1] for every claim from ``cutoff`` on, from a
    model trained on the claims before it."""
    use_utc(spark)
    feats = claim_features(read_table(spark, data_dir, "claims_history"))
    numeric = [c for c in feats.columns if c.startswith(("x_", "m_"))]
    before = F.col("event_timestamp") < ts_lit(cutoff)
    train = feats.where(before & F.col("siu_referral").isNotNull()).withColumn(
        "label", F.col("siu_referral").cast("double")
    )
    scored = feats.where(~before).drop("siu_referral")
    fitted = referral_pipeline(numeric).fit(train)
    out = fitted.transform(scored)
    return out.select("claim_id", vector_to_array("probability")[1].alias("referral_score"))
