"""Renewal propensity: the chance that a trial customer takes a paid subscription.

A logistic regression (Spark ML, trained on the executors) learns from past trials whose
outcome is known: customers whose first registration is at least ``settle_days`` before
the reporting day, labelled 1 when they took a paid (status 1) renewal subscription.
Every trial customer is then scored.  Features come from the customer's first
registration: payment class, platform, sign-up source (trimmed, lower-cased), local
weekday and hour.  Nothing created after the reporting day is looked at, so a report for
a past day learns what was known then.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.functions.dates import local_date, local_ts
from memberlens.functions.labels import payment_class
from memberlens.plans.common import days, setup
from memberlens.plans.kpi import renewal_subscriptions
from memberlens.sources.tables import ShopTables

SETTLE_DAYS = 60
CATEGORICAL = ["pay", "platform_class", "source_class", "weekday"]
#: Places for hashed categories: free text needs no list of its values.
HASHED_FEATURES = 4096


def category(text):
    """A category name for the encoders: missing or empty text becomes 'unknown'."""
    return F.coalesce(F.nullif(text, F.lit("")), F.lit("unknown"))


def known_on(t: ShopTables, day: date) -> ShopTables:
    """The tables without trials and subscriptions created after local ``day``."""
    past = F.coalesce(local_date(F.col("created_at")) <= F.lit(day), F.lit(True))
    return t.replaced(trial_registration=t.trial_registration.where(past),
                      member_subscription=t.member_subscription.where(past))


def trial_features(t: ShopTables) -> DataFrame:
    """One row per trial customer: first registration's features and ``converted`` (took a
    paid renewal subscription)."""
    regs = t.trial_registration.where(F.col("customer_id").isNotNull())
    first = (regs.groupBy("customer_id")
             .agg(F.min(F.struct("created_at", "id", "payment_method", "platform",
                                 "sign_up_source")).alias("f")))
    converted = (renewal_subscriptions(t).where(F.col("status") == 1)
                 .select(F.col("customer_id").alias("c_customer")).distinct())
    wall = local_ts(F.col("f.created_at"))
    return (first.join(converted, F.col("customer_id") == F.col("c_customer"), "left")
            .select("customer_id",
                    local_date(F.col("f.created_at")).alias("registered_on"),
                    payment_class(F.col("f.payment_method")).alias("pay"),
                    category(F.col("f.platform")).alias("platform_class"),
                    category(F.lower(F.trim(F.col("f.sign_up_source")))).alias("source_class"),
                    F.dayofweek(wall).cast("string").alias("weekday"),
                    F.hour(wall).cast("double").alias("hour"),
                    F.col("c_customer").isNotNull().cast("double").alias("converted")))


def propensity_pipeline() -> Pipeline:
    hasher = FeatureHasher(inputCols=[*CATEGORICAL, "hour"], outputCol="features",
                           numFeatures=HASHED_FEATURES)
    model = LogisticRegression(featuresCol="features", labelCol="converted",
                               regParam=0.01, maxIter=50)
    return Pipeline(stages=[hasher, model])


def score_trials(features: DataFrame, as_of: date, settle_days: int = SETTLE_DAYS) -> DataFrame:
    """Fit on settled trials, score every trial customer."""
    settled = features.where(F.col("registered_on") <= F.lit(as_of - days(settle_days)))
    fitted = propensity_pipeline().fit(settled)
    scored = fitted.transform(features)
    known = F.col("registered_on") <= F.lit(as_of - days(settle_days))
    return scored.select(
        "customer_id", "registered_on", "pay", "platform_class", "source_class",
        F.when(known, F.col("converted").cast("int")).alias("converted"),
        vector_to_array(F.col("probability"))[1].alias("score"))


def trial_renewal_propensity(spark: SparkSession, source, as_of: date | None = None) -> DataFrame:
    """Score each trial customer's chance of a paid renewal, learned from settled trials."""
    t, as_of = setup(spark, source, as_of)
    return score_trials(trial_features(known_on(t, as_of)), as_of)
