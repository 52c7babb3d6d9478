"""Customers who were never members, by their chance of joining in the next 30 days.

A logistic regression (Spark ML, trained on the executors) learns from how things stood 30
days before the reporting day: who was no member then, how they had been buying, and who
joined since.  Buying habits are counted over fixed numbers of days before either day, so
that they mean the same on both.  Orders are reduced to one row per customer and day before both days
look back at them.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.functions.dates import local_date, local_date_between
from memberlens.functions.labels import EXPRESS_PLAN
from memberlens.operators.ranking import numbered
from memberlens.plans.common import days, setup
from memberlens.sources.tables import ShopTables

JOIN_DAYS = 30
#: Days of orders that habits are read from.
HABIT_DAYS = 60
#: Chances stay this far from 0 and 1.
MARGIN = 1e-4


def buying_habits(t: ShopTables, moments: list[date]) -> DataFrame:
    """Per moment and customer with an order before it who was no member then: counts of recent
    orders, days since the last one, and whether the customer joined in the 30 days from it."""
    known = local_date_between(F.col("created_at"), None, max(moments) - days(1))
    orders = (t.shop_order.where(known & F.col("customer_id").isNotNull())
              .groupBy("customer_id", "entity_id")
              .agg(F.min(local_date(F.col("created_at"))).alias("day"),
                   F.max(F.coalesce(F.col("shipping_plan_id") == EXPRESS_PLAN, F.lit(False)).cast("int")).alias("express"))
              .groupBy("customer_id", "day").agg(F.count(F.lit(1)).alias("orders"), F.sum("express").alias("express")))
    joins = (t.member_subscription.where(known).groupBy(F.col("customer_id").alias("member"))
             .agg(F.min(local_date(F.col("created_at"))).alias("joined")))
    age = F.datediff("moment", "day")

    def within(n: int, column: str):
        return F.log1p(F.coalesce(F.sum(F.when(age <= n, F.col(column))), F.lit(0)).cast("double"))

    habits = (orders.select("*", F.explode(F.array(*map(F.lit, moments))).alias("moment")).where(age > 0)
              .groupBy("moment", "customer_id")
              .agg(within(15, "orders").alias("orders15"), within(30, "orders").alias("orders30"),
                   within(HABIT_DAYS, "orders").alias("orders60"), within(HABIT_DAYS, "express").alias("express60"),
                   F.count(F.when(age <= HABIT_DAYS, 1)).cast("double").alias("days60"),
                   F.least(F.min(age), F.lit(HABIT_DAYS)).cast("double").alias("idle")))
    return (habits.join(joins, F.col("customer_id") == F.col("member"), "left")
            .where(F.col("joined").isNull() | (F.col("joined") >= F.col("moment")))
            .withColumn("joins", F.coalesce(F.datediff("joined", "moment") < JOIN_DAYS, F.lit(False)).cast("double"))
            .withColumn("steady", F.col("orders60") * F.col("orders60"))
            .withColumn("lately", F.col("orders60") * F.col("idle")).drop("member", "joined"))


def membership_prospects(spark: SparkSession, source, as_of: date | None = None) -> DataFrame:
    """Every customer with an order but no subscription before ``as_of``: customer_id, the ``chance``
    of a first subscription within 30 days from then, and the ``place`` by it (ties: smaller id).

    Nothing created on or after ``as_of`` is looked at.  If nobody, or everybody, joined in the 30
    days before, all customers get the same chance.
    """
    t, as_of = setup(spark, source, as_of)
    past = as_of - days(JOIN_DAYS)
    habits = buying_habits(t, [past, as_of])
    learned, now = (habits.where(F.col("moment") == F.lit(day)) for day in (past, as_of))
    n, joined = learned.agg(F.count(F.lit(1)), F.coalesce(F.sum("joins"), F.lit(0.0))).first()
    if 0 < joined < n:
        names = [name for name in habits.columns if name not in ("moment", "customer_id", "joins")]
        model = Pipeline(stages=[VectorAssembler(inputCols=names, outputCol="features"),
                                 LogisticRegression(labelCol="joins", regParam=0.001, maxIter=50)]).fit(learned)
        chance = vector_to_array(F.col("probability"))[1]
        scored = model.transform(now).select("customer_id", F.greatest(F.least(chance, F.lit(1 - MARGIN)), F.lit(MARGIN)).alias("chance"))
    else:
        scored = now.select("customer_id", F.lit((joined + 1) / (n + 2)).alias("chance"))
    return numbered(scored, [F.desc("chance"), F.asc("customer_id")], "place")
