"""Web-session reports: membership landing-page visits by entry path, and hits flattened.

Sessions hold their hits as an array of structs.  The landing reports never explode
hits: they read only ``hits.page.pagePath`` (nested column pruning keeps the rest of the
hit structs out of the scan), decide per session with array functions whether it
reached the landing page and which entry-path classes it shows, and explode only those
few class labels.  Shard bounds are text comparisons on the shard column, so they prune
shard folders or Parquet row groups.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.functions.dates import (
    iso_key, iso_key_padded, py_sunday_start, py_yymmdd, shard_date,
)
from memberlens.plans.common import days, setup
from memberlens.sources.tables import ShopTables, as_tables

LANDING = "/hoivien"
LANDING_LABEL = "Landing"


def path_class(path: Column) -> Column:
    """Entry-path class of a landing-page path (first match; '_' matches any character)."""
    return (F.when(path.like("%header_logo%"), F.lit("Logo"))
            .when(path.startswith(f"{LANDING}?src=pdp"), F.lit("PDP"))
            .when(path.startswith(f"{LANDING}?src=checkout-payment"), F.lit("Checkout payment"))
            .when(path.startswith(f"{LANDING}?src=checkout-success-banner"),
                  F.lit("Checkout success banner"))
            .when(path == LANDING, F.lit("Direct"))
            .when(path == f"{LANDING}?src=search&searchredirect=hoivien", F.lit("Search direct"))
            .otherwise(F.lit("Others")))


def visit_id(full_visitor_id: Column, visit_number: Column) -> Column:
    return F.concat(full_visitor_id, F.lit("-"), visit_number.cast("string"))


def session_landing(sessions: DataFrame, week: Column) -> DataFrame:
    """Per session: week, visit, whether a path contains the landing path, and the
    distinct classes of its paths starting with it."""
    paths = F.col("hits.page.pagePath")
    landed = F.coalesce(F.exists(paths, lambda p: p.contains(LANDING)), F.lit(False))
    classes = F.array_distinct(F.transform(F.filter(paths, lambda p: p.startswith(LANDING)),
                                           path_class))
    return sessions.select(week.alias("isoyearweek"),
                           visit_id(F.col("fullVisitorId"), F.col("visitId")).alias("visit"),
                           landed.alias("landed"), classes.alias("classes"))


def landing_counts(per_session: DataFrame, count_distinct=F.countDistinct) -> DataFrame:
    """Landing rows (pct 1) and per-class rows (share of the week's landing visits)."""
    landing = (per_session.where(F.col("landed")).groupBy("isoyearweek")
               .agg(count_distinct("visit").alias("landing_visits")))
    classes = (per_session.select("isoyearweek", "visit",
                                  F.explode("classes").alias("page_path"))
               .groupBy("isoyearweek", "page_path")
               .agg(count_distinct("visit").alias("visit")))
    landing_rows = landing.select("isoyearweek", F.lit(LANDING_LABEL).alias("page_path"),
                                  F.col("landing_visits").alias("visit"),
                                  F.lit(1.0).alias("pct"))
    class_rows = (classes.join(landing, "isoyearweek")
                  .select("isoyearweek", "page_path", "visit",
                          (F.col("visit") / F.col("landing_visits")).alias("pct")))
    return landing_rows.unionByName(class_rows)


def landing_sessions(t: ShopTables, as_of: date, as_of_utc: date) -> DataFrame:
    first = py_yymmdd(py_sunday_start(as_of - days(49)))
    last = py_yymmdd(as_of_utc - days(1))
    return t.shards("web_session", first, last)


def landing_page_traffic(spark: SparkSession, source, as_of: date | None = None,
                         as_of_utc: date | None = None) -> DataFrame:
    """Weekly landing-page visits by entry path, with each path's share of all landing
    visits, over shards from the Sunday before as_of - 49 days to the UTC day before."""
    t, as_of = setup(spark, source, as_of)
    sessions = landing_sessions(t, as_of, as_of_utc or as_of)
    per_session = session_landing(sessions, iso_key_padded(shard_date(F.col("shard"))))
    return landing_counts(per_session)


def session_hits_flatten(spark: SparkSession, source, from_shard: str | None = None,
                         to_shard: str | None = None, as_of: date | None = None) -> DataFrame:
    """One row per hit of the sessions in [from_shard, to_shard] (default: the seven days
    ending on the reporting day), in hit order."""
    t, as_of = setup(spark, source, as_of)
    from_shard = from_shard or py_yymmdd(as_of - days(6))
    to_shard = to_shard or py_yymmdd(as_of)
    sessions = t.shards("web_session", from_shard, to_shard)
    hits = sessions.select("shard",
                           visit_id(F.col("fullVisitorId"), F.col("visitId")).alias("visit"),
                           F.posexplode("hits").alias("pos", "hit"))
    return hits.select("shard", "visit", (F.col("pos") + 1).alias("hit_no"),
                       F.col("hit.page.pagePath").alias("page_path"),
                       F.col("hit.transaction.transactionId").alias("transaction_id"),
                       F.col("hit.type").alias("hit_type"))


def landing_purchase_funnel(spark: SparkSession, source) -> DataFrame:
    """Weekly landing-page visits by entry path, and the share that goes on to a purchase.

    A session enters by its first hit on the landing page; a purchase counts if it comes after that hit.
    Hits stay in their arrays.  A visit exported twice counts once per week and path.
    Columns: isoyearweek, page_path, visits, purchases, rate.
    """
    t = as_tables(spark, source)
    paths = F.col("hits.page.pagePath")
    entry = F.array_position(F.transform(paths, lambda p: F.coalesce(p.startswith(LANDING), F.lit(False))), F.lit(True))
    later = F.slice(F.col("hits.transaction.transactionId"), F.col("entry").cast("int") + 1, F.size("hits"))
    landed = (t.web_session.where(F.col("fullVisitorId").isNotNull() & F.col("visitId").isNotNull())
              .select("shard", "fullVisitorId", "visitId", "hits", entry.alias("entry")).where("entry > 0")
              .select(iso_key_padded(shard_date(F.col("shard"))).alias("isoyearweek"), "fullVisitorId", "visitId",
                      path_class(F.element_at(paths, F.col("entry").cast("int"))).alias("page_path"),
                      F.exists(later, lambda sale: sale.isNotNull()).cast("int").alias("bought")))
    return (landed.groupBy("isoyearweek", "page_path", "fullVisitorId", "visitId").agg(F.max("bought").alias("bought"))
            .groupBy("isoyearweek", "page_path")
            .agg(F.count(F.lit(1)).alias("visits"), F.sum("bought").alias("purchases"))
            .withColumn("rate", F.col("purchases") / F.col("visits")))


def landing_visits_by_week(sessions: DataFrame) -> DataFrame:
    """Distinct visits per unpadded ISO week of shard: with a landing path anywhere in a
    hit's path, and with a path starting with it."""
    paths = F.col("hits.page.pagePath")
    rows = sessions.select(
        iso_key(shard_date(F.col("shard"))).alias("iosyearweek"),
        visit_id(F.col("fullVisitorId"), F.col("visitId")).alias("visit"),
        F.coalesce(F.exists(paths, lambda p: p.contains(LANDING)), F.lit(False)).alias("any"),
        F.coalesce(F.exists(paths, lambda p: p.startswith(LANDING)), F.lit(False)).alias("prefixed"))
    return rows.where(F.col("any"))
