"""Schemas of the shop's raw tables.

Times are instants stored in UTC (Spark ``timestamp``); the business reads them in local
time (UTC+7).  Shard columns hold the export day as ``yymmdd`` text.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, DateType, DoubleType, LongType, StringType, StructField,
    StructType, TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


HIT = StructType([
    StructField("page", StructType([StructField("pagePath", StringType(), True)]), True),
    StructField("transaction", StructType([StructField("transactionId", StringType(), True)]), True),
    StructField("type", StringType(), True),
])

SCHEMAS: dict[str, StructType] = {
    "shop_order": _schema(
        ("entity_id", LongType()), ("increment_id", StringType()),
        ("original_increment_id", StringType()), ("customer_id", LongType()),
        ("created_at", TimestampType()), ("status", StringType()),
        ("shipping_plan_id", LongType()), ("is_virtual", LongType()),
        ("processing_warehouse_id", LongType()), ("shipping_region_id", LongType()),
        ("order_type", StringType()), ("shipping_description", StringType()),
        ("delivery_commitment_time", TimestampType()), ("shard", StringType()),
    ),
    "delivery_order": _schema(
        ("order_id", LongType()), ("actual_delivery", TimestampType()), ("shard", StringType()),
    ),
    "warehouse_dim": _schema(
        ("id", LongType()), ("code", StringType()), ("name", StringType()), ("region_id", LongType()),
    ),
    "stock_item": _schema(
        ("warehouse_id", LongType()), ("product_id", LongType()),
        ("qty_available", DoubleType()), ("updated_at", TimestampType()),
    ),
    "product_dim": _schema(
        ("product_id", LongType()), ("seller_id", LongType()), ("product_name", StringType()),
    ),
    "product_attr": _schema(
        ("product_id", LongType()), ("attribute_code", StringType()),
        ("store_id", LongType()), ("value", LongType()),
    ),
    "member_snapshot": _schema(
        ("date", DateType()), ("iosyearweek", StringType()), ("type", StringType()),
        ("customer_id", LongType()), ("cus_backend_id", LongType()), ("product_id", LongType()),
        ("product_name", StringType()), ("order_code", StringType()), ("platform", StringType()),
        ("order_id", LongType()), ("created_date", DateType()),
    ),
    "trial_registration": _schema(
        ("id", LongType()), ("customer_id", LongType()), ("trial_sub_id", LongType()),
        ("created_at", TimestampType()), ("payment_method", StringType()),
        ("platform", StringType()), ("sign_up_source", StringType()),
    ),
    "member_subscription": _schema(
        ("id", LongType()), ("customer_id", LongType()), ("start_date", TimestampType()),
        ("end_date", TimestampType()), ("created_at", TimestampType()), ("status", LongType()),
    ),
    "sub_purchase": _schema(("order_code", StringType()), ("status", LongType())),
    "renewal_reminder": _schema(
        ("customer_id", LongType()), ("popup_last_reminded_at", TimestampType()),
    ),
    "reminder_log": _schema(
        ("id", LongType()), ("customer_id", LongType()), ("reminded_at", TimestampType()),
    ),
    "web_session": _schema(
        ("shard", StringType()), ("fullVisitorId", StringType()), ("visitId", LongType()),
        ("visitStartTime", TimestampType()), ("hits", ArrayType(HIT, True)),
    ),
}

__all__ = ["SCHEMAS", "HIT"]
