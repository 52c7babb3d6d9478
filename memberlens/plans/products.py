"""Stock eligible for fast delivery, per warehouse and seller type, and which units to move
between warehouses so that more of them can deliver fast.

Plan notes: the attribute filter becomes a left-semi join against the distinct product
ids having the attribute (so a product with several store-view rows is not repeated),
and Spark broadcasts the warehouse dimension only where its size in bytes is below its
threshold.  Products are many and their files compress well, so they are never broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from memberlens.sources.tables import as_tables

FAST_DELIVERY_ATTRIBUTE = "support_p2h_delivery"
MIN_QTY = 2
OWN_SELLER = 1


def eligible_products_by_warehouse(spark: SparkSession, source) -> DataFrame:
    """Stock lines (qty >= 2) of fast-delivery products per warehouse and seller (1P/3P)."""
    t = as_tables(spark, source)
    eligible = (t.product_attr.where(F.col("attribute_code") == FAST_DELIVERY_ATTRIBUTE)
                .select(F.col("product_id").alias("e_product")).distinct())
    stock = (t.stock_item.where(F.col("qty_available") >= MIN_QTY)
             .select("warehouse_id", "product_id")
             .join(eligible.hint("merge"), F.col("product_id") == F.col("e_product"), "left_semi"))
    warehouses = (
        t.warehouse_dim.select(F.col("id").alias("wh_id"), "name", "code"))
    products = t.product_dim.select(F.col("product_id").alias("p_product"), "seller_id")
    joined = (stock.join(warehouses, F.col("warehouse_id") == F.col("wh_id"), "left")
              .join(products.hint("merge"), F.col("product_id") == F.col("p_product"), "left"))
    seller = F.when(F.col("seller_id") == OWN_SELLER, F.lit("1P")).otherwise(F.lit("3P"))
    return (joined.groupBy("warehouse_id", "name", "code", seller.alias("seller"))
            .agg(F.count(F.lit(1)).alias("Number_of_product_id")))


def stock_rebalance_plan(spark: SparkSession, source) -> DataFrame:
    """Units to move between warehouses so that fast-delivery products reach the needed stock in more.

    Per product, warehouses short of ``MIN_QTY`` are served in full, the smallest need first, for as
    long as others have units to spare; units come from the greatest spare stock first.
    Columns: product_id, from_warehouse_id, to_warehouse_id, units.

    Needs and spare units are laid end to end per product; a move is where two of these
    stretches overlap.  A product has one row for each warehouse by then.
    """
    t = as_tables(spark, source)
    eligible = t.product_attr.where(F.col("attribute_code") == FAST_DELIVERY_ATTRIBUTE).select("product_id")
    real = t.warehouse_dim.where(F.col("id") != 0).select(F.col("id").alias("warehouse_id"))
    qty = F.col("qty_available")
    finite = F.abs(qty) < F.lit(float("inf"))  # false for NaN too, which Spark holds for the greatest number
    stock = (t.stock_item.join(eligible, "product_id", "left_semi").join(real, "warehouse_id", "left_semi")
             .groupBy("product_id", "warehouse_id")
             .agg((F.sum(F.when(finite, F.floor(qty)).otherwise(0)) - MIN_QTY).alias("over")))

    def stretches(rows: DataFrame, units, order: list, warehouse: str) -> DataFrame:
        upto = Window.partitionBy("product_id").orderBy(*order, "warehouse_id").rowsBetween(Window.unboundedPreceding, 0)
        end = F.sum(units).over(upto)
        return rows.select("product_id", F.col("warehouse_id").alias(warehouse), (end - units).alias(f"{warehouse}_start"),
                           end.alias(f"{warehouse}_end"))

    spare = stretches(stock.where("over > 0"), F.col("over"), [F.desc("over")], "from_warehouse_id")
    needs = stretches(stock.where("over < 0"), -F.col("over"), [F.desc("over")], "to_warehouse_id")
    total = stock.where("over > 0").groupBy("product_id").agg(F.sum("over").alias("total"))
    served = needs.join(total, "product_id").where("to_warehouse_id_end <= total")
    units = (F.least("from_warehouse_id_end", "to_warehouse_id_end")
             - F.greatest("from_warehouse_id_start", "to_warehouse_id_start"))
    return (served.join(spare, "product_id").withColumn("units", units).where("units > 0")
            .select("product_id", "from_warehouse_id", "to_warehouse_id", "units"))
