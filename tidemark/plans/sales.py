"""Retail sales mart and product funnel, on top of the order fact and its dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize, run_folder
from ..sources.sinks import write_snapshot
from ..sources.tables import Catalog
from .retail import dim_customer_versions, dim_product_versions, events, fact_order_service, latest_event

_MEASURES = ["orders", "revenue", "settled_orders", "settled_revenue", "shipped_orders"]


def sales_daily(raw: DataFrame) -> DataFrame:
    """Orders and revenue per day, product category, customer segment and currency.

    Category and segment are those valid when the order was placed. Orders are
    added up per product version before the category is looked up, so a product
    that sells much is a few rows by then.
    """
    customers, products = materialize(dim_customer_versions(raw)), materialize(dim_product_versions(raw))
    segments = customers.select("user_id", F.col("valid_from").alias("customer_valid_from"), "segment")
    categories = products.select("product_id", F.col("valid_from").alias("product_valid_from"), "category")
    settled = F.coalesce(F.col("payment_status") == "SETTLED", F.lit(False))
    per_product = (
        fact_order_service(raw, customers, products).join(segments, ["user_id", "customer_valid_from"], "left")
        .groupBy(F.to_date("order_ts").alias("order_date"), "product_id", "product_valid_from", "segment", "currency")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("revenue"),
             F.count_if(settled).alias("settled_orders"), F.sum(F.when(settled, F.col("amount"))).alias("settled_revenue"),
             F.count("shipment_id").alias("shipped_orders")))
    days = (per_product.join(categories, ["product_id", "product_valid_from"], "left")
            .groupBy("order_date", "category", "segment", "currency").agg(*[F.sum(c).alias(c) for c in _MEASURES]))
    return days.withColumns({c: F.col(c).cast("decimal(20,2)") for c in ("revenue", "settled_revenue")})


def product_conversion(raw: DataFrame) -> DataFrame:
    """Per product: users who viewed it, put it in the cart and bought it after that."""
    def known(rows: DataFrame) -> DataFrame:
        return rows.filter(F.col("user_id").isNotNull() & F.col("product_id").isNotNull() & F.col("ts").isNotNull())

    bought = known(latest_event(events(raw, "orders.v1"), "order_id")).select(
        "product_id", "user_id", F.col("ts").alias("order_ts"))
    seen = known(events(raw, "customer-interactions.v1")).select("product_id", "user_id", "interaction_type", "ts")
    users = seen.unionByName(bought, allowMissingColumns=True).groupBy("product_id", "user_id").agg(
        F.max(F.col("interaction_type") == "PAGE_VIEW").alias("viewed"),
        F.min(F.when(F.col("interaction_type") == "CART_ADD", F.col("ts"))).alias("carted"),
        F.max("order_ts").alias("ordered"))
    products = users.groupBy("product_id").agg(
        F.count_if("viewed").alias("viewers"), F.count("carted").alias("carts"), F.count("ordered").alias("buyers"),
        F.count_if(F.col("ordered") >= F.col("carted")).alias("cart_buyers"))
    return products.withColumns({
        "abandoned": F.col("carts") - F.col("cart_buyers"),
        "conversion": F.when(F.col("carts") > 0, F.col("cart_buyers") / F.col("carts"))})


# --------------------------------------------------------------------------- job entry points

def retail_sales_daily_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the sales mart to a new folder and return what it holds."""
    mart, path = sales_daily(Catalog(spark, base_dir).retail_messages), run_folder(spark, "sales_daily")
    write_snapshot(mart, path)
    return spark.read.schema(mart.schema).parquet(path)


def product_conversion_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return product_conversion(Catalog(spark, base_dir).retail_messages)
