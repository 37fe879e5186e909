"""Approximate reports and the audit sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_marts.functions.dates import month_start
from commerce_marts.functions.money import MONEY
from commerce_marts.operators.approx import (
    approx_distinct, approx_quantiles, sketched_tiles, stratified_sample,
)
from commerce_marts.plans.models import Models
from commerce_marts.plans.reports import dated_buyer_orders, kept
from commerce_marts.plans.segments import DEFAULT_AS_OF, RFM_FLOOR_LABEL, RFM_SEGMENTS, _label, with_recency
from commerce_marts.session import durable

AUDIT_FRACTION = 0.01
AUDIT_SEED = 20250101
HEAVY_HITTER_SHARE = 0.01
#: Customers without a last order date rank after all others.
_NEVER = 1_000_000_000


def approx_buyers_by_month(facts: DataFrame) -> DataFrame:
    """Distinct buyers per month, estimated with HyperLogLog (about 1% error)."""
    return (dated_buyer_orders(facts).groupBy(month_start(F.col("order_date")).alias("month"))
            .agg(approx_distinct(F.col("customer_id")).cast("bigint").alias("approx_buyers")))


def approx_order_total_quantiles(facts: DataFrame) -> DataFrame:
    """Per month: exact order count and approximate median, 90th and 99th percentile of totals."""
    rows = kept(facts).where(F.col("order_total").isNotNull() & F.col("order_date").isNotNull())
    q = approx_quantiles(F.col("order_total"), [0.5, 0.9, 0.99])
    return (rows.groupBy(month_start(F.col("order_date")).alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
            .select("month", "orders", *[F.col("q")[i].cast(MONEY).alias(n) for i, n in enumerate(["p50", "p90", "p99"])]))


def heavy_hitter_products(items: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Products on at least ``share`` of all order lines, with their line counts.

    Lines are counted per product with map-side partial counts, so the
    shuffle carries one row per product per task however hot a product is,
    and the result (bounded by the catalog) is filtered against the total.
    The counts are exact, which is within any estimate tolerance.
    """
    lines = items.where(F.col("product_id").isNotNull())
    total = lines.count()
    counts = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("est_lines"))
    return counts.where(F.col("est_lines") >= F.lit(total * share))


def approx_rfm_scores(summary: DataFrame, as_of) -> DataFrame:
    """RFM tiles with boundaries from quantile sketches over all customers; no sort or shuffle of the customers.

    Customers with equal metrics are divided by customer id, as in the exact scores.
    """
    buyers = durable(with_recency(summary.where(F.col("total_orders") > 0), as_of)
                     .select("customer_id", "recency_days", "total_orders", "lifetime_revenue"))
    scored = sketched_tiles(buyers, {
        "r_score": F.coalesce(-F.col("recency_days"), F.lit(_NEVER)),
        "f_score": F.col("total_orders"),
        "m_score": F.col("lifetime_revenue"),
    }, "customer_id")
    total = F.col("r_score") + F.col("f_score") + F.col("m_score")
    return scored.select("customer_id", "r_score", "f_score", "m_score", total.cast("int").alias("rfm_score"),
                         _label(total, RFM_SEGMENTS, RFM_FLOOR_LABEL).alias("customer_segment"))


def audit_sample(facts: DataFrame, fraction: float = AUDIT_FRACTION, seed: int = AUDIT_SEED) -> DataFrame:
    """A repeatable sample of order facts, about ``fraction`` of each status."""
    return stratified_sample(facts, F.col("status"), fraction, seed)


# Query functions over a folder of raw exports.

def approx_distinct_buyers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return approx_buyers_by_month(Models.from_folder(spark, folder).fct_orders())


def approx_order_total_quantiles_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return approx_order_total_quantiles(Models.from_folder(spark, folder).fct_orders())


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    return heavy_hitter_products(Models.from_folder(spark, folder).stg_order_items())


def approx_rfm(spark: SparkSession, folder: str) -> DataFrame:
    return approx_rfm_scores(Models.from_folder(spark, folder).dim_customers(), DEFAULT_AS_OF)


def sampled_order_audit(spark: SparkSession, folder: str) -> DataFrame:
    # The sample reads the facts twice.
    return audit_sample(durable(Models.from_folder(spark, folder).fct_orders()))
