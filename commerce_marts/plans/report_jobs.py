"""Report queries over a folder of raw exports, with their reference SQL.

Each function takes the session and the folder holding the raw Parquet
exports, builds the models it needs lazily and returns the report.  The SQL
constants state the same reports in DuckDB over the raw tables.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_marts.plans import history, reports
from commerce_marts.plans.models import Models
from commerce_marts.plans.segments import DEFAULT_AS_OF, customer_360 as build_customer_360
from commerce_marts.sources.store import MartStore, publish_table

HISTORY_FIRST = _dt.date(2021, 1, 1)
HISTORY_LAST = _dt.date(2024, 12, 31)
MIGRATION_FROM = _dt.date(2024, 6, 30)
MIGRATION_TO = _dt.date(2024, 12, 31)


def _m(spark: SparkSession, folder: str) -> Models:
    return Models.from_folder(spark, folder)


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_revenue(_m(spark, folder).fct_orders())


def revenue_by_country_month(spark: SparkSession, folder: str) -> DataFrame:
    m = _m(spark, folder)
    return reports.revenue_by_country_month(m.fct_orders(), m.stg_customers())


def category_performance(spark: SparkSession, folder: str) -> DataFrame:
    return reports.category_performance(_m(spark, folder).dim_products())


def top_customers_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_customers_by_revenue(_m(spark, folder).dim_customers())


def top_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_products_per_category(_m(spark, folder).dim_products())


def customer_360(spark: SparkSession, folder: str) -> DataFrame:
    """One wide row per customer, stored as a mart table."""
    df = build_customer_360(_m(spark, folder).dim_customers(), DEFAULT_AS_OF)
    return publish_table(MartStore(spark), df, "customer_360")


def rfm_segment_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rfm_segment_summary(_m(spark, folder).rfm_segmentation())


def clv_tier_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return reports.clv_tier_by_country(_m(spark, folder).customer_lifetime_value())


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cohort_retention(_m(spark, folder).fct_orders())


def customer_order_sequence(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_order_sequence(_m(spark, folder).fct_orders())


def inter_purchase_interval(spark: SparkSession, folder: str) -> DataFrame:
    return reports.inter_purchase_interval(_m(spark, folder).fct_orders())


def shipping_performance_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.shipping_performance_by_month(_m(spark, folder).fct_orders())


def cancellation_rate_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cancellation_rate_by_month(_m(spark, folder).stg_orders())


def discount_depth_by_product(spark: SparkSession, folder: str) -> DataFrame:
    m = _m(spark, folder)
    return reports.discount_depth_by_product(m.stg_order_items(), m.stg_products())


def revenue_rollup_country_category(spark: SparkSession, folder: str) -> DataFrame:
    m = _m(spark, folder)
    return reports.revenue_rollup_country_category(m.stg_order_items(), m.stg_orders(), m.stg_customers(),
                                                   m.stg_products())


def monthly_category_revenue_pivot(spark: SparkSession, folder: str) -> DataFrame:
    m = _m(spark, folder)
    return reports.monthly_category_revenue_pivot(m.stg_order_items(), m.stg_orders(), m.stg_products())


def rfm_history_month_end(spark: SparkSession, folder: str) -> DataFrame:
    m = _m(spark, folder)
    ends = history.month_ends(HISTORY_FIRST, HISTORY_LAST)
    return history.rfm_at_month_ends(m.stg_customers(), m.int_orders_enriched(), ends)


def segment_migration(spark: SparkSession, folder: str) -> DataFrame:
    m = _m(spark, folder)
    return history.segment_migration(m.stg_customers(), m.int_orders_enriched(), MIGRATION_FROM, MIGRATION_TO)


def new_vs_returning_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.new_vs_returning_revenue(_m(spark, folder).fct_orders())


def signup_to_first_order(spark: SparkSession, folder: str) -> DataFrame:
    return reports.signup_to_first_order(_m(spark, folder).dim_customers())


def weekly_product_units_moving_avg(spark: SparkSession, folder: str) -> DataFrame:
    m = _m(spark, folder)
    return reports.weekly_product_units_moving_avg(m.stg_order_items(), m.stg_orders())


def abc_product_classes(spark: SparkSession, folder: str) -> DataFrame:
    return reports.abc_product_classes(_m(spark, folder).dim_products())


def at_risk_high_value_customers(spark: SparkSession, folder: str) -> DataFrame:
    """High-value customers whose RFM segment is 'At Risk' or 'Lost'."""
    wide = build_customer_360(_m(spark, folder).dim_customers(), DEFAULT_AS_OF)
    return (wide.where((F.col("clv_segment") == "High Value") & F.col("customer_segment").isin("At Risk", "Lost"))
            .select("customer_id", "full_name", "email", "predicted_clv", "recency_days", "customer_segment"))


def below_cost_lines(spark: SparkSession, folder: str) -> DataFrame:
    m = _m(spark, folder)
    return reports.below_cost_lines(m.stg_order_items(), m.stg_orders(), m.stg_products())


def customer_country_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_country_summary(_m(spark, folder).dim_customers())


def returns_by_product(spark: SparkSession, folder: str) -> DataFrame:
    return reports.returns_by_product(_m(spark, folder).stg_order_items())


def order_value_bands(spark: SparkSession, folder: str) -> DataFrame:
    return reports.order_value_bands(_m(spark, folder).fct_orders())
