"""The ten models, built from a folder of raw exports.

Staging and intermediate models are published as views in the catalog schemas of
their layers (see :mod:`commerce_marts.plans.views`); the five marts are stored as
versioned tables (see :mod:`commerce_marts.sources.store`) and returned as read back.  Each function takes the session and the folder
holding the raw Parquet exports.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from commerce_marts.plans.marts import customer_summary, enrich_orders, order_facts, product_summary
from commerce_marts.plans.segments import DEFAULT_AS_OF, lifetime_value, rfm_segments
from commerce_marts.plans.staging import (
    clean_customers, clean_order_items, clean_orders, clean_products,
)
from commerce_marts.plans.views import publish_model_of_exports
from commerce_marts.sources.raw import read_table
from commerce_marts.sources.store import MartStore, publish_table


class Models:
    """Lazy DataFrames of every model over one set of raw inputs."""

    def __init__(self, spark: SparkSession, raw: dict[str, DataFrame],
                 as_of: _dt.date = DEFAULT_AS_OF):
        self.spark = spark
        self.raw = raw
        self.as_of = as_of

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, as_of: _dt.date = DEFAULT_AS_OF) -> "Models":
        names = ["raw_customers", "raw_products", "raw_orders", "raw_order_items"]
        return cls(spark, {n: read_table(spark, folder, n) for n in names}, as_of)

    def stg_customers(self) -> DataFrame:
        return clean_customers(self.raw["raw_customers"])

    def stg_products(self) -> DataFrame:
        return clean_products(self.raw["raw_products"])

    def stg_orders(self) -> DataFrame:
        return clean_orders(self.raw["raw_orders"])

    def stg_order_items(self) -> DataFrame:
        return clean_order_items(self.raw["raw_order_items"])

    def int_orders_enriched(self) -> DataFrame:
        return enrich_orders(self.stg_orders(), self.stg_order_items(), self.stg_products())

    def fct_orders(self) -> DataFrame:
        return order_facts(self.int_orders_enriched())

    def dim_customers(self) -> DataFrame:
        return customer_summary(self.stg_customers(), self.int_orders_enriched())

    def dim_products(self) -> DataFrame:
        return product_summary(self.stg_products(), self.stg_order_items(), self.stg_orders())

    def customer_lifetime_value(self) -> DataFrame:
        return lifetime_value(self.dim_customers())

    def rfm_segmentation(self) -> DataFrame:
        return rfm_segments(self.dim_customers(), self.as_of)


def _mart(spark: SparkSession, folder: str, name: str) -> DataFrame:
    df = getattr(Models.from_folder(spark, folder), name)()
    return publish_table(MartStore(spark), df, name)


def stg_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned customers, published as a view in the staging layer."""
    return publish_model_of_exports(spark, folder, "stg_customers")


def stg_products(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned products with margins, published as a view in the staging layer."""
    return publish_model_of_exports(spark, folder, "stg_products")


def stg_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned orders, published as a view in the staging layer."""
    return publish_model_of_exports(spark, folder, "stg_orders")


def stg_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned order lines, published as a view in the staging layer."""
    return publish_model_of_exports(spark, folder, "stg_order_items")


def int_orders_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Orders with their measures, published as a view in the intermediate layer."""
    return publish_model_of_exports(spark, folder, "int_orders_enriched")


def fct_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The order fact, stored as a mart table."""
    return _mart(spark, folder, "fct_orders")


def dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The customer dimension, stored as a mart table."""
    return _mart(spark, folder, "dim_customers")


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    """The product dimension, stored as a mart table."""
    return _mart(spark, folder, "dim_products")


def customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    """CLV and value tiers, stored as a mart table."""
    return _mart(spark, folder, "customer_lifetime_value")


def rfm_segmentation(spark: SparkSession, folder: str) -> DataFrame:
    """RFM scores and segments as of 2025-01-01, stored as a mart table."""
    return _mart(spark, folder, "rfm_segmentation")
