"""Grouping customer accounts that belong to one person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_marts.functions.keys import email_key
from commerce_marts.operators.components import connected_components
from commerce_marts.plans.models import Models


def resolve_identities(customers: DataFrame) -> DataFrame:
    """Accounts linked, transitively, by a shared email (trimmed, lower-cased).

    Each address links its accounts as a star around its smallest account,
    so a popular address adds one edge per account, not one per pair.
    Returns (customer_id, person_id = smallest id of the group, group_size).
    """
    keyed = (customers.select("customer_id", email_key(F.col("email")).alias("key"))
             .where(F.col("customer_id").isNotNull()))
    pairs = keyed.where(F.col("key").isNotNull()).distinct()
    hubs = pairs.groupBy("key").agg(F.min("customer_id").alias("hub"))
    edges = pairs.join(hubs, "key").select(F.col("customer_id").alias("src"), F.col("hub").alias("dst"))
    nodes = keyed.select(F.col("customer_id").alias("id"))
    groups = connected_components(nodes, edges)
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "component").select(
        F.col("id").alias("customer_id"), F.col("component").alias("person_id"), "group_size")


def customer_identity_resolution(spark: SparkSession, folder: str) -> DataFrame:
    return resolve_identities(Models.from_folder(spark, folder).stg_customers())
