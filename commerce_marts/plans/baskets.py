"""Products bought together.

Support for pairs is counted the Apriori way: a pair can be in at least
``min_baskets`` baskets only if each of its products is, so products below
that support are dropped first (one aggregation per product, combined on
the map side).  The remaining basket lines are joined to themselves on the
order with ``product_a < product_b`` and the pair counts are combined on the
map side right after the join.  Only pairs of frequent products inside one
basket are formed, so the work per basket is bounded by the square of its
frequent products, never by the number of baskets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_marts.functions.keys import is_kept_status
from commerce_marts.plans.models import Models
from commerce_marts.session import durable
from commerce_marts.plans.staging import STG_ORDER_ITEMS_SQL, STG_ORDERS_SQL

MIN_BASKETS = 3


def basket_lines(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct (order_id, product_id) of orders that have a kept row."""
    kept = orders.where(is_kept_status(F.col("status"))).select("order_id")
    return (items.where(F.col("product_id").isNotNull()).select("order_id", "product_id")
            .join(kept, "order_id", "left_semi").distinct())


def pair_affinity(lines: DataFrame, min_baskets: int = MIN_BASKETS) -> DataFrame:
    """Pairs of products in at least ``min_baskets`` baskets, with support counts and lift."""
    total = lines.select("order_id").distinct().count()
    support = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    frequent = support.where(F.col("orders") >= min_baskets)
    kept = lines.join(frequent.select("product_id"), "product_id", "left_semi")
    left = kept.select("order_id", F.col("product_id").alias("product_a"))
    right = kept.select("order_id", F.col("product_id").alias("product_b"))
    pairs = (left.join(right, "order_id").where(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
             .where(F.col("orders_together") >= min_baskets))
    a = frequent.select(F.col("product_id").alias("product_a"), F.col("orders").alias("orders_a"))
    b = frequent.select(F.col("product_id").alias("product_b"), F.col("orders").alias("orders_b"))
    return (pairs.join(a, "product_a").join(b, "product_b")
            .select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                    (F.col("orders_together").cast("double") * float(total) / (F.col("orders_a").cast("double") * F.col("orders_b")))
                    .cast("double").alias("lift")))


def product_pair_affinity(spark: SparkSession, folder: str) -> DataFrame:
    m = Models.from_folder(spark, folder)
    return pair_affinity(durable(basket_lines(m.stg_order_items(), m.stg_orders())))


# Reference SQL (DuckDB): pairs counted by a self-join of baskets.
PAIR_AFFINITY_SQL = f"""
with stg_orders as ({STG_ORDERS_SQL}), stg_order_items as ({STG_ORDER_ITEMS_SQL}),
basket as (
    select distinct order_id, product_id from stg_order_items
    where product_id is not null
      and order_id in (select order_id from stg_orders where status is not null and status <> 'cancelled')
),
n as (select count(distinct order_id) as n from basket),
single as (select product_id, count(*) as c from basket group by product_id),
pair as (
    select a.product_id as product_a, b.product_id as product_b, count(*) as together
    from basket a join basket b on a.order_id = b.order_id and a.product_id < b.product_id
    group by all having count(*) >= 3
)
select p.product_a, p.product_b, p.together as orders_together, sa.c as orders_a, sb.c as orders_b,
       cast(p.together * n.n as double) / (sa.c * sb.c) as lift
from pair p join single sa on sa.product_id = p.product_a join single sb on sb.product_id = p.product_b, n
"""
