import math

from pyspark.sql import functions as F

from commerce_marts.operators.approx import sketched_tiles
from commerce_marts.plans.estimates import (
    approx_buyers_by_month, approx_order_total_quantiles, approx_rfm_scores, audit_sample, heavy_hitter_products,
)
from commerce_marts.plans.models import Models
from commerce_marts.plans.reports import monthly_revenue
from commerce_marts.plans.segments import DEFAULT_AS_OF, rfm_segments


def test_distinct_buyers_within_tolerance(spark, smallest):
    facts = Models.from_folder(spark, smallest).fct_orders()
    exact = {r.month: r.buyers for r in monthly_revenue(facts).collect()}
    approx = {r.month: r.approx_buyers for r in approx_buyers_by_month(facts).collect()}
    assert set(approx) == set(exact)
    for month, n in exact.items():
        assert abs(approx[month] - n) <= (1 if n < 20 else 0.05 * n)


def test_quantiles_within_rank_error(spark, smallest):
    facts = Models.from_folder(spark, smallest).fct_orders()
    kept = facts.where(F.col("status").isNotNull() & (F.col("status") != "cancelled")
                       & F.col("order_total").isNotNull() & F.col("order_date").isNotNull())
    totals = {}
    for r in kept.select(F.trunc("order_date", "month").alias("m"), "order_total").collect():
        totals.setdefault(r.m, []).append(r.order_total)
    for r in approx_order_total_quantiles(facts).collect():
        values = sorted(totals[r.month])
        n = len(values)
        assert r.orders == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= 0.01 * n + 1


def test_heavy_hitters(spark, smallest):
    items = Models.from_folder(spark, smallest).stg_order_items().where(F.col("product_id").isNotNull())
    total = items.count()
    exact = {r.product_id: r["count"] for r in items.groupBy("product_id").count().collect()}
    got = {r.product_id: r.est_lines for r in heavy_hitter_products(items).collect()}
    assert {p for p, n in exact.items() if n >= 0.01 * total} <= set(got)
    assert all(exact[p] >= 0.009 * total and abs(n - exact[p]) <= 0.001 * total for p, n in got.items())


def _tile(p, n, tiles=5):
    q, m = divmod(n, tiles)
    p = min(max(p, 1), n)
    return (p - 1) // (q + 1) + 1 if p <= m * (q + 1) else m + (p - 1 - m * (q + 1)) // q + 1


def _assert_tiles_within_one_percent(rows):
    """Rows are (value, tie, tile)."""
    n = len(rows)
    d = math.ceil(0.01 * n)
    for position, (_, _, tile) in enumerate(sorted(rows), start=1):
        assert _tile(position - d, n) <= tile <= _tile(position + d, n)


def test_approximate_rfm_scores_within_one_percent_of_rank(spark, data_dir):
    summary = Models.from_folder(spark, f"{data_dir}/sf0.01").dim_customers()
    approx = approx_rfm_scores(summary, DEFAULT_AS_OF).select("customer_id", "r_score", "f_score", "m_score")
    exact = rfm_segments(summary, DEFAULT_AS_OF).dropDuplicates(["customer_id"]).drop("r_score", "f_score", "m_score")
    rows = approx.dropDuplicates(["customer_id"]).join(exact, "customer_id").collect()
    never = 10 ** 9
    _assert_tiles_within_one_percent([(never if r.recency_days is None else -r.recency_days, r.customer_id, r.r_score) for r in rows])
    _assert_tiles_within_one_percent([(r.total_orders, r.customer_id, r.f_score) for r in rows])
    _assert_tiles_within_one_percent([(r.lifetime_revenue, r.customer_id, r.m_score) for r in rows])


def test_sketched_tiles_with_heavy_ties(spark):
    df = spark.range(300_000).select("id", (F.col("id") * 7919 % 997 % 40).alias("v"), F.lit(3).alias("same"))
    rows = sketched_tiles(df, {"t": F.col("v"), "u": F.col("same")}, "id").collect()
    _assert_tiles_within_one_percent([(r.v, r.id, r.t) for r in rows])
    _assert_tiles_within_one_percent([(r.same, r.id, r.u) for r in rows])


def test_sketched_tiles_of_few_rows(spark):
    for n in (0, 1, 3, 7):
        rows = sketched_tiles(spark.range(n), {"t": F.col("id")}, "id").orderBy("id").collect()
        assert [r.t for r in rows] == [_tile(p, n) for p in range(1, n + 1)]


def test_audit_sample_bounds_subset_and_repeatability(spark, data_dir):
    facts = Models.from_folder(spark, f"{data_dir}/sf0.01").fct_orders()
    a = audit_sample(facts)
    b = audit_sample(facts.repartition(3))
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)
    sizes = {r.status: r["count"] for r in facts.groupBy("status").count().collect()}
    got = {r.status: r["count"] for r in a.groupBy("status").count().collect()}
    for status, n in sizes.items():
        k = got.get(status, 0)
        assert k >= 1 and abs(k - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
    assert a.exceptAll(facts).count() == 0
