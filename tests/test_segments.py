import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from commerce_marts.operators.tiles import add_tile
from commerce_marts.plans.segments import lifetime_value, rfm_segments, tie_break

SUMMARY = ("customer_id bigint, full_name string, email string, signup_date date, country string, "
           "total_orders bigint, lifetime_revenue decimal(20,2), lifetime_profit decimal(20,2), "
           "avg_order_value decimal(20,2), first_order_date date, last_order_date date, customer_lifespan_days int")


def summary(spark, rows):
    full = []
    for cid, orders, revenue, avg, days, last in rows:
        full.append((cid, f"n{cid}", f"e{cid}", None, "US", orders, Decimal(revenue), Decimal("0"), Decimal(avg),
                     None, last, days))
    return spark.createDataFrame(full, SUMMARY)


@pytest.mark.parametrize("orders,avg,days,years,freq,clv,tier", [
    (2, "100.00", 73, "0.20", "10.00", "200.00", "Low Value"),
    (2, "100.00", 1, "0.00", "730.00", "200.00", "Low Value"),
    (2, "500.00", 2190, "6.00", "0.33", "990.00", "Low Value"),
    (1, "1000.00", 0, "1.00", "1.00", "1000.00", "Medium Value"),
    (1, "2999.99", None, "1.00", "1.00", "2999.99", "Medium Value"),
    (1, "3000.00", 0, "1.00", "1.00", "3000.00", "High Value"),
    (0, "0.00", None, "1.00", "0.00", "0.00", "Low Value"),
])
def test_lifetime_value_formula(spark, orders, avg, days, years, freq, clv, tier):
    r = lifetime_value(summary(spark, [(1, orders, "0", avg, days, None)])).collect()[0]
    assert (str(r.lifespan_years), str(r.purchase_frequency), str(r.predicted_clv), r.clv_segment) == \
        (years, freq, clv, tier)


def _tiles_by_window(df, order):
    return df.withColumn("t", F.ntile(5).over(Window.orderBy(*order)))


@pytest.mark.parametrize("n", [0, 1, 3, 4, 5, 6, 7, 11, 23, 64])
@pytest.mark.parametrize("parts", [1, 3, 7])
def test_distributed_tiles_equal_ntile(spark, n, parts):
    # Few distinct metric values, so ties must be split by the id.
    df = spark.createDataFrame([(i, (i * 7) % 3 if i % 5 else None) for i in range(n)], "id bigint, v int")
    order = [F.col("v").desc_nulls_last(), F.col("id").asc()]
    got = sorted((r.id, r.t) for r in add_tile(df, order, "t", num_partitions=parts).collect())
    want = sorted((r.id, r.t) for r in _tiles_by_window(df, order).collect())
    assert got == want


def _scores_by_window(summary, as_of):
    """Scores by Spark's own ``ntile`` over all buyers at once."""
    buyers = summary.where("total_orders > 0").withColumn("recency_days", F.datediff(F.lit(as_of), "last_order_date"))
    orders = [F.desc_nulls_last("recency_days"), F.asc("total_orders"), F.asc("lifetime_revenue")]
    return buyers.select("customer_id", "full_name", *[F.ntile(5).over(Window.orderBy(o, *tie_break())) for o in orders])


def test_rfm_scores_of_repeated_ids_equal_ntile(spark):
    rows = [(i % 7 if i % 9 else None, f"n{i * 5 % 11}", None, None, "US", i % 4, Decimal(i % 5), Decimal(0), Decimal(0), None,
             dt.date(2024, 1, 1 + i % 6), None) for i in range(60)]
    s = spark.createDataFrame(rows, SUMMARY).distinct()
    as_of = dt.date(2025, 1, 1)
    got = rfm_segments(s, as_of, num_partitions=3).select("customer_id", "full_name", "r_score", "f_score", "m_score")
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, map(tuple, _scores_by_window(s, as_of).collect())))


def test_rfm_ties_and_as_of_shift(spark):
    rows = [(i, 1 + i % 2, "10.00", "10.00", 0, dt.date(2024, 1, 1 + i % 3)) for i in range(1, 8)]
    s = summary(spark, rows)
    a = {r.customer_id: r for r in rfm_segments(s, dt.date(2025, 1, 1), num_partitions=3).collect()}
    b = {r.customer_id: r for r in rfm_segments(s, dt.date(2025, 1, 11)).collect()}
    w = {r[0]: tuple(r)[2:] for r in _scores_by_window(s, dt.date(2025, 1, 1)).collect()}
    assert {c: (r.r_score, r.f_score, r.m_score) for c, r in a.items()} == w
    for cid in a:
        assert b[cid].recency_days == a[cid].recency_days + 10
        assert (b[cid].r_score, b[cid].f_score, b[cid].m_score) == (a[cid].r_score, a[cid].f_score, a[cid].m_score)
    # Seven buyers tied on revenue: tiles by id are 1 1 2 2 3 4 5.
    assert [a[c].m_score for c in sorted(a)] == [1, 1, 2, 2, 3, 4, 5]


def test_null_recency_sorts_last_and_scores_best(spark):
    rows = [(i, 1, "10.00", "10.00", 0, dt.date(2024, 1, i)) for i in range(1, 5)] + [(5, 1, "10.00", "10.00", None, None)]
    got = {r.customer_id: r for r in rfm_segments(summary(spark, rows), dt.date(2025, 1, 1)).collect()}
    assert got[5].recency_days is None and got[5].r_score == 5
