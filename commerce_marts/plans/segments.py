"""Customer lifetime value tiers and recency / frequency / monetary segments."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commerce_marts.functions.money import MONEY, round_div, to_cents
from commerce_marts.operators.tiles import add_tile, global_rank
from commerce_marts.session import durable

CLV_COLUMNS = [
    "customer_id", "full_name", "email", "country", "total_orders", "lifetime_revenue",
    "avg_order_value", "lifespan_years", "purchase_frequency", "predicted_clv", "clv_segment",
]

RFM_COLUMNS = [
    "customer_id", "full_name", "email", "country", "recency_days", "total_orders",
    "lifetime_revenue", "r_score", "f_score", "m_score", "rfm_score", "customer_segment",
]

CLV_FLOOR_LABEL = "Low Value"

# RFM segments: lower bound of rfm_score (inclusive) and label, best first.
RFM_SEGMENTS = [(13, "Champions"), (10, "Loyal Customers"), (7, "Potential Loyalists"), (4, "At Risk")]
RFM_FLOOR_LABEL = "Lost"

DEFAULT_AS_OF = _dt.date(2025, 1, 1)


def _label(value, bounds, floor_label):
    expr = None
    for bound, label in bounds:
        expr = (F.when(value >= bound, F.lit(label)) if expr is None
                else expr.when(value >= bound, F.lit(label)))
    return expr.otherwise(F.lit(floor_label))


def with_lifetime_value(summary: DataFrame, high: int = 3000, medium: int = 1000) -> DataFrame:
    """Adds lifespan_years, purchase_frequency, predicted_clv and clv_segment.

    With d the lifespan in days, or 365 when it is NULL or not positive:
    years = d / 365 (no one-year floor), frequency = orders / years rounded,
    CLV = rounded average x rounded frequency x unrounded years, rounded.
    Years cancel, so CLV is essentially past revenue plus rounding error; the
    formula is kept as written because the rounding decides some tiers.
    All quotients are exact integer arithmetic in hundredths.
    """
    days = F.col("customer_lifespan_days")
    d = F.when(days > 0, days).otherwise(F.lit(365))
    freq = round_div(F.col("total_orders") * 36500, d)          # hundredths
    clv_cents = round_div(to_cents(F.col("avg_order_value")) * freq * d, F.lit(36500))
    years = round_div(d * 100, F.lit(365))
    predicted = (clv_cents / 100).cast(MONEY)
    return summary.withColumns({
        "lifespan_years": (years / 100).cast(MONEY),
        "purchase_frequency": (freq / 100).cast(MONEY),
        "predicted_clv": predicted,
        "clv_segment": _label(predicted, [(high, "High Value"), (medium, "Medium Value")], CLV_FLOOR_LABEL),
    })


def lifetime_value(summary: DataFrame, high: int = 3000, medium: int = 1000) -> DataFrame:
    """Predicted CLV and value tier for every customer row, buyer or not."""
    return with_lifetime_value(summary, high, medium).select(*CLV_COLUMNS)


def tie_break():
    """Order that separates customers with equal metrics."""
    return [F.col("customer_id").asc_nulls_first(), F.col("full_name").asc_nulls_first(),
            F.col("email").asc_nulls_first(), F.col("country").asc_nulls_first()]


def score_orders() -> dict[str, Column]:
    """How each score sorts the buyers before they are cut into tiles."""
    return {"r_score": F.col("recency_days").desc_nulls_last(), "f_score": F.col("total_orders").asc(),
            "m_score": F.col("lifetime_revenue").asc()}


def score_rfm(buyers: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Adds r/f/m scores, rfm_score and customer_segment to buyer rows.

    Needs recency_days, total_orders, lifetime_revenue and the tie-break
    columns; every other column is carried along.  Tiles follow ``ntile(5)``:
    longest absence, fewest orders and least revenue get 1.
    """
    numbered = global_rank(buyers, tie_break(), "_number", num_partitions=num_partitions)
    # Only the number and the metric are sorted for each score; names and emails stay where they are.
    scores = numbered.select("_number", "recency_days", "total_orders", "lifetime_revenue")
    for score, metric in score_orders().items():
        scores = add_tile(scores, [metric, F.col("_number")], score, num_partitions=num_partitions)
    scored = numbered.join(scores.select("_number", *score_orders()), "_number").drop("_number")
    total = F.col("r_score") + F.col("f_score") + F.col("m_score")
    return scored.withColumns({
        "rfm_score": total.cast("int"),
        "customer_segment": _label(total, RFM_SEGMENTS, RFM_FLOOR_LABEL),
    })


def with_recency(summary: DataFrame, as_of: _dt.date) -> DataFrame:
    return summary.withColumn("recency_days", F.datediff(F.lit(as_of), F.col("last_order_date")))


def rfm_segments(summary: DataFrame, as_of: _dt.date | None = None,
                 num_partitions: int | None = None) -> DataFrame:
    """Quintile scores and a segment for every customer row with orders.

    ``as_of`` fixes "today" once for the run (default: the current date on the
    driver); it shifts every recency equally and changes no score.  Ties break
    by customer_id, then name, email and country.  Each score is computed with
    the distributed tile operator, so no step gathers all customers into one
    task.
    """
    as_of = as_of or _dt.date.today()
    buyers = with_recency(summary.where(F.col("total_orders") > 0), as_of).select(*RFM_COLUMNS[:7])
    return score_rfm(buyers, num_partitions).select(*RFM_COLUMNS)


CUSTOMER_360_COLUMNS = [
    "customer_id", "full_name", "email", "country", "total_orders", "lifetime_revenue",
    "avg_order_value", "predicted_clv", "clv_segment", "recency_days", "rfm_score", "customer_segment",
]


def customer_360(summary: DataFrame, as_of: _dt.date, num_partitions: int | None = None) -> DataFrame:
    """One row per customer row: lifetime statistics, value tier and RFM segment.

    Value and RFM columns are computed on the customer rows themselves, so
    each row carries its own scores and nothing has to be matched back.
    Customers without orders have NULL RFM columns.
    """
    # Both branches read the customer rows; materialise them once.
    valued = durable(with_lifetime_value(summary))
    buyers = score_rfm(with_recency(valued.where(F.col("total_orders") > 0), as_of), num_partitions)
    others = (valued.where(~(F.col("total_orders") > 0))
              .withColumns({"recency_days": F.lit(None).cast("int"), "rfm_score": F.lit(None).cast("int"),
                            "customer_segment": F.lit(None).cast("string")}))
    return buyers.select(*CUSTOMER_360_COLUMNS).unionByName(others.select(*CUSTOMER_360_COLUMNS))
