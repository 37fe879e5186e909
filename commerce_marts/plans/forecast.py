"""Forecast each buyer's purchases and spend over the next year.

Spark summarises every buyer's kept orders up to the cut-off date (repeat
purchase days, time of last purchase, age, in weeks) and counts buyers with
like summaries; the BG/NBD model is fitted on those counts and the fitted parameters are applied to every buyer on the executors: the
probability of still being active as a column expression, expected
purchases with a vectorised pandas UDF.  Expected spend is expected
purchases times the buyer's own exact average order value.
"""

from __future__ import annotations

import datetime as _dt

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_marts.functions.keys import is_kept_status
from commerce_marts.functions.money import MONEY, exact_mean_agg
from commerce_marts.operators import bgnbd
from commerce_marts.plans.models import Models
from commerce_marts.plans.segments import DEFAULT_AS_OF

# The scoring UDF calls the numeric helpers; ship them with the UDF so that
# executors need not have this package installed.
cloudpickle.register_pickle_by_value(bgnbd)

HORIZON_WEEKS = 52.0
CELL_WEEKS = 4


def purchase_histories(facts: DataFrame, as_of: _dt.date) -> DataFrame:
    """Per buyer: x (repeat purchase days), t_x and T in weeks, and mean order value."""
    kept = facts.where(is_kept_status(F.col("status")) & F.col("customer_id").isNotNull()
                       & F.col("order_date").isNotNull() & (F.col("order_date") < F.lit(as_of)))
    per_customer = kept.groupBy("customer_id").agg(
        F.count_distinct("order_date").alias("days"), F.min("order_date").alias("first"),
        F.max("order_date").alias("last"), exact_mean_agg(F.col("order_total")).alias("avg_order_value"))
    return per_customer.select(
        "customer_id", (F.col("days") - 1).cast("double").alias("x"),
        (F.datediff("last", "first") / 7.0).alias("t_x"),
        (F.datediff(F.lit(as_of), "first") / 7.0).alias("T"), "avg_order_value")


# Parameters used when there is no history to fit (a neutral population).
UNFITTED = {"r": 1.0, "alpha": 1.0, "a": 1.0, "b": 1.0}


def fit_model(histories: DataFrame, cell_weeks: int = CELL_WEEKS) -> dict[str, float]:
    """Fits BG/NBD to all histories, summed up in cells of equal x and nearly equal t_x and T.

    The number of cells depends on how many days and weeks the orders span, not on the number of buyers.
    """
    cells = histories.groupBy("x", F.floor(F.col("t_x") / cell_weeks), F.floor(F.col("T") / cell_weeks)).agg(
        F.avg("t_x").alias("t_x"), F.avg("T").alias("T"), F.count(F.lit(1)).alias("n")).select("x", "t_x", "T", "n").toPandas()
    return bgnbd.fit(cells) if len(cells) else dict(UNFITTED)


def forecast_purchases(histories: DataFrame, params: dict[str, float], horizon: float = HORIZON_WEEKS) -> DataFrame:
    """Probability alive, expected purchases and spend over ``horizon`` weeks for every buyer."""
    r, alpha, a, b = params["r"], params["alpha"], params["a"], params["b"]

    @F.pandas_udf("double")
    def expected(x: pd.Series, tx: pd.Series, T: pd.Series) -> pd.Series:
        return pd.Series(bgnbd.expected_purchases(params, horizon, x.to_numpy(), tx.to_numpy(), T.to_numpy()))

    x, tx, T = F.col("x"), F.col("t_x"), F.col("T")
    odds = F.when(x > 0, F.lit(a) / (F.lit(b) + x - 1) * F.pow((F.lit(alpha) + T) / (F.lit(alpha) + tx), F.lit(r) + x)) \
        .otherwise(F.lit(0.0))
    purchases = expected(x, tx, T)
    return histories.select(
        "customer_id", x.cast("bigint").alias("repeat_purchases"), tx.alias("recency_weeks"), T.alias("age_weeks"),
        (1 / (1 + odds)).alias("p_alive"), purchases.alias("expected_purchases"),
        (purchases * F.col("avg_order_value").cast("double")).alias("expected_spend"),
        F.col("avg_order_value").cast(MONEY).alias("avg_order_value"))


def purchase_forecast_probabilistic(spark: SparkSession, folder: str) -> DataFrame:
    """One-year purchase and spend forecast for every buyer, as of 2025-01-01."""
    histories = purchase_histories(Models.from_folder(spark, folder).fct_orders(), DEFAULT_AS_OF)
    return forecast_purchases(histories, fit_model(histories))
