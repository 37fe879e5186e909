import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from commerce_marts.operators import bgnbd
from commerce_marts.plans.forecast import purchase_forecast_probabilistic


def _simulate(n, r, alpha, a, b, seed=1):
    rng = np.random.default_rng(seed)
    rows = []
    for _ in range(n):
        lam, p = rng.gamma(r, 1 / alpha), rng.beta(a, b)
        age = rng.uniform(20, 40)
        t, x, last = 0.0, 0, 0.0
        while True:
            t += rng.exponential(1 / lam)
            if t > age:
                break
            x, last = x + 1, t
            if rng.random() < p:
                break
        rows.append((x, last, age))
    return pd.DataFrame(rows, columns=["x", "t_x", "T"])


def test_fit_recovers_simulated_parameters():
    truth = {"r": 0.25, "alpha": 4.0, "a": 0.8, "b": 2.5}
    fitted = bgnbd.fit(_simulate(6000, **truth))
    for k, v in truth.items():
        assert abs(fitted[k] - v) / v < 0.35, (k, fitted[k])


def test_expected_purchases_match_simulation():
    truth = {"r": 0.25, "alpha": 4.0, "a": 0.8, "b": 2.5}
    # With no history yet (x = 0, T = 0) the expectation is the population one.
    got = bgnbd.expected_purchases(truth, 10.0, np.array([0.0]), np.array([0.0]), np.array([0.0]))[0]
    rng = np.random.default_rng(2)
    counts = []
    for _ in range(20000):
        lam, p = rng.gamma(0.25, 1 / 4.0), rng.beta(0.8, 2.5)
        t, k = 0.0, 0
        while True:
            t += rng.exponential(1 / lam)
            if t > 10:
                break
            k += 1
            if rng.random() < p:
                break
        counts.append(k)
    assert abs(got - np.mean(counts)) < 0.05


def test_forecast_covers_every_buyer(spark, smallest):
    out = purchase_forecast_probabilistic(spark, smallest)
    assert out.where(F.col("p_alive").isNull() | (F.col("p_alive") < 0) | (F.col("p_alive") > 1)
                     | (F.col("expected_purchases") < 0)).count() == 0
    assert out.count() == out.select("customer_id").distinct().count() > 0


def test_forecast_of_no_orders_is_empty(spark):
    from commerce_marts.plans.forecast import fit_model, forecast_purchases, purchase_histories
    from commerce_marts.plans.models import Models
    from commerce_marts.plans.segments import DEFAULT_AS_OF
    from tests.builders import raw

    facts = Models(spark, raw(spark)).fct_orders()
    histories = purchase_histories(facts, DEFAULT_AS_OF)
    assert forecast_purchases(histories, fit_model(histories)).count() == 0
