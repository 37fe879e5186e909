"""The BG/NBD repeat-purchase model (Fader, Hardie and Lee, 2005).

Each customer buys at Poisson rate lambda while alive and drops out after
each purchase with probability p; lambda ~ Gamma(r, alpha) and
p ~ Beta(a, b) across customers.  A customer is summarised by x (repeat
purchases), t_x (time of the last purchase since the first) and T (time
since the first purchase).

Fitting maximises the likelihood over weighted summaries with
Nelder-Mead on log-parameters.  Because x is a whole number, the gamma and
beta function ratios in the likelihood are finite products over j < x,
computed with cumulative sums, so no special-function library is needed.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd


def _log_likelihood(params: np.ndarray, x: np.ndarray, tx: np.ndarray, T: np.ndarray, w: np.ndarray) -> float:
    r, alpha, a, b = np.exp(params)
    top = int(x.max()) if len(x) else 0
    j = np.arange(max(top, 1), dtype=float)
    # ln Gamma(r+x) - ln Gamma(r) and ln B(a, b+x) - ln B(a, b), for every x up to top.
    gamma_ratio = np.concatenate([[0.0], np.cumsum(np.log(r + j))])
    beta_ratio = np.concatenate([[0.0], np.cumsum(np.log(b + j) - np.log(a + b + j))])
    xi = x.astype(int)
    common = gamma_ratio[xi] + r * math.log(alpha) + beta_ratio[xi]
    first = -(r + x) * np.log(alpha + T)
    second = np.where(x > 0, math.log(a) - np.log(np.maximum(b + x - 1, 1e-300)) - (r + x) * np.log(alpha + tx), -np.inf)
    m = np.maximum(first, second)
    ll = common + m + np.log(np.exp(first - m) + np.exp(second - m))
    return float(np.sum(w * ll))


def _nelder_mead(f, x0: np.ndarray, steps: int = 2000, tol: float = 1e-10) -> np.ndarray:
    n = len(x0)
    simplex = [x0] + [x0 + np.eye(n)[i] * 0.5 for i in range(n)]
    values = [f(p) for p in simplex]
    for _ in range(steps):
        order = np.argsort(values)
        simplex = [simplex[i] for i in order]
        values = [values[i] for i in order]
        if abs(values[-1] - values[0]) < tol * (1 + abs(values[0])):
            break
        centroid = np.mean(simplex[:-1], axis=0)
        reflected = centroid + (centroid - simplex[-1])
        fr = f(reflected)
        if values[0] <= fr < values[-2]:
            simplex[-1], values[-1] = reflected, fr
        elif fr < values[0]:
            expanded = centroid + 2 * (centroid - simplex[-1])
            fe = f(expanded)
            simplex[-1], values[-1] = (expanded, fe) if fe < fr else (reflected, fr)
        else:
            contracted = centroid + 0.5 * (simplex[-1] - centroid)
            fc = f(contracted)
            if fc < values[-1]:
                simplex[-1], values[-1] = contracted, fc
            else:
                best = simplex[0]
                simplex = [best] + [best + 0.5 * (p - best) for p in simplex[1:]]
                values = [values[0]] + [f(p) for p in simplex[1:]]
    return simplex[int(np.argmin(values))]


def fit(summary: pd.DataFrame) -> dict[str, float]:
    """Maximum-likelihood r, alpha, a, b from columns x, t_x, T and an optional weight n."""
    x = summary["x"].to_numpy(dtype=float)
    tx = summary["t_x"].to_numpy(dtype=float)
    T = summary["T"].to_numpy(dtype=float)
    w = summary["n"].to_numpy(dtype=float) if "n" in summary else np.ones_like(x)

    def objective(p):
        if np.any(np.abs(p) > 20):
            return np.inf
        value = -_log_likelihood(p, x, tx, T, w)
        return value if np.isfinite(value) else np.inf

    best = _nelder_mead(objective, np.log(np.array([1.0, max(float(np.average(T, weights=w)), 1.0), 1.0, 1.0])))
    r, alpha, a, b = np.exp(best)
    return {"r": float(r), "alpha": float(alpha), "a": float(a), "b": float(b)}


def hyp2f1(a: np.ndarray, b: np.ndarray, c: np.ndarray, z: np.ndarray, terms: int = 5000) -> np.ndarray:
    """Gauss hypergeometric series for 0 <= z < 1, summed until the terms vanish."""
    total = np.ones_like(z, dtype=float)
    term = np.ones_like(z, dtype=float)
    for k in range(terms):
        term = term * (a + k) * (b + k) / ((c + k) * (k + 1)) * z
        total = total + term
        if np.all(np.abs(term) < 1e-12 * np.abs(total)):
            break
    return total


def expected_purchases(params: dict[str, float], horizon: float, x: np.ndarray, tx: np.ndarray,
                       T: np.ndarray) -> np.ndarray:
    """Expected purchases in the next ``horizon`` time units, given each history."""
    r, alpha, a, b = params["r"], params["alpha"], params["a"], params["b"]
    z = horizon / (alpha + T + horizon)
    head = (a + b + x - 1) / (a - 1)
    series = hyp2f1(r + x, b + x, a + b + x - 1, z)
    body = 1 - ((alpha + T) / (alpha + T + horizon)) ** (r + x) * series
    alive_odds = np.where(x > 0, a / np.maximum(b + x - 1, 1e-300) * ((alpha + T) / (alpha + tx)) ** (r + x), 0.0)
    return head * body / (1 + alive_odds)
