"""Approximate summaries and sampling.

These trade exactness for one pass without a shuffle of the full data:
HyperLogLog for distinct counts, Greenwald-Khanna style sketches
(``percentile_approx``) for quantiles and for the boundaries of tiles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(col: Column, relative_error: float = 0.01) -> Column:
    """HyperLogLog++ estimate of the number of distinct non-NULL values."""
    return F.approx_count_distinct(col, rsd=relative_error)


def approx_quantiles(col: Column, quantiles: list[float], accuracy: int = 10000) -> Column:
    """Values whose rank is within about 1/accuracy of each quantile's rank."""
    return F.percentile_approx(col, quantiles, accuracy)


def sketched_tiles(df: DataFrame, values: dict[str, Column], tie: str, tiles: int = 5, accuracy: int = 10000) -> DataFrame:
    """Adds under each name the tile of every row in the order of its value, then of the number ``tie``.

    Quantile sketches over all rows give the value that ends each tile, and a
    second sketch the ``tie`` that divides the rows with that value.  Ranks are
    off by about 2/accuracy of the rows at most, also with heavy ties.  Only the
    ends of the tiles reach the driver.
    """
    keyed = df.withColumns({f"_{name}": value.cast("double") for name, value in values.items()})
    n = keyed.count()
    if n == 0:
        return df.withColumns({name: F.lit(1) for name in values})
    size, larger = divmod(n, tiles)
    ends = [t * size + min(t, larger) for t in range(1, tiles)]
    found = keyed.agg(*[F.percentile_approx(f"_{name}", [(end - 0.5) / n for end in ends], accuracy).alias(name)
                        for name in values]).first()
    bounds = [(name, end, bound) for name in values for end, bound in zip(ends, found[name], strict=True)]
    counts = keyed.agg(*[count for name, _, bound in bounds
                         for count in (F.count_if(F.col(f"_{name}") < bound), F.count_if(F.col(f"_{name}") == bound))]).first()
    shares = [min(max((end - below - 0.5) / equal, 0.0), 1.0)
              for (_, end, _), below, equal in zip(bounds, counts[::2], counts[1::2], strict=True)]
    dividers = keyed.agg(*[F.percentile_approx(F.when(F.col(f"_{name}") == bound, F.col(tie)), share, accuracy)
                           for (name, _, bound), share in zip(bounds, shares, strict=True)]).first()
    tile = {name: F.lit(1) for name in values}
    for (name, _, bound), divider in zip(bounds, dividers, strict=True):
        value = F.col(f"_{name}")
        tile[name] += F.when((value > bound) | ((value == bound) & (F.col(tie) > divider)), 1).otherwise(0)
    return keyed.withColumns(tile).drop(*[f"_{name}" for name in values])


def stratified_sample(df: DataFrame, stratum: Column, fraction: float, seed: int) -> DataFrame:
    """About ``fraction`` of the rows of every stratum, at least one per non-empty stratum.

    Identical rows are first counted (a group of copies is one row), and
    each distinct row contributes floor(copies * fraction + u) copies, u a
    uniform number hashed from the seed and the row; for rows without copies
    that is an independent draw with probability ``fraction``.  The same seed
    gives the same sample on any partitioning.  A stratum left empty gets
    its row with the smallest hash.
    """
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    u = (F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(1 << 53)) / float(1 << 53))
    drawn = counted.withColumn("_u", u).withColumn(
        "_take", F.floor(F.col("_copies") * fraction + F.col("_u")).cast("int"))
    picked = drawn.where(F.col("_take") > 0)
    per_stratum = drawn.groupBy(stratum.alias("_s")).agg(
        F.sum("_take").alias("_taken"), F.min_by(F.struct(*cols), "_u").alias("_first"))
    fallback = per_stratum.where(F.col("_taken") == 0).select("_first.*")
    copies = picked.select(F.explode(F.array_repeat(F.struct(*cols), F.col("_take"))).alias("_r")).select("_r.*")
    return copies.unionByName(fallback)
