"""Exact ``ntile`` over a global order without a single-partition window.

``F.ntile(n).over(Window.orderBy(...))`` moves every row into one task.  Here
the rows are range-partitioned on the full sort key (Spark samples a bounded
number of keys per partition to choose the bounds), sorted inside each
partition, and numbered with ``monotonically_increasing_id``, whose upper bits
are the partition index and lower bits the position inside the partition.
The result is checkpointed so that the numbering is fixed; a tiny per-partition
count table then gives each partition's offset, and the global rank becomes
offset + position.  The count table has one row per range partition, so it
is broadcast.

Ties must be broken by the key itself; rows equal on the whole key are
interchangeable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commerce_marts.session import durable

_POSITION_BITS = 33


def tile_of_rank(rank: Column, total: Column, tiles: int) -> Column:
    """Tile (1..tiles) of a 1-based rank among ``total`` rows, as ``ntile`` does.

    The first ``total mod tiles`` tiles hold one row more than the rest.
    """
    q = F.floor(total / tiles)
    m = total - q * tiles
    big = m * (q + 1)
    first = F.floor((rank - 1) / (q + 1)) + 1
    rest = m + F.floor((rank - 1 - big) / F.nullif(q, F.lit(0))) + 1
    return F.when(rank <= big, first).otherwise(rest).cast("int")


def deal_in_order(df: DataFrame, order: list[Column], num_partitions: int | None = None) -> DataFrame:
    """Range-partitions and sorts by ``order``; unless it is given, the number of partitions follows from the size of the rows."""
    dealt = df.repartitionByRange(num_partitions, *order) if num_partitions else df.repartitionByRange(*order)
    return dealt.sortWithinPartitions(*order)


def global_rank(df: DataFrame, order: list[Column], rank_col: str, total_col: str | None = None,
                num_partitions: int | None = None) -> DataFrame:
    """Adds the 1-based position of each row in the global ``order``.

    The output is range-partitioned and sorted by ``order``.  ``total_col``,
    if given, receives the number of rows.
    """
    numbered = durable(deal_in_order(df, order, num_partitions).withColumn("_row_tag", F.monotonically_increasing_id()))
    part = F.shiftright("_row_tag", _POSITION_BITS)
    position = F.col("_row_tag").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    counts = numbered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    by_part = Window.orderBy("_part")
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_rows").over(by_part.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_offset"),
        F.sum("_rows").over(Window.partitionBy()).alias("_total"),
    )
    ranked = (
        numbered.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part", "inner")
        .withColumn(rank_col, F.col("_offset") + position + 1)
    )
    if total_col:
        ranked = ranked.withColumn(total_col, F.col("_total"))
    return ranked.drop("_part", "_offset", "_total", "_row_tag")


def add_tile(df: DataFrame, order: list[Column], tile_col: str, tiles: int = 5,
             num_partitions: int | None = None) -> DataFrame:
    """Adds ``tile_col`` = ``ntile(tiles)`` over the global ``order``."""
    ranked = global_rank(df, order, "_rank", "_n", num_partitions)
    return ranked.withColumn(tile_col, tile_of_rank(F.col("_rank"), F.col("_n"), tiles)).drop("_rank", "_n")
