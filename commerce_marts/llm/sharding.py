"""Shards of near-equal bytes, with equal texts kept together.

Karmarkar-Karp differencing deals indivisible groups to shards: every group
starts as a partial partition with its bytes in one shard; the two
partial partitions with the largest spread are combined again and again, the
fullest shard of one with the emptiest of the other.

Only groups larger than a fair bundle (the total over ``BUNDLES``) enter on
their own, so there are at most ``BUNDLES`` of them.  All others are hashed into
``BUNDLES`` bundles first.  The differencing thus reads a table whose size
doesn't depend on the corpus, and each bundle is small beside a shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commerce_marts.llm.texts import read_documents
from commerce_marts.session import durable

SHARDS = 24
BUNDLES = 1 << 13
#: Bytes that a row takes beside its text.
ROW_BYTES = 8
_PARTITION_SHIFT = 33


def difference(sizes: list[int], shards: int) -> list[int]:
    """The shard of each size after Karmarkar-Karp differencing."""
    # A partial partition: minus its spread, a number that breaks ties, its sums (fullest first), and per sum
    # the pieces there: an item, or the two pieces that were joined.
    heap = [(-size, i, [size] + [0] * (shards - 1), [i] + [None] * (shards - 1)) for i, size in enumerate(sizes)]
    heapify(heap)
    made = len(heap)
    while len(heap) > 1:
        _, _, sums, pieces = heappop(heap)
        _, _, other_sums, other_pieces = heappop(heap)
        joined = sorted(((a + b, (p, q) if p is not None and q is not None else q if p is None else p)
                         for a, b, p, q in zip(sums, reversed(other_sums), pieces, reversed(other_pieces), strict=True)),
                        key=lambda x: -x[0])
        least = joined[-1][0]
        heappush(heap, (least - joined[0][0], made, [s - least for s, _ in joined], [p for _, p in joined]))
        made += 1
    shard_of = [0] * len(sizes)
    for shard, piece in enumerate(heap[0][3] if heap else []):
        stack = [piece]
        while stack:
            match stack.pop():
                case (left, right):
                    stack += (left, right)
                case int(item):
                    shard_of[item] = shard
    return shard_of


def _deal(shards: int):
    def run(tables: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        items = pd.concat([pd.DataFrame({"item": [], "size": []}), *tables]).sort_values(["size", "item"], ascending=False)
        sizes = [int(s) for s in items["size"]]
        yield pd.DataFrame({"item": items["item"].astype("int64"), "shard": difference(sizes, shards)})
    return run


def assign_shards(rows: DataFrame, group: str, size: str, shards: int = SHARDS) -> DataFrame:
    """Adds ``shard`` and ``slot`` to narrow rows; rows equal in ``group`` share a shard.

    ``group`` is a 64-bit hash column.  Slots number a shard's rows from 0
    without gaps.  A group that is larger than a fair shard fills one by itself
    and the others share the rest evenly.  A table without rows stays empty.
    """
    rows = durable(rows.withColumn("_part", F.spark_partition_id())
                   .withColumn("_at", F.monotonically_increasing_id()))
    groups = rows.groupBy(group).agg(F.sum(size).alias("_bytes"))
    total = groups.agg(F.sum("_bytes")).first()[0] or 0
    # Bundles have items from 0 to BUNDLES - 1; a large group is its own item, named by a negative number.
    large = durable(groups.where(F.col("_bytes") * BUNDLES > total)
                    .withColumn("_item", -1 - F.row_number().over(Window.orderBy(F.desc("_bytes"), group)).cast("long")))
    named = F.broadcast(large.select(F.col(group).alias("_group"), "_item"))  # fewer than BUNDLES rows
    item = F.coalesce("_item", F.pmod(F.xxhash64(group), F.lit(BUNDLES)))
    placed = rows.join(named, rows[group] == named["_group"], "left").withColumn("_item", item).drop("_group")
    items = placed.groupBy(F.col("_item").alias("item")).agg(F.sum(size).alias("size"))
    dealt = durable(items.repartition(1).mapInPandas(_deal(shards), "item long, shard int"))
    placed = durable(placed.join(F.broadcast(dealt), placed["_item"] == dealt["item"]).drop("item", "_item"))
    # A slot is the place within the rows' stored partition plus the rows of earlier partitions.
    counts = placed.groupBy("shard", "_part").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    local = F.row_number().over(Window.partitionBy("shard", "_part").orderBy("_at")) - 1
    return (placed.withColumn("_local", local).join(offsets, ["shard", "_part"])
            .withColumn("slot", F.col("_before") + F.col("_local")).drop("_part", "_at", "_local", "_before"))


def shard_documents(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, size, text_crc32, shard, slot) for every row; equal texts, repeated rows too, share a shard.

    A missing text counts as an empty one of no bytes.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col), (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("_text"))
    return assign_shards(rows, "_text", "size", shards).select(id_col, "size", "text_crc32", "shard", "slot")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Which of 24 training shards holds each document, so that all have nearly the same bytes?"""
    return shard_documents(read_documents(spark, folder)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
