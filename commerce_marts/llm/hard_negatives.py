"""Hard negatives for contrastive training, found by exact inner-product search.

For every anchor, its positives are the best-scoring rows of its label.  Hard
negatives of a positive are the best-scoring rows of other labels within a
band below the positive's score, so that they are hard but not mislabelled.

Rows lie in buckets of similar vector length.  A bucket keeps, for each
coordinate, its unit vectors' values in sorted order.  A row can only reach a
given score with an anchor if its value in any one coordinate lies in a range
around the anchor's.  The ranges of the anchor's largest coordinates are looked
up in the sorted lists, the rows in all of them are candidates, and only these
are scored exactly.  The score to reach rises as better rows turn up.

Anchors are searched in blocks of bounded size, each against all buckets.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commerce_marts.session import durable

#: Rows of a bucket, and anchors searched at once.
BUCKET_ROWS = 4096
BLOCK_ANCHORS = 8192
#: Coordinates of an anchor whose ranges are looked up.
FOCUS = 3
#: Room for rounding in the ranges; candidates are scored exactly afterwards.
_SLACK = 1e-9
_BUCKETS = "ids binary, labels binary, vectors binary, ascending binary"


@dataclass
class Bucket:
    """Rows of similar length: ids, label numbers, vectors, and each coordinate's ascending order of rows."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    ascending: np.ndarray

    def __post_init__(self):
        lengths = np.sqrt(np.einsum("ij,ij->i", self.vectors, self.vectors))
        self.longest = lengths.max()
        unit = self.vectors / np.maximum(lengths, 1e-300)[:, None]
        self.sorted_values = np.take_along_axis(unit.T, self.ascending, axis=1)

    def reaching(self, anchor: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Positions and exact scores of all rows that score ``least`` or more with the anchor."""
        length = math.sqrt(anchor @ anchor)
        if least > length * self.longest * (1 + _SLACK):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        rows = self._candidates(anchor / length, least / (length * self.longest)) if least > 0 else None
        exact = np.float64 if length * self.longest < 2 ** 53 else np.int64
        vectors = self.vectors if rows is None else self.vectors[rows]
        scores = (vectors.astype(exact, copy=False) @ anchor.astype(exact, copy=False)).astype(np.int64)
        found = np.flatnonzero(scores >= least)
        return (found if rows is None else rows[found]), scores[found]

    def _candidates(self, unit: np.ndarray, cosine: float) -> np.ndarray | None:
        """Rows within the feasible ranges of the focus coordinates; None if that is most of them."""
        angle = math.acos(min(cosine, 1.0))
        hits = np.zeros(len(self.ids), np.int8)
        fewest = len(hits)
        focus = np.argsort(-np.abs(unit))[:FOCUS]
        for f in focus:
            own = math.acos(max(-1.0, min(1.0, unit[f])))
            low, high = math.cos(min(math.pi, own + angle)) - _SLACK, math.cos(max(0.0, own - angle)) + _SLACK
            first, last = np.searchsorted(self.sorted_values[f], [low, high])
            hits[self.ascending[f, first:last]] += 1
            fewest = min(fewest, last - first)
        # Picking out rows costs more than scoring the few others in between.
        return np.flatnonzero(hits == len(focus)) if 4 * fewest < len(hits) else None


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows in order of length (id, label number, vector) to buckets with their sorted coordinate lists."""
    def bucket(rows: pa.Table) -> pa.RecordBatch:
        values = rows["vector"].to_pylist()
        width = max(map(len, values))
        vectors = np.array([v + [0.0] * (width - len(v)) for v in values])
        lengths = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
        ascending = np.argsort((vectors / np.maximum(lengths, 1e-300)[:, None]).T, axis=1).astype(np.int32)
        columns = [rows["id"].to_numpy(), rows["label"].to_numpy(), vectors, ascending]
        return pa.record_batch([pa.array([c.tobytes()], pa.binary()) for c in columns], ["ids", "labels", "vectors", "ascending"])

    waiting = None
    for batch in batches:
        waiting = pa.concat_tables([waiting, pa.table(batch)]) if waiting else pa.table(batch)
        while waiting.num_rows >= BUCKET_ROWS:
            yield bucket(waiting.slice(0, BUCKET_ROWS))
            waiting = waiting.slice(BUCKET_ROWS)
    if waiting and waiting.num_rows:
        yield bucket(waiting)


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[Bucket]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = np.frombuffer(row["ids"], np.int64)
            yield Bucket(ids, np.frombuffer(row["labels"], np.int64), np.frombuffer(row["vectors"]).reshape(len(ids), -1),
                         np.frombuffer(row["ascending"], np.int32).reshape(-1, len(ids)))


def _best(ids: np.ndarray, scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:count]
    return ids[order], scores[order]


def _fit(anchor: np.ndarray, bucket: Bucket) -> np.ndarray:
    """The anchor with as many coordinates as the bucket's vectors; those that either lacks are zero."""
    width = bucket.vectors.shape[1]
    return np.pad(anchor, (0, max(0, width - len(anchor))))[:width]


def _find_positives(anchors: list[tuple], count: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.empty(0, np.int64)
        best = {a[0]: (none, none) for a in anchors}
        for bucket in _buckets(batches):
            for anchor_id, label, vector, *_ in anchors:
                ids, scores = best[anchor_id]
                least = scores[-1] if len(scores) == count else -math.inf
                rows, found = bucket.reaching(_fit(vector, bucket), least)
                own = (bucket.labels[rows] == label) & (bucket.ids[rows] != anchor_id)
                best[anchor_id] = _best(np.append(ids, bucket.ids[rows[own]]), np.append(scores, found[own]), count)
        yield _rows("anchor_id positive_id positive_score", [(a, i, s) for a, (ids, scores) in best.items() for i, s in zip(ids, scores)])
    return run


def _find_negatives(anchors: list[tuple], count: int, low: int, high: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.empty(0, np.int64)
        best = {(a[0], p): (none, none) for a in anchors for p, _ in a[3]}
        for bucket in _buckets(batches):
            for anchor_id, label, vector, positives in anchors:
                floors = [max(low * s / 100, best[anchor_id, p][1][-1] if len(best[anchor_id, p][1]) == count else -math.inf)
                          for p, s in positives]
                if not floors:
                    continue
                rows, found = bucket.reaching(_fit(vector, bucket), min(floors))
                other = bucket.labels[rows] != label
                rows, found = bucket.ids[rows[other]], found[other]
                for (p, s), floor in zip(positives, floors, strict=True):
                    fits = (found >= floor) & (100 * found >= low * s) & (100 * found <= high * s)
                    if fits.any():
                        ids, scores = best[anchor_id, p]
                        best[anchor_id, p] = _best(np.append(ids, rows[fits]), np.append(scores, found[fits]), count)
        yield _rows("anchor_id positive_id negative_id negative_score",
                    [(a, p, i, s) for (a, p), (ids, scores) in best.items() for i, s in zip(ids, scores)])
    return run


def _rows(names: str, rows: list[tuple]) -> pa.RecordBatch:
    columns = np.array(rows, np.int64).reshape(len(rows), len(names.split())).T
    return pa.record_batch([pa.array(c) for c in columns], names.split())


def _top(found: DataFrame, groups: list[str], score: str, row: str, count: int) -> DataFrame:
    """The best rows of each group out of those that the tasks found, numbered in ``rank``."""
    order = Window.partitionBy(*groups).orderBy(F.desc(score), row)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                        positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) of each anchor.

    Vectors hold whole numbers and ids and labels are whole numbers too; scores
    are inner products, and equal scores are ordered by id.  A negative scores
    between ``low`` and ``high`` percent of its positive.  Rows with a missing id,
    label, vector or component, or with one that isn't finite, take no part.  Rows
    that repeat an id are one row, that with the smallest label and vector.
    Vectors of different widths are compared as if the shorter ended in zeros.
    """
    spark = rows.sparkSession
    vector = F.col(vector_col).cast("array<double>")
    whole = (F.size(vector) > 0) & F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) != math.inf), F.lit(False)))
    valid = (rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & whole)
             .select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), vector.alias("vector"),
                     F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
             .groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("id", "row.*"))
    valid = durable(valid)
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    by_length = valid.select("id", "label", "vector", length.alias("length")).repartitionByRange(F.desc("length"), "id")
    index = durable(by_length.sortWithinPartitions(F.desc("length"), "id").select("id", "label", "vector").mapInArrow(_pack, _BUCKETS))

    anchors = valid.where("anchor").select("id", "label", "vector")
    blocks = math.ceil(anchors.count() / BLOCK_ANCHORS)
    results = []
    for block in range(blocks):
        chosen = anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block)
        asked = [(r.id, r.label, np.array(r.vector)) for r in chosen.collect()]
        found = index.mapInArrow(_find_positives([(*a, []) for a in asked], positives), "anchor_id long, positive_id long, positive_score long")
        best = durable(_top(found, ["anchor_id"], "positive_score", "positive_id", positives).drop("rank"))
        own: dict[int, list] = {}
        for r in best.collect():
            own.setdefault(r.anchor_id, []).append((r.positive_id, r.positive_score))
        found = index.mapInArrow(_find_negatives([(*a, own.get(a[0], [])) for a in asked], negatives, low, high),
                                 "anchor_id long, positive_id long, negative_id long, negative_score long")
        hardest = _top(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
        results.append(durable(hardest.join(best, ["anchor_id", "positive_id"])
                               .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")))
    empty = spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    return reduce(DataFrame.unionByName, results) if results else empty
