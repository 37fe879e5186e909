"""A quality classifier on random-indexing word vectors.

A short word stands for itself, a longer one for its shape (``Xx,`` for
``Berlin,``), a word that repeats the one before for repetition.  Each of
these terms has a fixed sparse random index vector; a term's word vector is
the sum of the index vectors of its neighbours in the whole corpus.  A text is
the mean of its words' vectors.  A network of two layers turns that into a
score, and a temperature fitted on rows kept from training calibrates it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_marts.llm.texts import byte_slices, read_documents, send_small_batches, text_function
from commerce_marts.session import durable

TERMS = 1 << 13
DIMENSIONS = 64
#: Non-zero entries of an index vector.
INDEX_ENTRIES = 4
SHORT_WORD = 4
#: The network is fitted to this many labelled rows at most, drawn by a hash of their ids.
MAX_TRAINING_ROWS = 50_000
HIDDEN = 32
_REPEATED = crc32(b"=") % TERMS
_CLASSES = bytes(0x58 if 0x41 <= b <= 0x5A else 0x78 if 0x61 <= b <= 0x7A or b >= 0x80 else 0x30 if 0x30 <= b <= 0x39 else b
                 for b in range(256))
_RUNS = re.compile(rb"(.)\1+", re.DOTALL)


class Terms(dict):
    """The term number of a word, remembered."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 500_000:
            self.clear()
        form = word if len(word) <= SHORT_WORD and word.isalpha() else _RUNS.sub(rb"\1\1", word.translate(_CLASSES))[:16]
        self[word] = term = crc32(form) % TERMS
        return term


_terms = Terms()


def term_numbers(text: bytes) -> np.ndarray:
    words = text.split()
    terms = np.fromiter(map(_terms.__getitem__, words), np.int64, len(words))
    if len(words) > 1:
        again = np.fromiter(map(bytes.__eq__, words[1:], words), bool, len(words) - 1)
        terms[1:][again] = _REPEATED
    return terms


def _count_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in byte_slices(batch.column(0)):
            pairs = [terms[:-1] * TERMS + terms[1:] for terms in map(term_numbers, texts) if len(terms) > 1]
            place, codes = pd.factorize(np.concatenate(pairs) if pairs else np.zeros(0, np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(codes, pa.int64()), pa.array(np.bincount(place, minlength=len(codes)), pa.int64())],
                                             names=["pair", "n"])


def word_vectors(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """A unit vector for each term, from its neighbours in all texts; zero for terms that never occur."""
    send_small_batches(docs.sparkSession)
    pairs = (docs.select(F.col(text_col).cast("binary")).mapInArrow(_count_neighbours, "pair long, n long")
             .groupBy("pair").agg(F.sum("n").alias("n")))
    left, right = F.shiftright("pair", TERMS.bit_length() - 1), F.col("pair").bitwiseAND(TERMS - 1)
    sides = F.explode(F.array(F.struct(left.alias("term"), right.alias("neighbour"), F.lit("after").alias("side")),
                              F.struct(right.alias("term"), left.alias("neighbour"), F.lit("before").alias("side")))).alias("x")
    entry = F.explode(F.sequence(F.lit(1), F.lit(INDEX_ENTRIES))).alias("entry")
    drawn = F.xxhash64("neighbour", "side", "entry")
    sums = (pairs.select("n", sides).select("n", "x.*").select("n", "term", "neighbour", "side", entry)
            .groupBy("term", F.pmod(drawn, F.lit(DIMENSIONS)).alias("dimension"))
            .agg(F.sum(F.col("n") * (1 - 2 * F.shiftrightunsigned(drawn, 63))).alias("value")).toPandas())
    vectors = np.zeros((TERMS, DIMENSIONS))
    vectors[sums["term"].to_numpy(np.int64), sums["dimension"].to_numpy(np.int64)] = sums["value"]
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)).astype(np.float32)


def pool_texts(docs: DataFrame, vectors: np.ndarray, text_col: str = "text", output: str = "pooled") -> DataFrame:
    """Adds the mean word vector of every text; zeros where there are no words."""
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    def pool(texts: list[bytes]) -> list[list[np.ndarray]]:
        rows = []
        for text in texts:
            terms, times = np.unique(term_numbers(text), return_counts=True)
            rows.append(times.astype(np.float32) @ shared.value[terms] / max(times.sum(), 1))
        return [rows]

    return docs.withColumn(output, text_function(pool, "mean array<float>")(F.col(text_col))["mean"])


class Network:
    """Two layers fitted by gradient steps, with a temperature on the output."""

    def __init__(self, x: np.ndarray, y: np.ndarray, steps: int = 3000, rate: float = 0.01, decay: float = 1e-4, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.mean, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-6
        self.weights = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]
        self.temperature = 1.0
        kept = rng.random(len(x)) < 0.2  # for the temperature
        if kept.all() or not kept.any():
            kept[:] = False
        inputs, labels = (x[~kept] - self.mean) / self.scale, y[~kept]
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in self.weights]
        for step in range(1, steps + 1):
            rows = rng.integers(0, len(inputs), 256)
            part = inputs[rows]
            first, bias, second, _ = self.weights
            hidden = np.tanh(part @ first + bias)
            error = (1 / (1 + np.exp(-np.clip(hidden @ second + self.weights[3], -60, 60))) - labels[rows]) / len(rows)
            back = np.outer(error, second) * (1 - hidden ** 2)
            slopes = [part.T @ back + decay * first, back.sum(axis=0), hidden.T @ error + decay * second, error.sum(keepdims=True)]
            for weight, slope, (m, v) in zip(self.weights, slopes, moments, strict=True):
                m += 0.1 * (slope - m)
                v += 0.001 * (slope ** 2 - v)
                weight -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
        if kept.any():
            logits, labels = self.logits(x[kept]), y[kept]
            loss = lambda t: np.logaddexp(0, np.where(labels == 1, -logits, logits) / t).mean()
            self.temperature = float(min(np.geomspace(0.25, 16, 200), key=loss))

    def logits(self, x: np.ndarray) -> np.ndarray:
        first, bias, second, last = self.weights
        return np.tanh((x - self.mean) / self.scale @ first + bias) @ second + last

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -60, 60)))


def score_quality(docs: DataFrame, labels: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality") -> DataFrame:
    """(id, score, predicted) for every row; the score is the calibrated probability of label 1.

    Only labelled rows that ``learn_from`` holds for are learned from; word
    vectors come from all texts.  Labels never enter a row's score directly.
    Missing and empty texts get the score of a text without words.  Without
    labels of both kinds every score is the share of label 1, or one half.
    """
    source = docs.select(F.col(id_col), F.col(text_col))
    pooled = durable(pool_texts(source, word_vectors(source, text_col), text_col).select(id_col, "pooled"))
    known = labels.where(learn_from & F.col(label_col).isNotNull()).select(F.col(id_col), F.col(label_col).alias("_label"))
    sample = (known.join(pooled, id_col).orderBy(F.xxhash64(id_col), "_label", "pooled").limit(MAX_TRAINING_ROWS).toPandas())
    y = sample["_label"].to_numpy(np.float64)
    if 0 < y.sum() < len(y):
        model = Network(np.stack(sample["pooled"].to_numpy()).astype(np.float64), y)
    else:
        model = None
    share = float(y.mean()) if len(y) else 0.5

    def predict(vectors: pa.Array) -> pa.Array:
        if model is None or not len(vectors):
            return pa.array(np.full(len(vectors), share))
        return pa.array(model.probabilities(vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, DIMENSIONS).astype(np.float64)))

    score = F.arrow_udf(predict, "double")(F.col("pooled"))
    return (pooled.select(id_col, score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely is each document to be of good quality, judged from labelled examples?"""
    remainder = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    scored = score_quality(read_documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"), remainder != 1)
    return scored.select("doc_id", F.coalesce(remainder == 1, F.lit(False)).alias("held_out"), "score", "predicted")
