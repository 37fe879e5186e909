"""Exact duplicates by content-defined chunks.

A text is cut where the bytes just before a position hash to a chosen value,
so the cuts depend on the content alone.  Each chunk gets a 128-bit
identifier, and a text becomes a recipe: the ordered list of its chunks'
identifiers.  Two texts are equal exactly if their recipes are, provided that
no two different chunks share an identifier.

That is verified, not assumed: the different chunks are brought together by
identifier once, and if two of them clash, all identifiers are made anew from
another seed.  After that only recipes move, at 16 bytes for about 2 KB of
text, however often texts are grouped or joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from commerce_marts.llm.texts import byte_slices, read_documents, send_small_batches, text_function
from commerce_marts.session import durable

ID_BYTES = 16
MIN_CHUNK = 256
MAX_CHUNK = 1 << 16
#: Groups with more than one row in this many are looked up without a shuffle.
LARGE_GROUPS = 1000
#: A position is a cut if the hash of the 8 bytes before it starts with this many zero bits: one in 2,048.
_CUT_BITS = 11
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def normalized(text: bytes) -> bytes:
    """The text with each run of ASCII white space replaced by one space."""
    words = text.split()
    if not words:
        return b" " if text else b""
    start = b" " if text[:1].isspace() else b""
    end = b" " if text[-1:].isspace() else b""
    return start + b" ".join(words) + end


def chunks(text: bytes) -> list[bytes]:
    """Consecutive pieces of the text of at most ``MAX_CHUNK`` bytes; none for an empty text."""
    size = len(text)
    if size <= MIN_CHUNK:
        return [text] if text else []
    windows = np.ndarray(size - 7, "<u8", text, strides=(1,))
    cuts = np.flatnonzero(windows * _MULTIPLIER >> np.uint64(64 - _CUT_BITS) == 0) + 8
    parts, start = [], 0
    for cut in [*cuts.tolist(), size]:
        while cut - start > MAX_CHUNK:
            parts.append(text[start:start + MAX_CHUNK])
            start += MAX_CHUNK
        if cut - start >= MIN_CHUNK or cut == size:
            parts.append(text[start:cut])
            start = cut
    return [p for p in parts if p]


def _identified_chunks(seed: int, id_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in byte_slices(batch.column(0)):
                parts = {p for text in texts for p in chunks(normalized(text))}
                ids = [xxh3_128_digest(p, seed)[:id_bytes] for p in parts]
                yield pa.record_batch([pa.array(ids, pa.binary()), pa.array(parts, pa.binary())], ["id", "chunk"])
    return run


def collision_free_seed(docs: DataFrame, text_col: str = "text", id_bytes: int = ID_BYTES) -> int:
    """The first seed under which all different chunks of the texts have different identifiers."""
    send_small_batches(docs.sparkSession)
    for seed in count():
        # Copies of a chunk meet on the map side, so a passage shared by very many texts moves once a task.
        different = docs.select(text_col).mapInArrow(_identified_chunks(seed, id_bytes), "id binary, chunk binary").distinct()
        if different.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").isEmpty():
            return seed


def exact_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", id_bytes: int = ID_BYTES) -> DataFrame:
    """One row per row of ``docs``: its id, keep_id, group_size, kept and text_sha256.

    Texts are equal if they differ in nothing but runs of ASCII white space; a
    missing text equals an empty one.  ``keep_id`` is the smallest id of the
    group, and ``kept`` marks the rows that have it: rows that repeat an id are
    one document, and all of them are marked.  Rows without an id are kept only
    where no row of their group has one.  Other columns of ``docs`` are left out.
    """
    seed = collision_free_seed(docs, text_col, id_bytes)

    def recipes(texts: list[bytes]) -> list[list]:
        plain = [normalized(t) for t in texts]
        return [[b"".join(xxh3_128_digest(c, seed)[:id_bytes] for c in chunks(t)) for t in plain],
                [sha256(t).hexdigest() for t in plain]]

    described = durable(docs.select(F.col(id_col).alias("id"), text_function(recipes, "recipe binary, digest string")(F.col(text_col)).alias("text"))
                        .select("id", "text.*"))
    groups = durable(described.groupBy("recipe").agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))
    # Fewer than LARGE_GROUPS groups can have more than that share of the rows, so they fit into every task.
    # The others are joined by their recipes, of which none has many rows.
    large = F.col("group_size") * LARGE_GROUPS > described.count()
    marked = described.join(F.broadcast(groups.where(large)), "recipe", "left")
    few = marked.where("group_size IS NULL").select("recipe", "id", "digest").join(groups.where(~large), "recipe")
    return marked.where("group_size IS NOT NULL").unionByName(few).select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"))


def document_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents have the same text but for white space, and which one of each group stays?"""
    return exact_duplicate_groups(read_documents(spark, folder))
