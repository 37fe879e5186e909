"""Near duplicates by SimHash fingerprints.

A text's 64-bit fingerprint has a bit set where more than half of its
shingles' hashes have it.  Texts are linked when their fingerprints differ in
few bits, and links are followed to whole groups.

Fingerprints are cut into blocks.  If two of them differ in at most
``max_bits`` bits and there are ``max_bits + 2`` blocks, two blocks at least are
equal, so every close pair meets under some pair of blocks.  Fingerprints
are joined on those keys and their distance is verified.

A key shared by very many different fingerprints (a large family of near
copies) isn't paired off.  Its fingerprints are linked through their
neighbourhood instead: two fingerprints are ``max_bits`` = 2 apart or less exactly
if some value is within one bit of both.  Each one lists the 65 values
within one bit, and those that list the same value are linked in a star.
That finds the same groups with work in proportion to the fingerprints.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from commerce_marts.llm.texts import read_documents, text_function
from commerce_marts.operators.components import connected_components
from commerce_marts.session import durable

SHINGLE_WORDS = 3
MAX_BITS = 2
#: Keys with more fingerprints than this are linked through neighbourhoods.
PAIRED_PER_KEY = 64
_SEED = 42
_CHUNK = 1 << 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit fingerprint of a text; 0 for a text without words."""
    words = text.lower().split()  # bytes.lower() changes A-Z only
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        shingles = [joined]
    else:
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        starts = [0, *ends[:-shingle_words].tolist()]
        shingles = [joined[a:b] for a, b in zip(starts, (ends[shingle_words - 1:] - 1).tolist(), strict=True)]
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64, len(shingles)).view(np.uint8)
    set_bits = np.zeros(64, np.int64)
    for at in range(0, len(shingles), _CHUNK):
        part = hashes[8 * at:8 * (at + _CHUNK)].reshape(-1, 8)
        set_bits += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(shingles), bitorder="little").view(np.int64)[0])


def fingerprint_column(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    return text_function(lambda texts: [[fingerprint(t, shingle_words) for t in texts]], "value long")(text)["value"]


def _block_keys(value: Column, max_bits: int) -> Column:
    """The value with all but two blocks blanked, for each pair of blocks, tagged by the pair."""
    blocks = max_bits + 2
    edges = [64 * b // blocks for b in range(blocks + 1)]
    masks = [sum(1 << bit for bit in range(edges[b], edges[b + 1])) for b in range(blocks)]
    keys = []
    for tag, (a, b) in enumerate(combinations(range(blocks), 2)):
        mask = masks[a] | masks[b]
        keys.append(F.struct(F.lit(tag).alias("blocks"),
                             value.bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask)).alias("bits")))
    return F.array(*keys)


def close_pairs(values: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (src, dst) that connect all distinct ``value``s at most ``max_bits`` bits apart.

    Values under a crowded key are linked through a common member, so not
    every close pair is a row, but the connected groups are the same.
    """
    keyed = durable(values.select("value", F.explode(_block_keys(F.col("value"), max_bits)).alias("key")))
    sizes = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = durable(keyed.join(sizes, "key"))
    few = shared.where(F.col("n") <= PAIRED_PER_KEY).select("key", "value")
    pairs = (few.withColumnRenamed("value", "src").join(few.withColumnRenamed("value", "dst"), "key")
             .where((F.col("src") < F.col("dst")) & (F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= max_bits))
             .select("src", "dst"))
    crowded = shared.where(F.col("n") > PAIRED_PER_KEY).select("value").distinct()
    return pairs.unionByName(_neighbourhood_links(crowded, max_bits)).distinct()


def _neighbourhood_links(values: DataFrame, max_bits: int) -> DataFrame:
    if max_bits != 2:
        raise ValueError("neighbourhoods of one bit link values two bits apart; other distances aren't supported")
    flips = [F.lit(0).cast("long"), *[F.lit(1 << b if b < 63 else -(1 << 63)) for b in range(64)]]
    near = values.select("value", F.explode(F.array(*[F.col("value").bitwiseXOR(f) for f in flips])).alias("near"))
    hubs = near.groupBy("near").agg(F.min("value").alias("src"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return near.join(hubs, "near").where(F.col("value") != F.col("src")).select("src", F.col("value").alias("dst"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per row of ``docs``: its id, its ``fingerprint`` value and its ``component_id``.

    ``component_id`` is the smallest id reachable over links; it is NULL only
    where no row of the group has an id.  Texts without words have fingerprint
    0 and form a group.  Repeated rows keep one row each.
    """
    marked = durable(docs.select(F.col(id_col), fingerprint_column(F.col(text_col), shingle_words).alias("value")))
    values = durable(marked.groupBy("value").agg(F.min(id_col).alias("first_id")))
    links = durable(close_pairs(values, max_bits))
    ends = links.select(F.explode(F.array("src", "dst")).alias("id"))
    groups = connected_components(ends, links).select(F.col("id").alias("value"), "component")
    grouped = durable(values.join(groups, "value", "left")
                      .select("value", "first_id", F.coalesce("component", "value").alias("component")))
    first = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = grouped.join(first, "component").select("value", "component_id")
    return marked.join(labels, "value").select(id_col, F.col("value").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keeps one document of each group, that with the smallest id, with all its columns.

    Rows that repeat an id are one document and leave one row.  Documents
    without an id can't be told apart, so they all stay.
    """
    groups = near_duplicate_groups(docs, id_col, text_col)
    kept = groups.where(F.col(id_col) == F.col("component_id")).select(F.col(id_col).alias("_kept")).distinct()
    with_id = docs.join(kept, docs[id_col] == kept["_kept"], "left_semi").dropDuplicates([id_col])
    return with_id.unionByName(docs.where(F.col(id_col).isNull()))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents say nearly the same, and what is the first document of each group?"""
    groups = near_duplicate_groups(read_documents(spark, folder))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                         "component_id")
