"""Language-model scores from a probabilistic suffix tree over words.

A text is read as its lower-case words and an end.  A state of the tree is a
context: no word, the word before, or the two words before.  A context is kept
if it was seen at least ``MIN_CONTEXT`` times and if what follows it differs from
what its longest kept suffix predicts by a likelihood-ratio test, so the tree
grows with the corpus.  A word's
probability comes from the longest kept suffix of what precedes it, smoothed
towards the shorter suffixes and at last towards word frequencies.

Words are told apart by ``CLASSES`` numbers, drawn by a hash, so that two words
of context and the next word fill a 64-bit number.  The tree predicts the
number, and frequencies tell how likely the word is among those that share it.

The tree is never held in one place.  All contexts that end with the same word
are a branch.  Every position of every text goes to its branch in one shuffle;
the task that grows the branch scores these positions at once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain, compress, repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from commerce_marts.llm.texts import byte_slices, read_documents, send_small_batches
from commerce_marts.session import durable

_BITS = 21
CLASSES = 1 << _BITS
MIN_CONTEXT = 2
#: Words that hold this share of the corpus go to all tasks; the results don't depend on it.
MIN_WORD_SHARE = 1e-6
_END = b"\n"
#: The numbers of what stands before a text, and of its end.
_BEFORE, _LAST = 0, 1
_SLICE_BYTES = 4 << 20
#: Text bytes for each group of branches, and the smallest number of groups.
_GROUP_BYTES = 24 << 20
_MIN_GROUPS = 32


class Numbers(dict):
    """The number of a word, remembered."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 500_000:
            self.clear()
        self[word] = number = crc32(word) % (CLASSES - 2) + 2
        return number


_numbers = Numbers()


def _pack(numbers: np.ndarray) -> bytes:
    """Numbers as compressed bytes, all first bytes before all second ones; sorted numbers shrink to a fraction."""
    planes = np.ascontiguousarray(numbers).view(np.uint8).reshape(len(numbers), numbers.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpack(data: bytes, kind: type) -> np.ndarray:
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def grams(words: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Each word and end of the texts behind its context, in one number, and the text that it is in.

    The word before comes first, then the one before that, then the word itself.
    """
    numbers = np.fromiter(chain.from_iterable(chain((_BEFORE, _BEFORE), map(_numbers.__getitem__, w), (_LAST,)) for w in words), np.uint64)
    own = np.flatnonzero(numbers != _BEFORE)
    bits = np.uint64(_BITS)
    codes = (numbers[own - 1] << bits | numbers[own - 2]) << bits | numbers[own]
    return codes, np.repeat(np.arange(len(words), dtype=np.uint32), [len(w) + 1 for w in words])


def _extend(contexts: np.ndarray, n: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Probabilities after one more word of context, where that context is kept.

    Equal contexts stand together, each with the counts of what follows it and
    the probabilities after the shorter context.
    """
    first = np.flatnonzero(np.append(True, contexts[1:] != contexts[:-1]))
    sizes = np.diff(np.append(first, len(contexts)))
    totals, kinds = np.add.reduceat(n, first), np.add.reduceat((n > 0).astype(np.int64), first)
    # Twice the gain in log-likelihood is chi-squared for a context that adds nothing.
    gain = 2 * np.add.reduceat(n * np.log(np.maximum(n, 1) / np.repeat(np.maximum(totals, 1), sizes) / shorter), first)
    kept = np.repeat((totals >= MIN_CONTEXT) & (gain > kinds + 4 * np.sqrt(2 * kinds)), sizes)
    totals, kinds = np.repeat(totals, sizes), np.repeat(kinds, sizes)
    return np.where(kept, (n + kinds * shorter) / np.maximum(totals + kinds, 1), shorter)


def branch_gains(codes: np.ndarray, n: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
    """How much likelier than by frequency alone each gram's last word is, as log10.

    ``codes`` are all different grams of whole branches, sorted, and ``n`` how often each was learned.
    """
    bits, last = np.uint64(_BITS), np.uint64(CLASSES - 1)
    plain = frequencies[(codes & last).astype(np.int64)].astype(np.float64)
    pairs, at, place = np.unique(codes >> bits + bits << bits | codes & last, return_index=True, return_inverse=True)
    one = _extend(pairs >> bits, np.bincount(place, n, len(pairs)), plain[at])
    two = _extend(codes >> bits, n, one[place])
    return np.log10(two / plain)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in byte_slices(batch.column(0), _SLICE_BYTES):
            counts: Counter[bytes] = Counter({_END: len(texts)} if texts else {})
            for text in texts:
                counts.update(text.lower().split())
            yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"])


def class_frequencies(words: DataFrame, total: int, different: int) -> np.ndarray:
    """The share of each number in the corpus, with 0.1 added for each word and 0.1 for all unknown ones."""
    number = F.when(F.col("word") == F.lit(_END), _LAST).otherwise(F.crc32("word") % (CLASSES - 2) + 2).cast("int")
    table = words.groupBy(number.alias("number")).agg((F.sum("n") + 0.1 * F.count(F.lit(1))).cast("float").alias("weight")).toArrow()
    weights = np.full(CLASSES, 0.1 / CLASSES)
    weights[table["number"].to_numpy()] += table["weight"].to_numpy()
    return (weights / (total + 0.1 * (different + 1))).astype(np.float32)


def context_gains(tagged: DataFrame, frequencies: np.ndarray, groups: int) -> DataFrame:
    """(tag, gain): what contexts add to the log10 probability of each text, in parts that are to be summed.

    ``tagged`` has a tag, the text in bytes and whether it is learned from; tags rise by one within a partition.
    """
    shared = tagged.sparkSession.sparkContext.broadcast(frequencies)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in byte_slices(batch.column(1), _SLICE_BYTES):
                if not texts:
                    continue
                tag = batch.column(0)[done].as_py()
                learned = batch.column(2).slice(done, len(texts)).to_numpy(zero_copy_only=False)
                done += len(texts)
                codes, owners = grams([t.lower().split() for t in texts])
                order = np.argsort(codes)
                codes, owners = codes[order], (owners << np.uint32(1) | learned[owners])[order]
                # Numbers are drawn by a hash, so equal ranges of them hold about equally many branches.
                of = (codes >> np.uint64(2 * _BITS)) * np.uint64(groups) >> np.uint64(_BITS)
                parts, first = np.unique(of, return_index=True)
                cuts = list(map(slice, first, [*first[1:], len(codes)]))
                yield pa.RecordBatch.from_arrays([pa.array(parts.astype(np.int64)), pa.array([tag] * len(cuts), pa.int64()),
                                                  *(pa.array([_pack(x[c]) for c in cuts], pa.binary()) for x in (codes, owners))],
                                                 names=["part", "tag", "codes", "owners"])

    def score(table: pa.Table) -> pa.Table:
        owners = [_unpack(data, np.uint32) for data in table["owners"].to_pylist()]
        distinct, place = np.unique(np.concatenate([_unpack(data, np.uint64) for data in table["codes"].to_pylist()]), return_inverse=True)
        n = np.bincount(place, np.concatenate(owners) & np.uint32(1), len(distinct))
        gains = branch_gains(distinct, n, shared.value)[place]
        tags, sums, done = [], [], 0
        for tag, of in zip(table["tag"].to_pylist(), owners, strict=True):
            texts = of >> np.uint32(1)
            present = np.flatnonzero(np.bincount(texts))
            tags.append(tag + present)
            sums.append(np.bincount(texts, gains[done:done + len(of)])[present])
            done += len(of)
        return pa.table({"tag": np.concatenate(tags), "gain": np.concatenate(sums)})

    return (tagged.mapInArrow(deal, "part long, tag long, codes binary, owners binary").groupBy("part")
            .applyInArrow(score, "tag long, gain double"))


def score_texts(docs: DataFrame, learn_from: Column, text_col: str = "text", output: str = "likelihood", stored: bool = False) -> DataFrame:
    """The other columns of every row and a struct of n_tokens, n_known, train_tokens, base_score and score.

    ``learn_from`` says which rows the counts and the tree are learned from.
    ``base_score`` is the log10 probability under word frequencies with 0.1
    added to each count, ``score`` that under the suffix tree; both give all
    unknown words together the share of a word counted 0.1 times.  A missing text
    or one without words has its end only.  Repeated rows each count and get
    the same score.  With nothing to learn from, the scores are equal.

    The rows are read several times and must come in the same order each time.
    Say ``stored`` if they are read straight from files; else they are stored first.
    """
    spark = docs.sparkSession
    send_small_batches(spark)
    learned = F.coalesce(learn_from, F.lit(False))
    others = [c for c in docs.columns if c not in (text_col, output)]
    carried = [f"carried_{i}" for i in range(len(others))]
    source = docs.select(F.col(text_col).cast("binary").alias("text"), learned.alias("learned"), *[F.col(c).alias(name) for c, name in zip(others, carried, strict=True)])
    source = source if stored else durable(source)
    words = durable(source.where("learned").select("text").mapInArrow(_count_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")))
    total, different = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    below = np.log10(total + 0.1 * (different + 1))
    frequent = words.where(F.col("n") >= MIN_WORD_SHARE * total).toArrow()
    log_of = dict(zip(frequent["word"].to_pylist(), (np.log10(frequent["n"].to_numpy() + 0.1) - below).tolist(), strict=True))
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tagged = source.withColumn("tag", F.monotonically_increasing_id())
    gains = context_gains(tagged.select("tag", "text", "learned"), class_frequencies(words, total, different), max(size // _GROUP_BYTES, _MIN_GROUPS))
    shared = spark.sparkContext.broadcast(log_of)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each text, under a key that is no word, then one for each of its rare words."""
        log_of = shared.value
        for batch in batches:
            done = 0
            for texts in byte_slices(batch.column(1), _SLICE_BYTES):
                if not texts:
                    continue
                rest_of_row = [c.slice(done, len(texts)) for c in batch.columns[2:]]
                tags = batch.column(0).slice(done, len(texts)).to_pylist()
                done += len(texts)
                rows = [(tag, b" %d" % tag, 0) for tag in tags]
                sizes, known, base = [], [], []
                for tag, text in zip(tags, texts, strict=True):
                    w = [*text.lower().split(), _END]
                    logs = np.fromiter(map(log_of.get, w, repeat(np.nan)), np.float64, len(w))
                    rare = np.isnan(logs)
                    sizes.append(len(w))
                    known.append(len(w) - int(rare.sum()))
                    base.append(float(logs[~rare].sum()))
                    rows += [(tag, word, n) for word, n in Counter(compress(w, rare)).items()]
                keys, names, numbers = zip(*rows, strict=True)
                rest = len(rows) - len(texts)
                columns = [pa.array(sizes, pa.int64()), pa.array(known, pa.int64()), pa.array(base, pa.float64()), *rest_of_row]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, pa.int64()), pa.array(names, pa.binary()), pa.array(numbers, pa.int64()),
                     *[pa.concat_arrays([c, pa.nulls(rest, c.type)]) for c in columns]], names=names_out)

    types = [f"{name} {source.schema[name].dataType.simpleString()}" for name in carried]
    returns = ", ".join(["tag long, word binary, times long, n_tokens long, n_known long, base double", *types])
    names_out = [f.name for f in to_arrow_type(StructType.fromDDL(returns))]
    parts = tagged.select("tag", "text", *carried).mapInArrow(run, returns)
    rare = words.where(F.col("n") < MIN_WORD_SHARE * total)
    c = F.coalesce("n", F.lit(0))
    by_text = (parts.join(rare, "word", "left")
               .withColumn("known", F.coalesce("n_known", F.lit(0)) + F.when(c > 0, F.col("times")).otherwise(0))
               .withColumn("base", F.coalesce("base", F.lit(0.0)) + F.col("times") * (F.log10(c + 0.1) - float(below)))
               .drop("word", "times", "n", "n_known").unionByName(gains, allowMissingColumns=True))
    scored = by_text.groupBy("tag").agg(
        F.struct(F.max("n_tokens").alias("n_tokens"), F.sum("known").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
                 F.sum("base").alias("base_score"), (F.sum("base") + F.sum("gain")).alias("score")).alias("likelihood"),
        *[F.first(name, ignorenulls=True).alias(name) for name in carried])
    return scored.select(*[F.col(name).alias(c) for name, c in zip(carried, others, strict=True)], F.col("likelihood").alias(output))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely is each document under a language model learned from nine tenths of them?"""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))
    docs = read_documents(spark, folder).select("doc_id", "text", held_out.alias("held_out"))
    return score_texts(docs, ~F.col("held_out"), stored=True).select("doc_id", "held_out", "likelihood.*")
