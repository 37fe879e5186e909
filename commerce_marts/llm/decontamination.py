"""Finds benchmark items that leaked into documents, copied or paraphrased.

Benchmark texts are cut into passages and their words weighted by TF-IDF, with
document frequencies from the whole corpus.  Overlapping windows of every
document are searched for passages by the share of a passage's own weight that
the window holds.  Other words in the window take nothing from that share, so
it depends neither on the corpus's size nor on what else the benchmark has.
A candidate is a leak if the item and the text
around the window share a long enough common subsequence of words, and the
text has the item's answer too: the answer column if there is one, else
the rarer half of the item's words.  Items of a few words must occur word for word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_marts.llm.texts import byte_slices, read_documents, send_small_batches, text_function

#: A window has room for a passage wherever it starts, and for words put between its own.
WINDOW_WORDS = 48
STRIDE_WORDS = 16
PASSAGE_WORDS = 24
#: Items with fewer words can't be told from chance when reworded, so only whole copies of them are leaks.
MIN_ITEM_WORDS = 8
MIN_PASSAGE_SHARE = 0.35
#: Words in a smaller share of the documents weigh no more, so that weights settle as a corpus grows.
RAREST_SHARE = 1e-4
MIN_COMMON_SHARE = 0.6
MIN_ANSWER_SHARE = 0.5
#: Benchmark text searched for in one reading of the documents; larger benchmarks are searched for in blocks.
BLOCK_BYTES = 512 << 10
#: Windows times passages compared at once.
_CELLS = 1 << 20
_MARKS = b".,;:!?\"'()[]"


def split_words(text: bytes) -> list[bytes]:
    return text.lower().translate(None, _MARKS).split()


def common_subsequence(a: list, b: list) -> int:
    """The length of the longest common subsequence, a row of the table as the bits of one number."""
    places: dict = {}
    for i, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << i
    row = full = (1 << len(a)) - 1
    for y in b:
        if match := row & places.get(y, 0):
            row = (row + match | row - match) & full
    return len(a) - row.bit_count()


@dataclass
class Searcher:
    """What a task needs to search documents for a block of items."""

    items: list[tuple[int, list[bytes], list[bytes]]]  # item id, words, words of the answer
    numbers: dict[bytes, int]                         # vocabulary of the items
    weights: np.ndarray = None                        # TF-IDF weight by number; the last is that of all other words
    owners: np.ndarray = None       # the item each passage is from
    sizes: np.ndarray = None        # squared weight of each passage
    least: np.ndarray = None        # the share of it that a window must hold
    holders: np.ndarray = None      # the passages that have a word, word after word
    shares: np.ndarray = None       # beside them, the word's share of the passage's squared weight
    firsts: np.ndarray = None       # where each word's passages begin; the last is their end

    def number(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.numbers.get, words, repeat(len(self.numbers))), np.int64, len(words))

    def add_passages(self) -> None:
        """Cuts every item into passages of about the same length."""
        cut = [(i, part) for i, (_, words, _) in enumerate(self.items)
               for part in np.array_split(self.number(words), -(-len(words) // PASSAGE_WORDS))]
        words = [np.unique(part) for _, part in cut]
        column = np.repeat(np.arange(len(cut)), list(map(len, words)))
        row = np.concatenate(words)
        squares = self.weights[row].astype(np.float64) ** 2
        self.owners = np.array([i for i, _ in cut])
        self.sizes = np.bincount(column, squares)
        self.least = np.array([MIN_PASSAGE_SHARE if len(self.items[i][1]) >= MIN_ITEM_WORDS else 0.999 for i in self.owners])
        order = np.argsort(row, kind="stable")
        self.holders, self.shares = column[order], (squares / self.sizes[column])[order]
        self.firsts = np.searchsorted(row[order], np.arange(len(self.numbers) + 1))

    def candidates(self, numbers: np.ndarray) -> list[tuple[int, int, float]]:
        """(window start, index of the item, cosine) over a run of word numbers; -1 stands between texts."""
        starts = np.arange(0, max(len(numbers) - WINDOW_WORDS, 0) + 1, STRIDE_WORDS)
        total = np.concatenate([[0], np.cumsum(np.where(numbers >= 0, self.weights[numbers].astype(np.float64) ** 2, 0))])
        total = total[np.minimum(starts + WINDOW_WORDS, len(numbers))] - total[starts]
        padded = np.concatenate([numbers, np.full(WINDOW_WORDS, -1)])
        found, step = [], max(1, _CELLS // len(self.sizes))
        for at in range(0, len(starts), step):
            rows = np.sort(padded[starts[at:at + step, None] + np.arange(WINDOW_WORDS)], axis=1)
            once = (rows >= 0) & (rows < len(self.numbers))
            once[:, 1:] &= rows[:, 1:] != rows[:, :-1]
            window, word = np.nonzero(once)[0], rows[once]
            times = self.firsts[word + 1] - self.firsts[word]
            entry = np.arange(times.sum()) + np.repeat(self.firsts[word] - np.cumsum(times) + times, times)
            cells = np.repeat(window * len(self.sizes), times) + self.holders[entry]
            shares = np.bincount(cells, self.shares[entry], len(rows) * len(self.sizes))
            enough = np.flatnonzero(shares.reshape(len(rows), -1) >= self.least)
            windows, passages = np.divmod(enough, len(self.sizes))
            cosines = shares[enough] * np.sqrt(self.sizes[passages] / total[at + windows])
            found += zip(starts[at + windows].tolist(), self.owners[passages].tolist(), cosines.tolist(), strict=True)
        return found

    def search(self, texts: list[bytes]) -> list[list[dict]]:
        """The leaks of each text: item_id, the best cosine and the share of the item's words in common."""
        words = list(map(split_words, texts))
        # Each text starts on the stride's grid, with a window's length free on both sides, so its windows
        # are the same whatever texts lie beside it, and none reaches into two texts.
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        steps = -(-(sizes + WINDOW_WORDS) // STRIDE_WORDS)
        firsts = (np.cumsum(steps) - steps - (-WINDOW_WORDS // STRIDE_WORDS)) * STRIDE_WORDS
        numbers = np.full(int(firsts[-1] + steps[-1] * STRIDE_WORDS), -1)
        numbers[np.repeat(firsts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())] = self.number(list(chain.from_iterable(words)))
        spots: dict[tuple[int, int], list[tuple[int, float]]] = {}
        for start, item, cosine in self.candidates(numbers):
            t = int(np.searchsorted(firsts + sizes, start, side="right"))
            spots.setdefault((t, item), []).append((start - int(firsts[t]), cosine))
        leaks: list[list[dict]] = [[] for _ in texts]
        for (t, item), places in sorted(spots.items()):
            item_id, item_words, answer = self.items[item]
            best = 0.0
            for start, _ in places:
                around = words[t][max(0, start - len(item_words)):max(0, start + WINDOW_WORDS + len(item_words))]
                if len(item_words) < MIN_ITEM_WORDS:
                    share = float(any(around[i:i + len(item_words)] == item_words for i in range(len(around))))
                else:
                    share = common_subsequence(item_words, around) / len(item_words)
                if share > best and sum(w in set(around) for w in answer) >= MIN_ANSWER_SHARE * len(answer):
                    best = share
            if best >= MIN_COMMON_SHARE:
                leaks[t].append({"item_id": item_id, "cosine": max(c for _, c in places), "common_share": best})
        return leaks


def document_frequencies(docs: DataFrame, numbers: dict[bytes, int], text_col: str) -> tuple[np.ndarray, int]:
    """In how many documents each word of the vocabulary occurs, and the number of documents."""
    send_small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        found, rows = np.zeros(len(known) + 1, np.int64), 0
        for batch in batches:
            for texts in byte_slices(batch.column(0)):
                rows += len(texts)
                for text in texts:
                    found[list(set(map(known.get, split_words(text), repeat(len(known)))))] += 1
        found[-1] = rows
        seen = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(found[seen])], names=["word", "n"])

    table = docs.select(F.col(text_col).cast("binary")).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(len(numbers) + 1, np.int64)
    out[table["word"].to_numpy(np.int64)] = table["n"].to_numpy(np.int64)
    return out[:-1], int(out[-1])


def word_weights(found: np.ndarray, documents: int) -> np.ndarray:
    """The weights of words found in so many documents, and last that of a word found in none."""
    return np.log((documents + 1) / (np.append(found, 0) + 0.5)).clip(0.01, -np.log(RAREST_SHARE)).astype(np.float32)


def _build(docs: DataFrame, rows: list[tuple], text_col: str) -> Searcher | None:
    items = [(item_id, words, split_words(answer.encode()) if answer else []) for item_id, text, answer in rows
             if (words := split_words((text or "").encode()))]
    if not items:
        return None
    vocabulary = sorted({w for _, words, _ in items for w in words})
    searcher = Searcher(items, {w: i for i, w in enumerate(vocabulary)})
    found, documents = document_frequencies(docs, searcher.numbers, text_col)
    searcher.weights = word_weights(found, documents)
    for i, (item_id, words, answer) in enumerate(items):
        if not answer:  # the rarer half of its words
            rarest = sorted(set(words), key=lambda w: (-searcher.weights[searcher.numbers[w]], w))
            items[i] = (item_id, words, rarest[:(len(rarest) + 1) // 2])
    searcher.add_passages()
    return searcher


def mark_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", output: str = "leaks",
               item_col: str = "item_id", item_text_col: str = "text", answer_col: str | None = None) -> DataFrame:
    """Adds to every row an array of the benchmark items in its text: item_id, cosine and common_share.

    Item ids are whole numbers.  Missing and empty texts have no leaks; an empty
    benchmark marks nothing.  Repeated rows are marked alike, and an item that
    the benchmark repeats is listed as often.
    """
    answer = F.col(answer_col) if answer_col else F.lit(None).cast("string")
    items = benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).alias("text"), answer.alias("answer"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES)
    schema = "found array<struct<item_id:bigint,cosine:double,common_share:double>>"
    columns = []
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        if searcher := _build(docs, [tuple(r) for r in part.orderBy("item", "text").collect()], text_col):
            shared = docs.sparkSession.sparkContext.broadcast(searcher)
            find = text_function(lambda texts, shared=shared: [shared.value.search(texts)], schema)
            columns.append(find(F.col(text_col))["found"])
    none = F.array().cast("array<struct<item_id:bigint,cosine:double,common_share:double>>")
    return docs.withColumn(output, F.concat(*columns) if columns else none)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows whose texts hold no benchmark item, with their own columns."""
    return mark_leaks(docs, benchmark, text_col, "_leaks").where(F.size("_leaks") == 0).drop("_leaks")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold which benchmark items, copied or paraphrased?"""
    docs = read_documents(spark, folder).select("doc_id", "text")
    marked = mark_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return marked.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")
