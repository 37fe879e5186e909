"""Aligns the tokens of two tokenizers and counts how often each pair of tokens overlaps.

``A`` is a byte-level BPE vocabulary of the tokenizers library, ``B`` a
sentencepiece model.  Both encode a text with a space before it.  Neither joins
symbols over a single space between two other characters, so a text is cut
there and each different piece is encoded and aligned once per worker.
Encoding takes most of the time, so texts are encoded once: what later steps
need is stored, in slices of many texts.

Tokens are linked where their byte ranges overlap.  The corpus-wide counts of
linked pairs are gathered in three steps.  Each task counts its own pairs.  The
different pairs get a minimal perfect hash function, which numbers them without
gaps.  The tasks' counts are then added up as plain vectors indexed by that
number, first within groups of tasks and then over the groups.  At last each
link of the stored slices looks up its pair: the function gives the place, and
the pair stored there confirms it.
"""

from __future__ import annotations

import functools
import math
import os
import re
from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_marts.llm.perfect_hash import PerfectHash
from commerce_marts.llm.texts import byte_slices, read_documents, send_small_batches
from commerce_marts.session import durable

#: Characters of different pieces that a worker remembers between slices of texts.
REMEMBERED_CHARACTERS = 5 << 20
#: Pairs in one part of the table, and parts that a worker holds at once. More parts take more passes over the stored slices.
PART_PAIRS = 1 << 18
PASS_PARTS = 32
#: Vectors added up by one task.
FAN_IN = 8
#: A pair is written as one number: the id of A times this, plus the id of B.
_B_IDS = 1 << 20


def _byte_values() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary: printable Latin-1 stands for itself, the rest for U+0100 onwards."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Slice(NamedTuple):
    """What is kept of some texts: the measures of each, and the linked pairs of their different pieces."""

    sizes: np.ndarray  # tokens of A, tokens of B, groups and links of each text
    digests: list[str]  # of each text's groups
    n_pieces: np.ndarray  # pieces of each text
    pieces: np.ndarray  # the texts' pieces by number, one text after the other
    n_links: np.ndarray  # links of each different piece
    pairs: np.ndarray  # the linked pairs, one piece after the other


def _sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The sums of consecutive rows, of as many at a time as ``lengths`` says."""
    running = np.concatenate([np.zeros((1, values.shape[1]), np.int64), np.cumsum(values, axis=0)])
    return np.diff(running[np.cumsum(np.append(0, lengths))], axis=0)


class Aligner:
    """The different pieces of text seen by this worker, with their tokens and links."""

    def __init__(self, file_a: str, file_b: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(file_a)
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        self.b = SentencePieceProcessor(model_file=file_b)
        values = _byte_values()
        pieces = list(map(self.b.id_to_piece, range(self.b.vocab_size())))
        if any("▁" in p.lstrip("▁") for p in pieces):
            raise ValueError(f"{file_b} has tokens that go on after a space, so texts can't be cut at spaces")
        own_a = {i: bytes(map(values.get, t)) for t, i in self.a.get_vocab(with_added_tokens=False).items() if all(c in values for c in t)}
        self.bytes_a = [own_a.get(i, b"") for i in range(self.a.get_vocab_size() + 1)]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.length_a, self.length_b = np.array(list(map(len, self.bytes_a))), np.array(list(map(len, self.bytes_b)))
        # Ids in writing: each id of A with a comma, then with a bar after it; each id of B with a comma, then with a semicolon.
        self.written = [b"%d%c" % (i, mark) for size, marks in ((len(self.bytes_a), b",|"), (len(self.bytes_b), b",;")) for mark in marks for i in range(size)]
        self.written_size = np.array(list(map(len, self.written)))
        self.forget()

    def forget(self) -> None:
        self.places: dict[str, int] = {}
        self.groups: list[bytes] = []
        self.misspelt: set[int] = set()  # places of pieces that their tokens don't spell
        self.sizes = np.empty((0, 4), np.int64)  # tokens of A, tokens of B, groups and links of each piece
        self.pairs = np.empty(0, np.int64)  # the linked pairs of all pieces, one piece after the other
        self.uses = np.empty(0, np.int64)  # how many texts' slices had each piece
        self.remembered = 0

    def forget_rare(self) -> None:
        """Forgets the pieces met once, which are most of them; all, if that isn't enough."""
        often = self.uses > 1
        names = [p for p, kept in zip(self.places, often.tolist(), strict=True) if kept]
        if 2 * sum(map(len, names)) > REMEMBERED_CHARACTERS:
            self.forget()
            return
        number = np.cumsum(often) - 1
        self.pairs = self.pairs[np.repeat(often, self.sizes[:, 3])]
        self.sizes, self.uses = self.sizes[often], np.zeros(len(names), np.int64)
        self.groups = [self.groups[p] for p in np.flatnonzero(often).tolist()]
        self.misspelt = {int(number[p]) for p in self.misspelt if often[p]}
        self.places = dict(zip(names, range(len(names)), strict=True))
        self.remembered = sum(map(len, names))

    def learn(self, pieces: set[str]) -> None:
        """Encodes and aligns the pieces that are new."""
        new = [p for p in pieces if p not in self.places]
        for at in range(0, len(new), 20_000):
            part = new[at:at + 20_000]
            a = [e.ids for e in self.a.encode_batch_fast([" " + p for p in part], add_special_tokens=False)]
            b = self.b.encode(part, num_threads=1)
            for place in self._misspelt(part, a, b):
                self.misspelt.add(len(self.groups) + place)
                a[place], b[place] = [], []
            self.places.update(zip(part, range(len(self.groups), len(self.groups) + len(part)), strict=True))
            sizes, pairs, groups = self._align(a, b)
            self.groups += groups
            self.sizes = np.concatenate([self.sizes, sizes])
            self.pairs = np.concatenate([self.pairs, pairs])
            self.remembered += sum(map(len, part))

    def _misspelt(self, pieces: list[str], a: list[list[int]], b: list[list[int]]) -> list[int]:
        """Positions of the pieces that their tokens don't spell byte for byte."""
        def spelt(spelling: list[bytes], tokens: list[list[int]]) -> list[bytes]:
            return [b"".join(map(spelling.__getitem__, own)) for own in tokens]

        return [i for i, (piece, *spellings) in enumerate(zip(pieces, spelt(self.bytes_a, a), spelt(self.bytes_b, b), strict=True))
                if spellings != [(" " + piece).encode()] * 2]

    def _align(self, a: list[list[int]], b: list[list[int]]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """Sizes, linked pairs and written groups of pieces with these tokens, all computed along one line of bytes."""
        n_a, n_b = np.array(list(map(len, a))), np.array(list(map(len, b)))
        a, b = np.fromiter(chain.from_iterable(a), np.int64), np.fromiter(chain.from_iterable(b), np.int64)
        end_a, end_b = np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b])
        # Between two neighbouring ends lies exactly one token of each side: a link.
        ends, both = np.union1d(end_a, end_b), np.intersect1d(end_a, end_b, assume_unique=True)
        pairs = a[np.searchsorted(end_a, ends)] * _B_IDS + b[np.searchsorted(end_b, ends)]
        piece_ends = np.append(0, end_a)[np.cumsum(n_a)]
        n_groups, n_links = (np.diff(np.searchsorted(e, piece_ends, side="right"), prepend=0) for e in (both, ends))

        group_a, group_b = np.searchsorted(both, end_a), np.searchsorted(both, end_b)
        last_a, last_b = np.isin(end_a, both, assume_unique=True), np.isin(end_b, both, assume_unique=True)
        written = np.append(a + last_a * len(self.bytes_a), 2 * len(self.bytes_a) + b + last_b * len(self.bytes_b))
        written = written[np.argsort(np.append(2 * group_a, 2 * group_b + 1), kind="stable")]
        text = b"".join(map(self.written.__getitem__, written.tolist()))
        cuts = np.append(0, np.cumsum(self.written_size[written]))[np.cumsum(np.append(0, n_a + n_b))].tolist()
        groups = [text[start:end - 1] if end > start else b"" for start, end in pairwise(cuts)]
        return np.stack([n_a, n_b, n_groups, n_links], axis=1), pairs, groups

    def places_of(self, texts: list[bytes]) -> list[list[int]]:
        """The places of each text's pieces; none for a text that its tokens don't spell."""
        if self.remembered > REMEMBERED_CHARACTERS:
            self.forget_rare()
        cut = [pieces(t.decode("utf-8", "replace")) for t in texts]
        used = set().union(*cut)
        self.learn(used)
        self.uses = np.append(self.uses, np.zeros(len(self.groups) - len(self.uses), np.int64))
        self.uses[np.fromiter(map(self.places.__getitem__, used), np.int64, len(used))] += 1
        found = [list(map(self.places.__getitem__, p)) for p in cut]
        return [p if self.misspelt.isdisjoint(p) else [] for p in found] if self.misspelt else found

    def slice_of(self, texts: list[bytes]) -> Slice:
        places = self.places_of(texts)
        n_pieces = np.fromiter(map(len, places), np.int64, len(places))
        flat = np.fromiter(chain.from_iterable(places), np.int64, n_pieces.sum())
        digests = [sha256(b";".join([self.groups[p] for p in own])).hexdigest() if own else "" for own in places]
        used = np.bincount(flat, minlength=len(self.groups)) > 0
        return Slice(_sums(self.sizes[flat], n_pieces), digests, n_pieces, (np.cumsum(used) - 1)[flat],
                     self.sizes[used, 3], self.pairs[np.repeat(used, self.sizes[:, 3])])


_ODD_SPACE = re.compile(r"\A\s|\s\s|\s\Z")
_JOINT = re.compile(r"(?<=\S) (?=\S)")


def pieces(text: str) -> list[str]:
    """The text cut at single spaces between two other characters, without those spaces."""
    if not text:
        return []
    return _JOINT.split(text) if _ODD_SPACE.search(text) else text.split(" ")


@functools.cache
def _aligner(file_a: str, file_b: str) -> Aligner:
    return Aligner(file_a, file_b)


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys in order, each with the sum of its counts."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[starts], np.add.reduceat(counts, starts)


_SLICE = "sizes binary, digests array<string>, n_pieces binary, pieces binary, n_links binary, pairs binary"


def _store_slices(file_a: str, file_b: str) -> Callable:
    """The texts in slices, one row each, with the ids of their rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(file_a, file_b)
        for batch in batches:
            done = 0
            for texts in filter(None, byte_slices(batch.column(1))):
                own = aligner.slice_of(texts)
                ids = pa.ListArray.from_arrays([0, len(texts)], batch.column(0).slice(done, len(texts)))
                done += len(texts)
                numbers = [pa.array([n.tobytes()]) for n in (own.sizes, own.n_pieces, own.pieces.astype(np.int32), own.n_links, own.pairs)]
                yield pa.record_batch([ids, numbers[0], pa.array([own.digests], pa.list_(pa.string())), *numbers[1:]],
                                      ["ids", *Slice._fields])
            # A worker lives on after its task; it shouldn't hold on to the buffers of earlier batches.
            pa.default_memory_pool().release_unused()
    return run


def _stored_slices(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, Slice]]:
    for row in range(batch.num_rows):
        ids, sizes, digests, n_pieces, pieces, n_links, pairs = (column[row] for column in batch.columns)
        n_pieces, n_links, pairs = (np.frombuffer(v.as_buffer(), np.int64) for v in (n_pieces, n_links, pairs))
        yield ids.values, Slice(np.frombuffer(sizes.as_buffer(), np.int64).reshape(-1, 4), digests.values, n_pieces,
                                np.frombuffer(pieces.as_buffer(), np.int32), n_links, pairs)


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The linked pairs of a task's texts and how many links have them."""
    keys, counts = np.empty(0, np.int64), np.empty(0, np.int64)
    for batch in batches:
        for _, own in _stored_slices(batch):
            times = np.repeat(np.bincount(own.pieces, minlength=len(own.n_links)), own.n_links)
            keys, counts = _summed(np.append(keys, own.pairs), np.append(counts, times))
            if len(keys) > PART_PAIRS * PASS_PARTS:
                yield pa.record_batch([keys, counts], ["pair", "n"])
                keys, counts = keys[:0], counts[:0]
    yield pa.record_batch([keys, counts], ["pair", "n"])


def _number_pairs(part: tuple, table: pa.Table) -> pa.Table:
    """The perfect hash function of one part of the table, and the part's pairs in the order of their numbers."""
    pairs = table["pair"].to_numpy()
    function = PerfectHash.build(pairs)
    numbered = np.empty_like(pairs)
    numbered[function.number(pairs)] = pairs
    return pa.table({"part": [part[0].as_py()], "function": [function.to_bytes()], "pairs": [numbered.tobytes()]})


def _count_vectors(functions: dict[int, bytes], parts: int) -> Callable:
    """A task's counts as one vector for each part of the table."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = {part: PerfectHash.from_bytes(f) for part, f in functions.items()}
        vectors = {part: np.zeros(len(h), np.int64) for part, h in hashes.items()}
        for batch in batches:
            pairs, counts = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            part_of = pairs % parts
            for part in np.unique(part_of).tolist():
                own = part_of == part
                np.add.at(vectors[part], hashes[part].number(pairs[own]), counts[own])
        node = TaskContext.get().partitionId()
        for part, vector in vectors.items():
            yield pa.record_batch([pa.array([part]), pa.array([node]), pa.array([vector.tobytes()])], ["part", "node", "counts"])
    return run


def _add_vectors(table: pa.Table) -> pa.Table:
    total = functools.reduce(np.add, (np.frombuffer(v.as_py(), np.int64) for v in table["counts"]))
    return pa.table({"part": table["part"][:1], "node": table["node"][:1], "counts": [total.tobytes()]})


def pair_counts(slices: DataFrame) -> DataFrame:
    """How many links of the corpus have each pair, as a table in parts: (part, function, pairs, counts).

    A pair belongs to the part of its remainder by the number of parts.  The
    binary columns are the part's perfect hash function, its pairs and their
    counts, both as 64-bit integers in the order of the function's numbers.
    """
    counted = durable(slices.mapInArrow(_count_pairs, "pair long, n long"))
    different = durable(counted.select("pair").distinct())
    n_pairs = different.count()
    parts = math.ceil(n_pairs / PART_PAIRS) | 1  # odd, so that the remainder depends on both ids
    part = F.pmod("pair", F.lit(parts)).alias("part")
    numbered = durable(different.groupBy(part).applyInArrow(_number_pairs, "part long, function binary, pairs binary"))
    # As many vectors as hold no more counters together than there are counts.
    tasks = max(1, counted.count() // max(1, n_pairs))
    summed = []
    for first in range(0, parts, PASS_PARTS):
        within = F.col("part").between(first, first + PASS_PARTS - 1)
        functions = {r.part: bytes(r.function) for r in numbered.where(within).select("part", "function").collect()}
        vectors = (counted.where(F.pmod("pair", F.lit(parts)).between(first, first + PASS_PARTS - 1)).coalesce(tasks)
                   .mapInArrow(_count_vectors(functions, parts), "part long, node long, counts binary"))
        nodes = tasks
        while nodes > 1:
            nodes = math.ceil(nodes / FAN_IN)
            vectors = (vectors.withColumn("node", F.floor(F.col("node") / FAN_IN)).groupBy("part", "node")
                       .applyInArrow(_add_vectors, "part long, node long, counts binary"))
        summed.append(durable(vectors.select("part", "counts")))
    return durable(numbered.join(functools.reduce(DataFrame.unionByName, summed), "part"))


def _best_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pairs, counts in zip(batch.column(0), batch.column(1), strict=True):
            best = np.zeros(_B_IDS, np.int64)
            np.maximum.at(best, np.frombuffer(pairs.as_py(), np.int64) % _B_IDS, np.frombuffer(counts.as_py(), np.int64))
            seen = np.flatnonzero(best)
            yield pa.record_batch([seen, best[seen]], ["b", "n"])


class PairLookup:
    """Measures of texts by some parts of the table of pair counts.  Stored slices need no aligner."""

    def __init__(self, aligner: Aligner | None, table: dict[int, tuple[bytes, bytes, bytes]], parts: int, best: np.ndarray):
        self.aligner, self.parts, self.best = aligner, parts, best
        self.table = {p: (PerfectHash.from_bytes(f), np.frombuffer(k, np.int64), np.frombuffer(c, np.int64)) for p, (f, k, c) in table.items()}

    def counts(self, pairs: np.ndarray) -> np.ndarray:
        """The count of each pair, 0 for one that these parts don't hold."""
        found, part_of = np.zeros(len(pairs), np.int64), pairs % self.parts
        for part, (function, keys, counts) in self.table.items():
            own = np.flatnonzero(part_of == part)
            number = function.number(pairs[own])
            found[own] = np.where(keys[number] == pairs[own], counts[number], 0)
        return found

    def measures(self, texts: list[bytes]) -> list:
        return self.measures_of(self.aligner.slice_of(texts))

    def measures_of(self, own: Slice) -> list:
        """For each text: tokens of A and of B, groups, links, best links, sum of counts, and the digest of its groups."""
        counts = self.counts(own.pairs)
        best = (counts > 0) & (counts == self.best[own.pairs % _B_IDS])
        scored = _sums(np.stack([best, counts], axis=1), own.n_links)
        return [*own.sizes.T, *_sums(scored[own.pieces], own.n_pieces).T, own.digests]


_MEASURES = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def _measure_slices(shared: Broadcast, parts: int, names: list[str]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, best = shared.value
        lookup = PairLookup(None, table, parts, best)
        for batch in batches:
            for ids, own in _stored_slices(batch):
                yield pa.record_batch([ids, *map(pa.array, lookup.measures_of(own))], names)
    return run


def align_texts(docs: DataFrame, file_a: str, file_b: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, tokens, groups, links and what the corpus says about the links.

    ``n_a`` and ``n_b`` count tokens; ``n_groups`` the smallest runs of bytes that
    both tokenizers cut out; ``n_links`` the overlapping pairs.  ``count_sum`` adds
    up how many links of the corpus have the same pair as each link, and ``n_best``
    counts the links whose pair is the most frequent one of its token of B.
    ``groups_sha256`` is the digest of the groups, written ``a1,a2|b1;a3|b2,b3``.

    Missing and empty texts, and texts that either tokenizer's tokens don't spell
    byte for byte, have no tokens: zeros and an empty digest.  Repeated rows are
    counted row by row.  Other columns of ``docs`` are left out.
    """
    spark = docs.sparkSession
    send_small_batches(spark)
    id_type = docs.select(id_col).schema[0].dataType.simpleString()
    slices = durable(docs.select(id_col, text_col).mapInArrow(_store_slices(file_a, file_b), f"ids array<{id_type}>, {_SLICE}"))
    table = pair_counts(slices)
    parts = table.count()
    best = np.zeros(_B_IDS, np.int64)
    for row in table.select("pairs", "counts").mapInArrow(_best_counts, "b long, n long").groupBy("b").agg(F.max("n").alias("n")).collect():
        best[row.b] = row.n
    names = [id_col, *(measure.split()[0] for measure in _MEASURES.split(", "))]
    results = []
    for first in range(0, max(parts, 1), PASS_PARTS):
        rows = table.where(F.col("part").between(first, first + PASS_PARTS - 1)).collect()
        shared = spark.sparkContext.broadcast(({r.part: (bytes(r.function), bytes(r.pairs), bytes(r.counts)) for r in rows}, best))
        results.append(slices.mapInArrow(_measure_slices(shared, parts, names), f"`{id_col}` {id_type}, {_MEASURES}"))
    if len(results) == 1:
        return results[0]
    # Each pass knows some of the counts.  Rows of equal id and digest are copies, so each has the same share of the sums.
    exact = [id_col, "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    passes = functools.reduce(DataFrame.unionByName, [r.withColumn("first", F.lit(i == 0)) for i, r in enumerate(results)])
    copies = F.count(F.when(F.col("first"), 1))
    return (passes.groupBy(*exact).agg(*[(F.sum(c) / copies).cast("long").alias(c) for c in ("n_best", "count_sum")], copies.alias("copies"))
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select(id_col, "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"))


def document_token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How do the tokens of two vocabularies correspond in every document?"""
    vocabularies = os.environ["TOKENIZER_DIR"]
    return align_texts(read_documents(spark, folder), os.path.join(vocabularies, "byte_bpe_50k.json"), os.path.join(vocabularies, "piece_bpe_32k.model"))
