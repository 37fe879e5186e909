"""Byte-pair encoding and decoding of whole texts from a public vocabulary file.

Handles tokenizer files whose text is normalised (canonical composition,
lower case), cut into words by a pattern, written in byte symbols with a mark
on the last symbol of a word, and merged by rank.

A word's symbols form a doubly linked list.  Neighbours that can merge wait
in a priority queue by rank, then position.  A merge changes its neighbours'
pairs; entries made stale by that are skipped when they surface.

White space never belongs to a token, so a text is encoded piece by piece
between white space, and a worker remembers the pieces it has met.
"""

from __future__ import annotations

import functools
import gc
import hashlib
import json
import os
import unicodedata
from array import array
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_marts.llm.texts import read_documents, send_small_batches, text_function

#: Pieces whose digests' parts, pieces whose ids, and words whose tokens, a worker remembers between slices.
REMEMBERED_DIGESTS = 400_000
REMEMBERED_PIECES = 60_000
REMEMBERED_WORDS = 60_000
_SLICE_BYTES = 1 << 20
_ID_BITS = 20
_POSITION_BITS = 32
_POSITION = (1 << _POSITION_BITS) - 1
_WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes, in
    order, get the characters from U+0100.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in own else next(others)) for b in range(256)]


class BytePairCodec:
    """Encodes texts to token ids and decodes ids, from a tokenizer's JSON file."""

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        kinds = [n["type"] for n in spec["normalizer"]["normalizers"]]
        split = spec["pre_tokenizer"]["pretokenizers"][0]
        if model["type"] != "BPE" or kinds != ["NFC", "Replace", "Lowercase"] or spec["decoder"] is not None or not split["invert"]:
            raise ValueError(f"{tokenizer_file} isn't a lower-case word vocabulary with byte symbols")
        ids: dict[str, int] = model["vocab"]
        end = model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in [*ids.items(), *self.special.items()]}
        self._id_texts = {i: str(i).encode() for i in self.tokens}
        self._token_texts = {i: t.encode() for i, t in self.tokens.items()}
        # By byte: the symbol inside a word, and at its end.
        self._inside = [ids[s] for s in byte_symbols()]
        self._last = [ids[s + end] for s in byte_symbols()]
        merges = [tuple(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
        self._ranks = {ids[left] << _ID_BITS | ids[right]: rank for rank, (left, right) in enumerate(merges)}
        self._merged = [ids[left + right] for left, right in merges]
        self._special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self._words = regex.compile(split["pattern"]["Regex"].replace(r"[^\s", f"[^{_WHITE_SPACE}"))
        self._pieces: dict[bytes, tuple[int, bytes, bytes]] = {}
        self._piece_ids: dict[bytes, bytes] = {}
        self._known_words: dict[bytes, list[int]] = {}

    def merge(self, word: bytes) -> list[int]:
        """The token ids of one word in lower case."""
        symbols = [*map(self._inside.__getitem__, word[:-1]), self._last[word[-1]]]
        size = len(symbols)
        rank_of = self._ranks.get
        # An entry is a rank and a position in one number, so the lowest rank comes first, then the leftmost.
        queue = [rank << _POSITION_BITS | i for i in range(size - 1)
                 if (rank := rank_of(symbols[i] << _ID_BITS | symbols[i + 1])) is not None]
        if not queue:
            return symbols
        heapify(queue)
        merged = self._merged
        after = [*range(1, size + 1)]
        before = [*range(-1, size - 1)]
        while queue:
            entry = heappop(queue)
            left = entry & _POSITION
            rank = entry >> _POSITION_BITS
            right = after[left]
            if right >= size or rank_of(symbols[left] << _ID_BITS | symbols[right]) != rank:
                continue  # stale: one of the two has merged since
            symbols[left] = new = merged[rank]
            symbols[right] = -1
            following = after[left] = after[right]
            if following < size:
                before[following] = left
                if (rank := rank_of(new << _ID_BITS | symbols[following])) is not None:
                    heappush(queue, rank << _POSITION_BITS | left)
            previous = before[left]
            if previous >= 0 and (rank := rank_of(symbols[previous] << _ID_BITS | new)) is not None:
                heappush(queue, rank << _POSITION_BITS | previous)
        return [s for s in symbols if s >= 0]

    def _encode_word(self, word: bytes) -> list[int]:
        known = self._known_words
        if (ids := known.get(word)) is None:
            if len(known) >= REMEMBERED_WORDS:
                known.clear()
            ids = known[word] = self.merge(word)
        return ids

    def _encode_plain(self, text: str) -> list[int]:
        if text.isascii():
            text = text.lower()
        else:  # letter by letter: no special form at a word's end
            text = "".join(map(str.lower, unicodedata.normalize("NFC", text)))
        return [i for word in self._words.findall(text) for i in self._encode_word(word.encode())]

    def _encode_piece(self, piece: bytes) -> list[int]:
        if piece.isalpha():  # A-Z and a-z only: one word
            return self._encode_word(piece.lower())
        return self.encode(piece.decode("utf-8", "replace"))

    def encode(self, text: str) -> list[int]:
        """The token ids of a text; strings of special tokens become those tokens."""
        if self._special_pattern is None or "<" not in text:
            return self._encode_plain(text)
        ids: list[int] = []
        for part in self._special_pattern.split(text):
            ids += [self.special[part]] if part in self.special else self._encode_plain(part)
        return ids

    def decode(self, ids: list[int]) -> str:
        """The vocabulary strings of the ids, one space between them."""
        return " ".join(map(self.tokens.__getitem__, ids))

    def encode_all(self, texts: list[bytes]) -> list[np.ndarray]:
        """The token ids of each text."""
        split = [text.split() for text in texts]
        used = set().union(*split)
        known = self._piece_ids
        for piece in used - known.keys():
            known[piece] = array("i", self._encode_piece(piece)).tobytes()
        encoded = [np.frombuffer(b"".join(map(known.__getitem__, pieces)), np.int32) for pieces in split]
        if len(known) > REMEMBERED_PIECES:
            self._piece_ids = {piece: known[piece] for piece in used}
        return encoded

    def digests(self, texts: list[bytes]) -> list[list]:
        """For each text: its number of tokens, and the SHA-256 of its ids and of its decoded text."""
        split = [text.split() for text in texts]
        used = set().union(*split)
        known = self._pieces
        gc.disable()  # the loop makes many small tuples and no cycles
        for piece in used - known.keys():
            ids = self._encode_piece(piece)
            known[piece] = (len(ids), b" ".join(map(self._id_texts.__getitem__, ids)),
                            b" ".join(map(self._token_texts.__getitem__, ids)))
        gc.enable()
        counts, id_digests, text_digests = [], [], []
        for pieces in split:
            found = [f for f in map(known.__getitem__, pieces) if f[0]]
            numbers, ids, decoded = zip(*found, strict=True) if found else ((), (), ())
            counts.append(sum(numbers))
            id_digests.append(hashlib.sha256(b" ".join(ids)).hexdigest())
            text_digests.append(hashlib.sha256(b" ".join(decoded)).hexdigest())
        if len(known) > REMEMBERED_DIGESTS:
            self._pieces = {piece: known[piece] for piece in used}
        return [counts, id_digests, text_digests]


@functools.cache
def codec(tokenizer_file: str) -> BytePairCodec:
    return BytePairCodec(tokenizer_file)


def encode_texts(docs: DataFrame, tokenizer_file: str, text_col: str = "text", output: str = "token_ids") -> DataFrame:
    """Adds the array of token ids of every text; missing and empty texts have an empty array."""
    run = text_function(lambda texts: [codec(tokenizer_file).encode_all(texts)], "ids array<int>",
                        _SLICE_BYTES)
    return docs.withColumn(output, run(F.col(text_col))["ids"])


def decode_texts(docs: DataFrame, tokenizer_file: str, ids_col: str = "token_ids", output: str = "text") -> DataFrame:
    """Adds the decoded text of every array of token ids; a missing array has no text."""
    send_small_batches(docs.sparkSession)

    def run(ids: pa.Array) -> pa.Array:
        decode = codec(tokenizer_file).decode
        return pa.array([None if i is None else decode(i) for i in ids.to_pylist()], pa.string())

    return docs.withColumn(output, F.arrow_udf(run, "string")(F.col(ids_col)))


def add_encoding_digests(docs: DataFrame, tokenizer_file: str, text_col: str = "text", output: str = "encoded") -> DataFrame:
    """Adds a struct of n_tokens, ids_sha256 and decoded_sha256 for every whole text.

    The digests let two encoders be compared over a corpus without storing it
    twice.  ``tokenizer_file`` must be readable on every executor.  Missing
    and empty texts have no tokens and the digests of the empty string.
    """
    run = text_function(lambda texts: codec(tokenizer_file).digests(texts),
                        "n_tokens long, ids_sha256 string, decoded_sha256 string", _SLICE_BYTES)
    return docs.withColumn(output, run(F.col(text_col)))


def document_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """What tokens does every document have, as digests of its ids and of their decoded text?"""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return (add_encoding_digests(read_documents(spark, folder).select("doc_id", "text"), vocabulary)
            .select("doc_id", "encoded.*"))
