"""Token counts, encodings and decodings against the tokenizer library."""

import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from commerce_marts.llm.bpe import add_encoding_digests, codec, decode_texts, encode_texts
from commerce_marts.llm.token_counts import PieceLengths, add_token_counts

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# Made up for the test: special strings, marks, odd spaces and letters with special lower-case forms.
ODD = ["", " \n\t ", "<|endoftext|>", "a<|endoftext|>b <|startoftext|>", "<|endof text|>", "é ́e", "ΑΣ ΟΔΟΣ Σ", "İstanbul",
       "it's we'll 12a34 '' ...!!", "a\x1cb\x1d!\x1e!", "x y z　!　!", "日本語 한국어 ไทย", "\x00\x7f a\x7fb", "🙂👍🏽 ﬁ ß ẞ", "ab" * 3000]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(FILE)


def _random_texts(n):
    rng = random.Random(5)
    ranges = [(0x20, 0x7F)] * 4 + [(0, 0x250), (0x300, 0x370), (0x370, 0x530), (0x2000, 0x2070), (0x3000, 0x3100), (0x1F300, 0x1F700)]
    return ["".join(chr(rng.randint(*rng.choice(ranges))) for _ in range(rng.randint(1, 60))) for _ in range(n)]


def test_codec_equals_library(library):
    for text in ODD + _random_texts(3000):
        expected = library.encode(text, add_special_tokens=False).ids
        assert codec(FILE).encode(text) == expected, repr(text)
        assert codec(FILE).decode(expected) == library.decode(expected, skip_special_tokens=False)


def test_piecewise_results_equal_whole_texts(library):
    texts = ODD + _random_texts(3000)
    raw = [t.encode() for t in texts]
    expected = [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert PieceLengths(FILE).count(raw) == list(map(len, expected))
    counts, ids, decoded = codec(FILE).digests(raw)
    assert counts == list(map(len, expected))
    assert ids == [hashlib.sha256(" ".join(map(str, e)).encode()).hexdigest() for e in expected]
    assert decoded == [hashlib.sha256(library.decode(e, skip_special_tokens=False).encode()).hexdigest() for e in expected]


def test_columns_over_rows_with_nulls_repeats_and_clashing_names(spark, library):
    rows = [(1, "The cat", "x"), (1, "The cat", "x"), (None, None, None), (2, "", "y"), (3, "word " * 2049, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    counted = add_token_counts(docs, FILE).select("doc_id", "tokens.*").collect()
    assert sorted((r[0] or 0, *r[1:]) for r in counted) == [
        (0, 0, 0, False), (1, 7, 2, False), (1, 7, 2, False), (2, 0, 0, False), (3, 10245, 2049, True)]
    encoded = add_encoding_digests(docs, FILE).select("doc_id", "encoded.n_tokens").collect()
    assert sorted(r[1] for r in encoded) == [0, 0, 2, 2, 2049]
    ids = encode_texts(docs, FILE).where("doc_id = 1").first()["token_ids"]
    assert ids == library.encode("The cat", add_special_tokens=False).ids
    assert add_token_counts(docs.limit(0), FILE).count() == 0
    assert add_encoding_digests(docs.limit(0), FILE).count() == 0


def test_token_ids_are_decoded_on_spark(spark):
    texts = ["The river walks, under 7 bright stones.", "", None]
    docs = encode_texts(spark.createDataFrame([(t,) for t in texts], "text string"), FILE).drop("text")
    expected = [codec(FILE).decode(codec(FILE).encode(t or "")) for t in texts]
    assert sorted(r["text"] for r in decode_texts(docs, FILE).collect()) == sorted(expected)
    assert decode_texts(spark.createDataFrame([(None,)], "token_ids array<int>"), FILE).first()["text"] is None
