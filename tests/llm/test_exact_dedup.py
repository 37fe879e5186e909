"""Exact duplicates against a comparison of whole texts, on made-up rows."""

import hashlib
import random
import re

from xxhash import xxh3_128_digest

from commerce_marts.llm.exact_dedup import MAX_CHUNK, chunks, collision_free_seed, exact_duplicate_groups, normalized


def _texts():
    rng = random.Random(4)
    long = " ".join(rng.choice(["river", "stone", "ünder", "a"]) + str(rng.randrange(99)) for _ in range(60_000))
    texts = [None, "", " ", "\n\t", "one two", "one  two", "one two", " one two", long, long.replace(" ", "\n "), long[:-1], "x" * 200_000, "x" * 200_001]
    return texts + [f"text {rng.randrange(20)} " * rng.choice([1, 90]) for _ in range(80)]


def _brute_force(rows):
    plain = [re.sub("[\x20\x09-\x0D]+", " ", text or "") for _, text in rows]
    groups = {}
    for (doc, _), text in zip(rows, plain):
        groups.setdefault(text, []).append(doc)
    found = []
    for (doc, _), text in zip(rows, plain):
        keep = min((d for d in groups[text] if d is not None), default=None)
        found.append((doc, keep, len(groups[text]), doc == keep, hashlib.sha256(text.encode()).hexdigest()))
    return sorted(found, key=str)


def test_groups_equal_a_comparison_of_whole_texts(spark):
    rows = list(enumerate(_texts())) + [(None, "one two"), (None, "no id"), (4, "one two")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, recipe string, keep_id int").repartition(5)
    assert sorted(map(tuple, exact_duplicate_groups(docs).collect()), key=str) == _brute_force(rows)
    assert exact_duplicate_groups(docs.limit(0)).count() == 0


def test_clashing_identifiers_are_made_anew(spark):
    first = {}
    for text in map("short text {}".format, range(1000)):
        other = first.setdefault(xxh3_128_digest(text.encode(), 0)[:1], text)
        if other != text:
            break
    rows = list(enumerate([text, other, text, "third", other]))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert collision_free_seed(docs, id_bytes=1) > 0
    assert sorted(map(tuple, exact_duplicate_groups(docs, id_bytes=1).collect()), key=str) == _brute_force(rows)


def test_chunks_follow_content():
    rng = random.Random(2)
    text = bytes(rng.choice(b"abcdefgh ") for _ in range(300_000))
    parts = chunks(text)
    assert b"".join(parts) == text and max(map(len, parts)) <= MAX_CHUNK
    moved = chunks(b"a few bytes more" + text)
    assert len(set(parts) - set(moved)) <= 2
    assert b"".join(chunks(b"x" * 300_000)) == b"x" * 300_000
    assert normalized(b"\x0b a\r\n b\x1c c ") == b" a b\x1c c "
