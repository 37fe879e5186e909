"""Text operators against brute force on small made-up tables with odd rows."""

import hashlib
import math
import random
import re
import time
from uuid import uuid4

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from commerce_marts.llm import decontamination, personal_data, quality_classifier, quality_rules, sharding, simhash, suffix_tree, warc
from commerce_marts.session import checkpoint_dir

WORDS = "the of and river stone cloud walks under bright seven garden paper morning over window silver long quiet road light".split()


def _prose(rng, n):
    """Words of which about a third are short, as in real prose."""
    return " ".join(rng.choice(["a", "in", "of", "to", "the"]) if rng.random() < 0.3
                    else rng.choice(WORDS) + rng.choice(["", "", "", "er", "ing", "s,", "."]) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Rows with nulls, empty texts, repeats, a long text and a column whose name clashes with results."""
    rng = random.Random(3)
    texts = [None, "", " \n ", "one", "Ünï cödé " * 9] + [_prose(rng, rng.randint(5, 200)) for _ in range(60)] + [_prose(rng, 30_000)]
    texts += [texts[10], texts[10], texts[11] + " extra", texts[10].upper()]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(12, texts[12], "x"), (None, None, None), (None, "some words here", "y")]
    return spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(3).cache()


def _fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_brute_force(docs):
    rows = [r for r in simhash.near_duplicate_groups(docs).collect() if r[0] is not None]
    texts = {r["doc_id"]: r["text"] for r in docs.collect() if r["doc_id"] is not None}
    prints = {i: _fingerprint(t) for i, t in texts.items()}
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2)
    assert len(rows) == len(texts) + 1
    assert {r[0]: (r[1] % 2 ** 64, r[2]) for r in rows} == {i: (prints[i], group[i]) for i in prints}


def test_crowded_keys_give_the_same_groups(spark, monkeypatch):
    rng = random.Random(1)
    values = {0, -1, -(1 << 63)}
    for _ in range(12):
        value = rng.getrandbits(64)
        for _ in range(12):
            values.add(value - (1 << 64) if value >> 63 else value)
            value ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
    table = spark.createDataFrame([(v,) for v in values], "value long")

    def groups():
        root = {v: v for v in values}
        find = lambda v: v if root[v] == v else find(root[v])
        for r in simhash.close_pairs(table).collect():
            root[find(r["src"])] = find(r["dst"])
        return {frozenset(v for v in values if find(v) == find(w)) for w in values}

    paired = groups()
    monkeypatch.setattr(simhash, "PAIRED_PER_KEY", 1)
    assert groups() == paired
    close = lambda a, b: ((a ^ b) % 2 ** 64).bit_count() <= 2
    assert all(any(a in g and b in g for g in paired) for a in values for b in values if close(a, b))


def test_one_document_of_each_group_stays(docs):
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert ids.count(12) == 1 and 10 in ids and ids.count(None) == 2
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0


def test_repeated_words_and_measures_equal_brute_force():
    rng = random.Random(2)
    for _ in range(300):
        words = [rng.choice([b"a", b"b", b"cc"]) for _ in range(rng.randint(0, 60))]
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        covered = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 8)}
        assert quality_rules.repeated_words(words) == len(covered)
    text = "Päris ist groß # $\nA line\n\n \nA line\nA line"
    assert quality_rules.measure(text.encode())[:5] == (11, 29, 2, 2, 0)


def test_rules_reject_junk_and_keep_prose(spark, docs):
    rng = random.Random(4)
    prose = [_prose(rng, 150) for _ in range(90)]
    # Made-up junk: symbols behind every word, a list of links, shouting.
    junk = [re.sub(r"(\S+)", r"\1###", _prose(rng, 150)) for _ in range(5)] + [" | ".join(["contactpages"] + [f"linkslisted{i}" for i in range(80)])]
    junk += [re.sub(r"(\S+)", r"\1!!", _prose(rng, 150)).upper() for _ in range(5)]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(prose + junk)], "doc_id long, text string")
    assert sorted(r[0] for r in quality_rules.keep_good_documents(table).select("doc_id").collect()) == list(range(90))
    assert quality_rules.keep_good_documents(docs.limit(0)).count() == 0
    judged = quality_rules.judge(quality_rules.measure_quality(docs))
    assert judged.count() == docs.count() and judged.where("text IS NULL AND quality.kept").count() == 0


def test_shards_balance_bytes_and_keep_equal_texts_together(docs):
    rows = sharding.shard_documents(docs, shards=4).collect()
    assert len(rows) == docs.count()
    by_text = {}
    for r in rows:
        by_text.setdefault((r["text_crc32"], r["size"]), set()).add(r["shard"])
    assert all(len(s) == 1 for s in by_text.values())
    for shard in range(4):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert sharding.shard_documents(docs.limit(0)).count() == 0


def test_differencing_is_tighter_than_dealing_in_order():
    rng = random.Random(6)
    sizes = sorted((rng.randint(1, 10 ** 6) for _ in range(2000)), reverse=True)
    sums = [0] * 24
    for size, shard in zip(sizes, sharding.difference(sizes, 24), strict=True):
        sums[shard] += size
    assert max(sums) - min(sums) < 100
    assert sharding.difference([], 3) == [] and sharding.difference([5], 3) == [0]
    assert sorted(sharding.difference([9, 1, 1], 3)) == [0, 1, 2]


def test_archives_return_what_was_written(spark):
    rng = random.Random(8)
    html = [None, "", "x" * 99, "x" * 99, "ü" * 50, "ü" * 50] + [f"<p>{_prose(rng, 300)}</p>" for _ in range(40)]
    html += [html[10]] * 3 + ["\r\n\r\n" + "\x00\r\n" * 60]
    rows = [(i, f"http://a.example/{i} x\r\ny", h, "z") for i, h in enumerate(html)] + [(None, None, html[10], "z"), (10, "u", html[10], "z")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    path = f"{checkpoint_dir(spark)}/{uuid4().hex}"
    warc.write_archives(pages, path)
    found = warc.read_archives(spark, path).collect()
    assert len(found) == len(rows)
    for r in found:
        full = (html[r["page_id"]] if r["page_id"] is not None else html[10]) or ""
        assert (r["payload_bytes"], r["payload_digest"]) == (len(full.encode()), hashlib.sha256(full.encode()).hexdigest())
        refers = {5: 4, 46: 10, 47: 10, 48: 10}.get(r["page_id"])
        assert (r["refers_to"], r["record_type"]) == (refers, "revisit" if refers is not None else "response")
        assert bytes(r["payload"]) == (b"" if refers is not None else full.encode())
    archive = next(bytes(r["content"]) for r in spark.read.format("binaryFile").load(path).collect() if r["length"] > 2000)
    assert int.from_bytes(archive[:4], "little") == warc.DICTIONARY_MAGIC
    with pytest.raises(ValueError):
        list(warc.read_frames(archive[:-20]))
    record = next(warc.read_frames(archive))
    with pytest.raises(ValueError):
        warc.parse_record(record[:-5] + record[-4:])
    warc.write_archives(pages.limit(0), path + "-none")
    assert warc.read_archives(spark, path + "-none").count() == 0


PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def _passes(kind, value):
    digits = re.sub("[^0-9]", "", value)
    weighed = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return {"email": True, "ip": all(int(p) <= 255 for p in value.split(".")) if kind == "ip" else True,
            "card": 16 <= len(digits) <= 19 and sum(w - 9 * (w > 9) for w in weighed) % 10 == 0, "phone": 8 <= len(digits) <= 15}[kind]


def test_personal_data_equals_plain_patterns(spark):
    rng = random.Random(9)
    # Made-up addresses, numbers and near misses.
    parts = ["a@b.co", "x.y@mail.example.com_z@q.org", "@", "a@b", "1.2.3.4", "1.2.3.4.5.6.7.8", "256.1.1.1", "0001.2.3.4", "4111 1111 1111 1111",
             "4111-1111-1111-1112", "+1 (555) 010-9999", "+12", "+1 2 3 4 5 6 7 8)", " ", " ", "é🙂", "7", "-", ".", "word", "\n", "9" * 40]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 14))) for _ in range(400)] + [None, "", "a" * 50_000, "1" * 50_000]
    located = personal_data.locate(spark.createDataFrame([(t, "x") for t in texts], "text string, spans string"))
    for row in located.collect():
        expected = [(kind, m.start(), m.end()) for kind, p in PLAIN.items() if len(row["text"] or "") < 10_000
                    for m in re.finditer(p, row["text"] or "") if _passes(kind, m[0])]
        assert [(s["kind"], s["start"], s["end"]) for s in row["_base"]] == expected, row["text"]


def test_texts_with_many_matches_are_masked_whole(spark):
    # Made-up addresses and codes, some of them overlapping, over more than one block and chunk.
    many = 10_000
    text = "é🙂 " + "".join(f"u{i}@b.co, AB-{i:06d}\n" for i in range(many))
    started = time.monotonic()
    row = personal_data.locate(spark.createDataFrame([(text,)], "text string")).select(F.size("_base"), F.size("_unknown")).first()
    masked = personal_data.mask_personal_data(spark.createDataFrame([(text,)], "text string")).first()["text"]
    assert tuple(row) == (many, many)
    assert re.sub(r"AB-[0-9]{6}|\[ID\]", "code", masked) == "é🙂 " + "[EMAIL], code\n" * many
    assert time.monotonic() - started < 120


def test_spans_apart_from_others_equal_a_plain_comparison(spark):
    rng = random.Random(4)
    def spans(n, most):
        return [("id", a, a + rng.randint(1, most), "", "") for a in sorted(rng.sample(range(3000), n))]
    rows = [(spans(rng.randint(0, 400), 9), spans(rng.randint(0, 60), 40)) for _ in range(30)]
    kind = f"array<{personal_data._SPAN}>"
    found = spark.createDataFrame(rows, f"a {kind}, b {kind}").select("a", "b", personal_data._apart(F.col("a"), F.col("b")).alias("c"))
    for a, b, c in found.collect():
        assert sorted(c) == sorted(x for x in a if not any(y["start"] < x["end"] and x["start"] < y["end"] for y in b))


def test_contexts_find_identifiers_of_unknown_format(spark):
    # Made-up contact lines: the words before known numbers also stand before member codes.
    texts = [f"please call reach me: +1 (555) 010-{1000 + i} today" for i in range(40)] + ["later reach me: QX-77-1234 soon", "item no: QX-99-1234 sold"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(99, None)], "doc_id long, text string")
    masked = {r["doc_id"]: r["text"] for r in personal_data.mask_personal_data(docs).collect()}
    assert masked[0] == "please call reach me: [PHONE] today"
    assert masked[40] == "later reach me: [ID] soon" and masked[41] == texts[41] and masked[99] is None
    assert personal_data.mask_personal_data(docs.limit(0)).count() == 0


def test_identifiers_with_long_letter_parts_are_located(spark):
    row = personal_data.locate(spark.createDataFrame([("see " + "x" * 50 + "-7 now",)], "text string")).first()
    assert [(s["start"], s["end"]) for s in row["_unknown"]] == [(4, 56)]


@pytest.mark.parametrize("frequent_keys", [1, 1000])
def test_accepted_patterns_reach_rare_and_frequent_rows(spark, monkeypatch, frequent_keys):
    monkeypatch.setattr(personal_data, "FREQUENT_KEYS", frequent_keys)
    texts = ["his code AB-123-X and", "other code AB-123-X", "his code CD-456-Y", "none", "his code EF-1-22 or other code QQ-1234"] * 3
    located = personal_data.locate(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    found = personal_data.add_spans(located, spark.createDataFrame([("his code",)], "pattern string"))
    assert [len(r["spans"]) for r in found.orderBy("doc_id").collect()] == [1, 0, 1, 0, 1] * 3


@pytest.mark.parametrize("shared_patterns", [0, 100])
def test_texts_are_shuffled_only_to_meet_many_patterns(spark, monkeypatch, shared_patterns):
    monkeypatch.setattr(personal_data, "FREQUENT_KEYS", 1)
    monkeypatch.setattr(personal_data, "SHARED_PATTERNS", shared_patterns)
    texts = ["his code AB-123-X and", "other code AB-123-X", "none", "his code EF-1-22 or other code QQ-1234"] * 3
    located = personal_data.locate(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        found = personal_data.add_spans(located, spark.createDataFrame([("his code",)], "pattern string"))
        assert ("Exchange hashpartitioning" in found._jdf.queryExecution().executedPlan().toString()) == (shared_patterns == 0)
        assert [len(r["spans"]) for r in found.sort("doc_id").collect()] == [1, 0, 0, 1] * 3
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_found_identifiers_bring_in_patterns_without_seeds(spark):
    # Made-up contact lines: codes that stand beside known numbers also stand behind other words.
    texts = [f"please reach me: +1 (555) 010-{1000 + i} today" for i in range(150)]
    texts += [f"{before} QX-77-{1000 + i} soon" for i in range(12) for before in ("reach me:", "member code")] + ["my member code ZY-12-9999 is new"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    masked = personal_data.mask_personal_data(docs)
    assert masked.columns == docs.columns
    assert {r["doc_id"]: r["text"] for r in masked.collect()}[len(texts) - 1] == "my member code [ID] is new"


def _plain_tree_scores(texts, learned):
    """n_tokens, n_known, train_tokens, base_score and score by dictionaries of words, context after context."""
    tokens = [[w.lower() for w in (t or "").split()] + ["\n"] for t in texts]
    follow = {}
    for sequence in (s for s, l in zip(tokens, learned) if l):
        for i, w in enumerate(sequence):
            before = ("", "", *sequence)[i:i + 2]
            for context in ((), before[1:], before):
                follow.setdefault(context, {}).setdefault(w, 0)
                follow[context][w] += 1
    counts = follow.get((), {})
    total = sum(counts.values())
    size = total + 0.1 * (len(counts) + 1)

    def after(context, w):
        if not context:
            return (counts.get(w, 0) + 0.1) / size
        shorter = after(context[1:], w)
        seen = follow.get(context, {})
        n, kinds = sum(seen.values()), len(seen)
        gain = 2 * sum(c * math.log(c / n / after(context[1:], x)) for x, c in seen.items())
        if n >= 2 and gain > kinds + 4 * math.sqrt(2 * kinds):
            return (seen.get(w, 0) + kinds * shorter) / (n + kinds)
        return shorter

    rows = []
    for s in tokens:
        logs = [math.log10(after(("", "", *s)[i:i + 2], w)) for i, w in enumerate(s)]
        rows.append((len(s), sum(w in counts for w in s), total, sum(math.log10(after((), w)) for w in s), sum(logs)))
    return rows


@pytest.mark.parametrize("word_share", [1e-6, 0.01, 1.0])
def test_tree_scores_equal_a_plain_tree(spark, monkeypatch, word_share):
    monkeypatch.setattr(suffix_tree, "MIN_WORD_SHARE", word_share)
    rng = random.Random(8)
    texts = [None, "", " \n ", "one", "Ünï cödé " * 9, "new words only"] + [_prose(rng, rng.randint(5, 60)) for _ in range(40)]
    texts += [texts[-1]] * 3 + ["out of the river and over the stone"] * 12
    learned = [i % 5 != 0 for i in range(len(texts))]
    table = spark.createDataFrame(list(zip(range(len(texts)), texts, learned, ["x"] * len(texts))), "doc_id long, text string, learned boolean, tag string")
    scored = suffix_tree.score_texts(table.repartition(3), F.col("learned"))
    assert scored.columns == ["doc_id", "learned", "tag", "likelihood"]
    got = [tuple(r) for r in scored.orderBy("doc_id").select("likelihood.*").collect()]
    want = _plain_tree_scores(texts, learned)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:3] == w[:3] and np.allclose(g[3:], w[3:], rtol=1e-4)


def test_tree_beats_word_frequencies_on_held_out_texts(spark):
    rng = random.Random(5)
    # Made-up texts in which a word's follower depends on the two words before it.
    def text():
        words = [rng.choice(WORDS), rng.choice(WORDS)]
        while len(words) < 80:
            words.append(WORDS[(WORDS.index(words[-1]) + WORDS.index(words[-2]) + rng.randint(0, 1)) % len(WORDS)])
        return " ".join(words)
    table = spark.createDataFrame([(i, text()) for i in range(300)], "doc_id long, text string")
    scored = suffix_tree.score_texts(table, F.col("doc_id") >= 50).where("doc_id < 50").select("likelihood.*").collect()
    # Of 20 words two can follow, so a token needs 0.3 instead of 1.3 digits.
    assert sum(r["score"] for r in scored) > 0.4 * sum(r["base_score"] for r in scored)


def test_tree_without_texts_or_without_any_to_learn_from(docs):
    assert suffix_tree.score_texts(docs.limit(0), F.lit(True)).count() == 0
    rows = suffix_tree.score_texts(docs, F.lit(None).cast("boolean")).select("likelihood.*").collect()
    assert len(rows) == docs.count() and all(r["score"] == r["base_score"] and r["train_tokens"] == 0 for r in rows)


def test_classifier_separates_held_out_texts(spark, docs):
    rng = random.Random(12)
    # Made-up good and bad texts.
    rows = [(i, _prose(rng, 80) if i % 2 else re.sub(r"(\S+)", r"\1$$$", _prose(rng, 80))) for i in range(400)] + [(None, None), (500, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id long, quality int")
    scored = quality_classifier.score_quality(table, labels, F.col("doc_id") < 300).collect()
    assert len(scored) == len(rows) and all(0 <= r["score"] <= 1 for r in scored)
    assert np.mean([r["predicted"] == r["doc_id"] % 2 for r in scored if r["doc_id"] is not None and 300 <= r["doc_id"] < 400]) > 0.95
    assert {r["score"] for r in quality_classifier.score_quality(docs, labels.limit(0), F.lit(True)).collect()} == {0.5}


def test_common_subsequence_equals_table():
    rng = random.Random(13)
    for _ in range(200):
        a, b = ([rng.choice("abcd") for _ in range(rng.randint(0, 20))] for _ in range(2))
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
        assert decontamination.common_subsequence(a, b) == table[-1, -1]


def test_leaks_are_found_copied_and_reworded(spark, docs):
    rng = random.Random(14)
    word = lambda: "".join(rng.choice(["ka", "lo", "mi", "ten", "ra", "sol"]) for _ in range(4))
    items = [" ".join(word() if rng.random() < 0.6 else rng.choice(WORDS) for _ in range(rng.randint(12, 60))) for _ in range(30)]
    reworded = [" ".join("changed" if i % 6 == 5 else w for i, w in enumerate(item.upper().split())) for item in items]
    texts = [f"{_prose(rng, 50)} {t} {_prose(rng, 40)}" for t in items + reworded] + [items[0], _prose(rng, 300), None, ""]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, t) for i, t in enumerate(items)] + [(None, None), (99, "too short")], "item_id long, text string")
    marked = {r["doc_id"]: [x["item_id"] for x in r["leaks"]] for r in decontamination.mark_leaks(table, benchmark).collect()}
    assert marked == {i: [i % 30] if i < 60 else [0] if i == 60 else [] for i in range(len(texts))}
    assert decontamination.drop_contaminated(docs, benchmark).count() == docs.count()
    assert decontamination.drop_contaminated(docs, benchmark.limit(0)).count() == docs.count()
    assert decontamination.drop_contaminated(docs.limit(0), benchmark).count() == 0


def test_leaks_of_a_text_do_not_depend_on_the_texts_beside_it():
    item = [b"w%d" % i for i in range(30)]
    searcher = decontamination.Searcher([(7, item, item[:5])], {w: i for i, w in enumerate(item)}, np.ones(31, np.float32))
    searcher.add_passages()
    text = b" ".join([b"before"] * 3 + item + [b"after"] * 11)
    alone = searcher.search([text])
    assert [leak["item_id"] for leak in alone[0]] == [7]
    for n in range(0, 40, 3):
        beside = b" ".join([b"other"] * n)
        assert searcher.search([beside, text, beside, b""]) == [[], alone[0], [], []]


def test_leaks_are_found_however_many_documents_there_are():
    rng = random.Random(15)
    # Made-up items of frequent and rare words, three tenths replaced, among words that no item has.
    items = [[b"w%d" % rng.randint(0, 400) for _ in range(30)] for _ in range(40)]
    numbers = {w: i for i, w in enumerate(sorted({w for item in items for w in item}))}
    common = np.array([rng.choice([0.3, 0.05, 0.01]) for _ in numbers])
    texts = [b" ".join([b"before"] * 30 + [b"new" if i % 10 in (2, 5, 8) else w for i, w in enumerate(item)] + [b"after"] * 30) for item in items]
    for documents in (10 ** 4, 3 * 10 ** 7):
        weights = decontamination.word_weights((common * documents).astype(int), documents)
        searcher = decontamination.Searcher([(i, item, item[:1]) for i, item in enumerate(items)], numbers, weights)
        searcher.add_passages()
        assert [[leak["item_id"] for leak in found] for found in searcher.search(texts)] == [[i] for i in range(40)]


def test_short_items_are_found_word_for_word(spark):
    # Made-up questions of a few words.
    texts = ["so who wrote the blue book? nobody", "who wrote the big blue book", "the blue book who wrote", "42", "142", None] + ["other words"] * 20
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "Who wrote the blue book?"), (2, "42"), (3, "")], "item_id long, text string")
    marked = {r["doc_id"]: [x["item_id"] for x in r["leaks"]] for r in decontamination.mark_leaks(docs, benchmark).collect()}
    assert {i: found for i, found in marked.items() if found} == {0: [1], 3: [2]}
