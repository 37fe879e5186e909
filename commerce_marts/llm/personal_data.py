"""Personal data found by fixed formats, and by contexts learned from them.

Fixed formats (email addresses, IP addresses, payment cards, phone numbers)
are the seeds.  The two words before a seed are a lexical pattern.  Other
identifier-like strings that follow the same patterns are linked to them in a
graph of patterns and instances, which is scored in turns: a pattern by the
share of its instances that are believed, an instance by its best pattern.
Patterns with a high score then mark identifiers of no known format.

Everything runs on column functions and joins.  A pattern needs ``MIN_BELIEVED``
believed instances, whatever the corpus's size; identifiers found in one turn
count in the next, so patterns without a seed of their own are learned too.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_marts.llm.texts import read_documents
from commerce_marts.session import durable

#: Possessive repeats and the checks before a match keep matching linear in long runs; they find what the plain patterns find.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Texts without these can't hold the format.
_HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]"}
#: Strings of letters and digits that could be identifiers of a format not known here.
_UNKNOWN = r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{6,}+"
UNKNOWN_KIND = "id"
MIN_BELIEVED = 5
MIN_SCORE = 0.9
#: Documents whose identifiers stand in the same places as in more than one of this many are looked up without a shuffle.
FREQUENT_KEYS = 1000
#: Accepted patterns, counted for each different set of places, that are few enough to be looked up without a shuffle in any case.
SHARED_PATTERNS = 100_000
_CONTEXT_CHARS = 64
#: Items that are gathered before they are appended to a long array, and characters in a chunk of text that is cut up.
_BLOCK = 256
_CHUNK_CHARS = 4096
_SPAN = "struct<kind:string,start:int,end:int,value:string,before:string>"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, also where ``use`` reads it again for every item of an array."""
    return F.transform(F.array(value), use)[0]


def _running(items: Column, first: Column, step: Callable[[Column, Column], tuple[Column, Column]], result: str) -> Column:
    """The results, other than NULL, of a ``step`` from each state and item to the next state and a result.

    Appending copies an array, so results are gathered in blocks: time grows
    with the power 1.5 of the array's length at most, instead of its square.
    """
    def one(done: Column, item: Column) -> Column:
        state, found = step(done["state"], item)
        return F.struct(state.alias("state"), F.concat(done["found"], F.array(found)).alias("found"))

    def block(done: Column, part: Column) -> Column:
        return F.aggregate(part, F.struct(done["state"].alias("state"), F.array().cast(f"array<{result}>").alias("found")), one,
                           lambda now: F.struct(now["state"].alias("state"), F.concat(done["found"], F.array(now["found"])).alias("found")))

    blocks = _with(items, lambda all_items: F.transform(
        F.sequence(F.lit(0), F.floor(F.size(all_items) / _BLOCK).cast("int")), lambda i: F.slice(all_items, i * _BLOCK + 1, F.lit(_BLOCK))))
    start = F.struct(first.alias("state"), F.array().cast(f"array<array<{result}>>").alias("found"))
    return F.filter(F.flatten(F.aggregate(blocks, start, block, lambda done: done["found"])), lambda found: found.isNotNull())


def _located(text: Column, kind: str, pattern: str, hint: str) -> Column:
    """All matches with their places in code points and the text before them."""
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))

    def step(at: Column, piece: Column) -> tuple[Column, Column]:
        start = at + F.char_length(piece["gap"])
        end = start + F.char_length(piece["value"])
        found = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), piece["value"].alias("value"),
                         F.substring(piece["gap"], -_CONTEXT_CHARS, _CONTEXT_CHARS).alias("before"))
        return F.coalesce(end, start), F.when(piece["value"].isNotNull(), found)

    return F.when(text.rlike(hint), _running(pieces, F.lit(0), step, _SPAN)).otherwise(F.array().cast(f"array<{_SPAN}>"))


def _apart(spans: Column, others: Column) -> Column:
    """The ``spans`` that overlap none of the ``others``, found along one line of both."""
    mark = lambda span, own: F.struct(span["start"].alias("start"), span["end"].alias("end"), own.alias("span"))
    line = F.array_sort(F.concat(F.transform(others, lambda s: mark(s, F.lit(None).cast(_SPAN))), F.transform(spans, lambda s: mark(s, s))))

    def after_others(reached: Column, m: Column) -> tuple[Column, Column]:
        other = m["span"].isNull()
        return F.when(other, F.greatest(reached, m["end"])).otherwise(reached), F.when(other | (reached <= m["start"]), m)

    def before_others(following: Column, m: Column) -> tuple[Column, Column]:
        return F.when(m["span"].isNull(), m["start"]).otherwise(following), F.when(following >= m["end"], m["span"])

    marked = f"struct<start:int,end:int,span:{_SPAN}>"
    clear = _running(F.reverse(_running(line, F.lit(0), after_others, marked)), F.lit(2 ** 31 - 1), before_others, _SPAN)
    return F.when((F.size(spans) > 0) & (F.size(others) > 0), F.reverse(clear)).otherwise(spans)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    digits = F.split(F.reverse(_digits(value)), "(?<=.)(?=.)")

    def weigh(digit: Column, place: Column) -> Column:
        twice = digit.cast("int") * (1 + place % 2)
        return twice - F.when(twice > 9, 9).otherwise(0)

    return F.aggregate(F.transform(digits, weigh), F.lit(0), lambda total, d: total + d) % 10 == 0


def _has_kind(kind: str) -> Callable[[Column], Column]:
    return lambda span: span["kind"] == kind


def _is_valid(kind: str) -> Callable[[Column], Column]:
    return lambda span: _valid(kind, span["value"])


def _valid(kind: str, value: Column) -> Column:
    part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    match kind:
        case "ip":
            return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
        case "card":
            return F.when(F.char_length(_digits(value)).between(16, 19), _passes_luhn(value)).otherwise(False)
        case "phone":
            return F.char_length(_digits(value)).between(8, 15)
        case _:
            return F.lit(True)


def locate(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds ``_base``, the spans of fixed formats, and ``_unknown``, other strings that look like identifiers."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = [F.filter(_located(text, kind, pattern, _HINTS[kind]), _is_valid(kind))
             for kind, pattern in FORMATS.items()]
    docs = docs.withColumn("_base", F.concat(*found)).withColumn("_unknown", _located(text, UNKNOWN_KIND, _UNKNOWN, "[0-9]"))
    return docs.withColumn("_unknown", _apart(F.col("_unknown"), F.col("_base")))


def _pattern(span: Column) -> Column:
    """The last two words before a span in lower case, digits as 0."""
    words = F.regexp_extract(span["before"], r"((?:[^\s]+\s+)?[^\s]+)\s*$", 1)
    return F.lower(F.regexp_replace(F.regexp_replace(words, r"\s+", " "), "[0-9]", "0"))


def learn_patterns(located: DataFrame) -> DataFrame:
    """The patterns that announce personal data with confidence, in a column ``pattern``."""
    span = F.explode(F.concat("_base", "_unknown")).alias("span")
    links = (located.select(span).select(_pattern(F.col("span")).alias("pattern"), F.sha2("span.value", 256).alias("instance"),
                                         (F.col("span.kind") != UNKNOWN_KIND).alias("seed"))
             .where("pattern != ''").groupBy("pattern", "instance").agg(F.max("seed").alias("seed")))
    links = durable(links)
    # A pattern with fewer instances can't ever have enough believed ones.
    known = links.groupBy("pattern").count().where(F.col("count") >= MIN_BELIEVED)
    links = durable(links.join(known.select("pattern"), "pattern").withColumn("belief", F.col("seed").cast("double")))
    before = -1.0
    while True:
        scores = links.groupBy("pattern").agg(F.avg("belief").alias("score"), F.count_if(F.col("belief") > 0).alias("believed"))
        accepted = scores.where((F.col("score") >= MIN_SCORE) & (F.col("believed") >= MIN_BELIEVED))
        believed = float(scores.agg(F.sum("score")).first()[0] or 0)
        if believed - before < 0.01:
            return durable(accepted.select("pattern"))
        before = believed
        best = links.join(accepted, "pattern").groupBy("instance").agg(F.max("score").alias("best"))
        links = durable(links.join(best, "instance", "left").select(
            "pattern", "instance", "seed", F.when(F.col("seed"), 1.0).otherwise(F.greatest("belief", F.coalesce("best", F.lit(0.0)))).alias("belief")))


def add_spans(located: DataFrame, patterns: DataFrame, output: str = "spans") -> DataFrame:
    """Adds all spans, fixed formats first in their order, then identifiers found by context."""
    if patterns.isEmpty():
        return located.withColumn(output, F.col("_base"))
    # Rows whose identifiers follow the same patterns share a key, and so one row of accepted patterns.
    before = F.transform("_unknown", _pattern)
    keyed = located.withColumn("_key", F.when(F.size("_unknown") > 0, F.sha2(F.array_join(before, "\n"), 256)))
    used = keyed.select("_key", F.explode(F.array_distinct(before)).alias("pattern")).groupBy("_key", "pattern").agg(F.count(F.lit(1)).alias("n"))
    keys = durable(used.join(patterns.withColumn("accepted", F.col("pattern")), "pattern", "left")
                   .groupBy("_key").agg(F.collect_list("accepted").alias("_accepted"), F.max("n").alias("n")))
    total, n_accepted = keys.agg(F.sum("n"), F.sum(F.size("_accepted"))).first()
    # Fewer than FREQUENT_KEYS keys can have more than that share of the rows: they fit into every task.
    # So do all keys with accepted patterns, unless these are many; then whole texts are shuffled to meet the rest.
    shared = F.col("n") * FREQUENT_KEYS > (total or 0)
    if (n_accepted or 0) <= SHARED_PATTERNS:
        shared = F.size("_accepted") > 0
    found = keyed.join(F.broadcast(keys.where(shared).drop("n")), "_key", "left")
    others = keys.where(~shared & (F.size("_accepted") > 0)).select("_key", F.col("_accepted").alias("_others"))
    if others.isEmpty():
        found = found.withColumn("_others", F.lit(None).cast("array<string>"))
    else:
        # Rows that need no other key get one of their own, which spreads them over the tasks.
        own = F.concat(F.lit("row "), F.xxhash64(*located.columns).cast("string"))
        found = found.withColumn("_key", F.when(F.col("_accepted").isNull(), F.col("_key"))).withColumn("_key", F.coalesce("_key", own)).join(others, "_key", "left")
    accepted = F.coalesce("_accepted", "_others", F.array().cast("array<string>"))
    by_context = F.filter("_unknown", lambda s: F.array_contains(accepted, _pattern(s)))
    return found.withColumn(output, F.concat("_base", by_context)).drop("_key", "_accepted", "_others")


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replaces every span in the text by its kind in brackets; other columns and rows stay as they are.

    Overlapping spans are masked as one.  Missing texts stay missing.
    """
    located = locate(docs, text_col)
    found = add_spans(located, learn_patterns(located), "_spans").drop("_base", "_unknown")
    text = F.col(text_col)

    def masked(chunks: Column) -> Column:
        def part(start: Column, end: Column) -> Column:
            first, last = (F.floor(at / _CHUNK_CHARS).cast("int") for at in (start, end))
            return F.substr(F.array_join(F.slice(chunks, first + 1, last - first + 1), ""), start % _CHUNK_CHARS + 1, end - start)

        def step(at: Column, span: Column) -> tuple[Column, Column]:
            mask = F.concat(part(at, span["start"]), F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.greatest(at, span["end"]), F.when(span["start"] >= at, mask)

        in_order = F.array_sort(F.transform("_spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
        rest = part(F.array_max(F.transform("_spans", lambda s: s["end"])), F.char_length(text))
        return F.concat(F.array_join(_running(in_order, F.lit(0), step, "string"), ""), rest)

    # Cutting from a long text walks through all that stands before, so it is cut from short chunks.
    masked = _with(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_CHUNK_CHARS}}}"), F.lit(0)), masked)
    return found.withColumn(text_col, F.when(F.size("_spans") > 0, masked).otherwise(text)).select(docs.columns)


def _places(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where does each document hold personal data, and of what kind?"""
    located = durable(locate(read_documents(spark, folder).select("doc_id", "text")).drop("text"))
    found = add_spans(located, learn_patterns(located))
    counts = [F.size(F.filter("_base", _has_kind(kind))).cast("long").alias(f"n_{kind}") for kind in FORMATS]
    return found.select("doc_id", *counts, F.sha2(_places("_base").cast("binary"), 256).alias("base_sha256"),
                        _places("spans").alias("spans"))
