"""Quality rules combined by weak supervision.

Each rule looks at one property of a text and votes good, bad or abstains.  No
rule decides alone.  Expectation-maximisation over the votes of all documents
estimates how accurate each rule is and how common good texts are, without
labels; a document is kept if its posterior probability of being good is at
least one half.  Two base rules stand outside the vote: a text that is too
short, or mostly repeats itself, is rejected.

Votes are counted per pattern of votes before anything is gathered, so the
estimation reads a table bounded by the number of patterns, whatever the corpus.
"""

from __future__ import annotations

from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_marts.llm.texts import read_documents, text_function
from commerce_marts.session import durable

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
GOOD, BAD, ABSTAIN = 1, 2, 0
START_ON_GOOD, START_ON_BAD, PRIOR_VOTES = 0.99, 0.5, 10
RULES = ("symbols", "repetition", "variety", "capitals", "short_words", "shouting", "repeated_lines", "word_length",
         "stutter")
_LETTERS = bytes(range(0x41, 0x5B)) + bytes(range(0x61, 0x7B))
_CAPITALS = _LETTERS[:26]
#: Odd multipliers that combine the hashes of a window's words in order.
_MIX = np.array([(0x9E3779B97F4A7C15 * (2 * i + 1) ** 3 | 1) & ((1 << 64) - 1) for i in range(WINDOW_WORDS)], np.uint64)


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a window of eight that occurs twice or more in the text."""
    n = len(words) - WINDOW_WORDS + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(n, np.uint64)
    for i, factor in enumerate(_MIX):
        part = hashes[i:i + n] * factor
        windows += part ^ (part >> np.uint64(29))
    order = np.argsort(windows, kind="stable")
    ranked = windows[order]
    same = ranked[1:] == ranked[:-1]
    if not same.any():
        return 0
    again = np.zeros(n, bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:n] += again
    edges[WINDOW_WORDS:] -= again
    return int(np.count_nonzero(np.cumsum(edges[:-1])))


def _vote(value: float, good_to: float, bad_from: float) -> int:
    """Good up to ``good_to``, bad from ``bad_from``; swapped limits turn the scale round."""
    if good_to > bad_from:
        value, good_to, bad_from = -value, -good_to, -bad_from
    return GOOD if value <= good_to else BAD if value >= bad_from else ABSTAIN


def measure(text: bytes) -> tuple[int, int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and the rules' votes as one number in base 3."""
    words = text.split()
    n = len(words)
    joined = b"".join(words)
    chars = len(joined.decode("utf-8", "replace"))
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    lines = [line for line in text.split(b"\n") if line.split(None, 1)]
    dup_lines = len(lines) - len(set(lines))
    repeats = repeated_words(words)
    if not n:
        return 0, 0, symbols, dup_lines, 0, 0
    letters = len(joined) - len(joined.translate(None, _LETTERS)) or 1
    capitals = len(joined) - len(joined.translate(None, _CAPITALS))
    votes = (
        _vote(symbols / n, 0.02, 0.1),
        _vote(repeats / n, 0.05, 0.3),
        _vote(len(set(words)) / n, 0.3, 0.15),
        _vote(capitals / letters, 0.15, 0.5),
        _vote(sum(len(w) <= 3 and w.isalpha() for w in words) / n, 0.15, 0.04),
        BAD if joined.count(b"!!") / n >= 0.1 else ABSTAIN,
        BAD if dup_lines > 0.3 * len(lines) else ABSTAIN,
        _vote(abs(chars / n - 6), 2.5, 5),
        _vote(sum(map(eq, words, words[1:])) / n, 0.05, 0.2),
    )
    code = 0
    for vote in votes:
        code = 3 * code + vote
    return n, chars, symbols, dup_lines, repeats, code


_MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, votes long"


def estimate_accuracies(patterns: np.ndarray, counts: np.ndarray, tolerance: float = 1e-9,
                        ) -> tuple[float, np.ndarray, np.ndarray, np.ndarray]:
    """Expectation-maximisation over vote patterns (rows) that occur ``counts`` times.

    A rule has two accuracies where it votes: how often it is right on good
    texts, and on bad ones (junk comes in kinds, and a rule knows only some).
    Returns the share of good texts, both accuracies of each rule and each
    pattern's posterior probability of a good text.  The starting values, by
    which two bad votes outweigh the rest, count as ``PRIOR_VOTES`` votes of each
    rule.  A rule is never taken to be worse than chance on good texts or
    over all, so a bad vote never speaks for a text.
    """
    good, bad = (patterns == GOOD).astype(float), (patterns == BAD).astype(float)
    share, on_good, on_bad = 0.8, np.full(patterns.shape[1], START_ON_GOOD), np.full(patterns.shape[1], START_ON_BAD)
    while True:
        for_good = np.log(on_good / (1 - on_bad))
        for_bad = np.log((1 - on_good) / on_bad)
        logit = np.log(share / (1 - share)) + good @ for_good + bad @ for_bad
        posterior = 1 / (1 + np.exp(-np.clip(logit, -500, 500)))
        of_good, of_bad = counts * posterior, counts * (1 - posterior)
        new_good = np.maximum((of_good @ good + PRIOR_VOTES * START_ON_GOOD) / (of_good @ (good + bad) + PRIOR_VOTES), 0.5)
        new_bad = np.maximum((of_bad @ bad + PRIOR_VOTES * START_ON_BAD) / (of_bad @ (good + bad) + PRIOR_VOTES), 1 - new_good)
        new_share = (of_good.sum() + 1) / (counts.sum() + 2)
        change = max(abs(new_share - share), np.abs(new_good - on_good).max(), np.abs(new_bad - on_bad).max())
        share, on_good, on_bad = new_share, new_good, new_bad
        if change < tolerance:
            return share, on_good, on_bad, posterior


def pattern_probabilities(votes: DataFrame) -> DataFrame:
    """(votes, probability) for every pattern of votes in the column ``votes``; at most 3 ** len(RULES) rows."""
    counted = votes.groupBy("votes").count().toPandas().sort_values("votes")
    codes = counted["votes"].to_numpy(np.int64)
    patterns = np.stack([codes // 3 ** (len(RULES) - 1 - i) % 3 for i in range(len(RULES))], axis=1).reshape(-1, len(RULES))
    *_, posterior = estimate_accuracies(patterns, counted["count"].to_numpy(np.float64))
    return votes.sparkSession.createDataFrame(pd.DataFrame({"votes": codes, "probability": posterior}),
                                              "votes long, probability double")


def measure_quality(docs: DataFrame, text_col: str = "text", output: str = "quality") -> DataFrame:
    """Adds a struct of the measures, base_failed and the rules' votes to every row."""
    m = F.col(output)
    measures = text_function(lambda texts: list(zip(*map(measure, texts), strict=True)), _MEASURES)
    return docs.withColumn(output, measures(F.col(text_col))).withColumn(output, F.struct(
        *[m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        ((m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])).alias("base_failed"),
        m["votes"].alias("votes")))


def judge(measured: DataFrame, output: str = "quality") -> DataFrame:
    """Adds ``probability`` and ``kept`` to measured rows, learning the rules' accuracies from all of them."""
    posterior = pattern_probabilities(measured.select(f"{output}.votes"))
    posterior = F.broadcast(posterior.select(F.col("votes").alias("_votes"), F.col("probability").alias("_probability")))
    joined = measured.join(posterior, measured[output]["votes"] == posterior["_votes"])
    return joined.withColumn(output, F.struct(
        f"{output}.*", F.col("_probability").alias("probability"),
        (~F.col(f"{output}.base_failed") & (F.col("_probability") >= 0.5)).alias("kept"))).drop("_votes", "_probability")


def keep_good_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows whose texts pass, with their own columns.

    Missing and empty texts fail the base rules.  Repeated rows are judged
    alike.  A table without rows stays empty.
    """
    return judge(durable(measure_quality(docs, text_col, "_quality")), "_quality").where("_quality.kept").drop("_quality")


def document_quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are worth training on, and what do the rules measure in each?"""
    measured = durable(measure_quality(read_documents(spark, folder).select("doc_id", "text")).drop("text"))
    first = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judge(measured).select("doc_id", *[f"quality.{c}" for c in [*first, "votes", "probability"]])
