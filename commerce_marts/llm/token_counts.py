"""Token counts of whole texts without keeping the tokens.

The tokenizer drops white space and never joins symbols across it, so white
space is a safe boundary: a text has as many tokens as its pieces together.
Texts arrive in slices balanced by bytes, long ones are cut into pieces, and
each piece that is new to the worker is encoded once, in one batch call that
keeps the length only.
"""

from __future__ import annotations

import functools
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_marts.llm.texts import read_documents, text_function

#: Pieces whose lengths a worker remembers between slices.
REMEMBERED_PIECES = 1_000_000
#: Texts beyond this many tokens don't fit the training window.
MAX_TOKENS = 2048


class PieceLengths:
    """Token counts by piece, for one tokenizer file."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.lengths: dict[bytes, int] = {}

    def count(self, texts: list[bytes]) -> list[int]:
        pieces = [text.split() for text in texts]
        used = set().union(*pieces)
        new = list(used - self.lengths.keys())
        for at in range(0, len(new), 20_000):
            part = new[at:at + 20_000]
            encoded = self.tokenizer.encode_batch_fast([p.decode("utf-8", "replace") for p in part],
                                                       add_special_tokens=False)
            self.lengths.update(zip(part, map(len, encoded), strict=True))
        counts = [sum(map(self.lengths.__getitem__, p)) for p in pieces]
        if len(self.lengths) > REMEMBERED_PIECES:
            self.lengths = {p: self.lengths[p] for p in used}
        return counts


@functools.cache
def _piece_lengths(tokenizer_file: str) -> PieceLengths:
    return PieceLengths(tokenizer_file)


def add_token_counts(docs: DataFrame, tokenizer_file: str, text_col: str = "text",
                     output: str = "tokens", max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Adds a struct ``output`` of n_bytes, n_tokens and over_limit to every row.

    ``tokenizer_file`` must be readable on every executor.  A missing or empty
    text has no bytes and no tokens.  Repeated rows are counted row by row.
    """
    count = text_function(lambda texts: [_piece_lengths(tokenizer_file).count(texts)], "n_tokens long")
    n_tokens = count(F.col(text_col))["n_tokens"]
    return (docs.withColumn(output, n_tokens)
            .withColumn(output, F.struct(
                F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
                F.col(output).alias("n_tokens"),
                (F.col(output) > max_tokens).alias("over_limit"))))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How long is every document in tokens, and which exceed the training window?"""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counted = add_token_counts(read_documents(spark, folder).select("doc_id", "text"), vocabulary)
    return counted.select("doc_id", "tokens.*")
