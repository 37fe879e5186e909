"""Shared ways of reading text columns in Arrow functions.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return, which is exactly how ``bytes.split()`` cuts
UTF-8 text.  A missing text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

#: Text bytes handed to a function at once; one longer text is handed over alone.
SLICE_BYTES = 2 << 20
#: Column bytes in one batch between Spark and a Python worker; one longer row travels alone.
BATCH_BYTES = 4 << 20


def send_small_batches(spark: SparkSession) -> None:
    """Limits Arrow batches of the session by bytes.

    Spark sends 64 MB at once unless told otherwise, and several copies of a
    batch exist at a time on both sides, which long texts turn into most of an
    executor's memory outside its heap.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def byte_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[list[bytes]]:
    """The texts as lists of UTF-8 bytes, each list about ``limit`` bytes at most."""
    part, size = [], 0
    for value in texts.cast(pa.large_binary()):
        text = value.as_py() or b""
        if part and size + len(text) > limit:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    yield part


def text_function(compute: Callable[[list[bytes]], list], returns: str, slice_bytes: int = SLICE_BYTES) -> Callable[[Column], Column]:
    """An Arrow function from a text column to a struct column.

    ``compute`` gets a list of UTF-8 texts and returns one sequence of values
    for each field of ``returns``.  It keeps no text beyond its call.
    """
    send_small_batches(SparkSession.active())
    fields = to_arrow_type(StructType.fromDDL(returns))

    def run(texts: pa.Array) -> pa.Array:
        parts = []
        for part in byte_slices(texts, slice_bytes):
            columns = compute(part) if part else [[] for _ in fields]
            arrays = [pa.array(c, type=f.type) for c, f in zip(columns, fields, strict=True)]
            parts.append(pa.StructArray.from_arrays(arrays, fields=list(fields)))
        # A worker lives on after its task; it shouldn't hold on to the buffers of earlier batches.
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(parts)

    return F.arrow_udf(run, f"struct<{','.join(f'{f.name}:{f.dataType.simpleString()}' for f in StructType.fromDDL(returns))}>")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")
