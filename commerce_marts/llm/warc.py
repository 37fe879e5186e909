"""Zstandard-compressed WARC archives of web pages.

An archive file starts with a skippable frame that holds the compression
dictionary (magic number 0x184D2A5D), followed by one Zstandard frame for each
record.  Spark's own file writer stores the frames, so archives reach any
store that Spark writes to and unfinished files of lost tasks never show.
That writer ends every row with a separator; the one given here is
itself an empty skippable frame, which readers of the format pass over.

A page whose content was stored before becomes a revisit record: it has the
HTTP head, the digest and the id of the record that holds the content.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator
from uuid import uuid4

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_marts.session import checkpoint_dir

DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
#: An empty skippable frame, all of whose bytes are ASCII.
_SEPARATOR = struct.pack("<II", 0x184D2A50, 0)
#: Smaller contents are cheaper to store again than to refer to.
MIN_SHARED_BYTES = 100
#: The dictionary is fitted to this many bytes of an archive's first pages at most.
DICTIONARY_SAMPLE_BYTES = 2 << 20
DICTIONARY_BYTES = 32 << 10
_READ_BYTES = 16 << 10
_NEW_LINE = b"\r\n"
_HEAD_END = _NEW_LINE * 2


def _record(page_id: int | None, url: str | None, payload: bytes, length: int, digest: str, refers_to: int | None) -> bytes:
    revisit = refers_to is not None
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}").encode() + _HEAD_END
    block = http if revisit else http + payload
    uri = "".join(c if c.isprintable() and not c.isspace() else "%20" for c in url or "about:blank")
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    if revisit:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + _HEAD_END


def _fit_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    sample, size = [], 0
    for record in records:
        if size + len(record) > DICTIONARY_SAMPLE_BYTES:
            break
        sample.append(record)
        size += len(record)
    if len(sample) < 16:
        return None
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, sample)
    except zstandard.ZstdError:  # too little, or too uniform, to fit one
        return None


def _frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The frames of one archive: a dictionary fitted to the first pages, then a frame for each page."""
    compressor = None
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            records = [_record(r["page_id"], r["url"], r["payload"] or b"", r["length"], r["digest"], r["refers_to"])
                       for r in batch.slice(at, 256).to_pylist()]
            frames = []
            if compressor is None:
                if fitted := _fit_dictionary(records):
                    raw = fitted.as_bytes()
                    frames.append(struct.pack("<II", DICTIONARY_MAGIC, len(raw)) + raw)
                compressor = zstandard.ZstdCompressor(level=3, dict_data=fitted, write_content_size=True)
            frames += map(compressor.compress, records)
            yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], names=["frame"])


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Writes a record for every row of ``pages`` to new archive files in the folder ``path``.

    Of rows with equal contents of at least ``MIN_SHARED_BYTES`` bytes that
    with the smallest id holds the content; rows that repeat this id do too.
    A missing page has an empty content.  Rows without an id are stored in full.
    Archives are as large as the session's partitions.
    """
    html = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"),
                        html.cast("binary").alias("payload"), F.octet_length(html).cast("long").alias("length"),
                        F.sha2(html.cast("binary"), 256).alias("digest"))
    first = (rows.where(F.col("length") >= MIN_SHARED_BYTES).groupBy(F.col("digest").alias("_digest"))
             .agg(F.min("page_id").alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n"))
    linked = rows.join(first, rows["digest"] == first["_digest"], "left")
    refers = F.when(F.col("page_id") != F.col("_first"), F.col("_first"))
    linked = linked.select("page_id", "url", F.when(refers.isNull(), F.col("payload")).alias("payload"),
                           "length", "digest", refers.alias("refers_to"))
    frames = linked.mapInArrow(_frames, "frame binary")
    frames.select(F.col("frame").cast("string")).write.option("lineSep", _SEPARATOR.decode()).text(path)


def read_frames(archive: bytes) -> Iterator[bytes]:
    """The content of each record frame, using the dictionary that leads the archive."""
    view, at, dictionary = memoryview(archive), 0, None
    decompressor = zstandard.ZstdDecompressor()
    while at < len(view):
        if len(view) - at >= 8:
            magic, size = struct.unpack_from("<II", view, at)
            if magic in SKIPPABLE_MAGICS:
                if at + 8 + size > len(view):
                    raise ValueError(f"the frame at byte {at} is cut short")
                if magic == DICTIONARY_MAGIC and at == 0:
                    raw = bytes(view[8:8 + size])
                    if raw[:4] == zstandard.FRAME_HEADER:
                        raw = zstandard.ZstdDecompressor().decompressobj().decompress(raw)
                    dictionary = zstandard.ZstdCompressionDict(raw)
                    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
                at += 8 + size
                continue
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            if at >= len(view):
                raise ValueError("the last frame is cut short")
            piece = view[at:at + _READ_BYTES]
            parts.append(frame.decompress(piece))
            at += len(piece) - len(frame.unused_data)
        yield b"".join(parts)


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(b":") for line in head.split(_NEW_LINE)[1:])
    return {name.strip().lower().decode(): value.strip().decode() for name, _, value in pairs}


def parse_record(record: bytes) -> dict:
    """A record's headers and payload; raises ValueError where headers, lengths or digest don't hold."""
    head, blank, rest = record.partition(_HEAD_END)
    fields = _fields(head)
    if not head.startswith(b"WARC/1.") or not blank:
        raise ValueError("not a WARC record")
    missing = {"warc-type", "warc-record-id", "warc-payload-digest", "content-length"} - fields.keys()
    if missing:
        raise ValueError(f"missing headers: {', '.join(sorted(missing))}")
    length = int(fields["content-length"])
    if len(rest) != length + len(_HEAD_END) or rest[length:] != _HEAD_END:
        raise ValueError(f"{fields['warc-record-id']}: the block isn't {length} bytes long")
    http, _, payload = rest[:length].partition(_HEAD_END)
    payload_bytes = int(_fields(http)["content-length"])
    digest = fields["warc-payload-digest"].removeprefix("sha256:")
    if fields["warc-type"] == "response" and (len(payload) != payload_bytes or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"{fields['warc-record-id']}: the payload differs from its length or digest")
    page = lambda name: int(i) if (i := fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")) else None
    return {"page_id": page("warc-record-id"), "url": fields.get("warc-target-uri"), "payload": payload,
            "payload_bytes": payload_bytes, "payload_digest": digest, "record_type": fields["warc-type"],
            "refers_to": page("warc-refers-to")}


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """One row for each record of the archives in ``path``; a broken record fails the job.

    A revisit has no payload of its own; its length and digest are those of the
    full content.
    """
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])
    if not with_payload:
        schema = schema.remove(schema.get_field_index("payload"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0):
                rows, size = [], 0
                for frame in read_frames(archive.as_py()):
                    rows.append({name: value for name, value in parse_record(frame).items() if name in schema.names})
                    size += len(frame)
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    columns = "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"
    columns = columns if with_payload else columns.replace("payload binary, ", "")
    archives = spark.read.format("binaryFile").load(path)
    return archives.select("content").mapInArrow(run, columns)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all web pages, then report from the archives what is stored for each page."""
    path = f"{checkpoint_dir(spark)}/archives-{uuid4().hex}"
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), path)
    return read_archives(spark, path, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
