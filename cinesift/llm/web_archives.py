"""Web archives (WARC) of pages, compressed with a dictionary of their own.

An archive is a file of Zstandard frames: first a skippable frame that holds
a dictionary built from records of that archive, then one frame for each
record, so that any record can be read alone.  Spark's text writer lays the
files down, which works on any store and with lost executors; its line
separator is an empty skippable frame, which readers pass over.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.session import shared_folder
from cinesift.tables import read_table

DICTIONARY = 0x184D2A5D  # magic number of the leading frame
SKIPPED = range(0x184D2A50, 0x184D2A60)
EMPTY_FRAME = struct.pack("<II", 0x184D2A50, 0).decode()
SAMPLE_BYTES, DICTIONARY_BYTES = 2 << 20, 64 << 10
RECORDS = "record_id string, record_type string, refers_to string, target_uri string, payload_bytes long, payload_digest string, payload binary"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page: str, url: str, payload: bytes, first: str | None, written: str) -> bytes:
    """A response record, or a revisit record (without the payload) of page ``first``."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head if first is not None else head + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page}>",
             f"WARC-Date: {written}", f"WARC-Target-URI: {url}", f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
             "Content-Type: application/http; msgtype=response"]
    if first is not None:
        lines += [f"WARC-Refers-To: <urn:page:{first}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def _frames(records: Iterator[bytes]) -> Iterator[bytes]:
    """The dictionary's frame, if there are records enough to build one, and a frame for each record."""
    sample, size = [], 0
    for record in records:
        sample.append(record)
        size += len(record)
        if size >= SAMPLE_BYTES:
            break
    if not sample:
        return
    words = None
    try:
        words = zstandard.train_dictionary(DICTIONARY_BYTES, [r[:1 << 17] for r in sample], k=200, d=8)
        yield struct.pack("<II", DICTIONARY, len(words.as_bytes())) + words.as_bytes()
    except zstandard.ZstdError:
        words = None  # too few or too small records
    compressor = zstandard.ZstdCompressor(level=3, dict_data=words, write_checksum=True)
    for record in chain(sample, records):
        yield compressor.compress(record)


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0,
                   id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Writes a record for every row into new archives in ``folder``, one archive for each task.

    Of rows with equal payloads of at least ``least_bytes``, those with the
    smallest id become responses; the others become revisits of it.  A NULL
    page has an empty payload; NULL ids and addresses are written as empty.
    """
    html = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), html.alias("html")).withColumn("same", F.sha1("html"))
    large = rows.where(F.octet_length("html") >= least_bytes).select("id", "same")
    first = large.groupBy("same").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    again = large.join(first, "same").where(~F.col("id").eqNullSafe(F.col("first"))).distinct()
    again = again.select(F.col("id").alias("again_id"), F.col("same").alias("again_same"), "first")
    planned = (rows.join(again, F.col("id").eqNullSafe(F.col("again_id")) & (F.col("same") == F.col("again_same")), "left")
               .select(F.coalesce(F.col("id").cast("string"), F.lit("")).alias("id"),
                       F.coalesce(F.regexp_replace("url", r"[\x00-\x20\x7f]", "%20"), F.lit("")).alias("url"),
                       "html", F.col("first").cast("string").alias("first")))
    written = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (_record(r["id"], r["url"], r["html"].encode(), r["first"], written)
                   for batch in batches for start in range(0, batch.num_rows, 200) for r in batch.slice(start, 200).to_pylist())
        for frame in _frames(records):
            yield pa.RecordBatch.from_pydict({"frame": pa.array([frame], pa.binary())})

    (planned.mapInArrow(pack, "frame binary").select(F.col("frame").cast("string"))
     .write.option("lineSep", EMPTY_FRAME).text(folder))


def _frame_end(data: bytes, start: int) -> int:
    """Where the Zstandard frame ends that begins at ``start``."""
    head = data[start:start + 18]
    at = start + zstandard.frame_header_size(head)
    last = 0
    while not last:
        block = int.from_bytes(data[at:at + 3], "little")
        last, kind, size = block & 1, block >> 1 & 3, block >> 3
        at += 3 + (1 if kind == 1 else size)
    return at + 4 * zstandard.get_frame_parameters(head).has_checksum


def _unpack(data: bytes) -> Iterator[bytes]:
    """The records of one archive."""
    at, reader = 0, zstandard.ZstdDecompressor()
    while at < len(data):
        magic, size = struct.unpack_from("<II", data, at)
        if magic in SKIPPED:
            if magic == DICTIONARY:
                reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data[at + 8:at + 8 + size]))
            at += 8 + size
        else:
            end = _frame_end(data, at)
            yield reader.decompress(data[at:end])
            at = end


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)


def _parse(record: bytes) -> tuple:
    """A row of RECORDS; for a revisit, length and digest are those of the full payload."""
    head, block = record.split(b"\r\n\r\n", 1)
    fields = _fields(head)
    http, payload = block[:int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    revisit = fields["WARC-Type"] == "revisit"
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if not revisit and payload_digest(payload) != digest:
        raise ValueError(f"damaged payload in record {fields['WARC-Record-ID']}")
    name = lambda field: fields[field].removeprefix("<urn:page:").removesuffix(">") if field in fields else None
    return (name("WARC-Record-ID"), fields["WARC-Type"], name("WARC-Refers-To"), fields["WARC-Target-URI"],
            int(_fields(http)["Content-Length"]) if revisit else len(payload), digest, None if revisit else payload)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the archives in ``folder``; payloads of responses are checked against their digests."""
    names = [field.split()[0] for field in RECORDS.split(", ")]

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in (x.as_buffer().to_pybytes() for batch in batches for x in batch.column(0)):
            rows, held = [], 0
            for record in chain(_unpack(content), [None]):
                if record is not None:
                    rows.append(_parse(record))
                    held += len(record)
                if rows and (record is None or held > 4 << 20):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x, kind) for x, kind in zip(zip(*rows), [pa.string()] * 4 + [pa.int64(), pa.string(), pa.binary()])], names=names)
                    rows, held = [], 0

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(unpack, RECORDS)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives ``pages`` in a new shared folder and lists the records read back."""
    pages, folder = read_table(spark, tables_dir, "pages"), shared_folder(spark, "archives")
    write_archives(pages, folder)
    kind = pages.schema["page_id"].dataType
    number = lambda name: F.when(F.col(name) != "", F.col(name)).cast(kind)
    return read_archives(spark, folder).select(number("record_id").alias("page_id"), "payload_bytes", "payload_digest",
                                               "record_type", number("refers_to").alias("refers_to"))
