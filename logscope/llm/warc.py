"""WARC archives compressed record by record with a shared Zstandard dictionary.

Each archive starts with a skippable frame that holds the dictionary, as
``.warc.zst`` readers expect; every record after it is a frame of its own.
Spark's text writer and reader carry the frames: the line separator is an
empty skippable frame, which every Zstandard decoder passes over.  Archives
are so written with Spark's commit protocol to any storage Spark reaches, and
one archive can be read back by many tasks.
"""

from __future__ import annotations

import base64
import datetime as dt
import functools
import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.session import fresh_dir
from logscope.sources.tables import read_table

SEPARATOR = b"P*M\x18\0\0\0\0"  # an empty skippable frame
DICTIONARY_MAGIC = b"]*M\x18"  # of the skippable frame that holds the dictionary
DICTIONARY_BYTES = 65_536
SAMPLE_PAGES = 1_000  # pages, about, whose records train the dictionary
LEVEL = 3
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORDS = ("page_id string, uri string, record_type string, refers_to string, payload_digest string, "
           "payload_bytes long, payload binary")


def payload_digest(payload: bytes) -> str:
    """The bare base32 SHA-1 of a payload, as in WARC headers."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def to_record(page_id: object, uri: str | None, payload: bytes, refers_to: object, date: str) -> bytes:
    """A response record, or a revisit without payload if it refers to another page."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    target = "".join(c for c in uri or "" if c.isprintable())
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
            f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{payload_digest(payload)}"]
    if revisit:
        head += [f"WARC-Profile: {REVISIT}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def from_record(record: bytes) -> tuple:
    """The columns of ``RECORDS``; a payload must match the digest in its header."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    length = int(http.rpartition(b"Content-Length: ")[2])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and (len(payload) != length or payload_digest(payload) != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")

    def page(name: str) -> str | None:
        return fields.get(name, "")[len("<urn:page:"):-1] or None

    return (page("WARC-Record-ID"), fields["WARC-Target-URI"], fields["WARC-Type"], page("WARC-Refers-To"),
            digest, length, None if revisit else payload)


def train_dictionary(records: list[bytes]) -> bytes:
    """A dictionary for records like these; from too few of them, their own ends."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records).as_bytes()
    except zstandard.ZstdError:
        return b"".join(r[-4096:] for r in records)[-DICTIONARY_BYTES:].rjust(8, b" ")


def _frame(compressors: list[zstandard.ZstdCompressor], data: bytes) -> bytes:
    """``data`` as one frame that does not hold the separator."""
    for compressor in compressors:
        frame = compressor.compress(data)
        if SEPARATOR not in frame:
            return frame
    raise ValueError("a compressed record holds the separator at every level")


def _write(batches: Iterator[pa.RecordBatch], dictionary: bytes, date: str) -> Iterator[pa.RecordBatch]:
    shared = zstandard.ZstdCompressionDict(dictionary)
    compressors = [zstandard.ZstdCompressor(level=LEVEL + i, dict_data=shared, write_checksum=True)
                   for i in range(4)]
    opening = [DICTIONARY_MAGIC + struct.pack("<I", len(dictionary)) + dictionary]
    for batch in batches:
        frames = [_frame(compressors, to_record(i.as_py(), uri.as_py(), html.as_py().encode(), ref.as_py(), date))
                  for i, uri, html, ref in zip(*batch.columns)]
        if frames:
            yield pa.RecordBatch.from_arrays([pa.array(opening + frames, pa.binary())], names=["value"])
            opening = []


def find_revisits(pages: DataFrame, min_bytes: int = 0, id_col: str = "page_id") -> DataFrame:
    """``pages`` with refers_to: of equal payloads, the page with the largest id; null there.

    Payloads under ``min_bytes`` refer to nothing.
    """
    digest = F.sha1(F.col("html").cast("binary"))
    keyed = pages.withColumn("digest", digest)
    repeated = (keyed.where(F.octet_length("html") >= min_bytes)
                .groupBy("digest").agg(F.max(id_col).alias("latest"), F.count("*").alias("n"))
                .where("n > 1").drop("n"))
    return (keyed.join(repeated, "digest", "left")
            .withColumn("refers_to", F.when(~F.col(id_col).eqNullSafe(F.col("latest")), F.col("latest")))
            .drop("digest", "latest"))


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0, date: str | None = None) -> None:
    """Write a record per page to archives in the new folder ``path``.

    Takes page_id, url and html; other columns are ignored.  A null html is an
    empty payload, a null url an empty one, and a null page_id stays null.  Of
    pages with equal payloads of at least ``min_bytes`` that with the largest
    page_id is a response and the others revisit it; repeated rows of that
    page are responses all.  An empty table gives no archive.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    date = date or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    share = SAMPLE_PAGES / max(pages.count(), 1)
    sample = pages.sample(min(share, 1.0), seed=0).collect()  # by no column, as any may be null or repeated
    dictionary = train_dictionary([to_record(r["page_id"], r["url"], r["html"].encode(), None, date) for r in sample])
    frames = (find_revisits(pages, min_bytes).select("page_id", "url", "html", "refers_to")
              .mapInArrow(functools.partial(_write, dictionary=dictionary, date=date), "value binary"))
    # A cast keeps the bytes as they are, and the text writer passes them on.
    frames.select(F.col("value").cast("string")).write.text(path, lineSep=SEPARATOR.decode())


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of archives written by :func:`write_archives`, by ``RECORDS``.

    Revisits have no payload; their digest and length are those of the page
    they refer to.
    """
    frames = spark.read.text(path, lineSep=SEPARATOR.decode()).select(F.col("value").cast("binary"))
    leading = F.substring("value", 1, 4) == F.lit(DICTIONARY_MAGIC)
    # One dictionary a write, in each of its archives.
    dictionaries = [bytes(r["value"])[8:] for r in frames.where(leading).distinct().collect()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        readers = {}
        for data in dictionaries:
            shared = zstandard.ZstdCompressionDict(data)
            readers[shared.dict_id()] = zstandard.ZstdDecompressor(dict_data=shared)
        kinds = [pa.string()] * 5 + [pa.int64(), pa.binary()]
        for batch in batches:
            rows = [from_record(readers[zstandard.get_frame_parameters(f).dict_id].decompress(f))
                    for f in batch.column(0).to_pylist()]
            columns = list(zip(*rows)) or [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             names=[x.split()[0] for x in RECORDS.split(", ")])

    return frames.where(~leading).mapInArrow(read, RECORDS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page in the shared folder and list the records read back."""
    path = fresh_dir(spark, "page_archives")
    write_archives(read_table(spark, data_dir, "pages"), path)
    return read_archives(spark, path).select(
        F.col("page_id").cast("long"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long"), "uri")
