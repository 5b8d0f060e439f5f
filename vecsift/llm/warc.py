"""WARC archives compressed record by record with a shared Zstandard dictionary.

A dictionary is built from a sample of the records to be archived.  Every archive
file begins with a skippable frame that holds it, followed by one Zstandard
frame per record, so each record can be read on its own and small pages still
compress well.  Pages with the same content are stored once; the others become
revisit records that name the first.

Archives are written through Spark's text writer, which works on any file system
it reaches and commits only finished files.  That writer ends every value with a
line feed.  Each value therefore ends with the header of a one-byte skippable
frame, whose content is that line feed: readers pass over it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_folder, materialize
from ..sources.tables import read_table
from .columns import join_small

# Frame magics, little-endian: the dictionary's frame, and an empty-looking frame for the line feed.
DICTIONARY_MAGIC = 0x184D2A5D .to_bytes(4, "little")
LINE_FEED_FRAME = 0x184D2A50 .to_bytes(4, "little") + (1).to_bytes(4, "little")

DICTIONARY_BYTES = 64 << 10
SAMPLE_PAGES = 1000
SAMPLE_BYTES = 8 << 10

# Payload bytes of one archive, before compression; a task reads one archive at a time.
ARCHIVE_BYTES = 32 << 20

# Shorter payloads are always stored: a revisit record would be no smaller.
LEAST_SHARED = 100

READ_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
)


def build_dictionary(samples: list[bytes], size: int = DICTIONARY_BYTES) -> bytes:
    """A trained dictionary; with too few samples to train on, their plain bytes."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


def _header(url: str | None) -> str:
    """A URL as one header line: white space and control characters are percent-encoded."""
    return "".join(c if c > " " and c != "\x7f" else f"%{ord(c):02X}" for c in url or "")


def record_bytes(page_id: int | None, url: str | None, payload: bytes, length: int, digest: str, refers_to: int | None) -> bytes:
    """One WARC record around an HTTP response; a revisit has the response's header only."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode()
    block = http if revisit else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        lines.insert(3, f"WARC-Target-URI: {_header(url)}")
    if revisit:
        lines += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: <urn:page:{refers_to}>",
        ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple:
    """The fields of READ_SCHEMA from one record; the digest is taken from a stored payload itself."""
    import hashlib

    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    length = int(http.rsplit(b"Content-Length: ", 1)[1])
    number = lambda name: int(x) if (x := fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")) else None
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    if fields["WARC-Type"] == "revisit":
        return number("WARC-Record-ID"), fields.get("WARC-Target-URI"), "revisit", number("WARC-Refers-To"), length, digest, None
    actual = hashlib.sha256(payload).hexdigest()
    if (actual, len(payload)) != (digest, length):
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
    return number("WARC-Record-ID"), fields.get("WARC-Target-URI"), "response", None, length, actual, payload


def read_frames(archive: memoryview) -> Iterator[bytes]:
    """The records of one archive, in order; every other frame is skippable."""
    at, reader = 0, zstandard.ZstdDecompressor()
    while at < len(archive):
        magic = bytes(archive[at : at + 4])
        if magic[1:] == b"\x2a\x4d\x18" and magic[0] & 0xF0 == 0x50:
            size = int.from_bytes(archive[at + 4 : at + 8], "little")
            if magic == DICTIONARY_MAGIC:
                reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(bytes(archive[at + 8 : at + 8 + size])))
            at += 8 + size
            continue
        frame = reader.decompressobj()
        parts = []
        while not frame.eof:
            if at >= len(archive):
                raise ValueError("the archive ends within a record")
            step = archive[at : at + (1 << 16)]
            parts.append(frame.decompress(step))
            at += len(step)
        at -= len(frame.unused_data)
        yield b"".join(parts)


def mark_revisits(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``page_id, url, payload, payload_digest, refers_to`` of every page.

    A null page is an empty payload.  Of pages with equal payloads of at least
    LEAST_SHARED bytes the smallest id is stored; ``refers_to`` names it on the others.  Pages without an
    id, and further rows with the stored id, are stored too.
    """
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    rows = pages.select(F.col(key).cast("long").alias("page_id"), F.col(url).alias("url"), payload.alias("payload")).withColumn(
        "payload_digest", F.sha2("payload", 256)
    )
    shared = (
        rows.where(F.octet_length("payload") >= LEAST_SHARED)
        .groupBy("payload_digest")
        .agg(F.min("page_id").alias("first"), F.count("page_id").alias("n"))
        .where(F.col("n") > 1)
        .drop("n")
    )
    other = F.when(F.col("first") != F.col("page_id"), F.col("first"))
    return join_small(rows, materialize(shared), "payload_digest", "left").select("page_id", "url", "payload", "payload_digest", other.alias("refers_to"))


def sample_records(pages: DataFrame, total: int, key: str = "page_id", url: str = "url", html: str = "html") -> list[bytes]:
    """The beginnings of about SAMPLE_PAGES records as they are archived, headers included.

    Pages are drawn by a threshold on their hash, so the sample is the same on every run and does not grow
    with the table or the number of tasks.  It only affects how well records compress.
    """
    payload = F.coalesce(F.col(html), F.lit(""))
    scale = 1 << 30
    draw = F.pmod(F.xxhash64(F.col(key), F.col(url)), F.lit(scale))
    drawn = pages.where(draw < min(scale, SAMPLE_PAGES * scale // max(1, total))).select(
        F.col(key).cast("long").alias("page_id"), F.col(url).alias("url"), F.substring(payload, 1, SAMPLE_BYTES).alias("start"),
        F.octet_length(payload).alias("length"), F.sha2(payload, 256).alias("digest"),
    )
    # Rows that repeat an id and address share its hash, hence the limit.
    rows = drawn.limit(2 * SAMPLE_PAGES).collect()
    return [record_bytes(r["page_id"], r["url"], r["start"].encode(), r["length"], r["digest"], None)[:SAMPLE_BYTES] for r in rows]


def write_archives(
    pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html", archive_bytes: int = ARCHIVE_BYTES
) -> None:
    """Write every page as a record of an archive in ``folder``, which must not exist."""
    payload = F.coalesce(F.col(html), F.lit(""))
    total = pages.agg(F.sum(F.octet_length(payload)).alias("bytes"), F.count(F.lit(1)).alias("pages")).first()
    sent = pages.sparkSession.sparkContext.broadcast(build_dictionary(sample_records(pages, total["pages"], key, url, html)))

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dictionary = sent.value
        shared = {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}
        writer = zstandard.ZstdCompressor(level=3, write_checksum=True, **shared)
        opening = DICTIONARY_MAGIC + len(dictionary).to_bytes(4, "little") + dictionary
        for batch in batches:
            frames = []
            for page_id, link, body, digest, refers_to in zip(*(column.to_pylist() for column in batch.columns)):
                record = record_bytes(page_id, link, body, len(body), digest, refers_to)
                frames.append(opening + writer.compress(record) + LINE_FEED_FRAME)
                opening = b""
            yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["frame"])

    spread = mark_revisits(pages, key, url, html).repartition(-(-(total["bytes"] or 0) // archive_bytes) or 1)
    spread.mapInArrow(compress, "frame binary").select(F.col("frame").cast("string").alias("value")).write.option(
        "compression", "none"
    ).text(folder)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record in the archives of ``folder``, checked against its digest.

    A revisit's payload is null; its length and digest are those of the page it repeats.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
             ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]
        )
        for batch in batches:
            for archive in batch.column(0):
                rows, size = [], 0
                for record in read_frames(memoryview(archive.as_buffer())):
                    rows.append(parse_record(record))
                    size += len(record)
                    if size > 4 << 20:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    return files.select("content").mapInArrow(parse, READ_SCHEMA)


def archived_pages(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Archive every page in ``pages`` (below the shared work folder unless ``folder`` is given) and read the archives back."""
    folder = folder or fresh_folder(spark, "warc")
    write_archives(read_table(spark, tables_dir, "pages"), folder)
    return read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
