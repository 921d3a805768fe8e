"""Web archives packaged as ZIP files: writing them, and reading records by range without extraction.

An archive holds stored members: ``archive/data.warc.gz`` with the records, each a
gzip member of its own, and ``indexes/index.cdx`` with one JSON line per record, its
offset and length.  The reader parses the end-of-central-directory record and the
central directory, with their ZIP64 forms, to find where the members lie; then it
reads the index and single records by their byte range.  No archive is unpacked.

A payload that several pages share is written once, as the response of the page
with the largest id; the others are revisit records that point to it.

Archives lie in a folder that all executors reach, by any address that Arrow's
file systems open (a path, ``file://``, ``s3://``, ``hdfs://``, ...).  A task
writes to names of its own, and only names that its finished attempt reports are
read, so a repeated task leaves no half-written or double record.

Defined cases: null html is empty; a repeated id is archived once per row; of rows
with equal payload and the same largest id, each is a response.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import struct
import uuid
import zlib
from collections.abc import Iterator
from contextlib import suppress

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmood.llm.joins import salted_join
from marketmood.llm.rows import map_rows
from marketmood.session import work_dir
from marketmood.sources.tables import table_path

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.cdx"
ARCHIVE_BYTES = 32 << 20
BLOCK = 1 << 16
LIMIT_16, LIMIT_32 = 0xFFFF, 0xFFFFFFFF  # values that send a ZIP reader to the ZIP64 fields

# Signatures and layouts of the ZIP format.
LOCAL, CENTRAL, END, END64, LOCATOR = b"PK\3\4", b"PK\1\2", b"PK\5\6", b"PK\6\6", b"PK\6\7"
LOCAL_FORM = "<4s5H3I2H"
CENTRAL_FORM = "<4s6H3I5H2I"
END_FORM = "<4s4H2IH"
END64_FORM = "<4sQ2H2I4Q"
LOCATOR_FORM = "<4sIQI"


def _open(address: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(address) if "://" in address or address.startswith("file:") \
        else (fs.LocalFileSystem(), address)


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 of the payload's SHA-1, as web archives state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


# ---- writing


class ZipWriter:
    """Writes stored members one after the other; every size and offset is kept in its ZIP64 field."""

    def __init__(self, out):
        self.out, self.at, self.members = out, 0, []

    def write(self, data: bytes) -> None:
        self.out.write(data)
        self.at += len(data)

    def member(self, name: str, size: int, crc: int, chunks: Iterator[bytes]) -> None:
        start, raw = self.at, name.encode()
        extra = struct.pack("<2H2Q", 1, 16, size, size)
        self.write(struct.pack(LOCAL_FORM, LOCAL, 45, 0, 0, 0, 33, crc, LIMIT_32, LIMIT_32, len(raw), len(extra)))
        self.write(raw + extra)
        for chunk in chunks:
            self.write(chunk)
        self.members.append((raw, size, crc, start))

    def close(self) -> None:
        start = self.at
        for raw, size, crc, at in self.members:
            extra = struct.pack("<2H3Q", 1, 24, size, size, at)
            self.write(struct.pack(CENTRAL_FORM, CENTRAL, 45, 45, 0, 0, 0, 33, crc, LIMIT_32, LIMIT_32, len(raw),
                                   len(extra), 0, 0, 0, 0, LIMIT_32) + raw + extra)
        end, n = self.at, len(self.members)
        self.write(struct.pack(END64_FORM, END64, 44, 45, 45, 0, 0, n, n, end - start, start))
        self.write(struct.pack(LOCATOR_FORM, LOCATOR, 0, end, 1))
        self.write(struct.pack(END_FORM, END, 0, 0, n, n, LIMIT_32, LIMIT_32, 0))


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One record; a revisit carries the digest of its payload and the id of the response that holds it."""
    kind = "response" if refers_to is None else "revisit"
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:uuid:{uuid.uuid4()}>",
             "WARC-Target-URI: " + " ".join((url or "").split()), f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
             f"X-Payload-Length: {len(payload)}"]
    if page_id is not None:
        lines.append(f"X-Page-ID: {page_id}")
    if refers_to is not None:
        lines.append(f"X-Refers-To-Page-ID: {refers_to}")
    block = payload if refers_to is None else b""
    head = "\r\n".join([*lines, f"Content-Length: {len(block)}"])
    return head.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _write_archive(folder: str, records: list[bytes]) -> tuple[str, int]:
    address = f"{folder}/{uuid.uuid4().hex}.wacz"
    files, path = _open(address)
    index, offset, crc = [], 0, 0
    for record in records:
        index.append(json.dumps({"offset": offset, "length": len(record)}))
        offset, crc = offset + len(record), zlib.crc32(record, crc)
    lines = ("\n".join(index) + "\n").encode()
    with files.open_output_stream(path) as out:
        archive = ZipWriter(out)
        archive.member(RECORDS, offset, crc, iter(records))
        archive.member(INDEX, len(lines), zlib.crc32(lines), iter([lines]))
        archive.close()
    return address, len(records)


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Archives ``pages`` (``page_id``, ``url``, ``html``) below ``folder``; returns ``archive`` and ``records``.

    Payloads of at least ``min_bytes`` are written once and then referred to.
    """
    files, path = _open(folder)
    files.create_dir(path, recursive=True)
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")) \
        .withColumn("_digest", F.sha1(F.col("html").cast("binary")))
    shared = rows.where(F.octet_length("html") >= min_bytes).groupBy("_digest") \
        .agg(F.max("page_id").alias("_holder"), F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")
    revisits = salted_join(rows.select("page_id", "_digest"), shared, ["_digest"], F.col("page_id")) \
        .where(~F.col("page_id").eqNullSafe(F.col("_holder"))) \
        .select(F.col("page_id").alias("_id"), F.col("_digest").alias("_same"), "_holder").distinct()
    marked = rows.join(revisits, F.col("page_id").eqNullSafe(F.col("_id")) & (F.col("_digest") == F.col("_same")), "left")

    def write(rows: Iterator[tuple]) -> Iterator[tuple]:
        records, size = [], 0
        for page_id, url, html, holder in rows:
            records.append(gzip.compress(warc_record(page_id, url, html.encode(), holder), 6))
            size += len(records[-1])
            if size >= archive_bytes:
                yield _write_archive(folder, records)
                records, size = [], 0
        if records:
            yield _write_archive(folder, records)

    return map_rows(marked.select("page_id", "url", "html", "_holder"), write, "archive string, records long")


# ---- reading


def members(file, size: int) -> dict[str, tuple[int, int]]:
    """Offset and length of the data of every stored member, from the central directory."""
    tail_at = max(0, size - BLOCK - struct.calcsize(END_FORM))
    tail = file.read_at(size - tail_at, tail_at)
    if (at := tail.rfind(END)) < 0:
        raise ValueError("not a ZIP archive: no end of central directory")
    _, _, _, _, n, length, start, _ = struct.unpack_from(END_FORM, tail, at)
    if LIMIT_16 == n or LIMIT_32 in (length, start):
        locator = tail_at + at - struct.calcsize(LOCATOR_FORM)
        _, _, end64, _ = struct.unpack(LOCATOR_FORM, file.read_at(struct.calcsize(LOCATOR_FORM), locator))
        *_, n, length, start = struct.unpack(END64_FORM, file.read_at(struct.calcsize(END64_FORM), end64))
    directory, found, at = file.read_at(length, start), {}, 0
    for _ in range(n):
        entry = struct.unpack_from(CENTRAL_FORM, directory, at)
        method, (packed, plain, name_length, extra_length, note_length), offset = entry[4], entry[8:13], entry[16]
        at += struct.calcsize(CENTRAL_FORM)
        name = directory[at:at + name_length].decode()
        extra = directory[at + name_length:at + name_length + extra_length]
        at += name_length + extra_length + note_length
        if method:
            continue  # a compressed member can't be read by range
        wide = _wide_fields(extra)  # only the fields that did not fit, in this order
        plain = next(wide) if plain == LIMIT_32 else plain
        packed = next(wide) if packed == LIMIT_32 else packed
        offset = next(wide) if offset == LIMIT_32 else offset
        local = struct.unpack(LOCAL_FORM, file.read_at(struct.calcsize(LOCAL_FORM), offset))
        found[name] = offset + struct.calcsize(LOCAL_FORM) + local[9] + local[10], packed
    return found


def _wide_fields(extra: bytes) -> Iterator[int]:
    at = 0
    while at + 4 <= len(extra):
        kind, length = struct.unpack_from("<2H", extra, at)
        if kind == 1:
            return iter(struct.unpack_from(f"<{length // 8}Q", extra, at + 4))
        at += 4 + length
    return iter(())


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields, by lower-case name, and content of one record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)
    fields = {k.lower(): v for k, v in fields.items()}
    return fields, rest[:int(fields["content-length"])]


def _places(rows: Iterator[tuple]) -> Iterator[tuple]:
    for (archive,) in rows:
        files, path = _open(archive)
        with files.open_input_file(path) as file:
            found = members(file, file.size())
            base, _ = found[RECORDS]
            at, length = found[INDEX]
            for line in file.read_at(length, at).splitlines():
                place = json.loads(line)
                yield archive, base + place["offset"], place["length"]


def _read(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Reads records by range; one archive stays open while its records follow each other."""
    opened, file = None, None
    for archive, offset, length in rows:
        if archive != opened:
            with suppress(AttributeError):
                file.close()
            files, path = _open(archive)
            opened, file = archive, files.open_input_file(path)
        fields, content = parse_record(gzip.decompress(file.read_at(length, offset)))
        number = lambda name: int(fields[name]) if name in fields else None
        digest = fields["warc-payload-digest"].removeprefix("sha1:")
        if fields["warc-type"] == "response" and payload_digest(content) != digest:
            raise ValueError(f"{archive}: the record at {offset} is damaged")
        yield (number("x-page-id"), number("x-payload-length"), digest, fields["warc-type"],
               number("x-refers-to-page-id"), fields["warc-target-uri"], archive, offset, length)


def read_archives(archives: DataFrame, tasks: int | None = None) -> DataFrame:
    """One row per record of the archives named in column ``archive``; each response's payload is verified."""
    places = map_rows(archives.select("archive").repartition(tasks or archives.sparkSession.sparkContext.defaultParallelism),
                      _places, "archive string, offset long, length long")
    return map_rows(places, _read, "page_id long, payload_bytes long, payload_digest string, record_type string, "
                                   "refers_to long, url string, archive string, offset long, length long")


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archives all pages and returns what the archives' records say of each."""
    folder = work_dir(spark, "page-archives")
    written = write_archives(spark.read.parquet(table_path(base_dir, "pages")), f"{folder}/archives")
    written.write.parquet(f"{folder}/written")  # only what finished tasks report
    return read_archives(spark.read.parquet(f"{folder}/written")) \
        .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
