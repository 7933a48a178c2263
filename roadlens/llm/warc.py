"""WARC archives: writing deduplicated web pages, and reading archives that may be damaged.

The reader checks every gzip member, record header, length and payload digest.  Where a
check fails it looks for the next gzip member or version line from which a whole record
can be read, goes on there, and reports the bytes between as a quarantined gap.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from roadlens.llm.tables import read_table
from roadlens.session import run_dir, ship_package

SCHEMA = ("file string, position long, length long, gap_reason string, record_id string, record_type string, "
          "target_uri string, refers_to string, payload_digest string, payload binary")
_GZIP = b"\x1f\x8b\x08"
_VERSION = re.compile(rb"(?:\A|(?<=\n))WARC/\d\.\d\r\n")
_LENGTH = re.compile(rb"\r\nContent-Length: *(\d+) *\r\n", re.I)


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   least_shared: int = 100, records_per_file: int = 5000) -> None:
    """Write one record per page into WARC files in the new folder ``path``, each record as a gzip member of its own.

    Of pages with equal payloads of at least ``least_shared`` bytes, the one with the
    smallest id becomes a ``response``; the others become ``revisit`` records that name it
    and carry no payload.  A null html is an empty payload, a null url leaves the target
    out, and line breaks in a url are escaped.  Pages without an id are always responses, and
    so are all pages with the id that a ``revisit`` would name; different pages may share an id.
    An empty table writes no record; further columns are ignored.
    """
    own = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"),
                       F.coalesce(F.col(html_col), F.lit("")).alias("html"))
    own = own.withColumn("digest", F.sha2(F.encode("html", "UTF-8"), 256))
    digests = own.where((F.octet_length("html") >= least_shared) & F.col("page_id").isNotNull()).select("page_id", "digest")
    firsts = digests.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    revisits = (digests.join(firsts, "digest").where("page_id <> first").select("page_id", "digest", "first").distinct())
    record = _record(F.col("page_id"), F.col("url"), F.col("html"), F.col("digest"), F.col("first"))
    ship_package(pages.sparkSession)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                members = [_packed(text.as_py()) for text in batch.column(0).slice(start, 256)]
                yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], ["value"])

    # the line separator is the zero byte that ends each member
    (own.join(revisits, ["page_id", "digest"], "left").select(record.alias("value")).mapInArrow(pack, "value binary")
     .select(F.col("value").cast("string"))
     .write.option("lineSep", "\0").option("compression", "none")
     .option("maxRecordsPerFile", records_per_file).text(path))
    _name_archives(pages.sparkSession, path)


def _packed(record: str) -> bytes:
    """The gzip member of a record, without the zero byte at its end."""
    data = record.encode("utf-8", "surrogatepass") + b"\r\n"
    member = gzip.compress(data, 6, mtime=0)
    # a member ends with the highest byte of its length; from 16 MB on, an empty member follows
    return (member if member[-1] == 0 else member + gzip.compress(b"", mtime=0))[:-1]


def _name_archives(spark: SparkSession, path: str) -> None:
    """Give the text files just written to ``path`` the ending of gzipped archives."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    for file in store.listStatus(folder):
        name = file.getPath().getName()
        if name.startswith("part-") and name.endswith(".txt"):
            store.rename(file.getPath(), spark._jvm.org.apache.hadoop.fs.Path(folder, name.removesuffix(".txt") + ".warc.gz"))


def _record(page_id: Column, url: Column, html: Column, digest: Column, first: Column) -> Column:
    """The record without the line break that ends it."""
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length(html).cast("string"), F.lit("\r\n\r\n"))
    block = F.when(first.isNull(), F.concat(http, html)).otherwise(http)
    target = F.regexp_replace(F.regexp_replace(url, "\r", "%0D"), "\n", "%0A")
    return F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(first.isNull(), "response").otherwise("revisit"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"),
        F.lit("\r\nWARC-Date: "), F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()),
                                                "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.coalesce(F.concat(F.lit("\r\nWARC-Target-URI: "), target), F.lit("")),
        F.coalesce(F.concat(F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                                  "\r\nWARC-Refers-To: <urn:page:"), first.cast("string"), F.lit(">")), F.lit("")),
        F.lit("\r\nWARC-Payload-Digest: sha256:"), digest,
        F.lit("\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"), F.lit("\r\n\r\n"), block, F.lit("\r\n"))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records and quarantined gaps of all ``*.gz`` and ``*.warc`` files in ``path``, as ``SCHEMA`` says.

    Rows with a ``gap_reason`` are gaps, the others whole records.  ``position`` and
    ``length`` count bytes of the file, or of the unpacked stream where the damage lies
    inside a readable gzip member.  The payload is the body of the HTTP message, or the
    whole block of other records.  A task holds one archive file at a time.  A folder
    without archives gives an empty result.
    """
    ship_package(spark)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = [f.split()[0] for f in SCHEMA.split(", ")]
        kinds = [pa.string(), pa.int64(), pa.int64(), *[pa.string()] * 6, pa.binary()]
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows, held = [], 0
                for row in salvage(content.as_py()):
                    rows.append((path, *row))
                    held += len(row[-1] or b"")
                    if held > 16 << 20:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], fields)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], fields)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.{gz,warc}").load(path)
    return files.select("path", "content").mapInArrow(read, SCHEMA)


def salvage(data: bytes) -> Iterator[tuple]:
    """Rows of ``SCHEMA`` without ``file`` from the bytes of one archive."""
    if not data.startswith(_GZIP) and _VERSION.search(data):
        yield from _records(data)
        return
    at = gap = 0
    while at < len(data):
        text, used = _member(data, at)
        # a member in the middle of damage must unpack to its end or at least hold a record
        if used or (text and _VERSION.search(text)):
            if gap < at:
                yield _gap(gap, at - gap, "no gzip member")
            yield from _records(text)
            if used:
                at = gap = at + used
                continue
            gap = at
        found = data.find(_GZIP, at + 1)
        at = len(data) if found < 0 else found
    if gap < len(data):
        yield _gap(gap, len(data) - gap, "damaged gzip member")


def _member(data: bytes, at: int) -> tuple[bytes, int]:
    """What the gzip member at ``at`` unpacks to, up to the first damage, and its length; 0 if it breaks off."""
    unpacker, parts, view = zlib.decompressobj(31), [], memoryview(data)
    for start in range(at, len(data), 1 << 16):
        before = unpacker.copy()
        try:
            parts.append(unpacker.decompress(view[start:start + (1 << 16)]))
        except zlib.error:
            # a failed call returns nothing, so the block is unpacked again byte by byte
            try:
                for k in range(start, len(data)):
                    parts.append(before.decompress(view[k:k + 1]))
            except zlib.error:
                pass
            return b"".join(parts), 0
        if unpacker.eof:
            return b"".join(parts), min(start + (1 << 16), len(data)) - len(unpacker.unused_data) - at
    return b"".join(parts), 0


def _records(data: bytes) -> Iterator[tuple]:
    at = gap = 0
    reason = ""
    while at < len(data):
        row, end, why = _record_at(data, at)
        if row:
            if gap < at:
                yield _gap(gap, at - gap, reason)
            yield row
            at = gap = end
            continue
        reason = reason if gap < at else why
        found = _VERSION.search(data, at + 1)
        at = found.start() if found else len(data)
    if gap < len(data):
        yield _gap(gap, len(data) - gap, reason)


def _record_at(data: bytes, at: int) -> tuple[tuple | None, int, str]:
    if not _VERSION.match(data, at):
        return None, at, "no version line"
    body = data.find(b"\r\n\r\n", at) + 4
    # a header that runs into the next version line has lost its end
    length = _LENGTH.search(data, at, body) if body > 3 and not _VERSION.search(data, at + 1, body) else None
    if not length:
        return None, at, "no record header"
    end = body + int(length[1])
    if data[end:end + 4] != b"\r\n\r\n":
        return None, at, "wrong length"
    lines = (line.partition(":") for line in data[at:body].decode("utf-8", "replace").split("\r\n")[1:])
    header = {name.strip().lower(): value.strip() for name, _, value in lines if name}
    payload = data[body:end]
    if header.get("content-type", "").startswith("application/http"):
        payload = payload.partition(b"\r\n\r\n")[2]
    kind = header.get("warc-type", "")
    method, _, digest = header.get("warc-payload-digest", "").partition(":")
    if kind != "revisit" and method == "sha256" and hashlib.sha256(payload).hexdigest() != digest.lower():
        return None, at, "wrong payload digest"
    return (at, end + 4 - at, None, header.get("warc-record-id"), kind, header.get("warc-target-uri"),
            header.get("warc-refers-to"), digest or None, payload), end + 4, ""


def _gap(at: int, length: int, reason: str) -> tuple:
    return at, length, reason, None, None, None, None, None, None


def archive_report(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all ``pages`` and report each one as read back from the archives.

    A revisit takes its payload's length from the response it refers to.
    """
    path = run_dir(spark, "warc")
    write_archives(read_table(spark, folder, "pages"), path)
    number = lambda uri: F.regexp_extract(uri, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    records = read_archives(spark, path).where("gap_reason is null").select(
        number(F.col("record_id")).alias("page_id"), "record_type", "payload_digest",
        number(F.col("refers_to")).alias("refers_to"), F.octet_length("payload").cast("long").alias("own_bytes"))
    responses = records.where("record_type = 'response'").select(
        F.col("page_id").alias("refers_to"), F.col("own_bytes").alias("shared_bytes"))
    return (records.join(responses, "refers_to", "left")
            .select("page_id", F.coalesce("shared_bytes", "own_bytes").alias("payload_bytes"),
                    "payload_digest", "record_type", "refers_to"))
