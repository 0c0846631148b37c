"""Writing web pages as WARC archives and reading archives back, damaged ones included."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.tables import stored

END = "\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_VERSION = re.compile(rb"WARC/1\.[01]\r?\n")
_HEAD_END = re.compile(rb"\r?\n\r?\n")
_MEMBER = b"\x1f\x8b\x08"


def base32_sha1(text: Column) -> Column:
    """Upper-case base32 SHA-1 of a string's UTF-8 bytes: five hexadecimal digits are four of base 32."""
    digest = F.sha1(F.encode(text, "utf-8"))
    parts = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_pages(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                revisit_bytes: int = 0, date: str = "2025-01-01T00:00:00Z") -> None:
    """Write one WARC record per page as uncompressed archives under ``path``.

    The payload is the page in UTF-8 (null: empty).  Of pages with equal payloads of at least
    ``revisit_bytes`` bytes, the one with the largest id is a response and the others are
    revisits that refer to it and carry no payload.  A page without an id is a response whose
    record is named ``urn:page:``.  Other columns are ignored.  The records are built by column
    expressions; one text row ends as a record does, so Spark's text files are archives.  Only
    ids and digests are grouped, and the pages are joined on their id alone.
    """
    pages = pages.select(F.col(id_col).alias("page"), F.col(url_col).alias("url"), F.coalesce(html_col, F.lit("")).alias("html"))
    html = F.col("html")
    keys = stored(pages.select(F.col("page").alias("id"), base32_sha1(html).alias("digest"),
                               F.octet_length(html).cast("bigint").alias("bytes")), "page-digests")
    groups = stored(keys.where(F.col("bytes") >= revisit_bytes).groupBy("digest")
                    .agg(F.max("id").alias("response"), F.count(F.lit(1)).alias("n")).where("n > 1")
                    .drop("n"), "page-copies")
    revisits = stored(keys.join(groups, "digest").where("id <> response and bytes >= " + str(int(revisit_bytes)))
                      .select(F.col("id").alias("revisit"), F.col("digest").alias("of"), "response").distinct(), "revisits")
    digest, size = base32_sha1(html), F.octet_length(html)
    line = lambda *parts: F.concat(*(F.lit(p) if isinstance(p, str) else p.cast("string") for p in parts), F.lit("\r\n"))
    http = F.concat(line("HTTP/1.1 200 OK"), line("Content-Type: text/html; charset=utf-8"),
                    line("Content-Length: ", size), F.lit("\r\n"))
    again = F.col("response").isNotNull()
    body = F.concat(http, F.when(again, F.lit("")).otherwise(html))
    url = F.regexp_replace("url", r"[\x00-\x20\x7f]", "%20")
    record = F.concat(
        line("WARC/1.1"), line("WARC-Type: ", F.when(again, F.lit("revisit")).otherwise(F.lit("response"))),
        line("WARC-Record-ID: <urn:page:", F.coalesce(F.col("page").cast("string"), F.lit("")), ">"), line("WARC-Date: ", date),
        F.coalesce(line("WARC-Target-URI: ", url), F.lit("")),
        F.when(again, F.concat(line("WARC-Profile: ", _PROFILE), line("WARC-Refers-To: <urn:page:", F.col("response"), ">")))
        .otherwise(F.lit("")),
        line("WARC-Payload-Digest: sha1:", digest), line("Content-Type: application/http; msgtype=response"),
        line("Content-Length: ", F.octet_length(body)), F.lit("\r\n"), body)
    (pages.join(revisits, (F.col("page") == F.col("revisit")) & (digest == F.col("of")), "left").select(record.alias("value"))
     .write.option("lineSep", END).text(path))


@dataclass
class Record:
    """A record, or with ``problem`` set a run of bytes that holds none."""

    start: int
    stop: int
    headers: dict[str, str] = field(default_factory=dict)
    body: bytes = b""
    problem: str | None = None

    @property
    def http(self) -> tuple[dict[str, str], bytes]:
        """Headers and payload of an HTTP message; without one, no headers and the whole body."""
        if not self.body.startswith(b"HTTP/") or not (end := _HEAD_END.search(self.body)):
            return {}, self.body
        return _fields(self.body[:end.start()]), self.body[end.end():]


def _fields(head: bytes) -> dict[str, str]:
    lines = re.sub(rb"\r?\n[ \t]+", b" ", head).decode("utf-8", "replace").splitlines()[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}


def _parse(data: memoryview | bytes, at: int, whole: bool) -> tuple[Record, int] | str:
    """The record at ``at`` and where the next begins, or what is wrong with it."""
    if not _VERSION.match(data, at):
        return "no version line"
    if not (end := _HEAD_END.search(data, at)):
        return "unfinished header"
    headers = _fields(bytes(data[at:end.start()]))
    length = headers.get("content-length", "")
    if not length.isascii() or not length.isdigit():
        return "no content length"
    stop = end.end() + int(length)
    if stop > len(data):
        return "cut short"
    after = bytes(data[stop:stop + 4])
    if after != END.encode() and not (whole and len(data) == stop):
        return "wrong content length"
    record = Record(at, stop, headers, bytes(data[end.end():stop]))
    for name, content in (("warc-block-digest", record.body), ("warc-payload-digest", record.http[1])):
        kind, _, digest = headers.get(name, "").partition(":")
        if kind.lower() == "sha1" and headers.get("warc-type") != "revisit" and (
                digest.upper() != base64.b32encode(hashlib.sha1(content).digest()).decode()):
            return f"wrong {name[5:].replace('-', ' ')}"
    return record, stop + 4


def _member(data: bytes, at: int) -> tuple[bytes, int] | str:
    """The gzip member at ``at`` unpacked and where it ends, or what is wrong with it."""
    unpack, parts, step = zlib.decompressobj(31), [], 1 << 16
    try:
        while not unpack.eof:
            if at >= len(data):
                return "cut short"
            parts.append(unpack.decompress(data[at:at + step]))
            at += step
    except zlib.error:
        return "broken gzip member"
    return b"".join(parts), min(at, len(data)) - len(unpack.unused_data)


def salvage(data: bytes) -> Iterator[Record]:
    """The records of an archive in order; damaged stretches come as records with a ``problem``.

    Gzip members with one record each and uncompressed records are both read.  Where a record
    fails its checks (header, length, end, digests), the search goes on at the next version
    line or gzip member from which a whole record can be read.
    """
    at, bad, why = 0, None, ""
    marks = re.compile(_VERSION.pattern + b"|" + re.escape(_MEMBER))
    while at < len(data):
        start, packed = at, data.startswith(_MEMBER, at)
        found: tuple | str
        if packed:
            member = _member(data, at)
            found = member if isinstance(member, str) else _parse(member[0], 0, True)
            if not isinstance(found, str):
                found = (Record(at, member[1], found[0].headers, found[0].body), member[1])
        else:
            found = _parse(data, at, False)
        if isinstance(found, str):
            if bad is None:
                bad, why = start, found
            following = marks.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if bad is not None:
            yield Record(bad, start, problem=why)
            bad = None
        yield found[0]
        at = found[1]
    if bad is not None:
        yield Record(bad, len(data), problem=why)


RECORDS = ("file string, start bigint, stop bigint, problem string, record_id string, type string, uri string, "
           "refers_to string, payload_digest string, payload_bytes bigint")


def read_archives(spark: SparkSession, path: str, payloads: bool = False) -> DataFrame:
    """One row per record of the archives under ``path``, and one per damaged stretch.

    A stretch that holds no readable record has its reason in ``problem`` and nulls beyond
    ``start`` and ``stop``, its bytes in the file.  ``payload_bytes`` is the length of the full
    payload, for revisits as their HTTP header states it.  With ``payloads`` the payload itself
    follows as binary.  An archive is read by one task, so files should be of the usual size of
    up to a gigabyte.
    """
    names = [f.name for f in _schema(payloads)]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch[0], batch[1]):
                rows, size = [], 0
                for r in salvage(content.as_py()):
                    head, body = r.http
                    revisit = r.headers.get("warc-type") == "revisit"
                    length = int(head.get("content-length") or 0) if revisit else len(body)
                    kind, _, digest = r.headers.get("warc-payload-digest", "").partition(":")
                    rows.append((file.as_py(), r.start, r.stop, r.problem, *map(r.headers.get, (
                        "warc-record-id", "warc-type", "warc-target-uri", "warc-refers-to")), digest or None,
                        None if r.problem else length, *([None if r.problem else body] if payloads else [])))
                    size += len(body) if payloads else 0
                    if len(rows) == 10_000 or size > 1 << 24:
                        yield _batch(rows, payloads)
                        rows, size = [], 0
                if rows:
                    yield _batch(rows, payloads)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(read, RECORDS + (", payload binary" if payloads else "")).select(*names)


def _schema(payloads: bool) -> pa.Schema:
    kinds = {"bigint": pa.int64(), "string": pa.string()}
    fields = [(n, kinds[k]) for n, k in (x.split() for x in RECORDS.split(", "))]
    return pa.schema(fields + ([("payload", pa.binary())] if payloads else []))


def _batch(rows: list[tuple], payloads: bool) -> pa.RecordBatch:
    schema = _schema(payloads)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
