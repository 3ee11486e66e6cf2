"""Write pages as WARC archives and read archives back, damaged ones included.

``write_archives`` gives each page a record.  Of pages with equal payloads, the
one with the largest id keeps the payload in a ``response`` record and the
others become ``revisit`` records that point to it.  A revisit keeps the HTTP
header, whose ``Content-Length`` still tells the payload's size.  In a gzipped
archive each record is a member of its own, so damage to one leaves the others
readable.

``read_archives`` takes plain and gzipped archives.  A record counts only if its
header is complete, its length is right and a response's payload has the stated
SHA-1.  Where a check fails, the reader looks for the next version line (in a
gzipped archive also for the next member that unpacks) that begins a sound
record, goes on there, and reports the bytes between as a gap.

A null page body is an empty payload, and null ids and addresses are written as
empty.  Repeated pages with the largest id are all responses.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import time
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORDS_PER_ARCHIVE = 5_000

RECORDS_SCHEMA = (
    "archive string, offset long, length long, problem string, record_type string, page_id long, refers_to long, "
    "url string, payload_digest string, payload_bytes long, payload binary"
)

_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_FIELD = re.compile(rb"([!-9;-~]+):[ \t]*([^\r\n]*)\r\n")
_CONTROL = re.compile(r"[\x00-\x20\x7f]")
_MEMBER = b"\x1f\x8b\x08"
#: Ends a record, as the standard demands.
_RECORD_END = "\r\n\r\n"


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id: int | None, url: str | None, html: str | None, holder: int | None, date: str) -> str:
    payload = html or ""
    data = payload.encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(data)}\r\n\r\n"
    revisit = holder is not None and holder != page_id
    fields = [
        "WARC/1.0",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {_CONTROL.sub(lambda m: f'%{ord(m[0]):02X}', url or '')}",
        f"WARC-Payload-Digest: sha1:{_digest(data)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(http) + (0 if revisit else len(data))}",
    ]
    if revisit:
        fields += ["WARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{holder}>"]
    return "\r\n".join(fields) + "\r\n\r\n" + http + ("" if revisit else payload)


def _records(date: str, packed: bool):
    """Records as text, or each with its end as a gzip member."""

    def written(row: tuple) -> str | bytes:
        record = _record(*row, date)
        return gzip.compress((record + _RECORD_END).encode(), 6, mtime=0) if packed else record

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = zip(*(c.to_pylist() for c in batch.slice(at, 500).columns), strict=True)
                yield pa.RecordBatch.from_arrays([pa.array([written(row) for row in rows], pa.binary() if packed else pa.string())], names=["value"])

    return run


def write_archives(pages: DataFrame, folder: str, smallest_revisit: int = 0, compression: str = "gzip") -> None:
    """Write ``page_id``, ``url`` and ``html`` of ``pages`` as archives in ``folder``.

    Payloads under ``smallest_revisit`` bytes are always stored.  ``compression``
    is ``gzip`` or ``none``.
    """
    html = F.coalesce("html", F.lit(""))
    keyed = pages.select(F.col("page_id").cast("long"), "url", "html", F.sha1(html).alias("sha"), F.octet_length(html).alias("size"))
    held = keyed.where(F.col("size") >= smallest_revisit).groupBy("sha", "size").agg(F.max("page_id").alias("holder"), F.count("*").alias("n"))
    records = keyed.join(held.where("n > 1").drop("n"), ["sha", "size"], "left").select("page_id", "url", "html", "holder")
    date = time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime())
    packed = compression == "gzip"
    rows = records.mapInArrow(_records(date, packed), f"value {'binary' if packed else 'string'}").select(F.col("value").cast("string"))
    # The text writer passes bytes on as they are, and puts something after each row:
    # the record's end, or an empty gzip member, which unpacks to nothing.
    between = gzip.compress(b"", mtime=0).decode("latin-1") if packed else _RECORD_END
    rows.write.option("encoding", "ISO-8859-1").option("lineSep", between).option("maxRecordsPerFile", RECORDS_PER_ARCHIVE).text(folder)


def _number(text: bytes | None) -> int | None:
    found = re.fullmatch(rb"(?:<urn:page:)?(-?\d+)>?", text or b"")
    return int(found[1]) if found else None


def _sound_record(data: bytes, at: int) -> tuple[dict, int] | str:
    """The record at ``at`` and its end, or what is wrong with it."""
    version = _VERSION.match(data, at)
    if not version:
        return "no version line"
    fields, end = {}, version.end()
    while field := _FIELD.match(data, end):
        if field[1].lower() == b"warc-type" and b"warc-type" in fields:
            return "incomplete header"  # cut short, and run into the next record's
        fields[field[1].lower()] = field[2].strip()
        end = field.end()
    if data[end : end + 2] != b"\r\n" or not fields.get(b"content-length", b"").isdigit():
        return "incomplete header"
    start = end + 2
    stop = start + int(fields[b"content-length"])
    if data[stop : stop + 4] != b"\r\n\r\n":
        return "wrong length"
    kind, digest, payload, size = fields.get(b"warc-type", b"").decode("latin-1"), fields.get(b"warc-payload-digest", b"").decode("latin-1"), None, None
    digest = digest.removeprefix("sha1:")
    if kind in ("response", "revisit"):
        body = data.find(b"\r\n\r\n", start, stop)
        if body < 0:
            return "incomplete HTTP header"
        stated = re.search(rb"(?i)\r\ncontent-length:[ \t]*(\d+)", data[start:body])
        payload = data[body + 4 : stop]
        size = int(stated[1]) if stated and kind == "revisit" else len(payload)
        if kind == "response" and digest and _digest(payload) != digest:
            return "wrong payload digest"
    url = fields.get(b"warc-target-uri", b"").decode("utf-8", "replace")
    return {
        "record_type": kind, "page_id": _number(fields.get(b"warc-record-id")), "refers_to": _number(fields.get(b"warc-refers-to")), "url": url,
        "payload_digest": digest or None, "payload_bytes": size, "payload": payload if kind == "response" else None,
    }, stop + 4


def salvage(data: bytes) -> Iterator[tuple[int, int, str | None, dict]]:
    """Offset, length, problem and fields of each record and gap of a plain archive."""
    at = 0
    while at < len(data):
        found = _sound_record(data, at)
        if isinstance(found, tuple):
            yield at, found[1] - at, None, found[0]
            at = found[1]
            continue
        end = len(data)
        for version in _VERSION.finditer(data, at + 1):
            if isinstance(_sound_record(data, version.start()), tuple):
                end = version.start()
                break
        yield at, end - at, found, {}
        at = end


def _before_damage(data: bytes, at: int) -> list[bytes]:
    """What the damaged member at ``at`` gives up to the damage, unpacked in small steps."""
    member, parts = zlib.decompressobj(31), []
    try:
        for k in range(at, len(data), 64):
            parts.append(member.decompress(data[k : k + 64]))
    except zlib.error:
        pass
    return parts


def _unpacked(data: bytes) -> Iterator[tuple[int, int, bytes, str | None]]:
    """Offset, packed length, content and problem of each gzip member."""
    at = 0
    while at < len(data):
        member, parts, problem = zlib.decompressobj(31), [], None
        try:
            for k in range(at, len(data), 1 << 16):
                parts.append(member.decompress(data[k : k + (1 << 16)]))
                if member.eof:
                    end = min(k + (1 << 16), len(data)) - len(member.unused_data)
                    break
            else:
                end, problem = len(data), "member cut short"
        except zlib.error:
            end, problem, parts = len(data), "damaged member", _before_damage(data, at)
        if problem:
            following = data.find(_MEMBER, at + 1)
            while following >= 0:
                try:
                    if zlib.decompressobj(31).decompress(data[following : following + (1 << 16)]):
                        end = following
                        break
                except zlib.error:
                    pass
                following = data.find(_MEMBER, following + 1)
        yield at, end - at, b"".join(parts), problem
        at = end


def salvage_archive(data: bytes) -> Iterator[tuple[int, int, str | None, dict]]:
    """Like ``salvage``, for a plain or gzipped archive.

    Of a gzipped archive, a record's offset and length are those of its member;
    what a damaged member still gives is read too, and the member is reported.
    """
    if not data.startswith(_MEMBER):
        yield from salvage(data)
        return
    for at, length, content, problem in _unpacked(data):
        for _, _, inner, fields in salvage(content):
            if inner is None or problem is None:
                yield at, length, inner, fields
        if problem:
            yield at, length, problem, {}


def _read(with_payload: bool):
    names = [x.split()[0] for x in RECORDS_SCHEMA.split(", ")]
    kinds = [{"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[x.split()[1]] for x in RECORDS_SCHEMA.split(", ")]

    def batch(rows: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r.get(n) for r in rows], k) for n, k in zip(names, kinds, strict=True)], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for files in batches:
            for k in range(files.num_rows):
                rows, name = [], files.column(0)[k].as_py()
                for at, length, problem, fields in salvage_archive(files.column(1)[k].as_py()):
                    if not with_payload:
                        fields.pop("payload", None)
                    rows.append({"archive": name, "offset": at, "length": length, "problem": problem} | fields)
                    if len(rows) >= 500:
                        yield batch(rows)
                        rows = []
                if rows:
                    yield batch(rows)

    return run


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Every record of the archives under ``path``, and every gap, whose ``problem`` says why.

    One task reads an archive at a time and holds it in memory, unpacked only member by member.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(_read(with_payload), RECORDS_SCHEMA)
