"""Convert ARC web archives to WARC, and read WARC archives.

ARC files come in two versions with different header lines; both give each
record's length. A record becomes a WARC record with the same block and what WARC
asks for beyond that: an id, an ISO timestamp, a type and digests. Ids are derived from
a record's place in its file, so a repeated run writes the same archive.

Of records with equal payloads one stays whole and the others become revisit
records, which hold only the headers and refer to it.

Files are read whole, one at a time in each task, and unpacked as they are parsed; keep
them at the usual size of archive files (up to about 1 GB).
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.sources.store import stored

#: Fields of a record's header line by the version in the file's first record.
ARC_FIELDS = {
    b"1": ("url", "ip", "date", "type", "length"),
    b"2": ("url", "ip", "date", "type", "result", "checksum", "location", "offset", "filename", "length"),
}
#: Payloads of fewer bytes are always kept whole.
LEAST_REVISIT = 1000
#: The HTTP header that names a capture; of equal payloads the capture with the largest number stays.
CAPTURE_HEADER = b"x-capture-id"
END = b"\r\n\r\n"


def _opened(content: bytes) -> BinaryIO:
    raw = io.BytesIO(content)
    return io.BufferedReader(gzip.GzipFile(fileobj=raw)) if content[:2] == b"\x1f\x8b" else raw


def arc_records(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Number, header fields and block of each record; the first describes the file."""
    stream, number, fields = _opened(content), 0, ARC_FIELDS[b"1"]
    while line := stream.readline():
        if not line.strip():
            continue
        values = line.decode("utf-8", "replace").rstrip("\r\n").split(" ")
        if number == 0:  # written in either form, before the version is known
            fields = next((f for f in ARC_FIELDS.values() if len(f) == len(values)), fields)
        if len(values) != len(fields) or not values[-1].isdigit():
            raise ValueError(f"record {number} has no ARC header line: {line[:200]!r}")
        header = dict(zip(fields, values))
        block = stream.read(int(header["length"]))
        if len(block) != int(header["length"]):
            raise ValueError(f"record {number} ends before its declared length")
        if number == 0:
            if not header["url"].startswith("filedesc:"):
                raise ValueError("an ARC file must start with a filedesc record")
            fields = ARC_FIELDS[block.split(b" ", 1)[0]]
        yield number, header, block
        number += 1


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (by lower-case name) and block of each record."""
    stream = _opened(content)
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {line[:200]!r}")
        header = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            header[name.lower()] = value.strip()
        yield header, stream.read(int(header["content-length"]))


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """An HTTP response's headers, with the blank line, and its payload; without headers all is payload."""
    end = re.search(rb"\r?\n\r?\n", block) if block.startswith(b"HTTP/") else None
    return (block[: end.end()], block[end.end() :]) if end else (b"", block)


def _capture(headers: bytes) -> int | None:
    found = re.search(rb"(?mi)^" + re.escape(CAPTURE_HEADER) + rb":[ \t]*(\d+)[ \t]*\r?$", headers)
    return int(found[1]) if found else None


def _timestamp(date: str) -> str:
    """14 digits (or fewer, from the year on) as an ISO time in UTC."""
    full = (date + "00000101000000"[len(date) :])[:14]
    return f"{full[:4]}-{full[4:6]}-{full[6:8]}T{full[8:10]}:{full[10:12]}:{full[12:14]}Z"


def _record_id(path: str, number: int) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{number}')}>"


def _base32(digest: bytes) -> str:
    return "sha1:" + base64.b32encode(digest).decode()


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "content")


def _rows(parse: Callable[[str, bytes], Iterator[tuple]], schema: pa.Schema) -> Callable:
    """Turn files into rows, in batches of bounded size."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                rows, size = [], 0
                for row in parse(path.as_py(), content.as_py()):
                    rows.append(row)
                    size += 200 + sum(len(x) for x in row if isinstance(x, bytes))
                    if size > 8_000_000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return read


def _payload_keys(path: str, content: bytes) -> Iterator[tuple]:
    for number, _, block in arc_records(content):
        headers, payload = split_http(block)
        if number and headers and len(payload) >= LEAST_REVISIT:
            yield hashlib.sha1(payload).digest(), _capture(headers), _record_id(path, number)


def _converted(path: str, content: bytes) -> Iterator[tuple]:
    for number, header, block in arc_records(content):
        headers, payload = split_http(block)
        kind = "warcinfo" if number == 0 else "response" if headers else "resource"
        digest = hashlib.sha1(payload).digest()
        fields = [f"WARC-Record-ID: {_record_id(path, number)}", f"WARC-Date: {_timestamp(header['date'])}"]
        if number:
            fields += [f"WARC-Target-URI: {header['url']}", f"WARC-IP-Address: {header['ip']}", f"WARC-Payload-Digest: {_base32(digest)}"]
        media = {"warcinfo": "application/warc-fields", "response": "application/http; msgtype=response"}.get(kind, header["type"])
        if kind == "warcinfo":
            block = f"description: converted from ARC\r\nisPartOf: {header['url']}\r\n".encode()
        fields.append(f"Content-Type: {media}")
        comparable = headers and len(payload) >= LEAST_REVISIT
        yield _record_id(path, number), kind, "\r\n".join(fields).encode(), headers, block, digest if comparable else None


def _record(kind, fields, block):
    """The bytes of a WARC record, as a string column that holds them unchanged."""
    length = F.concat(F.lit("\r\nContent-Length: "), F.octet_length(block).cast("string"), F.lit("\r\n\r\n"))
    start = F.concat(F.lit("WARC/1.0\r\nWARC-Type: "), kind, F.lit("\r\n"))
    return F.concat(start.cast("binary"), fields, length.cast("binary"), block).cast("string")


def convert_arc(spark: SparkSession, arc_path: str, warc_path: str) -> None:
    """Convert all ARC files under a folder to gzipped WARC files in a new folder.

    Of HTTP responses with equal payloads of LEAST_REVISIT bytes or more, the one whose
    capture header has the largest number stays (without numbers, any one); the
    others revisit it. Headers must be those of ARC version 1 or 2; a damaged file fails the
    job with the reason. An empty folder gives an empty folder.
    """
    files = _files(spark, arc_path)
    keys = pa.schema([("payload", pa.binary()), ("capture", pa.int64()), ("record_id", pa.string())])
    copies = (
        files.mapInArrow(_rows(_payload_keys, keys), "payload binary, capture long, record_id string")
        .groupBy("payload").agg(F.max(F.struct("capture", "record_id"))["record_id"].alias("original"), F.count("*").alias("n"))
        .where("n > 1").drop("n")
    )
    parts = pa.schema([
        ("record_id", pa.string()), ("kind", pa.string()), ("fields", pa.binary()),
        ("headers", pa.binary()), ("block", pa.binary()), ("payload", pa.binary()),
    ])
    records = files.mapInArrow(
        _rows(_converted, parts), "record_id string, kind string, fields binary, headers binary, block binary, payload binary"
    ).join(stored(copies, "equal-payloads"), "payload", "left")
    reference = F.concat(
        F.col("fields"),
        F.concat(
            F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest\r\nWARC-Refers-To: "),
            F.col("original"),
        ).cast("binary"),
    )
    revisit = F.col("original").isNotNull() & (F.col("original") != F.col("record_id"))
    records.select(
        F.when(revisit, _record(F.lit("revisit"), reference, F.col("headers")))
        .otherwise(_record(F.col("kind"), F.col("fields"), F.col("block"))).alias("value")
    ).write.option("lineSep", END.decode()).option("compression", "gzip").text(warc_path)


def _captures(path: str, content: bytes) -> Iterator[tuple]:
    for header, block in warc_records(content):
        if header["warc-type"] in ("response", "revisit", "resource"):
            headers, payload = split_http(block)
            digest = base64.b32decode(header["warc-payload-digest"].removeprefix("sha1:")).hex()
            whole = header["warc-type"] != "revisit"
            if whole and hashlib.sha1(payload).hexdigest() != digest:
                raise ValueError(f"{header['warc-record-id']} differs from its digest")
            yield (
                header["warc-record-id"], header["warc-type"], header.get("warc-target-uri"), header["warc-date"], _capture(headers),
                len(payload) if whole else None, digest, header.get("warc-refers-to"),
            )


def read_captures(spark: SparkSession, warc_path: str) -> DataFrame:
    """The captures in WARC files, checked against their digests.

    Returns record_id, record_type, url, date, capture (from the capture header),
    payload_bytes, payload_digest (hexadecimal SHA-1) and refers_to (the capture that a
    revisit refers to). A revisit's payload_bytes are those of that capture.
    """
    schema = pa.schema([
        ("record_id", pa.string()), ("record_type", pa.string()), ("url", pa.string()), ("date", pa.string()), ("capture", pa.int64()),
        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("original", pa.string()),
    ])
    found = stored(_files(spark, warc_path).mapInArrow(
        _rows(_captures, schema),
        "record_id string, record_type string, url string, date string, capture long, payload_bytes long, payload_digest string, original string",
    ), "captures")
    originals = found.where("record_type != 'revisit'").select(
        F.col("record_id").alias("original"), F.col("capture").alias("refers_to"), F.col("payload_bytes").alias("original_bytes")
    )
    return found.join(originals, "original", "left").select(
        "record_id", "record_type", "url", "date", "capture",
        F.coalesce("payload_bytes", "original_bytes").alias("payload_bytes"), "payload_digest", "refers_to",
    )
