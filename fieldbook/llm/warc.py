"""Write web pages as WARC archives and read archives back, damaged ones included.

:func:`write_archives` stores each page as one record in a gzip member of its
own.  Spark's text writer puts the finished members into files, so archives go to
any store that Spark can write and survive lost executors.  A page whose payload
equals that of a page with a smaller id becomes a revisit record that refers to it.

:func:`read_archives` walks the members and plain records of each file.  Where
a record fails its checks, the reader searches for the next member or version line
that holds a valid record, goes on from there, and reports the bytes between as a
gap.  Each file is held by one task while it is read, so archives should be a few
hundred megabytes at most.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.session import cut_lineage

VERSION = b"WARC/1.1"
START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
EMPTY_MEMBER = b"\x1f\x8b\x08\x00\x00\x00\x00\x00\x00\xff\x03\x00\x00\x00\x00\x00\x00\x00\x00\x00"

RECORDS = """path string, position bigint, length bigint, record_type string, record_id string, target_uri string,
    refers_to string, payload_digest string, payload_bytes bigint, payload binary, problem string"""


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def one_line(value: str) -> str:
    """A header value: line breaks would end the header early."""
    return re.sub(r"[\r\n]+", " ", value)


def page_record(page: int | None, url: str | None, payload: bytes, first: int | None) -> bytes:
    """The WARC record of a page: a response, or a revisit without the payload if ``first`` names the page that has it."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if first is not None else http + payload
    head = [
        VERSION.decode(),
        f"WARC-Type: {'response' if first is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page is None else page}>",
        f"WARC-Target-URI: {one_line(url or '')}",
        f"WARC-Payload-Digest: sha1:{sha1_base32(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if first is not None:
        head += [f"WARC-Refers-To: <urn:page:{first}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def gzip_member(record: bytes) -> bytes:
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress(record) + packer.flush()


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write ``pages`` (page_id, url, html) as gzipped WARC files below ``path``.

    Of pages with equal payloads of at least ``least_bytes``, that with the smallest
    id is the response and the others revisit it; smaller payloads are always written
    in full.  NULL html is an empty payload.  A row that repeats the id of the
    response is a response too, and a page without an id refers to the response.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    pages = pages.select(F.col("page_id").cast("bigint"), "url", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"))
    shared = (
        pages.where(F.octet_length("html") >= least_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
        .where("copies > 1 and first is not null")
        .select("digest", "first")
    )
    # A stored table on this side lets Spark split the task of a payload that very many pages share.
    rows = pages.join(cut_lineage(shared, "shared-payloads"), "digest", "left")

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch[c].to_pylist() for c in ("page_id", "url", "html", "first")]
            out = [gzip_member(page_record(p, u, h.encode(), None if f == p else f)) for p, u, h, f in zip(*columns)]
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], names=["member"])

    (
        rows.select("page_id", "url", "html", "first")
        .mapInArrow(members, "member binary")
        .select(F.col("member").cast("string"))
        .write.option("encoding", "ISO-8859-1")
        .option("lineSep", EMPTY_MEMBER.decode("latin-1"))
        .text(path)
    )


def unpack(data: bytes, at: int) -> tuple[bytes, int] | None:
    """The content of the gzip member at ``at`` and its end, or None if it is damaged."""
    member, parts = zlib.decompressobj(31), []
    view, step = memoryview(data), 1 << 14
    try:
        while not member.eof:
            if at >= len(data):
                return None
            parts.append(member.decompress(view[at : at + step]))
            at += step
    except zlib.error:
        return None
    return b"".join(parts), min(at, len(data)) - len(member.unused_data)


def holds(digest: str, contents: list[bytes]) -> bool | None:
    """Whether ``digest`` (``algorithm:value``) is that of one of ``contents``; None if its algorithm is not known.

    The value may be hexadecimal, base32 or base64, the first two in either case.
    """
    name, _, value = digest.partition(":")
    name, value = name.lower().replace("-", ""), value.rstrip("=")
    if name not in ("md5", "sha1", "sha256", "sha384", "sha512"):
        return None
    for content in contents:
        raw = hashlib.new(name, content).digest()
        base32, base64_ = (f(raw).decode().rstrip("=") for f in (base64.b32encode, base64.b64encode))
        if value.lower() == raw.hex() or value.upper() == base32 or value == base64_:
            return True
    return False


def plain_digest(digest: str) -> str | None:
    """A SHA-1 digest as bare upper-case base32; others as they are written, None if there is none."""
    name, _, value = digest.partition(":")
    if name.lower().replace("-", "") != "sha1":
        return digest or None
    return base64.b32encode(bytes.fromhex(value)).decode() if re.fullmatch("[0-9a-fA-F]{40}", value) else value.upper()


def unchunked(payload: bytes) -> bytes:
    """The content of a chunked HTTP payload, up to where it was cut; unchanged if it is not chunked after all."""
    parts, at = [], 0
    while size := re.compile(rb"([0-9a-fA-F]{1,15})[ \t]*(?:;[^\r\n]*)?\r\n").match(payload, at):
        length = int(size[1], 16)
        if not length:
            return b"".join(parts)
        parts.append(payload[size.end() : size.end() + length])
        at = size.end() + length + 2
    return b"".join(parts) if parts and at >= len(payload) else payload


def parse(data: bytes, at: int = 0) -> tuple[dict | None, int, str]:
    """The record whose version line is at ``at``, its end, and what is wrong with it if it has to be rejected."""
    end = data.find(b"\r\n\r\n", at)
    if not re.compile(rb"WARC/1\.[01]\r\n").match(data, at) or end < 0:
        return None, at, "no record header"
    fields = {}
    for line in data[at:end].split(b"\r\n")[1:]:
        name, _, value = line.partition(b":")
        fields[name.strip().lower().decode("latin-1")] = value.strip().decode("utf-8", "replace")
    size = fields.get("content-length", "")
    if not re.fullmatch("[0-9]{1,18}", size):
        return None, at, "no content length"
    block = data[end + 4 : end + 4 + int(size)]
    stop = end + 4 + int(size)
    if data[stop : stop + 4] != b"\r\n\r\n":
        return None, at, "record does not end where its length says"
    kind, payload, told = fields.get("warc-type", ""), block, None
    contents = [block]
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        told = re.search(rb"(?im)^content-length: *([0-9]{1,18})\r?$", http)
        contents = [payload]
        if re.search(rb"(?im)^transfer-encoding:.*\bchunked\b", http):
            payload = unchunked(payload)
            contents.append(payload)
    digest = fields.get("warc-payload-digest", "")
    whole = holds(fields.get("warc-block-digest", ""), [block])
    if whole is False:
        return None, at, "block does not match its digest"
    # The digest of a truncated payload may be that of the full one, and a revisit's is that of another record.
    if whole is None and kind != "revisit" and "warc-truncated" not in fields and holds(digest, contents) is False:
        return None, at, "payload does not match its digest"
    found = {
        "record_type": kind,
        "record_id": fields.get("warc-record-id"),
        "target_uri": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to"),
        "payload_digest": plain_digest(digest),
        "payload_bytes": int(told[1]) if told and kind == "revisit" else len(payload),
        "payload": None if kind == "revisit" else payload,
    }
    return found, stop + 4, ""


def record_at(data: bytes, at: int) -> tuple[list[dict], int, str]:
    """The records of the member or plain record at ``at``, where it ends, and why it is rejected if it is."""
    if data.startswith(b"\x1f\x8b\x08", at):
        member = unpack(data, at)
        if member is None:
            return [], at, "damaged gzip member"
        content, end = member
        return [r | {"position": at, "length": end - at} for r in records(content)], end, ""
    record, end, problem = parse(data, at)
    return [{**(record or {}), "position": at, "length": end - at}], end, problem


def records(data: bytes) -> Iterator[dict]:
    """All valid records of an archive's bytes in order, and a row with a ``problem`` for every gap between them."""
    at, gap, why = 0, None, ""
    while at < len(data):
        found, end, problem = record_at(data, at)
        if problem:
            if gap is None:
                gap, why = at, problem
            following = START.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if gap is not None:
            yield {"position": gap, "length": at - gap, "record_type": "gap", "problem": why}
            gap = None
        yield from found
        at = end
    if gap is not None:
        yield {"position": gap, "length": at - gap, "record_type": "gap", "problem": why}


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every record of the WARC files below ``path``, plain or gzipped; damaged stretches are rows with a ``problem``.

    ``position`` and ``length`` count bytes of the file, for gzipped records those of
    their member.  Payloads come without the chunks of their transfer; a payload that was cut short has
    the bytes that are there.  SHA-1 digests are bare upper-case base32, others keep their
    algorithm's name.  Revisit records hold the size and digest of the payload that they refer to.
    """
    names = [c.split()[0] for c in RECORDS.split(",")]

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                rows, size, name = [], 0, batch["path"][i].as_py()
                for record in records(batch["content"][i].as_py()):
                    size += len(record.get("payload") or b"") if payloads else 0
                    rows.append({**dict.fromkeys(names), **record, "path": name} | ({} if payloads else {"payload": None}))
                    if size > 16 << 20 or len(rows) >= 10_000:
                        yield table(rows)
                        rows, size = [], 0
                if rows:
                    yield table(rows)

    def table(rows: list[dict]) -> pa.RecordBatch:
        kind = {"position": pa.int64(), "length": pa.int64(), "payload_bytes": pa.int64(), "payload": pa.binary()}
        return pa.RecordBatch.from_pylist(rows, schema=pa.schema([(n, kind.get(n, pa.string())) for n in names]))

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(walk, RECORDS)
