"""WARC archives whose records can be read one by one.

Crawlers often compress a whole archive as one gzip stream, which can only be
read from its start. The normaliser inflates such a stream once, writes every
record as a gzip member of its own, and puts an index of the members' offsets
beside the archive.
"""

from __future__ import annotations

import gzip
import json
import re
import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator
from hashlib import sha1
from typing import BinaryIO

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.batches import map_columns
from salesmart.llm.files import create, open_random, unique_name, written

CHUNK = 1 << 20
PAGE_URN = "urn:page:"


def page_captures(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``(page_id, url, html, refers_to)``: which pages repeat the payload of another.

    The payload is ``html`` in UTF-8, empty for null. Of pages with equal
    payloads of at least ``least_bytes``, the one with the largest page_id is
    kept in full and ``refers_to`` names it on the others; smaller payloads are
    always kept. A page without an id refers to a page that has one. Repeated
    rows each stay, with the same reference.
    """
    html = F.coalesce("html", F.lit(""))
    digests = pages.select("page_id", F.sha1(html.cast("binary")).alias("digest"), F.octet_length(html).alias("size"))
    shared = digests.where(F.col("size") >= least_bytes).groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n"))
    # Stored, so that Spark can split the join where very many pages are equal.
    shared = written(shared.where("n > 1").drop("n"), "payloads")
    repeats = (
        digests.join(shared, "digest")
        .where("not page_id <=> refers_to")
        .select(F.coalesce("page_id", F.lit(-1)).alias("key"), "digest", "refers_to")
        .distinct()
    )
    return (
        pages.select("page_id", "url", html.alias("html"), F.coalesce("page_id", F.lit(-1)).alias("key"), F.sha1(html.cast("binary")).alias("digest"))
        .join(repeats, ["key", "digest"], "left")
        .select("page_id", "url", "html", "refers_to")
    )


def digest_of(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def format_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str = "1970-01-01T00:00:00Z") -> bytes:
    """One WARC record. A page that refers to another is a revisit: it states its payload's digest and size, without the payload."""
    revisit = refers_to is not None
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{PAGE_URN}{'' if page_id is None else page_id}>",
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url or ""),
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{digest_of(payload)}",
        "WARC-Payload-Length": len(payload),
        "Content-Type": "text/html; charset=utf-8",
    }
    if revisit:
        fields |= {
            "WARC-Refers-To": f"<{PAGE_URN}{refers_to}>",
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        }
    block = b"" if revisit else payload
    head = "".join(f"{name}: {value}\r\n" for name, value in {**fields, "Content-Length": len(block)}.items())
    return b"WARC/1.1\r\n" + head.encode("utf-8", "replace") + b"\r\n" + block + b"\r\n\r\n"


def read_header(stream: BinaryIO) -> tuple[bytes, dict[str, str]] | None:
    """The next record's header, as it stands and by lower-case field name; None at the end of the archive."""
    line = stream.readline()
    while line in (b"\r\n", b"\n"):
        line = stream.readline()
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"no WARC record starts with {line[:40]!r}")
    raw, fields = [line], {}
    while line.strip():
        line = stream.readline()
        if not line:
            raise EOFError("the archive ends within a header")
        raw.append(line)
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return b"".join(raw), fields


def _members(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Every record of an inflated archive as a gzip member; the payload passes through in chunks."""
    while (header := read_header(stream)) is not None:
        raw, fields = header
        packer = zlib.compressobj(6, zlib.DEFLATED, 31)
        out, left = [packer.compress(raw)], int(fields.get("content-length", 0))
        while left:
            chunk = stream.read(min(left, CHUNK))
            if not chunk:
                raise EOFError("the archive ends within a record")
            out.append(packer.compress(chunk))
            left -= len(chunk)
        yield fields, b"".join([*out, packer.compress(b"\r\n\r\n"), packer.flush()])


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite every archive of ``path`` into ``folder``; returns ``(source, path, index, records, whole)``.

    ``index`` is a file of one JSON line for each record: offset, length,
    record id, type and target. An archive that breaks off, or holds anything but
    records, is kept up to its last sound record and has ``whole`` false. An empty archive gives an empty
    one. A task works on one archive at a time and holds one compressed record.
    """

    def run(source: Iterable[tuple]) -> Iterator[tuple]:
        for (archive,) in source:
            path = f"{folder}/{unique_name('archive', '.warc.gz')}"
            offset = records = 0
            whole = True
            with open_random(archive) as packed, create(path) as out, create(f"{path}.idx") as index:
                try:
                    for fields, member in _members(gzip.GzipFile(fileobj=packed)):
                        out.write(member)
                        entry = {
                            "offset": offset,
                            "length": len(member),
                            "id": fields.get("warc-record-id"),
                            "type": fields.get("warc-type"),
                            "target": fields.get("warc-target-uri"),
                        }
                        index.write(json.dumps(entry).encode() + b"\n")
                        offset += len(member)
                        records += 1
                except (EOFError, ValueError, zlib.error, gzip.BadGzipFile):
                    whole = False
            yield archive, path, f"{path}.idx", records, whole

    return written(map_columns(archives, ["path"], run, "source string, path string, index string, records long, whole boolean"), "archives")


def require_whole(archives: DataFrame) -> DataFrame:
    """The normalised archives, or an error that names some of those that are not whole."""
    broken = [r["source"] for r in archives.where("not whole").select("source").limit(5).collect()]
    if broken:
        raise ValueError(f"records were lost with archives that are not whole: {', '.join(broken)}")
    return archives


def read_member(file: BinaryIO, offset: int, length: int) -> tuple[dict[str, str], bytes]:
    """One record, read at its offset: its header fields and its content."""
    import io

    file.seek(offset)
    stream = io.BytesIO(gzip.decompress(file.read(length)))
    _, fields = read_header(stream)
    return fields, stream.read(int(fields.get("content-length", 0)))


def _page(reference: str | None) -> int | None:
    number = (reference or "").removeprefix(f"<{PAGE_URN}").removesuffix(">")
    return int(number) if number else None


def read_pages(archives: DataFrame) -> DataFrame:
    """``(page_id, payload_bytes, payload_digest, record_type, refers_to, url)`` of every record, read through the indexes.

    Size and digest of a response are taken from its content, those of a
    revisit from what it states about the payload it leaves out.
    """

    def run(source: Iterable[tuple]) -> Iterator[tuple]:
        for path, index in source:
            with open_random(path) as file, open_random(index) as lines:
                entries = lines.read().splitlines()
                for entry in map(json.loads, entries):
                    fields, content = read_member(file, entry["offset"], entry["length"])
                    if entry["type"] == "revisit":
                        size, digest = int(fields["warc-payload-length"]), fields["warc-payload-digest"].removeprefix("sha1:")
                    else:
                        size, digest = len(content), digest_of(content)
                    yield _page(entry["id"]), size, digest, entry["type"], _page(fields.get("warc-refers-to")), entry["target"]

    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string"
    return map_columns(archives, ["path", "index"], run, schema)
