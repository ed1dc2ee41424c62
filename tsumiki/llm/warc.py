"""Derived WARC records: metadata and plain text of archived HTTP responses.

Every response gives a ``metadata`` record with its HTTP headers, title and
links, and, if it holds text, a ``conversion`` record with that text. Both name
the response they come from (WARC-Refers-To) and carry its date, address and
payload digest. Records are independent of each other, so nothing is shuffled.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECORDS = """warc_type string, record_id string, refers_to string, target_uri string, date string, content_type string,
source_digest string, block_digest string, block string"""

#: Elements whose content no reader of a page sees, and those that begin and end a line of text.
UNSEEN = {"script", "style", "noscript", "template", "head"}
BLOCKS = set("p div br hr li ul ol tr table h1 h2 h3 h4 h5 h6 article section header footer nav pre blockquote".split())

_TAG = re.compile(r"<(/?)(?:([a-z][a-z0-9]*)|[/!?])", re.I)
_CLOSING = {"!--": re.compile("-->")} | {name: re.compile(rf"</{name}\s*>", re.I) for name in UNSEEN}
_TITLE, _TITLE_END = re.compile(r"<title\b", re.I), re.compile(r"</title\s*>", re.I)
_LINK = re.compile(r"""\bhref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w-]+)", re.I)
_CHUNK_SIZE = re.compile(rb"([0-9a-fA-F]{1,15})[^\r\n]*\r?\n")


class Page(NamedTuple):
    """What an HTML page shows: its text, one line for each block and none of them empty, its title and its links."""

    text: str
    title: str | None
    links: list[str]


def read_page(page: str) -> Page:
    """Read an HTML page in one pass, in time proportional to its length however malformed it is.

    A tag ends at the next ``>``; without one, the rest of the page is text.
    Comments and unseen elements that are never closed hide only their tag.
    """
    pieces, links = [], []
    unclosed = set()  # what has no end after one place has none after a later one
    at = 0
    while tag := _TAG.search(page, at):
        pieces.append(page[at:tag.start()].replace("\n", " "))
        name = "!--" if page.startswith("<!--", tag.start()) else (tag[2] or "").lower()
        if name in _CLOSING and not tag[1] and name not in unclosed:
            if closing := _CLOSING[name].search(page, tag.end()):
                pieces.append(" ")
                at = closing.end()
                continue
            unclosed.add(name)
        end = page.find(">", tag.end())
        if end < 0:
            at = tag.start()
            break
        if name in BLOCKS:
            pieces.append("\n")
        elif name == "a" and not tag[1] and (link := _LINK.search(page, tag.end(), end)):
            links.append(html.unescape(next(filter(None, link.groups()), "")))
        at = end + 1
    pieces.append(page[at:].replace("\n", " "))
    lines = (" ".join(line.split()) for line in html.unescape("".join(pieces)).split("\n"))
    return Page("\n".join(filter(None, lines)), _title(page), links)


def _title(page: str) -> str | None:
    tag = _TITLE.search(page)
    begin = page.find(">", tag.end()) if tag else -1
    end = _TITLE_END.search(page, begin) if begin >= 0 else None
    return html.unescape(page[begin + 1:end.start()]) if end else None


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def split_response(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, headers and payload of an HTTP response."""
    head, _, payload = block.partition(b"\r\n\r\n")
    status, *lines = head.decode("latin-1").split("\r\n")
    return status, [(name.strip(), value.strip()) for name, _, value in (line.partition(":") for line in lines) if name], payload


def _joined_chunks(payload: bytes) -> bytes:
    """The content of a chunked payload; what does not follow the format stays as it is."""
    pieces, at = [], 0
    while size := _CHUNK_SIZE.match(payload, at):
        length = int(size[1], 16)
        if not length:
            return b"".join(pieces)
        pieces.append(payload[size.end():size.end() + length])
        at = size.end() + length
        at += 2 if payload.startswith(b"\r\n", at) else payload.startswith(b"\n", at)
    return b"".join([*pieces, payload[at:]])


def _inflated(payload: bytes) -> bytes:
    """The content of a gzip or deflate payload, up to its first damaged byte; plain payloads stay as they are."""
    for form in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):  # with either header, then without one
        reader, pieces = zlib.decompressobj(form), []
        try:
            for at in range(0, len(payload), 1 << 16):
                pieces.append(reader.decompress(payload[at:at + (1 << 16)]))
        except zlib.error:
            pass
        if any(pieces):
            return b"".join(pieces)
    return payload


def payload_text(headers: list[tuple[str, str]], payload: bytes) -> str | None:
    """The payload as text if its type is text; bytes that are not valid in its character set become U+FFFD.

    Chunks are joined, and gzip and deflate are undone. Payloads in other
    encodings give no text.
    """
    header = {name.lower(): value for name, value in reversed(headers)}  # of repeated headers, the first
    kind = header.get("content-type", "")
    if not re.match(r"text/|application/xhtml", kind, re.I):
        return None
    if "chunked" in header.get("transfer-encoding", "").lower():
        payload = _joined_chunks(payload)
    encoding = header.get("content-encoding", "").strip().lower()
    if encoding in ("gzip", "x-gzip", "deflate"):
        payload = _inflated(payload)
    elif encoding not in ("", "identity"):
        return None
    charset = _CHARSET.search(kind)
    try:
        return payload.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        return payload.decode("utf-8", "replace")


def derive_records(responses: DataFrame) -> DataFrame:
    """Metadata and conversion records of responses (record_id, target_uri, date, block).

    ``block`` is the binary HTTP message: status line, headers, empty line,
    payload. Columns of the result: ``refers_to`` is the response's record_id,
    ``source_digest`` the SHA-1 of its payload, ``block`` the new record's
    content. Record ids are derived from the response's id and address, so a
    rerun gives the same records.

    A null or empty block gives a metadata record without headers; payloads
    that are not text, and pages without any text, give no conversion record.
    Repeated responses give repeated records. Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, 1000) for at in range(0, batch.num_rows, 1000)):
                out = [record for row in part.to_pylist() for record in _records(**row)]
                yield pa.RecordBatch.from_pylist(out, _ARROW)

    columns = [F.col(c).cast("string") for c in ("record_id", "target_uri", "date")]
    return responses.select(*columns, F.col("block").cast("binary").alias("block")).mapInArrow(run, RECORDS)


_ARROW = pa.schema([(field.split()[0], pa.string()) for field in RECORDS.split(",")])


def _records(record_id: str | None, target_uri: str | None, date: str | None, block: bytes | None) -> Iterator[dict]:
    status, headers, payload = split_response(block or b"")
    text = payload_text(headers, payload)
    page = None
    if text is not None and any("html" in value.lower() for name, value in headers if name.lower() == "content-type"):
        page = read_page(text)
    fields = [("http-status-line", status)] if status else []
    fields += [(f"http-header-{name.lower()}", value) for name, value in headers]
    if page:
        fields += [("title", page.title)] if page.title is not None else []
        fields += [("outlink", link) for link in page.links]
    metadata = "".join(f"{name}: {' '.join(value.split())}\r\n" for name, value in fields)
    derived = [("metadata", "application/warc-fields", metadata)]
    if plain := page.text if page else text:
        derived.append(("conversion", "text/plain; charset=utf-8", plain))
    for kind, content_type, content in derived:
        content_bytes = content.encode("utf-8", "replace")
        yield {"warc_type": kind, "record_id": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {record_id} {target_uri}')}>",
               "refers_to": record_id, "target_uri": target_uri, "date": date, "content_type": content_type,
               "source_digest": digest(payload), "block_digest": digest(content_bytes), "block": content_bytes.decode()}


def write_warc(records: DataFrame, path: str) -> None:
    """Store records as gzipped WARC 1.1 files in the new folder ``path``, one file for each partition.

    The double line break that ends a record is the writer's line separator.
    Fields that are null are left out.
    """
    fields = {"WARC-Type": "warc_type", "WARC-Record-ID": "record_id", "WARC-Refers-To": "refers_to", "WARC-Target-URI": "target_uri",
              "WARC-Date": "date", "WARC-Block-Digest": "block_digest", "WARC-Source-Payload-Digest": "source_digest",
              "Content-Type": "content_type"}
    lines = [F.concat(F.lit(f"{name}: "), F.col(column)) for name, column in fields.items()]
    size = F.concat(F.lit("Content-Length: "), F.octet_length("block").cast("string"))
    record = F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, size), F.lit("\r\n\r\n"), F.col("block"))
    records.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)
