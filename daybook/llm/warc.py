"""Metadata and plain-text records derived from the responses of a web archive."""

from __future__ import annotations

import base64
import hashlib
import html
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from daybook.llm.words import slices

RECORDS = ("warc_type string, record_id string, refers_to string, target_uri string, warc_date string, "
           "payload_digest string, content string, record binary")
LINES = re.compile(rb"\r?\n")
# The rest of a tag: values in quotes may hold ">", and a tag left open ends with the page. So does everything
# below, so that no page is searched twice from the same place.
REST = r"""(?=[\s/>])(?:[^>=]+|=\s*(?:"[^"]*(?:"|\Z)|'[^']*(?:'|\Z))?)*+(?:>|\Z)"""
HIDDEN = re.compile(rf"<!--.*?(?:-->|\Z)|(?P<start><(?P<tag>script|style|noscript|template|title){REST})"
                    r"(?P<body>.*?)(?:</(?P=tag)\b[^>]*(?:>|\Z)|\Z)", re.DOTALL | re.IGNORECASE)
BREAKS = re.compile(r"</?(?:br|hr|p|div|li|ul|ol|tr|table|h[1-6]|section|article|header|footer|nav|aside|main|pre|"
                    rf"blockquote|dl|dt|dd|figure|form|body){REST}", re.IGNORECASE)
CELLS = re.compile(rf"</?t[dh]{REST}", re.IGNORECASE)
TAGS = re.compile(rf"</?[a-zA-Z!?][^\s/>]*{REST}")
LINKED = re.compile(rf"<(a|img|link|script|iframe)({REST})", re.IGNORECASE)
VALUES = re.compile(r"""([^\s=/>"']+)\s*=\s*("[^"]*"|'[^']*'|[^\s>]*)""")
SPACES = re.compile(r"[\t\r\f\v][ \t\r\f\v]*| [ \t\r\f\v]+")     # a single space stays
BLANKS = re.compile(r" ?\n[\n ]*")
CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.IGNORECASE)
CHUNK = re.compile(rb"[ \t]*([0-9a-fA-F]+)[^\r\n]*\r?\n")
ZLIB_FORMATS = {"gzip": (31,), "x-gzip": (31,), "deflate": (15, -15)}
PLAIN = re.compile(r"text/|application/(?:json|xml|javascript)|[^;]*\+(?:json|xml)", re.IGNORECASE)


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def split_head(data: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """The first line, the header fields in order, and what follows the blank line."""
    end = re.search(rb"\r?\n\r?\n", data)
    head, body = (data[:end.start()], data[end.end():]) if end else (data, b"")
    first, *lines = LINES.split(head)
    fields = [line.decode("utf-8", "replace").partition(":") for line in lines if b":" in line]
    return first.decode("utf-8", "replace"), [(k.strip(), v.strip()) for k, _, v in fields], body


def without_chunks(data: bytes) -> bytes:
    """The content of a chunked body; a body that isn't chunked after all comes back as it is."""
    parts, at = [], 0
    while size := CHUNK.match(data, at):
        length = int(size[1], 16)
        if not length:
            return b"".join(parts)
        parts.append(data[size.end():size.end() + length])
        at = size.end() + length
        at += 2 if data[at:at + 2] == b"\r\n" else data[at:at + 1] == b"\n"
    # A record can be cut off inside its last chunk.
    return b"".join(parts) if parts and at >= len(data) else data


def inflated(data: bytes, formats: tuple[int, ...]) -> bytes:
    """Compressed data unpacked, as far as it goes if cut off; data in none of the formats comes back as it is."""
    for bits in formats:
        parts, rest = [], data
        try:
            while rest:
                unpacker = zlib.decompressobj(bits)
                parts.append(unpacker.decompress(rest))
                rest = unpacker.unused_data
        except zlib.error:
            pass
        if any(parts):
            return b"".join(parts)
    return data


def decoded(payload: bytes, headers: dict[str, str]) -> bytes | None:
    """The payload without its transfer and content encodings; None if one of them is unknown here.

    Archives often store a payload decoded and keep the headers, so each step is taken only if the data fit it.
    """
    if "chunked" in headers.get("transfer-encoding", "").lower():
        payload = without_chunks(payload)
    for name in reversed(headers.get("content-encoding", "").lower().split(",")):
        name = name.strip()
        if name in ZLIB_FORMATS:
            payload = inflated(payload, ZLIB_FORMATS[name])
        elif name not in ("", "identity"):
            return None
    return payload


def read_page(page: str) -> tuple[str, str | None, list[dict[str, str]]]:
    """The readable text of an HTML page, a line for each block, its title and its links."""
    titles = []

    def hide(found: re.Match) -> str:
        if (found["tag"] or "").lower() == "title":
            titles.append(html.unescape(found["body"]).strip())
        return found["start"] or ""

    page = HIDDEN.sub(hide, page)
    links = [{"path": f"{tag.lower()}@{name.lower()}", "url": html.unescape(value.strip("\"'")).strip()}
             for tag, rest in LINKED.findall(page) for name, value in VALUES.findall(rest)
             if name.lower() in ("href", "src")]
    text = TAGS.sub("", CELLS.sub(" ", BREAKS.sub("\n", page)))
    return BLANKS.sub("\n", SPACES.sub(" ", html.unescape(text))).strip(), titles[0] if titles else None, links


def build(kind: str, source: dict[str, str], content_type: str, block: bytes) -> tuple[dict, bytes]:
    """A derived record, linked to its source; its id depends on the source alone."""
    refers_to = source.get("warc-record-id")
    name = refers_to or source.get("warc-target-uri", "") + source.get("warc-date", "")
    fields = {
        "WARC-Type": kind, "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name} {kind}')}>",
        "WARC-Refers-To": refers_to, "WARC-Target-URI": source.get("warc-target-uri"),
        "WARC-Date": source.get("warc-date"), "WARC-Block-Digest": digest(block),
        "Content-Type": content_type, "Content-Length": str(len(block))}
    fields = {k: v for k, v in fields.items() if v is not None}
    head = "WARC/1.0\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return fields, head.encode() + block + b"\r\n\r\n"


def derived(record: bytes) -> list[tuple]:
    """The metadata and the conversion record of one response record."""
    _, warc, http = split_head(record)
    source = {k.lower(): v for k, v in warc}
    if source.get("content-length", "").isdigit():
        http = http[:int(source["content-length"])]
    status, headers, payload = split_head(http)
    named = {k.lower(): v for k, v in headers}
    kind = named.get("content-type", "")
    body = decoded(payload, named)
    found = CHARSET.search(kind) or CHARSET.search((body or b"")[:2048].decode("latin-1"))
    try:
        text = (body or b"").decode(found[1] if found else "utf-8", "replace")
    except LookupError:
        text = (body or b"").decode("utf-8", "replace")
    title, links = None, []
    if not kind.strip() or "html" in kind.lower():
        text, title, links = read_page(text)
    elif not PLAIN.match(kind.strip()):
        text = ""
    payload_digest = source.get("warc-payload-digest") or digest(payload)
    metadata = json.dumps({
        "WARC-Header": dict(warc), "HTTP-Status": status, "HTTP-Headers": headers, "Payload-Digest": payload_digest,
        "Payload-Length": len(payload), "Title": title, "Links": links}, ensure_ascii=False)
    out = []
    for kind, content_type, content in (("metadata", "application/json", metadata), ("conversion", "text/plain", text)):
        content = content.encode("utf-8", "replace").decode()
        fields, whole = build(kind, source, content_type, content.encode())
        out.append((kind, fields["WARC-Record-ID"], fields.get("WARC-Refers-To"), fields.get("WARC-Target-URI"),
                    fields.get("WARC-Date"), payload_digest, content, whole))
    return out


def derivatives(responses: DataFrame) -> DataFrame:
    """Two derived records for every response record in the binary column ``record``.

    ``metadata`` tells the source's WARC and HTTP headers, title and links as JSON;
    ``conversion`` is its plain text: the readable text of an HTML page, other text as it is, and
    nothing for images and the like. Chunked, gzip and deflate bodies are decoded first; a body
    in another encoding has no text. Both name the response they refer to. ``record`` is the
    whole derived record, so that records written one after another make a WARC file. Other
    columns are kept, but for those named like a result. A null record gives no rows, and
    an empty or broken one gives records with what could be read.
    """
    names = [x.split()[0] for x in RECORDS.split(", ")]
    kept = [f for f in responses.schema.fields if f.name not in names]

    def derive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "record"):
            found = [(i, *row) for i, record in enumerate(batch.column("record").to_pylist()) if record is not None
                     for row in derived(record)]
            rows = list(zip(*found)) or [()] * (len(names) + 1)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name).take(pa.array(rows[0], pa.int64())) for f in kept),
                 *(pa.array(c, pa.binary() if n == "record" else pa.string()) for n, c in zip(names, rows[1:]))],
                [*(f.name for f in kept), *names])

    fields = "".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}, " for f in kept)
    return responses.select(*(f"`{f.name}`" for f in kept), "record").mapInArrow(derive, fields + RECORDS)
