"""Derive metadata and plain-text conversion records from WARC response records.

Each response gives two records, as the WARC 1.1 standard defines them: a ``metadata``
record with the response's own headers, and a ``conversion`` record with the readable
text of its HTML. The text is taken from the page as it was before it was
chunked or compressed for the transfer. Both records refer to the response by its record id and keep its target
URI, date and payload digest; the conversion also names the metadata record it was
made with. Record ids are derived from the response's id, so that a rerun gives the
same records.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

# Where something begins that a reader never sees, and where each kind of it ends.
_HIDDEN = re.compile(r"<(!--|(?:script|style|noscript|template|head)\b)", re.IGNORECASE)
_HIDDEN_ENDS = {name: re.compile(rf"</{name}\s*>", re.IGNORECASE) for name in ("script", "style", "noscript", "template", "head")} \
    | {"!--": re.compile("-->")}
# The rest of a tag; a ">" inside a quoted attribute does not end it.
_TAG_REST = r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+>"""
# Tags that begin or end a line of text.
_BLOCK = re.compile(
    r"</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|figure|footer|form|h[1-6]|header|hr|li|main|nav|ol|p|pre|section"
    r"|table|tr|ul)(?![\w-])" + _TAG_REST, re.IGNORECASE)
_TAG = re.compile(r"<[/!?]?[a-zA-Z]" + _TAG_REST)
# The line before each chunk of a body.
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\r\n]*)?\r\n")
# Compressed bytes read at once.
_PART = 1 << 16

Headers = list[tuple[str, str]]


def _without_hidden(page: str) -> str:
    """``page`` without comments, scripts and the like; what is never closed stays, but for its tag."""
    parts, done, at, unclosed = [], 0, 0, set()
    while begin := _HIDDEN.search(page, at):
        name, at = begin[1].lower(), begin.end()
        end = None if name in unclosed else _HIDDEN_ENDS[name].search(page, at)
        if end is None:
            unclosed.add(name)  # nor is any later one closed
            continue
        parts.append(page[done:begin.start()])
        done = at = end.end()
    return "".join(parts) + page[done:]


def readable_text(page: str) -> str:
    """The text of a page as a reader sees it: no markup, scripts or styles, one line per block."""
    flat = re.sub(r"\s+", " ", _without_hidden(page))
    text = html.unescape(_TAG.sub("", _BLOCK.sub("\n", flat)))
    return "\n".join(line for line in map(str.strip, text.split("\n")) if line)


def parse_headers(block: str) -> Headers:
    """``(name, value)`` pairs after the first line of a header block; folded lines are joined."""
    unfolded = re.sub(r"\r?\n[ \t]+", " ", block)
    lines = unfolded.splitlines()[1:]
    return [(name.strip(), value.strip()) for name, colon, value in (line.partition(":") for line in lines) if colon]


def split_headers(data: bytes) -> tuple[str, bytes]:
    """A header block and what follows its blank line."""
    head, _, rest = data.partition(b"\r\n\r\n")
    return head.decode("utf-8", "replace"), rest


def sha1_digest(data: bytes) -> str:
    """A digest as WARC headers write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def header_block(headers: Headers) -> str:
    """A WARC header block, up to and with its blank line."""
    return "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in headers) + "\r\n"


def _joined_chunks(data: bytes) -> bytes:
    """The content of a body sent in chunks; a body that was stored without its chunk sizes comes as it is."""
    parts, at = [], 0
    while size := _CHUNK_SIZE.match(data, at):
        length = int(size[1], 16)
        if length == 0:
            return b"".join(parts)
        parts.append(data[size.end():size.end() + length])
        at = size.end() + length + 2
    return b"".join(parts) or data


def _inflated(data: bytes, coding: str) -> bytes:
    """``data`` without its compression, as far as it can be read; data that is not compressed comes as it is."""
    if coding == "zstd":
        unpacker = zstandard.ZstdDecompressor().decompressobj()
    elif coding == "deflate" and (len(data) < 2 or int.from_bytes(data[:2]) % 31):
        unpacker = zlib.decompressobj(-zlib.MAX_WBITS)  # some servers leave out the header
    else:
        unpacker = zlib.decompressobj(zlib.MAX_WBITS | 32)
    parts = []
    try:
        for at in range(0, len(data), _PART):
            parts.append(unpacker.decompress(data[at:at + _PART]))
            if unpacker.unused_data:
                break
    except (zlib.error, zstandard.ZstdError):
        pass
    return b"".join(parts) or data


def page_bytes(http_headers: Headers, payload: bytes) -> bytes:
    """The page that ``payload`` transfers, without chunks and gzip, deflate or Zstandard compression."""
    codings = {wanted: [c.strip().lower() for name, value in http_headers if name.lower() == wanted for c in value.split(",")]
               for wanted in ("transfer-encoding", "content-encoding")}
    if "chunked" in codings["transfer-encoding"]:
        payload = _joined_chunks(payload)
    for coding in reversed(codings["content-encoding"] + codings["transfer-encoding"]):
        if coding.removeprefix("x-") in ("gzip", "deflate", "zstd"):
            payload = _inflated(payload, coding.removeprefix("x-"))
    return payload


def derive(record: bytes) -> list[tuple[str, Headers, str]]:
    """``(type, headers, block)`` of the records derived from one response; none for other records."""
    head, block = split_headers(record)
    warc = {name.lower(): value for name, value in parse_headers(head)}
    if not head.startswith("WARC/") or warc.get("warc-type") != "response" or "warc-record-id" not in warc:
        return []
    length = warc.get("content-length", "")
    block = block[:int(length)] if length.isdecimal() else block
    http, payload = split_headers(block)
    http_headers = parse_headers(http)
    content_type = next((v for name, v in http_headers if name.lower() == "content-type"), "text/html")
    charset = re.search(r"charset=[\"']?([\w.:-]+)", content_type)
    page = page_bytes(http_headers, payload)
    try:
        text = page.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        text = page.decode("utf-8", "replace")

    source = warc["warc-record-id"]
    ids = {kind: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source} {kind}')}>" for kind in ("metadata", "conversion")}
    kept = [(name, warc[name.lower()]) for name in ("WARC-Target-URI", "WARC-Date") if name.lower() in warc]
    payload_digest = warc.get("warc-payload-digest", sha1_digest(payload))
    fields = [("source-status", http.splitlines()[0] if http else ""), ("source-payload-digest", payload_digest),
              *((f"source-header-{name.lower()}", value) for name, value in http_headers)]
    blocks = {"metadata": ("application/warc-fields", "".join(f"{name}: {value}\r\n" for name, value in fields)),
              "conversion": ("text/plain; charset=utf-8", readable_text(text))}
    out = []
    for kind, (mime, content) in blocks.items():
        data = content.encode("utf-8", "replace")
        link = [("WARC-Concurrent-To", ids["metadata"])] if kind == "conversion" else []
        out.append((kind, [("WARC-Type", kind), ("WARC-Record-ID", ids[kind]), ("WARC-Refers-To", source), *link, *kept,
                           ("WARC-Source-Payload-Digest", payload_digest), ("WARC-Block-Digest", sha1_digest(data)),
                           ("Content-Type", mime), ("Content-Length", str(len(data)))], content))
    return out


def derive_records(responses: DataFrame, record_col: str = "record") -> DataFrame:
    """The derived records of every response: ``type, record_id, refers_to, target_uri, source_digest, header, block``.

    ``header`` and ``block`` as UTF-8, followed by two line ends, are the record as a WARC
    file holds it. Null records and records of other types give nothing; repeated
    responses give repeated records.
    """
    columns = {"record_id": "WARC-Record-ID", "refers_to": "WARC-Refers-To", "target_uri": "WARC-Target-URI",
               "source_digest": "WARC-Source-Payload-Digest"}
    names = ["type", *columns, "header", "block"]

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for record in batch.column(0).to_pylist():
                for kind, headers, block in derive(record) if record else ():
                    values = dict(headers)
                    rows.append((kind, *(values.get(c) for c in columns.values()), header_block(headers), block))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in (zip(*rows) if rows else [()] * len(names))],
                                             names=names)

    return responses.select(responses[record_col].cast("binary")).mapInArrow(convert, ", ".join(f"{n} string" for n in names))
