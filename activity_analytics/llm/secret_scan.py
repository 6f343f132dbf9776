"""Find secrets in texts, also where they are wrapped in layers of encoding.

Three kinds are looked for: ``assign`` (a password, secret, token or API key set to a
value), ``access`` (an access key id) and ``hex`` (a long hexadecimal string).

A text is the first layer of a worklist. Each layer is scanned, and everything in
it that decodes becomes a further layer: percent escapes, ``\\u``/``\\x``/``&#`` character
escapes, base64, and gzip, zlib, bzip2, xz or Zstandard data inside base64. This goes
on until no layer yields another one; a layer equal to one it was unwrapped from, or met before
on another way from the same place, is not unwrapped again. Matches in a layer are mapped back to the code points of the
text that encode them.
"""

from __future__ import annotations

import base64
import bz2
import hashlib
import html
import lzma
import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Generator, Iterator
from itertools import accumulate, chain

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Span = tuple[str, int, int]
# Maps a span of a layer to the layer around it.
Outward = Callable[[int, int], tuple[int, int]]

KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ASSIGN_VALUE = 12
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
# Every hexadecimal match lies inside one of these rarer runs, which are also what base64 is written in.
_RUN = re.compile(r"[A-Za-z0-9+/_-]{16,}")

# One escaped ASCII character, or a run of escaped bytes of longer characters. A percent
# sign that was escaped again and again is unwrapped in one step, and so are a backslash and an ampersand below.
_PERCENT = re.compile(r"%(?:25)+|%[0-7][0-9A-Fa-f]|(?:%[89A-Fa-f][0-9A-Fa-f])+")
# A surrogate pair counts as one escape.
_UNICODE = re.compile(r"\\(?:u005[Cc])+|\\(?:x5[Cc])+|&(?:#38;)+|&(?:#[xX]26;)+|\\u[Dd][89ABab][0-9A-Fa-f]{2}\\u[Dd][C-Fc-f][0-9A-Fa-f]{2}|\\u[0-9A-Fa-f]{4}|\\U000?[0-9A-Fa-f]{5,6}"
                      r"|\\x[0-9A-Fa-f]{2}|&#(?:[0-9]{1,7}|[xX][0-9A-Fa-f]{1,6});")
# The shortest secret in base64 takes this many characters.
_BASE64_LENGTH = 20
_ALPHABET = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-")
_LINE = re.compile(r"[A-Za-z0-9+/_-]+")
# Lines of base64 with the line end before each; they may be indented.
_WRAPPED = re.compile(r"\n[ \t]*+[A-Za-z0-9+/_-]++(?:[ \t\r]*+\n[ \t]*+[A-Za-z0-9+/_-]++)*+")
# How gzip, bzip2, xz, Zstandard and zlib data begin in base64.
_COMPRESSED = re.compile(r"(?=H4sI|Qlpo|/Td6WFoA|KLUv/[Q-f]|eA[E-H]|eF[4-7]|eJ[w-z]|eN[o-r])")
# Characters of base64 decoded at once where compressed data may begin.
_PART = 1 << 14
# Secrets and all their encodings are printable ASCII; the shortest secret has 16 characters.
_PRINTABLE = re.compile(rb"[\t\n\r\x20-\x7E]{16,}")
# Bytes that tell the kinds of compressed data apart, and those that tell a layer from the ones around it.
_MAGIC_LENGTH = 6
_HEAD = 512
_RUN_BYTES = "".join(sorted(_ALPHABET)).encode() + b" \t\r\n"
# Up to the last space between two words of a line.
_LAST_GAP = re.compile(rb"(?s:.*)[^ \t\r\n][ \t]+(?=[^ \t\r\n])")

# Decompressed data is scanned in pieces of this size, whatever its full size; only a base64 run makes a piece longer.
PIECE = 1 << 20
# Characters repeated from the previous piece, so that a secret on the seam is found.
OVERLAP = 4096


def scan_layer(text: str) -> Iterator[Span]:
    """The secrets written plainly in ``text``: leftmost non-overlapping matches of each kind."""
    for m in _ASSIGN.finditer(text) if ":" in text or "=" in text else ():
        if m.end(2) - m.start(2) >= _ASSIGN_VALUE:
            yield "assign", m.start(), m.end()
    for m in _ACCESS.finditer(text):
        yield "access", m.start(), m.end()
    for run in _RUN.finditer(text):
        for m in _HEX.finditer(text, run.start(), run.end()):
            yield "hex", m.start(), m.end()


def _percent_character(escape: str) -> str | None:
    if escape.startswith("%25"):
        return "%"
    try:
        return bytes.fromhex(escape.replace("%", "")).decode()
    except UnicodeDecodeError:
        return None


def _unicode_character(escape: str) -> str | None:
    if escape[0] == "&":
        return html.unescape(escape[:escape.index(";") + 1])
    if escape[:6].lower() == "\\u005c" or escape[:4].lower() == "\\x5c":
        return "\\"
    codes = [int(code, 16) for code in re.findall(r"\\[uUx]([0-9A-Fa-f]+)", escape)]
    if max(codes) > 0x10FFFF:
        return None
    try:
        return "".join(map(chr, codes)).encode("utf-16", "surrogatepass").decode("utf-16")
    except UnicodeDecodeError:
        return None


def _unescaped(text: str, pattern: re.Pattern, character: Callable[[str], str | None]) -> tuple[str, Outward] | None:
    """``text`` with every escape replaced, and how its spans map back; None if nothing was replaced."""
    parts: list[str] = []
    begins, sources = [0], [0]  # where each literal or replaced piece begins, here and in ``text``
    length = done = 0
    for m in pattern.finditer(text):
        plain = character(m[0])
        if plain is None:
            continue
        for piece, source in ((text[done:m.start()], m.start()), (plain, m.end())):
            parts.append(piece)
            length += len(piece)
            begins.append(length)
            sources.append(source)
        done = m.end()
    if not done:
        return None
    parts.append(text[done:])

    def outer(start: int, end: int) -> tuple[int, int]:
        first, last = bisect_right(begins, start) - 1, bisect_right(begins, end - 1) - 1
        # Odd pieces are replaced escapes, of which a span covers the whole.
        a = sources[first] if first % 2 else sources[first] + start - begins[first]
        b = sources[last + 1] if last % 2 else sources[last] + end - begins[last]
        return a, b

    return "".join(parts), outer


def _decompressor(head: bytes):
    """A decompressor for data that begins with ``head``, or None if it is not compressed."""
    if head[:2] == b"\x1f\x8b" or (head[:1] == b"\x78" and len(head) > 1 and int.from_bytes(head[:2]) % 31 == 0):
        return zlib.decompressobj(47)
    if head[:3] == b"BZh":
        return bz2.BZ2Decompressor()
    if head[:6] == b"\xfd7zXZ\x00":
        return lzma.LZMADecompressor()
    if head[:4] == b"\x28\xb5\x2f\xfd":
        return zstandard.ZstdDecompressor().decompressobj()
    return None


def _pieces(inflater, data: bytes) -> Generator[bytes, None, bytes]:
    """What ``inflater`` makes of ``data``, in pieces of bounded size; returns what follows the end of the member."""
    if isinstance(inflater, (bz2.BZ2Decompressor, lzma.LZMADecompressor)):
        yield inflater.decompress(data, PIECE)
        while not (inflater.eof or inflater.needs_input):
            yield inflater.decompress(b"", PIECE)
    elif isinstance(inflater, type(zlib.decompressobj())):
        piece = bytes(PIECE)
        while not inflater.eof and (data or len(piece) == PIECE):
            piece = inflater.decompress(data, PIECE)
            data = inflater.unconsumed_tail
            yield piece
    else:
        # A Zstandard block of four bytes can stand for 128 KiB, and the output of a call has no limit.
        for k in range(0, len(data), 64):
            yield inflater.decompress(data[k:k + 64])
            if inflater.eof:
                return inflater.unused_data + data[k + 64:]
    return inflater.unused_data


def _unpacked(stream: Iterator[bytes], with_rest: bool) -> Iterator[bytes]:
    """The content of all compressed members of ``stream``, one after another.

    What follows them, or cannot be decompressed, comes as it is if ``with_rest``.
    """
    inflater, data = None, b""
    for part in chain(stream, [None]):
        data += part or b""
        while data and (inflater or part is None or len(data) >= _MAGIC_LENGTH):
            if inflater is None:
                if data[0] == 0:  # padding between members
                    data = data.lstrip(b"\0")
                    continue
                inflater = _decompressor(data)
            try:
                unused = None if inflater is None else (yield from _pieces(inflater, data))
            except _BROKEN:
                unused = None
            if unused is None:
                if with_rest:
                    yield data
                    yield from stream
                return
            data, inflater = unused, None if inflater.eof else inflater


_BROKEN = (zlib.error, OSError, EOFError, lzma.LZMAError, zstandard.ZstdError)


def _base64_parts(run: str, start: int) -> Iterator[bytes]:
    """The data that ``run`` encodes from ``start`` on, in parts."""
    return (_base64_bytes(run[k:k + _PART]) for k in range(start, len(run), _PART))


def _content(stream: Iterator[bytes]) -> Iterator[bytes]:
    """The compressed ``stream`` below all its compression; data that begins like an outer layer is left as it is."""
    seen: set[bytes] = set()
    while True:
        head = b""
        for part in stream:
            head += part
            if len(head) >= _HEAD:
                break
        stream = chain([head], stream)
        if head[:_HEAD] in seen or _decompressor(head) is None:
            return stream
        # What is not compressed in the outermost data is found without this.
        stream = _unpacked(stream, with_rest=bool(seen))
        seen.add(head[:_HEAD])


def _run_start(data: bytes) -> int:
    """Where the base64 run begins that ``data`` ends in, and that may go on after it."""
    other = len(data.rstrip(_RUN_BYTES))
    gap = _LAST_GAP.match(data, other)
    return gap.end() if gap else other


def _texts_inside(stream: Iterator[bytes]) -> Iterator[str]:
    """The printable stretches in the compressed ``stream`` below all its compression.

    They come piece by piece; a base64 run that a piece ends in is held back until it is whole.
    """
    held, fresh, size = [], [], 0
    for part in chain(_content(stream), [None]):
        if part is not None:
            fresh.append(part)
            size += len(part)
            if size < PIECE:
                continue
        data = b"".join(fresh)
        fresh, size = [], 0
        cut = len(data) if part is None else _run_start(data)
        if cut or part is None:
            block = b"".join([*held, data[:cut]])
            yield from (m[0].decode() for m in _PRINTABLE.finditer(block))
            held = [block[-OVERLAP:]]
        held.append(data[cut:])


def _base64_bytes(run: str) -> bytes:
    run = run[:len(run) - (len(run) % 4 == 1)]
    return base64.b64decode(run + "=" * (-len(run) % 4))


def _wrapped_runs(text: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of the base64 alphabet that go on over line ends, as the begin and end of each of their lines."""
    for m in _WRAPPED.finditer(text):
        end = m.start()
        while end and text[end - 1] in " \t\r":
            end -= 1
        start = end
        while start and text[start - 1] in _ALPHABET:
            start -= 1
        if m.end() - start > _BASE64_LENGTH:
            lines = [line.span() for line in _LINE.finditer(text, start, m.end())]
            if len(lines) > 1:
                yield lines


def _base64_layers(text: str) -> Iterator[tuple[str, Outward]]:
    """What is written in base64: in each run by itself, and in lines that are one run when joined.

    Where the encoded data begins is unknown, as a path or a name may stand right before
    it. Plain text shows at one of the four alignments, compressed data by its first bytes.
    """
    alone = ([run.span()] for run in _RUN.finditer(text) if run.end() - run.start() >= _BASE64_LENGTH)
    for lines in chain(alone, _wrapped_runs(text)):
        run = "".join(text[start:end] for start, end in lines).replace("-", "+").replace("_", "/")
        begins = [0, *accumulate(end - start for start, end in lines)]

        def outer(start: int, end: int, lines=lines, begins=begins) -> tuple[int, int]:
            first, last = bisect_right(begins, start) - 1, bisect_right(begins, end - 1) - 1
            return lines[first][0] + start - begins[first], lines[last][0] + end - begins[last]

        for shift in range(4):
            for m in _PRINTABLE.finditer(_base64_bytes(run[shift:])):
                yield m[0].decode(), lambda start, end, outer=outer, shift=shift, at=m.start(), size=len(run): outer(
                    shift + (at + start) * 4 // 3, min(size, shift - (-(at + end) * 4 // 3)))
        for m in _COMPRESSED.finditer(run):
            for inside in _texts_inside(_base64_parts(run, m.start())):
                yield inside, lambda start, end, outer=outer, at=m.start(), size=len(run): outer(at, size)


def _layers(text: str) -> Iterator[tuple[str, Outward]]:
    """Everything in ``text`` that decodes, and how its spans map back."""
    yield from _base64_layers(text)
    if "%" in text and (plain := _unescaped(text, _PERCENT, _percent_character)):
        yield plain
    if ("\\" in text or "&#" in text) and (plain := _unescaped(text, _UNICODE, _unicode_character)):
        yield plain


def _in_text(route: tuple | None, start: int, end: int) -> tuple[int, int]:
    """A layer's span in the whole text; ``route`` holds the mapping to the layer around it, and that layer's route."""
    while route:
        outward, route = route
        start, end = outward(start, end)
    return start, end


def _outermost(spans: set[Span]) -> Iterator[Span]:
    """``spans`` without those inside another of their kind: the same secret, read from another start."""
    reach: dict[str, int] = {}
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if end > reach.get(kind, -1):
            reach[kind] = end
            yield kind, start, end


def find_secrets(text: str) -> tuple[list[Span], list[Span]]:
    """Secrets written plainly, and all secrets with those in decoded layers; by start, then kind as listed."""
    order = lambda s: (s[1], KINDS.index(s[0]), s[2])
    plain = sorted(scan_layer(text), key=order)
    decoded: set[Span] = set()
    # Layers are unwrapped one at a time, so that only those around the current one are held.
    worklist = [(_layers(text), None, hash(text))]
    around, met = {hash(text)}, set()
    while worklist:
        layers, route, key = worklist[-1]
        layer, outward = next(layers, ("", None))
        if outward is None:
            worklist.pop()
            around.discard(key)
            continue
        inner, key = (outward, route), hash(layer)
        place = (key, *_in_text(inner, 0, len(layer)))
        if layer and key not in around and place not in met:
            met.add(place)
            decoded.update((kind, *_in_text(inner, start, end)) for kind, start, end in scan_layer(layer))
            around.add(key)
            worklist.append((_layers(layer), inner, key))
    return plain, sorted({*plain, *_outermost(decoded)}, key=order)


def spans_text(spans: list[Span]) -> str:
    """``kind:start:end`` of each span, comma-joined."""
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secrets per row: ``<id_col>, n_assign, n_access, n_hex, base_sha256, spans, n_decoded``.

    The counts and ``base_sha256`` (the digest of their spans' text) cover secrets
    written plainly; ``spans`` adds those found in decoded layers, ``n_decoded`` of
    them. Spans count code points, the end excluded. A null text is an empty one.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                plain, found = find_secrets(text.as_py() or "")
                counts = [sum(s[0] == kind for s in plain) for kind in KINDS]
                rows.append((*counts, hashlib.sha256(spans_text(plain).encode()).hexdigest(), spans_text(found),
                             len(found) - len(plain)))
            columns = [pa.array(c, t) for c, t in zip(
                zip(*rows) if rows else [[]] * 6, [pa.int64()] * 3 + [pa.string()] * 2 + [pa.int64()])]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=names)

    names = [id_col, "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_decoded"]
    ids = docs.select(F.col(id_col), F.col(text_col))
    key = ids.schema[id_col].dataType.simpleString()
    types = [key, "long", "long", "long", "string", "string", "long"]
    return ids.mapInArrow(scan, ", ".join(f"`{n}` {t}" for n, t in zip(names, types)))


def redact(text: str) -> str:
    """``text`` with every secret replaced by ``[kind]``; overlapping spans are replaced together."""
    parts, done = [], 0
    spans = find_secrets(text)[1]
    for k, (kind, start, end) in enumerate(spans):
        if start >= done:
            parts += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join(parts) + text[done:] if parts else text


def redact_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every secret in its texts replaced by its kind in brackets; null texts stay null."""

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text_col)
            texts = [None if t is None else redact(t) for t in (x.as_py() for x in batch.column(at))]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(clean, docs.schema)
