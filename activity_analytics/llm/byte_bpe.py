"""Byte-level BPE encoding and decoding with a public vocabulary of ranks.

Texts are split into words by the vocabulary's split pattern. Within each Spark task
every new distinct word is encoded once, by a recursive DuckDB query: the word's token
positions join the merge table, the pair of lowest rank is contracted from left to right, and
the query recurs on the words that changed until none does. Token ids are decoded by
an ordered aggregation of the vocabulary's byte strings.

A round contracts every occurrence of its pair, so a word of many thousand letters takes as many
rounds as it has different pairs. This equals one contraction at a time if merging the bytes
of any token of the vocabulary gives that token, as it does for trained vocabularies: no
contraction can then bring about a pair of lower rank.
"""

from __future__ import annotations

import base64
import unicodedata
import zlib
from collections.abc import Iterator, Sequence
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .word_hashes import range_hashes, text_chunks
from .worker_memory import releasing

# Bytes of encoded words a worker process remembers before it starts afresh; this bounds its memory, not what it encodes.
REMEMBERED_BYTES = 48 << 20
# Words given to one recursive query.
QUERY_WORDS = 20_000
# Rows per output batch; token arrays are larger than their texts.
OUTPUT_ROWS = 1000

# A token stands in the encoding query as one character, this far above its id: the private-use planes.
TOKEN_CHARACTERS = 0xF0000

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
# Characters with the Unicode property White_Space.
_SPACES = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

ENCODE_SQL = """
WITH RECURSIVE encoded(word, tokens) USING KEY (word) AS (
    SELECT word, tokens FROM words
    UNION
    SELECT e.word, replace(e.tokens, b.pair, b.merged)
    FROM encoded e JOIN (
        SELECT word, arg_min(pair, rank) AS pair, chr((983040 + min(rank))::INTEGER) AS merged
        FROM (SELECT word, unnest(parts[:-2]) || unnest(parts[2:]) AS pair
              FROM (SELECT word, string_split(tokens, '') AS parts FROM encoded)) pairs
        JOIN merges USING (pair)
        GROUP BY word) b USING (word)
)
SELECT tokens FROM encoded ORDER BY word
"""

DECODE_SQL = """
SELECT coalesce(d.bytes, ''::BLOB) AS bytes
FROM encoded e LEFT JOIN (
    SELECT word, unhex(string_agg(hex, '' ORDER BY place)) AS bytes
    FROM (SELECT word, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM encoded) positions
    JOIN vocabulary USING (token)
    GROUP BY word) d USING (word)
ORDER BY e.word
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Byte string to rank from a file of ``<base64> <rank>`` lines."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=1)
def _character_classes() -> np.ndarray:
    kinds = np.fromiter((" LN".find(unicodedata.category(chr(c))[0]) for c in range(0x110000)), np.int8, 0x110000)
    kinds[kinds < 1] = _OTHER
    kinds[_SPACES] = _SPACE
    return kinds


def word_starts(characters: np.ndarray, at: np.ndarray) -> np.ndarray:
    """True where a word of the split pattern begins; ``at`` holds the offsets of the texts in ``characters``.

    A word is a contraction ending (``'s 't 're 've 'm 'll 'd``), or a run of
    letters, of numbers or of other characters with one blank before it, or a run of
    white space without the character before the next word.
    """
    n = len(characters)
    kind = _character_classes()[characters]
    begins = np.ones(n + 1, bool)
    begins[1:n] = kind[1:] != kind[:-1]
    begins[at] = True
    starts = begins[:n].copy()
    text_start = np.zeros(n + 1, bool)
    text_start[at] = True
    before = np.flatnonzero((kind == _SPACE) & begins[1:] & ~text_start[1:])  # white space right before a word
    starts[before] = True
    starts[before[characters[before] == 0x20] + 1] = False
    padded = np.concatenate([characters, np.zeros(2, characters.dtype)])
    quote = np.flatnonzero((characters == ord("'")) & starts & begins[1:] & ~text_start[1:])
    one, two = padded[quote + 1], padded[quote + 2]
    short = np.isin(one, [ord(c) for c in "stmd"])
    long = np.isin(one.astype(np.int64) * 65536 + two, [ord(a) * 65536 + ord(b) for a, b in ("re", "ve", "ll")]) \
        & ~text_start[np.minimum(quote + 2, n)]
    for chosen, length in ((quote[short], 2), (quote[long & ~short], 3)):
        starts[chosen + 1] = False
        after = chosen + length
        starts[after[after < n]] = True
    return starts


def _characters(tokens: Sequence[int]) -> str:
    return "".join(chr(TOKEN_CHARACTERS + token) for token in tokens)


class BpeCodec:
    """Encodes and decodes lists of words by DuckDB queries over one vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.byte_tokens = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        merges = [(_characters([ranks[t[:k]], ranks[t[k:]]]), rank) for t, rank in ranks.items()
                  for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks]
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "200MB"})
        self._table("merges", pa.table({"pair": pa.array([pair for pair, _ in merges], pa.string()),
                                        "rank": pa.array([rank for _, rank in merges], pa.int64())}))
        self._table("vocabulary", pa.table({"token": pa.array(ranks.values(), pa.int32()),
                                            "hex": [t.hex() for t in ranks]}))

    def _table(self, name: str, rows: pa.Table) -> None:
        self.db.register("given", rows)
        self.db.execute(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM given")
        self.db.unregister("given")

    def encode(self, words: Sequence[bytes]) -> list[list[int]]:
        """Token ids of each word; a word that is itself a token has that id."""
        out: list[list[int] | None] = [[self.ranks[w]] if w in self.ranks else None for w in words]
        left = [k for k, ids in enumerate(out) if ids is None]
        for first in range(0, len(left), QUERY_WORDS):
            part = left[first:first + QUERY_WORDS]
            tokens = [_characters(self.byte_tokens[np.frombuffer(words[k], np.uint8)]) for k in part]
            self._table("words", pa.table({"word": np.arange(len(part)), "tokens": tokens}))
            for k, (merged,) in zip(part, self.db.execute(ENCODE_SQL).fetchall()):
                out[k] = [ord(c) - TOKEN_CHARACTERS for c in merged]
        return out

    def decode(self, tokens: Sequence[Sequence[int]]) -> list[bytes]:
        """The bytes of each list of token ids."""
        self._table("encoded", pa.table({"word": np.arange(len(tokens)),
                                         "tokens": pa.array(tokens, pa.list_(pa.int32()))}))
        return [row[0] for row in self.db.execute(DECODE_SQL).fetchall()]


class _Pieces:
    """Variable-length pieces stored end to end, gathered in any order."""

    def __init__(self, kind: type):
        self.flat, self.ends = np.zeros(0, kind), np.zeros(1, np.int64)

    def add(self, pieces: Sequence, flat: np.ndarray) -> None:
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum([len(p) for p in pieces], dtype=np.int64)])
        self.flat = np.concatenate([self.flat, flat])

    def gather(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The chosen pieces end to end, and the offset of each."""
        lengths = self.ends[which + 1] - self.ends[which]
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        return self.flat[np.repeat(self.ends[which] - offsets[:-1], lengths) + np.arange(offsets[-1])], offsets


class _Memory:
    """The words a worker process has met, with their token ids and the bytes decoded from those."""

    def __init__(self, codec: BpeCodec):
        self.codec = codec
        self.clear()

    def clear(self) -> None:
        # Ascending word hashes, and the place of each word among the stored tokens and bytes.
        self.hashes, self.order = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.tokens, self.bytes = _Pieces(np.int32), _Pieces(np.uint8)

    def size(self) -> int:
        """Bytes held for words."""
        return self.hashes.nbytes + self.order.nbytes + sum(p.flat.nbytes + p.ends.nbytes for p in (self.tokens, self.bytes))

    def places(self, raw: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """The place of each word ``raw[start:stop]``, encoding and decoding those not met before."""
        distinct, first, inverse = np.unique(range_hashes(raw, starts, stops, False), return_index=True,
                                             return_inverse=True)
        if self.size() > REMEMBERED_BYTES:
            self.clear()
        new = np.flatnonzero(~np.isin(distinct, self.hashes, assume_unique=True))
        if len(new):
            whole = raw.tobytes()
            ids = self.codec.encode([whole[starts[k]:stops[k]] for k in first[new]])
            plain = self.codec.decode(ids)
            hashes = np.concatenate([self.hashes, distinct[new]])
            order = np.concatenate([self.order, len(self.order) + np.arange(len(new))])
            ascending = np.argsort(hashes, kind="stable")
            self.hashes, self.order = hashes[ascending], order[ascending]
            self.tokens.add(ids, np.fromiter((i for word in ids for i in word), np.int32))
            self.bytes.add(plain, np.frombuffer(b"".join(plain), np.uint8))
        return self.order[np.searchsorted(self.hashes, distinct)][inverse]


_memories: dict[int, _Memory] = {}


def _worker_memory(vocabulary: int, ranks: dict[bytes, int]) -> _Memory:
    """This process's memory for a vocabulary, shared by the tasks that run in it one after another."""
    if vocabulary not in _memories:
        _memories.clear()
        _memories[vocabulary] = _Memory(BpeCodec(ranks))
    return _memories[vocabulary]


def encode_texts(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text",
                 keep_text: bool = False) -> DataFrame:
    """``<id_col>, tokens, decoded`` per row: token ids, and the bytes decoded from them again.

    With ``keep_text`` the text follows as a fourth column.

    ``ranks_path`` is read by the driver program; the vocabulary, of fixed size, is
    broadcast. Special tokens are not recognised: their spellings are ordinary text. A
    null or empty text has no tokens. Repeated rows are encoded like any others.
    """
    vocabulary = read_ranks(ranks_path)
    ranks, key = docs.sparkSession.sparkContext.broadcast(vocabulary), zlib.crc32(repr(vocabulary).encode())
    columns = docs.select(F.col(id_col), F.col(text_col))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = _worker_memory(key, ranks.value)
        for batch in batches:
            for start in range(0, len(batch), OUTPUT_ROWS):
                part = batch.slice(start, OUTPUT_ROWS)
                for row, raw, at in text_chunks(part.column(1)):
                    tokens, decoded = _encode_chunk(memory, raw, at)
                    given = [c.slice(row, len(at) - 1) for c in part.columns]
                    yield pa.RecordBatch.from_arrays([given[0], tokens, decoded, given[1]][:len(names)], names=names)

    kind = columns.schema[id_col].dataType.simpleString()
    names = [id_col, "tokens", "decoded", *[text_col] * keep_text]
    types = [kind, "array<int>", "binary", "string"]
    return columns.mapInArrow(releasing(encode), ", ".join(f"`{n}` {t}" for n, t in zip(names, types)))


def _encode_chunk(memory: _Memory, raw: np.ndarray, at: np.ndarray) -> tuple[pa.Array, pa.Array]:
    characters = np.frombuffer(raw.tobytes().decode().encode("utf-32-le"), np.uint32)
    byte_at = np.append(np.flatnonzero((raw & 0xC0) != 0x80), len(raw))
    character_at = np.searchsorted(byte_at, at)
    starts = byte_at[np.flatnonzero(word_starts(characters, character_at))]
    places = memory.places(raw, starts, np.append(starts[1:], len(raw))[:len(starts)])
    word_at = np.searchsorted(starts, at)
    tokens, token_at = memory.tokens.gather(places)
    plain, plain_at = memory.bytes.gather(places)
    return (pa.ListArray.from_arrays(pa.array(token_at[word_at].astype(np.int32)), pa.array(tokens)),
            pa.Array.from_buffers(pa.binary(), len(at) - 1,
                                  [None, pa.py_buffer(plain_at[word_at].astype(np.int32)), pa.py_buffer(plain)]))


def decode_tokens(encoded: DataFrame, ranks_path: str, id_col: str = "doc_id", tokens_col: str = "tokens") -> DataFrame:
    """``<id_col>, decoded`` per row from token ids of any origin; null or no tokens give no bytes."""
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    columns = encoded.select(F.col(id_col), F.col(tokens_col))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = None
        for batch in batches:
            codec = codec or BpeCodec(ranks.value)
            plain = codec.decode([ids or [] for ids in batch.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(plain, pa.binary())], names=[id_col, "decoded"])

    kind = columns.schema[id_col].dataType.simpleString()
    return columns.mapInArrow(releasing(decode), f"`{id_col}` {kind}, decoded binary")
