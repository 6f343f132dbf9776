"""Phrases whose words occur together more often than apart, counted by prefix-free parsing.

1. Texts are cut at punctuation and line ends into pieces, and a piece into overlapping
   chunks: a new chunk begins wherever the hash of the next ``LONGEST - 1`` words hits a
   trigger, and the chunk before it ends with these words. Equal passages are cut alike
   wherever they stand, so they give equal chunks.
2. The distinct chunks form a dictionary with the number of times each was parsed.
3. N-grams are counted inside the dictionary's chunks, times the chunk's frequency. An
   n-gram belongs to the chunk in which it starts before the next chunk, so those in
   the overlap count once.
4. Counting goes by length. A phrase can only be frequent if the shorter ones in it are,
   so each pass skips n-grams without an entry in a filter of the frequent ones before. The
   filter has a fixed size; as it fills, passes shuffle more rows and counts stay exact.

Phrases are counted by 64-bit hashes; two phrases share one with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.staging import staged
from .word_hashes import mix, range_hashes, text_chunks, word_ranges

# Words in the longest phrase. Chunks overlap by one word less.
LONGEST = 5
OVERLAP = LONGEST - 1
# One in so many word positions begins a new chunk.
TRIGGER = 16
# Bits of the filter that tells frequent n-grams (16 MB in every worker).
FILTER_BITS = 1 << 27
# A phrase's text is first looked for in one of so many of its occurrences.
NAMED_ONE_IN = 25

_WEIGHTS = mix(np.arange(1, LONGEST + 1, dtype=np.uint64)) | np.uint64(1)


def _folded() -> np.ndarray:
    """Byte mapping that lower-cases A-Z and turns the punctuation between pieces into line ends."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] = table[97:123]
    table[list(b".,;:!?")] = 10
    return table


def _rolling(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash per position of the ``length`` words from there on; positions too near the end hold no meaning."""
    padded = np.concatenate([hashes, np.zeros(length, np.uint64)])
    total = np.zeros(len(hashes), np.uint64)
    for k in range(length):
        total += padded[k:k + len(hashes)] * _WEIGHTS[k]
    return total


def parse_chunks(texts: pa.Array) -> Iterator[tuple[np.ndarray, list[bytes], np.ndarray]]:
    """``(row, chunk, starts)`` for runs of rows: words joined by one blank, and how many n-gram starts it owns."""
    table = _folded()
    for row, raw, at in text_chunks(texts):
        raw = table[raw]
        first, stop = word_ranges(raw, at)
        n = len(first)
        if not n:
            continue
        piece = np.cumsum((raw >= 10) & (raw <= 13))[first]
        text = np.searchsorted(at, first, "right") - 1
        begins = np.ones(n, bool)
        begins[1:] = (piece[1:] != piece[:-1]) | (text[1:] != text[:-1])
        opening = np.flatnonzero(begins)
        lengths = np.diff(np.append(opening, n))
        piece_end = np.repeat(opening + lengths, lengths)
        window = mix(_rolling(range_hashes(raw, first, stop, False), OVERLAP))
        begins |= (window % np.uint64(TRIGGER) == 0) & (np.arange(n) + OVERLAP <= piece_end)
        begin = np.flatnonzero(begins)
        following = np.append(begin[1:], n)
        last = np.minimum(following + OVERLAP, piece_end[begin])
        # All words end to end, each followed by one blank.
        size = stop - first + 1
        offset = np.concatenate([[0], np.cumsum(size)])
        flat = np.append(raw, np.uint8(32))[np.repeat(first - offset[:-1], size) + np.arange(offset[-1])]
        flat[offset[1:] - 1] = 32
        whole = flat.tobytes()
        chunks = [whole[a:b - 1] for a, b in zip(offset[begin].tolist(), offset[last].tolist())]
        yield row + text[begin], chunks, following - begin


def _chunk_dictionary(docs: DataFrame) -> DataFrame:
    """``lang, chunk, starts, times``: every distinct chunk of ``docs(lang, text)`` with its frequency."""

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, chunks, starts in parse_chunks(batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)), pa.array(chunks, pa.binary()).cast(pa.string()),
                     pa.array(starts, pa.int64())], names=["lang", "chunk", "starts"])

    chunks = docs.mapInArrow(parsed, "lang string, chunk string, starts long")
    return chunks.groupBy("lang", "chunk", "starts").agg(F.count("*").alias("times"))


class NgramReader:
    """N-gram hashes of dictionary chunks, read run by run from Arrow batches ``lang_key, chunk, starts``."""

    def __init__(self, batch: pa.RecordBatch):
        self.lang = batch.column(0).to_numpy().view(np.uint64)
        self.texts = batch.column(1)
        self.starts = batch.column(2).to_numpy()

    def runs(self) -> Iterator[NgramReader]:
        """This object, set in turn to each run of rows."""
        for row, self.raw, at in text_chunks(self.texts):
            self.first, self.stop = word_ranges(self.raw, at)
            hashes = range_hashes(self.raw, self.first, self.stop, False)
            word_at = np.searchsorted(self.first, at)
            local = np.repeat(np.arange(len(at) - 1), np.diff(word_at))
            self.row = row + local
            place = np.arange(len(self.first))
            self.left = word_at[local + 1] - place
            self.owned = place - word_at[local] < self.starts[self.row]
            self.hashes = hashes + self.lang[self.row]
            yield self

    def keys(self, length: int) -> np.ndarray:
        """The hash of the n-gram at every word; only valid where that many words are ``left``."""
        return mix(_rolling(self.hashes, length) + np.uint64(length))


def _member(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys & np.uint64(FILTER_BITS - 1)
    return (bits[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _frequent_filter(counted: DataFrame) -> np.ndarray:
    """A bitmap of ``FILTER_BITS`` bits with one set for each ``key``."""
    # Spark numbers places from 1, in pages of 4096 bytes.
    place = F.expr(f"(key & {FILTER_BITS - 1}L) + 1")
    pages = (counted.select(place.alias("place"))
             .groupBy(F.expr("bitmap_bucket_number(place)").alias("page"))
             .agg(F.expr("bitmap_construct_agg(bitmap_bit_position(place))").alias("bits")))
    out = np.zeros(FILTER_BITS // 8, np.uint8)
    for page, bits in pages.collect():
        out[(page - 1) * 4096:page * 4096] = np.frombuffer(bits, np.uint8)
    return out


def _count(chunks: DataFrame, lengths: Sequence[int], least: int, known: tuple[int, DataFrame] | None) -> DataFrame:
    """``key, n`` of the n-grams of the given lengths that occur ``least`` times or more.

    ``known``: a shorter length, and the frequent n-grams of that length.
    """
    context = chunks.sparkSession.sparkContext
    shorter, bits = (known[0], context.broadcast(_frequent_filter(known[1]))) if known else (0, None)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            times = batch.column(3).to_numpy()
            for run in NgramReader(batch).runs():
                possible = run.owned
                inner = _member(bits.value, run.keys(shorter)) if shorter else None
                keys, weights = [], []
                for length in lengths:
                    chosen = possible & (run.left >= length)
                    for k in range(length - shorter + 1 if shorter else 0):
                        chosen[:len(chosen) - k] &= inner[k:]
                    keys.append(run.keys(length)[chosen])
                    weights.append(times[run.row[chosen]])
                key, weight = np.concatenate(keys), np.concatenate(weights)
                if len(key):
                    order = np.argsort(key)
                    key, weight = key[order], weight[order]
                    new = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
                    yield pa.RecordBatch.from_arrays([pa.array(key[new].view(np.int64)),
                                                      pa.array(np.add.reduceat(weight, new))], names=["key", "n"])

    rows = chunks.select(F.xxhash64("lang"), "chunk", "starts", "times").mapInArrow(counted, "key long, n long")
    return rows.groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _named(chunks: DataFrame, counted: DataFrame, one_in: int) -> DataFrame:
    """``key, lang, phrase`` for n-grams in ``counted``, read from one in ``one_in`` of their occurrences."""
    bits = chunks.sparkSession.sparkContext.broadcast(_frequent_filter(counted))

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            draw = batch.column(4).to_numpy().view(np.uint64)
            for run in NgramReader(batch).runs():
                whole = run.raw.tobytes()
                for length in range(1, LONGEST + 1):
                    keys = run.keys(length)
                    chosen = run.owned & (run.left >= length) & (mix(keys ^ draw[run.row]) % np.uint64(one_in) == 0)
                    place = np.flatnonzero(chosen)
                    place = place[_member(bits.value, keys[place])]
                    found, one = np.unique(keys[place], return_index=True)
                    place = place[one]
                    texts = [whole[a:b] for a, b in zip(run.first[place].tolist(), run.stop[place + length - 1].tolist())]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(found.view(np.int64)), batch.column(3).take(pa.array(run.row[place])),
                         pa.array(texts, pa.binary()).cast(pa.string())], names=["key", "lang", "phrase"])

    rows = chunks.select(F.xxhash64("lang"), "chunk", "starts", "lang", F.xxhash64("chunk", "starts"))
    texts = rows.mapInArrow(named, "key long, lang string, phrase string").distinct()
    return texts.join(counted.select("key"), "key", "left_semi")


def _phrases(chunks: DataFrame, counted: DataFrame) -> DataFrame:
    """``lang, phrase, n`` for the n-grams in ``counted``, with their texts taken from the dictionary.

    A few occurrences name most of them; a second pass looks through all occurrences of the rest.
    """
    most = staged(_named(chunks, counted, NAMED_ONE_IN), "names")
    rest = _named(chunks, staged(counted.join(most, "key", "left_anti"), "unnamed"), 1)
    return most.union(rest).join(counted, "key").select("lang", "phrase", "n")


def _scored(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """``lang, phrase, a, l, r, n, score`` of each phrase of two words or more, by its lowest-scoring cut."""
    words = F.split("phrase", " ")
    cut = (phrases.where(F.instr("phrase", " ") > 0)
           .select("lang", "phrase", F.col("n").alias("a"), words.alias("words"),
                   F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("k"))
           .select("lang", "phrase", "a", "k", F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("left"),
                   F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ").alias("right")))
    parts = [phrases.select("lang", F.col("phrase").alias(side), F.col("n").alias(name))
             for side, name in (("left", "l"), ("right", "r"))]
    # Exact: a * n and l * r can pass 64 bits, and the quotient is at most 1000 * n.
    score = F.expr("(1000 * cast(a as decimal(19, 0)) * cast(n as decimal(19, 0))) div "
                   "(cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")
    cuts = cut.join(parts[0], ["lang", "left"]).join(parts[1], ["lang", "right"]).join(F.broadcast(totals), "lang")
    return (cuts.withColumn("score", score).groupBy("lang", "phrase", "a", "n")
            .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def _without_parts(candidates: DataFrame) -> DataFrame:
    """Candidates that do not lie inside a longer one as frequent as themselves.

    Looking one word further is enough: a phrase between the two is just as frequent.
    """
    words = F.split("phrase", " ")
    inner = F.array(F.array_join(F.slice(words, F.lit(1), F.size(words) - 1), " "),
                    F.array_join(F.slice(words, F.lit(2), F.size(words) - 1), " "))
    covered = (candidates.where(F.size(words) > 2).select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("outer"))
               .groupBy("lang", "phrase").agg(F.max("outer").alias("outer")))
    return candidates.join(covered, ["lang", "phrase"], "left").where("outer is null or outer < a").drop("outer")


def collocations(docs: DataFrame, text_col: str = "text", group_col: str = "lang", least: int = 100,
                 top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to five words per language, by how much oftener they occur than by chance.

    Returns ``lang, rank, phrase, a, l, r, n, score``: the phrase's frequency, those
    of its two parts at the cut with the lowest score, the words of the language,
    and ``score = floor(1000 * a * n / (l * r))``. Phrases that occur fewer than ``least``
    times, or lie inside a longer phrase of equal frequency, are left out. Ties go to the more
    frequent phrase, then to the first in byte order.

    A-Z count as lower case; phrases do not cross ``. , ; : ! ?`` or line ends. A null
    language is ``und``. Null and empty texts have no words; repeated rows count each time.
    Other columns of ``docs`` are not read.
    """
    rows = docs.select(F.coalesce(F.col(group_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    chunks = staged(_chunk_dictionary(rows), "chunks")
    totals = chunks.groupBy("lang").agg(F.sum(F.col("starts") * F.col("times")).alias("n"))
    words = staged(_count(chunks, [1], least, None), "frequent-words")
    pairs = staged(_count(chunks, [2], least, (1, words)), "frequent-pairs")
    longer = staged(_count(chunks, range(3, LONGEST + 1), least, (2, pairs)), "frequent-phrases")
    phrases = staged(_phrases(chunks, words.union(pairs).union(longer)), "phrases")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (_without_parts(_scored(phrases, totals)).withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
