"""Find byte strings that repeat within or across documents, and remove all but the first copy.

A suffix array over all bytes of a large corpus does not fit anywhere, so only some
suffixes are sorted, chosen by content (minimizers): of the ``ANCHOR``-byte strings in
every window of ``length`` bytes, the one with the smallest hash is an anchor. Equal
windows choose equal anchors, so every repeat of ``length`` bytes shows up as two
suffixes that begin with the same anchor.

The suffixes that begin with one anchor are sorted, and the longest common prefixes of
neighbours are scanned with a stack into a tree of intervals: sets of occurrences
that share a prefix. Within each interval the bytes to the left are sorted and scanned
in the same way. An interval whose members differ both in the byte to the right and in
the byte to the left is a maximal repeat, and it holds all its occurrences. Every
occurrence but the first of a maximal repeat is a copy.

Occurrences whose surroundings agree as far as any window with the anchor reaches are
copies of the first of them. They are recognised by a hash, so only one of them is
sorted, however many there are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..sources.staging import staged
from .word_hashes import mix, range_hashes, text_buffers, text_chunks

ANCHOR = 32
# Low bits of a minimizer's sort key that hold its place, so that ties go to the leftmost; a text has less than 2**31 bytes.
PLACE_BITS = 31

Repeat = tuple[list[int], int, int]


def anchors(raw: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchors of all ``length``-byte windows that lie within one text."""
    if len(raw) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    places = np.arange(len(raw) - ANCHOR + 1)
    hashes = range_hashes(raw, places, places + ANCHOR, False)
    low = (hashes >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS)) | places.astype(np.uint64)
    width, covered = length - ANCHOR + 1, 1
    while covered < width:  # the minimum of ``covered`` keys from each place on
        step = min(covered, width - covered)
        low = np.minimum(low[:-step], low[step:])
        covered += step
    ends = np.repeat(at[1:], np.diff(at))[:len(low)]
    whole = np.arange(len(low)) + length <= ends
    chosen = np.unique(low[whole] & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
    return chosen, hashes[chosen]


def common_prefix(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


def prefix_intervals(strings: Sequence[bytes]) -> Iterator[tuple[int, int, int]]:
    """``(depth, first, last)`` for each set of neighbours in sorted ``strings`` with a common prefix of ``depth``
    that no larger set shares: the inner nodes of their prefix tree, children first."""
    stack = [(0, 0)]
    for k in range(1, len(strings) + 1):
        depth = common_prefix(strings[k - 1], strings[k]) if k < len(strings) else -1
        first = k - 1
        while stack and stack[-1][0] > depth:
            shared, first = stack.pop()
            if k - 1 > first:
                yield shared, first, k - 1
        if not stack or stack[-1][0] < depth:
            stack.append((depth, first))


def maximal_repeats(lefts: Sequence[bytes], rights: Sequence[bytes], length: int) -> Iterator[Repeat]:
    """``(members, bytes to the left, bytes to the right)`` of each maximal repeat of at least ``length`` bytes.

    Each member is an occurrence of the anchor, with the bytes before it in reverse
    and the bytes from it on.
    """
    if len(rights) == 2:
        before, after = common_prefix(*lefts), common_prefix(*rights)
        if before + after >= length:
            yield [0, 1], before, after
        return
    order = sorted(range(len(rights)), key=rights.__getitem__)
    rank = {member: k for k, member in enumerate(order)}
    for after, first, last in prefix_intervals([rights[k] for k in order]):
        inside = sorted(order[first:last + 1], key=lefts.__getitem__)
        for before, low, high in prefix_intervals([lefts[k] for k in inside]):
            if before + after < length:
                continue
            members = inside[low:high + 1]
            ranks = [rank[k] for k in members]
            # Members that all agree on more bytes to the right belong to a smaller interval.
            if common_prefix(rights[order[min(ranks)]], rights[order[max(ranks)]]) == after:
                yield members, before, after


def _copies(rows: list[tuple], length: int) -> Iterator[tuple[int, int, int]]:
    """``(id, start, end)`` of the copied bytes around each occurrence of one anchor, from
    ``(hash, id, place, left, right)`` rows."""
    rows.sort(key=itemgetter(1, 2))
    reach: dict[int, tuple[int, int]] = {}
    for members, before, after in maximal_repeats([r[3] for r in rows], [r[4] for r in rows], length):
        earliest = min(members)
        for m in members:
            if m != earliest:
                a, b = reach.get(m, (0, 0))
                reach[m] = max(a, before), max(b, after)
    for m, (before, after) in reach.items():
        _, doc, place, _, _ = rows[m]
        yield doc, place - before, place + after


def repeated_anchors(texts: DataFrame, length: int) -> DataFrame:
    """``id, copied, contested`` per text of ``texts(id, text)`` with anchors that occur more than once.

    ``copied``: places of anchors that repeat an earlier one with all its surroundings;
    ``contested``: hash and place of those whose anchor also has other surroundings.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for row, raw, at in text_chunks(batch.column(1)):
                places, hashes = anchors(raw, at, length)
                text = np.searchsorted(at, places, "right") - 1
                low = np.maximum(places - (length - ANCHOR), at[text])
                around = range_hashes(raw, low, np.minimum(places + length, at[text + 1]), False)
                around = mix(around + (places - low).astype(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), pa.array(around.view(np.int64)), pa.array(ids[row + text]),
                     pa.array((places - at[text]).astype(np.int32))], names=["hash", "around", "id", "place"])

    found = texts.mapInArrow(find, "hash long, around long, id long, place int")
    one = Window.partitionBy("hash")
    judged = found.select(
        "hash", "id", "place", (F.min("around").over(one) != F.max("around").over(one)).alias("contested"),
        F.coalesce(F.lag("around").over(one.orderBy("around", "id", "place")) == F.col("around"), F.lit(False)).alias("copied"))
    return judged.where("copied or contested").groupBy("id").agg(
        F.collect_list(F.when(F.col("copied"), F.col("place"))).alias("copied"),
        F.collect_list(F.when(~F.col("copied"), F.struct("hash", "place"))).alias("contested"))


def repeated_ranges(texts: DataFrame, repeated: DataFrame, length: int) -> DataFrame:
    """``id, start, end`` of the bytes around ``repeated`` contested anchors that also occur earlier.

    Earlier means in a text with a smaller id, or before in the same text. Ranges may overlap.
    """

    def surround(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, at = text_buffers(batch.column(1))
            whole, found = raw.tobytes(), batch.column(2)
            text = np.repeat(np.arange(len(batch)), np.diff(found.offsets.to_numpy()))
            inner = found.flatten()
            place = inner.field("place").to_numpy()
            here, low, high = place + at[text], at[text], at[text + 1]
            lefts = [whole[a:b][::-1] for a, b in zip(np.maximum(low, here - (length - ANCHOR)), here)]
            rights = [whole[a:b] for a, b in zip(here, np.minimum(high, here + length))]
            yield pa.RecordBatch.from_arrays(
                [inner.field("hash"), batch.column(0).take(pa.array(text)), pa.array(place),
                 pa.array(lefts, pa.binary()), pa.array(rights, pa.binary())], names=["hash", "id", "place", "left", "right"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        out: list[tuple[int, int, int]] = []

        def written() -> pa.RecordBatch:
            columns = zip(*out) if out else ((), (), ())
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int32()))],
                                              names=["id", "start", "end"])

        for _, group in groupby(rows, key=itemgetter(0)):
            out += _copies(list(group), length)
            if len(out) > 50_000:
                yield written()
                out = []
        yield written()

    suffixes = texts.join(repeated.hint("merge"), "id").select("id", "text", "contested") \
        .mapInArrow(surround, "hash long, id long, place int, left binary, right binary")
    return suffixes.repartition("hash").sortWithinPartitions("hash").mapInArrow(compare, "id long, start int, end int")


def _numbered(texts: DataFrame) -> DataFrame:
    """``texts(id, text)``, stored with ``id`` as ``given`` and a distinct ``id`` that ascends with it.

    Rows with equal ids get an arbitrary but fixed order, and may lie in several partitions.
    """
    ordered = texts.withColumnRenamed("id", "given").withColumn("tie", F.rand(0)).sort("given", "tie").drop("tie")
    return staged(ordered.withColumn("id", F.monotonically_increasing_id()), "numbered-texts")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 100) -> DataFrame:
    """``<id_col>, n_bytes, n_removed, n_spans, kept_sha256, kept_bytes`` per row.

    Every byte goes that lies in a string of ``length`` bytes which also starts earlier.
    Texts are compared as UTF-8 bytes, so what is left may begin within a character.
    Null and empty texts keep nothing. A missing id counts as -1. Of rows with the same id, any one may count as the first.
    """
    # Never null, so that both joins of the texts read the same shuffled rows.
    number = F.coalesce(F.col(id_col).cast("long"), F.lit(-1).cast("long"))
    texts = docs.select(number.alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    if texts.groupBy("id").count().where("count > 1").isEmpty():
        return _without_repeats(texts, length).withColumnRenamed("id", id_col)
    numbered = _numbered(texts)
    found = _without_repeats(numbered.select("id", "text"), length).join(numbered.select("id", "given"), "id")
    return found.drop("id").select(F.col("given").alias(id_col), *[c for c in found.columns if c not in ("id", "given")])


def _without_repeats(texts: DataFrame, length: int) -> DataFrame:
    """The result of :func:`remove_repeats` for ``texts(id, text)`` with distinct ids."""
    repeated = repeated_anchors(texts, length)
    ranges = repeated_ranges(texts, repeated, length).groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            raw, at = text_buffers(batch.column(1))
            copied, ranged = batch.column(2), batch.column(3)
            for k in range(len(batch)):
                text = raw[at[k]:at[k + 1]]
                kept, spans = text, 0
                if copied[k].is_valid:  # ranges only occur in texts with repeated anchors
                    places = copied[k].values.to_numpy()
                    change = np.zeros(len(text) + 1, np.int64)
                    np.add.at(change, np.maximum(places - (length - ANCHOR), 0), 1)
                    np.add.at(change, np.minimum(places + length, len(text)), -1)
                    if ranged[k].is_valid:
                        np.add.at(change, ranged[k].values.field("start").to_numpy(), 1)
                        np.add.at(change, ranged[k].values.field("end").to_numpy(), -1)
                    gone = np.cumsum(change[:-1]) > 0
                    kept, spans = text[~gone], int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                rows.append((len(text), len(text) - len(kept), spans, hashlib.sha256(kept.tobytes()).hexdigest(), kept.tobytes()))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 5, types)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=names)

    names = ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_bytes"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    return texts.join(repeated.hint("merge"), "id", "left").join(ranges.hint("merge"), "id", "left") \
        .select("id", "text", "copied", "ranges") \
        .mapInArrow(cut, "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_bytes binary")
