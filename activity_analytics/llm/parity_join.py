"""Similarity join of texts on their word n-grams by parity sketches.

A set's sketch has ``m`` words of 64 bits. Every element flips one bit, so elements that
two sets share cancel out, and the Hamming distance of two sketches is never larger
than the sets' symmetric difference. Two linked sets of a size band differ in fewer
than ``m`` elements; their sketches therefore agree on at least one whole word.

1. Texts with equal sets form one class.
2. Classes are joined on whole sketch words, per size band. A set is sketched for its own band
   and for the next, which holds all larger sets it can be linked to.
3. Each class is compared with the first member of every bucket it is in: first by the
   sketches' distance, then on the full sets.
4. Where a bucket still holds classes of several components, its sketches are compared across
   components, in blocks of bounded size. Only classes with a partner that is close enough
   bring their full sets, and only links leave these tasks.

No link is missed: both bounds are exact.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..sources.staging import staged
from .word_hashes import mix, shingle_sets

# Set elements compared in one task, over all members of a block; larger buckets are compared block by block.
BLOCK_ELEMENTS = 2_000_000
# Members of a block, however small their sets.
BLOCK_MEMBERS = 2000
_LARGEST_SET = 1 << 40


class SizeBands:
    """Size bands for links at ``percent``: a set's linked partners lie in its band and the two beside it."""

    def __init__(self, percent: int):
        self.percent = percent
        self.edges = [1]
        while self.edges[-1] < _LARGEST_SET:
            self.edges.append(self.edges[-1] * 100 // percent + 1)

    def band(self, size: int) -> int:
        return bisect_right(self.edges, size) - 1

    def most_apart(self, size: int | np.ndarray, other: int | np.ndarray) -> int | np.ndarray:
        """The largest symmetric difference of two linked sets of these sizes."""
        return (size + other) * (100 - self.percent) // (100 + self.percent)

    def words(self, band: int) -> int:
        """Sketch words that make two linked sets of this band, or of it and the one below, agree on one."""
        largest = self.edges[band + 1] - 1
        return self.most_apart(largest, largest) + 1


def parity_sketch(elements: np.ndarray, words: int) -> np.ndarray:
    """``words`` 64-bit words; every element flips the one bit that its hash names."""
    word = ((elements >> np.uint64(32)) * np.uint64(words)) >> np.uint64(32)
    flips = np.bincount((word * np.uint64(64) + (elements & np.uint64(63))).astype(np.int64), minlength=words * 64)
    return np.packbits((flips & 1).astype(bool)).view(np.uint64)


def bucket_keys(sketch: np.ndarray, band: int | np.ndarray) -> np.ndarray:
    """One key per sketch word, different for each band and place."""
    place = np.arange(sketch.shape[-1], dtype=np.uint64) + (np.uint64(band) << np.uint64(44))
    return mix(sketch ^ mix(place)).view(np.int64)


def linked(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """True if two sorted distinct arrays have a Jaccard similarity of at least ``percent`` percent."""
    both = np.concatenate([a, b])
    both.sort()
    common = int((both[1:] == both[:-1]).sum())
    return 100 * common >= percent * (len(both) - common)


def _set_key(elements: bytes) -> bytes:
    return hashlib.blake2b(elements, digest_size=16).digest()


def _sketched(docs: DataFrame, width: int, bands: SizeBands) -> DataFrame:
    """``id, size, set_key, band, own, next`` per row: the sketches for the set's band and the one above.

    The key is null for an empty set, the sketches where different sets of that size are never linked.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for elements in shingle_sets(batch.column(1), width):
                if not len(elements):
                    rows.append((0, None, None, None, None))
                    continue
                band = bands.band(len(elements))
                sketches = [parity_sketch(elements, m).tobytes() if (m := bands.words(b)) > 1 else None
                            for b in (band, band + 1)]
                rows.append((len(elements), _set_key(elements.tobytes()), band, *sketches))
            types = (pa.int64(), pa.binary(), pa.int64(), pa.binary(), pa.binary())
            columns = [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 5, types)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["id", "size", "set_key", "band", "own", "next"])

    return docs.mapInArrow(sketch, "id long, size long, set_key binary, band long, own binary, next binary")


def _bucketed(classes: DataFrame) -> DataFrame:
    """``bucket, node, band`` for every sketch word of every class."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sketches, above in ((batch.column(2), 0), (batch.column(3), 1)):
                ids, keys, bands = [], [], []
                for k, (data, band) in enumerate(zip(sketches.to_pylist(), batch.column(1).to_pylist())):
                    if data is not None:
                        keys.append(bucket_keys(np.frombuffer(data, np.uint64), band + above))
                        ids.append(np.full(len(keys[-1]), k))
                        bands.append(np.full(len(keys[-1]), band + above))
                if keys:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(keys)), batch.column(0).take(pa.array(np.concatenate(ids))),
                         pa.array(np.concatenate(bands))], names=["bucket", "node", "band"])

    return classes.select("node", "band", "own", "next").mapInArrow(cut, "bucket long, node long, band long")


def _close_pairs(pairs: DataFrame, bands: SizeBands) -> DataFrame:
    """Pairs ``u, v`` whose sketches for ``band`` are no farther apart than linked sets can be."""

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            u, v, sizes, others, a, b = (batch.column(k) for k in range(6))
            apart = np.array([int(np.bitwise_count(np.frombuffer(x.as_buffer(), np.uint64)
                                                   ^ np.frombuffer(y.as_buffer(), np.uint64)).sum()) for x, y in zip(a, b)], np.int64)
            near = pa.array(apart <= bands.most_apart(sizes.to_numpy(), others.to_numpy()), pa.bool_())
            yield pa.RecordBatch.from_arrays([u.filter(near), v.filter(near)], names=["u", "v"])

    return pairs.select("u", "v", "u_size", "v_size", "u_sketch", "v_sketch").mapInArrow(close, "u long, v long")


def _verified(pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs ``u, v`` that are linked by their full sets ``u_set, v_set``."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([linked(np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64), percent)
                              for a, b in zip(batch.column(2), batch.column(3))], pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column(k).filter(found) for k in range(2)], names=["u", "v"])

    return pairs.select("u", "v", "u_set", "v_set").mapInArrow(verify, "u long, v long")


class _Block:
    """Members of one bucket that are compared in one task."""

    def __init__(self, rows: list[dict], bands: SizeBands):
        self.rows, self.bands = rows, bands
        self.component = np.array([r["component"] for r in rows])
        self.side = np.array([r["side"] for r in rows])
        self.within = self.side.min() == self.side.max()
        self.size = np.array([r["size"] for r in rows])
        self.sketch = np.array([np.frombuffer(r["sketch"], np.uint64) for r in rows])

    def partners(self, i: int) -> np.ndarray:
        """Later members of other components that may be linked to member ``i``.

        A pair that shares several buckets is left to the first of them.
        """
        rest = np.arange(i + 1, len(self.rows))
        rest = rest[(self.component[rest] != self.component[i]) & (self.within | (self.side[rest] != self.side[i]))]
        if len(rest):
            apart = np.bitwise_count(self.sketch[rest] ^ self.sketch[i]).sum(axis=1, dtype=np.int64)
            rest = rest[apart <= self.bands.most_apart(self.size[rest], self.size[i])]
        if len(rest):
            first = (self.sketch[rest] == self.sketch[i]).argmax(axis=1)
            rest = rest[bucket_keys(self.sketch[i], self.rows[i]["band"])[first] == self.rows[i]["bucket"]]
        return rest


def _blocks(batches: Iterator[pa.RecordBatch], bands: SizeBands) -> Iterator[_Block]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, group in groupby(rows, key=lambda r: (r["bucket"], r["block"])):
        yield _Block(list(group), bands)


def _members_with_partners(members: DataFrame, bands: SizeBands) -> DataFrame:
    """``bucket, block, node`` of the members that may be linked to another one of their block."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, bands):
            chosen = np.zeros(len(block.rows), bool)
            for i in range(len(chosen) - 1):
                partners = block.partners(i)
                chosen[partners] = True
                chosen[i] |= len(partners) > 0
            if chosen.any():
                found = [block.rows[k] for k in np.flatnonzero(chosen)]
                yield pa.RecordBatch.from_arrays([pa.array([r[c] for r in found], pa.int64()) for c in ("bucket", "block", "node")],
                                                 names=["bucket", "block", "node"])

    return members.mapInArrow(search, "bucket long, block long, node long")


def _linked_members(members: DataFrame, bands: SizeBands) -> DataFrame:
    """Links across components inside each block; a block yields fewer links than it has members."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, bands):
            sets = [np.frombuffer(r["elements"], np.uint64) for r in block.rows]
            found = []
            for i in range(len(sets) - 1):
                for j in block.partners(i):
                    if block.component[i] != block.component[j] and linked(sets[i], sets[j], bands.percent):
                        block.component[block.component == block.component[j]] = block.component[i]
                        found.append((block.rows[i]["node"], block.rows[j]["node"]))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], names=["u", "v"])

    return members.mapInArrow(search, "u long, v long")


def _sets(texts: DataFrame, classes: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """``node, elements`` of the classes in ``nodes``: sorted 64-bit hashes as bytes, made anew from the texts."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.tobytes() for s in shingle_sets(batch.column(0), width)]
            yield pa.RecordBatch.from_arrays([pa.array(map(_set_key, sets), pa.binary()), pa.array(sets, pa.binary())],
                                             names=["set_key", "elements"])

    wanted = classes.join(nodes.distinct(), "node", "left_semi")
    # A merge join at every size: the wanted texts grow with the documents.
    chosen = texts.join(wanted.select("id").hint("merge"), texts["id"].eqNullSafe(wanted["id"]), "left_semi").select("text")
    return chosen.mapInArrow(hashed, "set_key binary, elements binary").dropDuplicates(["set_key"]) \
        .join(wanted.select("set_key", "node"), "set_key").select("node", "elements")


def similar_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3,
                  percent: int = 90) -> DataFrame:
    """Texts linked by equal words: ``<id_col>, n_shingles, component_id``, one row per input row.

    Two texts are linked when their sets of ``width``-word shingles have a Jaccard
    similarity of at least ``percent`` percent (50 to 99). ``component_id`` is the smallest
    id that can be reached over links, the row's own included.

    A text with fewer words counts as one shingle. Null and empty texts have an empty
    set and stay alone. Rows that repeat an id are each linked by their own text. A row
    without an id takes its group's id, or none. Other columns of ``docs`` are not read.
    """
    bands = SizeBands(percent)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rows = staged(_sketched(texts, width, bands), "sketches")
    classes = staged(rows.where("set_key is not null").groupBy("set_key")
                     .agg(F.min("id").alias("id"), *(F.first(c).alias(c) for c in ("size", "band", "own", "next")))
                     .withColumn("node", F.monotonically_increasing_id()), "classes")

    words = _bucketed(classes)
    shared = words.groupBy("bucket").agg(F.min("node").alias("first"), F.count("*").alias("members")).where("members > 1")
    placed = staged(words.join(shared, "bucket"), "buckets")

    known = classes.select("node", "size", F.col("band").alias("own_band"), "own", "next")
    sketch = F.when(F.col("band") == F.col("own_band"), F.col("own")).otherwise(F.col("next"))

    def with_sketch(pairs: DataFrame, side: str) -> DataFrame:
        return pairs.join(known.withColumnRenamed("node", side), side) \
            .withColumn(f"{side}_sketch", sketch).withColumnRenamed("size", f"{side}_size").drop("own_band", "own", "next")

    stars = (placed.where("node <> first").groupBy(F.col("first").alias("u"), F.col("node").alias("v"))
             .agg(F.max("band").alias("band")))
    close = staged(_close_pairs(with_sketch(with_sketch(stars, "u"), "v"), bands), "close-pairs")
    sets = staged(_sets(texts, classes, close.select(F.explode(F.array("u", "v")).alias("node")), width), "sets")
    both = close.join(sets.toDF("u", "u_set"), "u").join(sets.toDF("v", "v_set"), "v")
    links = staged(_verified(both, percent), "links")

    placed = placed.join(connected_components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    several = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")) \
        .where("low <> high").select("bucket")
    # The members of a bucket share its band, whose largest size bounds the elements in a block.
    largest = F.element_at(F.array(*map(F.lit, bands.edges)), F.col("band").cast("int") + 2)
    blocks = F.ceil(F.col("members") * F.greatest(largest / BLOCK_ELEMENTS, F.lit(1 / BLOCK_MEMBERS)))
    members = (placed.where("members > 2").join(several, "bucket", "left_semi").join(known, "node")
               .withColumn("sketch", sketch).withColumn("blocks", blocks)
               .withColumn("side", F.pmod(F.xxhash64("node"), "blocks"))
               .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
               .withColumn("block", F.least("side", "other") * F.col("blocks") + F.greatest("side", "other"))
               .select("bucket", "block", "band", "side", "node", "component", "size", "sketch"))

    def together(rows: DataFrame) -> DataFrame:
        return rows.repartition("bucket", "block").sortWithinPartitions("bucket", "block", "node")

    chosen = staged(_members_with_partners(together(members), bands), "partners")
    more_sets = _sets(texts, classes, chosen.select("node"), width)
    more = _linked_members(together(members.join(chosen, ["bucket", "block", "node"]).join(more_sets, "node")), bands)

    placed = classes.select("set_key", "id", "node").join(connected_components(links.union(more)), "node", "left") \
        .withColumn("component", F.coalesce("component", "node"))
    smallest = placed.groupBy("component").agg(F.min("id").alias("component_id"))
    groups = placed.join(smallest, "component").select("set_key", "component_id")
    return rows.join(groups, "set_key", "left").select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
                                                       F.coalesce("component_id", "id").alias("component_id"))
