"""Near-duplicate documents by MinHash bands and sequential Bayesian verification.

1. Each text becomes the set of its word shingles (64-bit hashes) and a MinHash
   signature. Texts with equal sets form one class, represented by its smallest id.
2. Signatures are cut into bands; classes that agree on a whole band are candidates.
   The number of rows in a band is the largest that misses a pair at the threshold
   with at most ``BAND_SHARE`` of ``miss_probability``.
3. Every candidate is first compared with the smallest member of its band bucket.
   The signatures are compared in batches; after each batch a pair is given up when
   the posterior chance that its similarity reaches the threshold is below that
   look's share of what the bands leave of ``miss_probability``. Survivors are
   verified on their full shingle sets.
4. In buckets that still hold classes of several components, all remaining pairs
   across components are compared in the same way, in blocks of bounded size. Only
   links leave these tasks, at most one for each two components that meet.
5. Connected components of all links give the groups; the smallest id of each stays.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..sources.staging import staged
from .word_hashes import mix, shingle_sets
from .worker_memory import releasing

SIGNATURE_SIZE = 120
# Signature positions compared before each look at the posterior.
BATCH = 24
# Most of the miss probability that the bands may use up; the looks share the rest.
BAND_SHARE = 0.8
# Members of a bucket compared in one task; a larger bucket is compared block by block.
BLOCK = 1000


def band_miss(threshold: float, rows: int, size: int = SIGNATURE_SIZE) -> float:
    """The chance that a pair at ``threshold`` agrees on no band of ``rows`` rows."""
    return (1 - threshold ** rows) ** (size // rows)


def band_rows(threshold: float, miss_probability: float, size: int = SIGNATURE_SIZE) -> int:
    """Most rows per band that still miss a pair at ``threshold`` with at most ``miss_probability``."""
    return max((r for r in range(1, size + 1) if band_miss(threshold, r, size) <= miss_probability), default=1)


def least_matches(compared: int, threshold: float, miss_probability: float) -> int:
    """Most matches in ``compared`` positions that a pair at ``threshold`` stays below with at most ``miss_probability``.

    With a uniform prior, the posterior chance of a similarity of at least ``t``
    after ``m`` matches in ``n`` positions is P(Binomial(n + 1, t) <= m). It is below
    the chance P(Binomial(n, t) <= m) that is held to ``miss_probability`` here.
    """
    chance = 0.0
    for m in range(compared + 1):
        chance += math.comb(compared, m) * threshold ** m * (1 - threshold) ** (compared - m)
        if chance > miss_probability:
            return m
    return compared


class PairVerifier:
    """Compares one signature and shingle set with many others.

    All looks at the signatures together lose a pair at the threshold with at most ``miss_probability``.
    """

    def __init__(self, percent: int, miss_probability: float):
        self.percent = percent
        looks = range(BATCH, SIGNATURE_SIZE + 1, BATCH)
        self.steps = [(k, least_matches(k, percent / 100, miss_probability / len(looks))) for k in looks]

    def plausible(self, signature: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Indexes of ``others`` whose similarity may reach the threshold, judged batch by batch."""
        alive, matches = np.arange(len(others)), np.zeros(len(others), np.int64)
        for stop, least in self.steps:
            part = slice(stop - BATCH, stop)
            matches = matches + (others[alive, part] == signature[part]).sum(axis=1)
            keep = matches >= least
            alive, matches = alive[keep], matches[keep]
        return alive

    def linked(self, a: np.ndarray, b: np.ndarray) -> bool:
        """True if the Jaccard similarity of two sorted distinct arrays is at least ``percent`` percent."""
        if 100 * min(len(a), len(b)) < self.percent * max(len(a), len(b)):
            return False
        both = np.concatenate([a, b])
        both.sort()
        common = int((both[1:] == both[:-1]).sum())
        return 100 * common >= self.percent * (len(both) - common)


def search_plan(percent: int, miss_probability: float) -> tuple[int, PairVerifier]:
    """Rows per band and a verifier that together lose a pair at the threshold with at most ``miss_probability``."""
    rows = band_rows(percent / 100, BAND_SHARE * miss_probability)
    return rows, PairVerifier(percent, max(0.0, miss_probability - band_miss(percent / 100, rows)))


def _hash_family() -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.Generator(np.random.PCG64(20240301))
    draws = rng.integers(0, 1 << 64, (2, SIGNATURE_SIZE, 1), np.uint64)
    return draws[0] | np.uint64(1), draws[1]


def _signature(shingles: np.ndarray, family: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    factor, shift = family
    parts = [(shingles[k:k + 8192] * factor + shift).min(axis=1) for k in range(0, len(shingles), 8192)]
    return (np.min(parts, axis=0) >> np.uint64(32)).astype(np.uint32)


def _signatures(docs: DataFrame, width: int, rows: int) -> DataFrame:
    """``id, n_shingles, set_key, signature, bands`` per row; the last three are null for an empty set."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        family = _hash_family()
        weights = mix(np.arange(1, rows + 1, dtype=np.uint64)) | np.uint64(1)
        bands = SIGNATURE_SIZE // rows
        numbers = np.arange(bands, dtype=np.uint64)
        for batch in batches:
            sizes, keys, signatures, buckets = [], [], [], []
            for shingles in shingle_sets(batch.column(1), width):
                sizes.append(len(shingles))
                if not len(shingles):
                    keys.append(None), signatures.append(None), buckets.append(None)
                    continue
                s = _signature(shingles, family)
                cut = s[:bands * rows].reshape(bands, rows).astype(np.uint64)
                keys.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                signatures.append(s.tobytes())
                buckets.append(mix((cut * weights).sum(axis=1, dtype=np.uint64) + numbers).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(signatures, pa.binary()), pa.array(buckets, pa.list_(pa.int64()))],
                names=["id", "n_shingles", "set_key", "signature", "bands"])

    return docs.mapInArrow(releasing(signed), "id long, n_shingles long, set_key binary, signature binary, bands array<long>")


def _shingles(docs: DataFrame, width: int) -> DataFrame:
    """``id, shingles`` (sorted 64-bit hashes as bytes)."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.tobytes() for s in shingle_sets(batch.column(1), width)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], names=["id", "shingles"])

    return docs.mapInArrow(releasing(hashed), "id long, shingles binary")


def _verified(pairs: DataFrame, verifier: PairVerifier) -> DataFrame:
    """Links among ``pairs(u, v, u_signature, v_signature, u_shingles, v_shingles)``."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            u, v, *sides = (batch.column(k) for k in range(6))
            found = []
            for k in range(len(batch)):
                us, vs = (np.frombuffer(s[k].as_buffer(), np.uint32) for s in sides[:2])
                if len(verifier.plausible(us, vs[None])) and verifier.linked(
                        *(np.frombuffer(s[k].as_buffer(), np.uint64) for s in sides[2:])):
                    found.append(k)
            yield pa.RecordBatch.from_arrays([u.take(pa.array(found, pa.int64())), v.take(pa.array(found, pa.int64()))],
                                             names=["u", "v"])

    return pairs.select("u", "v", "u_signature", "v_signature", "u_shingles", "v_shingles") \
        .mapInArrow(releasing(verify), "u long, v long")


def _linked_in_blocks(members: DataFrame, verifier: PairVerifier) -> DataFrame:
    """Links across components inside each ``(bucket, block)`` group, whose rows must lie together.

    ``members``: bucket, block, side, component, id, signature, shingles. Components
    joined by a link count as one from then on, so a group yields fewer links than members.
    """

    def compare(group: list[dict]) -> Iterator[tuple[int, int]]:
        component = np.array([r["component"] for r in group])
        side = np.array([r["side"] for r in group])
        one_block = side.min() == side.max()
        signatures = np.array([np.frombuffer(r["signature"], np.uint32) for r in group])
        shingles = [np.frombuffer(r["shingles"], np.uint64) for r in group]
        for i in range(len(group) - 1):
            rest = np.arange(i + 1, len(group))
            rest = rest[(component[rest] != component[i]) & (one_block | (side[rest] != side[i]))]
            for j in rest[verifier.plausible(signatures[i], signatures[rest])] if len(rest) else ():
                if component[i] != component[j] and verifier.linked(shingles[i], shingles[j]):
                    component[component == component[j]] = component[i]
                    yield group[i]["id"], group[j]["id"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, group in groupby(rows, key=lambda r: (r["bucket"], r["block"])):
            if found := list(compare(list(group))):
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], names=["u", "v"])

    return members.mapInArrow(releasing(search), "u long, v long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                    percent: int = 80, miss_probability: float = 1e-4) -> DataFrame:
    """Groups of near-duplicate texts: ``<id_col>, n_shingles, component_id, kept``, one row per input row.

    Two texts are linked when their sets of ``width``-word shingles have a Jaccard
    similarity of at least ``percent`` percent. ``component_id`` is the smallest id
    reachable over links, and ``kept`` marks the row that carries it.

    A text with fewer words counts as one shingle. Null and empty texts have an
    empty set and stay alone. Rows that repeat an id and text are kept or dropped
    together. A pair exactly at the threshold is missed with a chance of at most
    ``miss_probability``. A row without an id cannot represent a group: it is kept only when no
    row with an id is in its group. Other columns of ``docs`` are not read.
    """
    rows, verifier = search_plan(percent, miss_probability)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = staged(_signatures(texts, width, rows), "signatures")

    classes = (signed.where("set_key is not null and id is not null")
               .groupBy("set_key").agg(F.min_by(F.struct("id", "signature", "bands"), "id").alias("r"))
               .select("set_key", "r.*"))
    classes = staged(classes, "classes")
    banded = classes.select("id", F.explode("bands").alias("bucket"))
    buckets = banded.groupBy("bucket").agg(F.min("id").alias("first"), F.count("*").alias("size")).where("size > 1")
    banded = staged(banded.join(buckets, "bucket"), "buckets")

    candidates = banded.select("id").distinct()
    # A merge join at every size: the candidates grow with the documents.
    chosen = texts.where("id is not null").join(candidates.hint("merge"), "id", "left_semi")
    sets = staged(_shingles(chosen, width)
                  .join(classes.select("id", "signature"), "id").dropDuplicates(["id"]), "shingles")

    def side(name: str) -> DataFrame:
        return sets.select(F.col("id").alias(name), F.col("signature").alias(f"{name}_signature"),
                           F.col("shingles").alias(f"{name}_shingles"))

    stars = banded.where("id <> first").select(F.col("first").alias("u"), F.col("id").alias("v")).distinct()
    links = staged(_verified(stars.join(side("u"), "u").join(side("v"), "v"), verifier), "links")

    joined = connected_components(links).withColumnRenamed("node", "id")
    placed = banded.join(joined, "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = (placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                          F.first("size").alias("size"))
             .where("low <> high and size > 2").select("bucket", F.ceil(F.col("size") / BLOCK).alias("blocks")))
    member = placed.select("bucket", "id", "component").join(mixed, "bucket") \
        .withColumn("side", F.pmod(F.xxhash64("id"), "blocks"))
    blocks = member.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))) \
        .select("bucket", "id", "component", "side",
                (F.least("side", "other") * F.col("blocks") + F.greatest("side", "other")).alias("block"))
    grouped = blocks.join(sets, "id").repartition("bucket", "block").sortWithinPartitions("bucket", "block", "id")
    more = _linked_in_blocks(grouped, verifier)

    groups = connected_components(links.union(more)).withColumnRenamed("node", "id")
    placed = classes.select("set_key", "id").join(groups, "id", "left") \
        .select("set_key", F.coalesce("component", "id").alias("component"))
    out = signed.select("id", "n_shingles", "set_key").join(placed, "set_key", "left")
    component = F.coalesce("component", "id")
    return out.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                      F.coalesce(F.col("id") == component, component.isNull()).alias("kept"))
