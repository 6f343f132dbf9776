"""Score documents for quality with a small neural network over random-indexing word vectors.

1. Every word has a fixed sparse random vector, drawn from its hash. Over all
   documents, each word sums up the random vectors of its neighbours; words used alike
   get similar sums. Words are told apart by ``WORD_SLOTS`` hash slots and, apart from
   that, by their shape (``Aa,`` for "Hello,") in ``SHAPE_SLOTS`` slots, so the table of
   vectors has a fixed size whatever the corpus.
2. A document is the mean of its words' and its shapes' vectors, with the share of word
   pairs that repeat an earlier pair and the logarithm of its length.
3. A network with one hidden layer is trained on at most ``TRAINING_ROWS`` labelled
   documents. Part of them is set aside to fit the temperature that makes its
   outputs match observed frequencies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.staging import staged
from .word_hashes import mix, range_hashes, text_chunks, word_ranges

DIMENSIONS = 32
WORD_SLOTS = 8192
SHAPE_SLOTS = 1024
SLOTS = WORD_SLOTS + SHAPE_SLOTS
# The table of vectors is summed up in this many parts.
PARTS = 16
FEATURES = 2 * DIMENSIONS + 2

TRAINING_ROWS = 20_000
HIDDEN = 24
STEPS = 400

_SHAPES = np.arange(256, dtype=np.uint8)
_SHAPES[65:91], _SHAPES[97:123], _SHAPES[48:58], _SHAPES[128:] = 65, 97, 48, 97


def _slots(raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per word its hash, word slot and shape slot; and the word offsets of the texts."""
    starts, stops = word_ranges(raw, at)
    words = range_hashes(raw, starts, stops, True)
    shapes = _SHAPES[raw]
    kept = np.ones(len(raw) + 1, bool)  # one byte for each run of equal shapes within a word
    kept[1:-1] = shapes[1:] != shapes[:-1]
    kept[starts] = True
    places = np.concatenate([[0], np.cumsum(kept[:-1])])
    forms = range_hashes(shapes[kept[:-1]], places[starts], places[stops], False)
    return (words, (words % np.uint64(WORD_SLOTS)).astype(np.int64),
            WORD_SLOTS + (forms % np.uint64(SHAPE_SLOTS)).astype(np.int64), np.searchsorted(starts, at))


def _neighbour_sums(texts: Iterator[pa.Array]) -> np.ndarray:
    """The summed random vectors of the neighbours of each slot's words."""
    sums = np.zeros(SLOTS * DIMENSIONS)
    draws = mix(np.arange(SLOTS, dtype=np.uint64) + np.uint64(1))
    dimension = (draws % np.uint64(DIMENSIONS)).astype(np.int64)
    sign = np.where(draws >> np.uint64(63), 1.0, -1.0)
    for column in texts:
        for _, raw, at in text_chunks(column):
            _, word, shape, word_at = _slots(raw, at)
            if len(word) < 2:
                continue
            inside = np.ones(len(word) - 1, bool)
            edges = word_at[(word_at > 0) & (word_at < len(word))] - 1
            inside[edges] = False
            for own in (word, shape):
                for near in (word, shape):
                    for a, b in ((own[:-1], near[1:]), (own[1:], near[:-1])):
                        sums += np.bincount(a[inside] * DIMENSIONS + dimension[b[inside]], sign[b[inside]], len(sums))
    return sums.reshape(SLOTS, DIMENSIONS)


def word_vectors(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """The vector of every slot, of length 1 (0 for slots without words), over all ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = _neighbour_sums(batch.column(0) for batch in batches)
        parts = [p.tobytes() for p in np.array_split(sums, PARTS)]
        yield pa.RecordBatch.from_arrays([pa.array(range(PARTS), pa.int32()), pa.array(parts, pa.binary())], names=["part", "sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, sums in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                totals[part] = totals.get(part, 0) + np.frombuffer(sums)
        yield pa.RecordBatch.from_arrays([pa.array(totals, pa.int32()), pa.array([t.tobytes() for t in totals.values()], pa.binary())],
                                         names=["part", "sums"])

    schema = "part int, sums binary"
    summed = docs.select(text_col).mapInArrow(count, schema).repartition(PARTS, "part").mapInArrow(add, schema)
    parts = {row["part"]: np.frombuffer(row["sums"]) for row in summed.collect()}
    if not parts:
        return np.zeros((SLOTS, DIMENSIONS), np.float32)
    vectors = np.concatenate([parts[k] for k in range(PARTS)]).reshape(SLOTS, DIMENSIONS)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def _text_features(raw: np.ndarray, at: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    hashes, word, shape, word_at = _slots(raw, at)
    out = np.zeros((len(at) - 1, FEATURES), np.float32)
    words = np.diff(word_at)
    some = np.flatnonzero(words)
    if not len(some):
        return out
    for k, slots in enumerate((word, shape)):
        sums = np.add.reduceat(vectors[slots], word_at[some], axis=0)
        out[some, k * DIMENSIONS:(k + 1) * DIMENSIONS] = sums / words[some, None]
    pairs = mix(hashes[:-1] * np.uint64(3) + hashes[1:])
    for k in some[words[some] > 1]:
        own = pairs[word_at[k]:word_at[k + 1] - 1]
        out[k, -2] = 1 - len(np.unique(own)) / len(own)
    out[:, -1] = np.log1p(words) / 10
    return out


def document_vectors(docs: DataFrame, vectors: np.ndarray, id_col: str, text_col: str) -> DataFrame:
    """``id, features`` (32-bit floats as bytes) per row."""
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, raw, at in text_chunks(batch.column(1)):
                features = [f.tobytes() for f in _text_features(raw, at, shared.value)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(features)), pa.array(features, pa.binary())],
                                                 names=["id", "features"])

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(pool, "id long, features binary")


class Network:
    """Standardised inputs, one hidden layer, one output, and the temperature of its probabilities."""

    def __init__(self, inputs: np.ndarray, targets: np.ndarray, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.mean, self.scale = inputs.mean(axis=0), inputs.std(axis=0) + 1e-3
        self.weights = [rng.normal(0, 1 / np.sqrt(FEATURES), (FEATURES, HIDDEN)), np.zeros(HIDDEN),
                        rng.normal(0, 1 / np.sqrt(HIDDEN), HIDDEN), np.zeros(1)]
        self.temperature = 1.0
        order = rng.permutation(len(inputs))
        aside, used = order[:len(order) // 5], order[len(order) // 5:]
        self._train(inputs[used], targets[used])
        if len(aside):
            self._calibrate(inputs[aside], targets[aside])

    def _hidden(self, inputs: np.ndarray) -> np.ndarray:
        return np.tanh((inputs - self.mean) / self.scale @ self.weights[0] + self.weights[1])

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        output = self._hidden(inputs) @ self.weights[2] + self.weights[3]
        return 1 / (1 + np.exp(-np.clip(output / self.temperature, -30, 30)))

    def _train(self, inputs: np.ndarray, targets: np.ndarray) -> None:
        """Full-batch Adam on the cross-entropy with a small weight penalty."""
        first, second = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        standard = (inputs - self.mean) / self.scale
        for step in range(1, STEPS + 1):
            hidden = self._hidden(inputs)
            error = (self.probabilities(inputs) - targets) / len(targets)
            back = error[:, None] * self.weights[2] * (1 - hidden ** 2)
            slopes = [standard.T @ back + 1e-4 * self.weights[0], back.sum(axis=0),
                      hidden.T @ error + 1e-4 * self.weights[2], error.sum(keepdims=True)]
            for w, m, v, g in zip(self.weights, first, second, slopes):
                m += 0.1 * (g - m)
                v += 0.001 * (g ** 2 - v)
                w -= 0.02 * m / (1 - 0.9 ** step) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)

    def _calibrate(self, inputs: np.ndarray, targets: np.ndarray) -> None:
        """The temperature with the smallest cross-entropy on rows not trained on."""
        def loss(temperature: float) -> float:
            self.temperature = temperature
            p = np.clip(self.probabilities(inputs), 1e-9, 1 - 1e-9)
            return -np.mean(targets * np.log(p) + (1 - targets) * np.log(1 - p))
        self.temperature = min(np.geomspace(0.25, 8, 41), key=loss)


def is_held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents whose labels are never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", threshold: float = 0.3) -> DataFrame:
    """``<id_col>, held_out, score, predicted`` per row of ``docs``; a higher score makes label 1 likelier.

    ``labels(<id_col>, <label_col>)`` with 0 or 1 may cover any part of the documents;
    null labels are ignored. Without labels every score is 0.5; with labels of one
    kind only, that label. Null and empty texts are scored like a text without words.
    Rows without an id are scored and count as held out.
    """
    pooled = staged(document_vectors(docs, word_vectors(docs, text_col), id_col, text_col), "document-vectors")
    known = labels.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("double").alias("label")) \
        .where("label is not null").where(~is_held_out(F.col("id")))
    sample = pooled.join(known, "id").orderBy(F.xxhash64("id"), "label").limit(TRAINING_ROWS).select("features", "label").collect()
    targets = np.array([row["label"] for row in sample])
    network = None
    if len(set(targets)) > 1:
        network = Network(np.array([np.frombuffer(row["features"], np.float32) for row in sample], float), targets)
    constant = float(targets.mean()) if len(targets) else 0.5

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = np.array([np.frombuffer(f, np.float32) for f in batch.column(1).to_pylist()], float)
            scores = network.probabilities(features) if network and len(features) else np.full(len(features), constant)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], names=["id", "score"])

    scored = pooled.select("id", "features").mapInArrow(score, "id long, score double")
    return scored.select(F.col("id").alias(id_col), F.coalesce(is_held_out(F.col("id")), F.lit(True)).alias("held_out"),
                         "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
