"""Document quality by supervised subword embeddings.

A text is the average of learned vectors: one per word, per pair of
neighbouring words and per character n-gram, found by hashing into a table of
fixed size.  A softmax layer on that average gives the classes' probabilities.
Vectors and layer are trained together by stochastic gradient descent in
numpy, on a bounded sample of labelled texts with as many of either class.

A pair of equal words has one vector for all words, so the model sees texts
that repeat themselves whatever they repeat.  NULL and empty texts have no
vectors and get the probability that the layer's bias gives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.llm.hashing import mixed, slices, word_hashes
from cinelake.llm.samples import labelled_texts

BUCKET_BITS = 18
DIMENSIONS = 8
CHAR_GRAMS = (3, 4)
KINDS = len(CHAR_GRAMS) + 2
#: Labelled texts per class that training reads at most.
SAMPLE_PER_CLASS = 1500
EPOCHS = 6
RATE = 40.0
THRESHOLD = 0.7


def features(raw: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each kind of feature: the buckets in text order, and where each row's begin (one more than rows)."""
    shift = np.uint64(64 - BUCKET_BITS)
    blank = (raw <= 32) & ((raw == 32) | ((raw >= 9) & (raw <= 13)))
    data = np.where(blank, 32, raw).astype(np.uint64)
    for n in CHAR_GRAMS:
        size = max(len(raw) - n + 1, 0)
        gram = np.zeros(size, dtype=np.uint64)
        fine = np.ones(size, dtype=bool)
        for k in range(n):
            gram |= data[k : k + size] << np.uint64(8 * k)
            if 0 < k < n - 1:
                fine &= ~blank[k : k + size]
        for k in range(1, n):
            over = offsets - k
            fine[over[(over >= 0) & (over < size)]] = False
        places = np.flatnonzero(fine)
        yield mixed(gram[places] + np.uint64(n << 40)) >> shift, np.searchsorted(places, offsets)
    words, begins = word_hashes(raw, offsets)
    yield mixed(words + np.uint64(1)) >> shift, begins
    follows = np.ones(len(words), dtype=bool)
    follows[begins[:-1][begins[:-1] < len(words)]] = False
    second = np.flatnonzero(follows)
    pair = np.where(words[second] == words[second - 1], np.uint64(7), words[second] * np.uint64(3) + words[second - 1])
    yield mixed(pair) >> shift, np.searchsorted(second, begins)


@dataclass(frozen=True)
class QualityModel:
    """What scoring needs of a trained model: each bucket's share of the log-odds, and their bias."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability of class 1 for every text."""
        found = []
        for _, raw, offsets in slices(texts):
            odds = np.full(len(offsets) - 1, self.bias)
            for buckets, begins in features(raw, offsets):
                total = np.concatenate(([0.0], np.cumsum(self.weights[buckets], dtype=np.float64)))
                odds += (total[begins[1:]] - total[begins[:-1]]) / np.maximum(begins[1:] - begins[:-1], 1) / KINDS
            found.append(odds)
        odds = np.concatenate(found) if found else np.zeros(0)
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each text's class, its distinct buckets and their shares of its average."""
    for batch in batches:
        wanted = batch.column("label").to_pylist()
        for first, raw, offsets in slices(batch.column("text")):
            kinds = list(features(raw, offsets))
            for row in range(len(offsets) - 1):
                own = [b[s[row] : s[row + 1]] for b, s in kinds]
                each = np.concatenate([np.full(len(b), 1 / len(b) / KINDS) for b in own if len(b)] or [np.zeros(0)])
                used, place = np.unique(np.concatenate(own), return_inverse=True)
                yield wanted[first + row], used.astype(np.int32), np.bincount(place, each, len(used)).astype(np.float32)


def _fit(seed: int):
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row: the trained model's weights and bias."""
        model = _descend(list(_vectors(batches)), np.random.default_rng(seed))
        yield pa.RecordBatch.from_arrays([pa.array([model.weights.tobytes()], pa.binary()), pa.array([model.bias])], ["weights", "bias"])

    return fit


def _descend(docs: list[tuple[int, np.ndarray, np.ndarray]], random: np.random.Generator) -> QualityModel:
    """Stochastic gradient descent over texts given as (class, buckets, shares)."""
    classes = {wanted for wanted, _, _ in docs}
    if len(classes) < 2:
        return QualityModel(np.zeros(1 << BUCKET_BITS, np.float32), 30.0 * (2 * classes.pop() - 1) if classes else 0.0)
    table = random.uniform(-0.1, 0.1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    layer = random.uniform(-0.1, 0.1, (DIMENSIONS, 2)).astype(np.float32)
    bias = np.zeros(2, dtype=np.float32)
    steps, done = EPOCHS * len(docs), 0
    for _ in range(EPOCHS):
        for i in random.permutation(len(docs)):
            wanted, buckets, shares = docs[i]
            rate = 1 - done / steps
            done += 1
            if not len(buckets):
                continue
            mean = shares @ table[buckets]
            odds = mean @ layer + bias
            error = -np.exp(odds - odds.max())
            error /= -error.sum()
            error[wanted] += 1
            back = layer @ error
            layer += 0.5 * rate * np.outer(mean, error)
            bias += 0.05 * rate * error
            table[buckets] += (RATE * rate) * np.outer(shares, back)
    return QualityModel((table @ (layer[:, 1] - layer[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def train(documents: DataFrame, labels: DataFrame, label: str, text: str = "text", per_class: int = SAMPLE_PER_CLASS, seed: int = 7) -> QualityModel:
    """Fit a model to documents whose `label` in `labels` (by doc_id) is 0 or 1.

    At most `per_class` documents of each class are used.  This bounded sample
    is trained on in one task, which returns the weights alone.  Without
    documents of both classes the model answers with the share of the class
    that is there, or one half.
    """
    sample, _ = labelled_texts(documents, labels, label, {0: per_class, 1: per_class}, text)
    fitted = sample.mapInArrow(_fit(seed), "weights binary, bias double").first()
    if fitted is None:  # an empty table has no partition to train in
        return _descend([], np.random.default_rng(seed))
    return QualityModel(np.frombuffer(fitted["weights"], np.float32), fitted["bias"])


def with_quality(documents: DataFrame, model: QualityModel, text: str = "text", score: str = "score") -> DataFrame:
    """Add the model's score for every whole text; an existing column of that name is replaced."""
    shared = documents.sparkSession.sparkContext.broadcast(model)  # a table of fixed size

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.scores(texts))

    return documents.withColumn(score, scores(F.col(text)))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept out of training: a fixed quarter by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def quality_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document with a model that has seen no held-out label."""
    scored = with_quality(documents.select("doc_id", "text"), train(documents, labels.filter(~held_out()), "quality"))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
