"""Quality of texts by their nearest labelled neighbours in a latent space.

A text is the histogram of its pairs of neighbouring characters, each read as one of ``KINDS``
kinds, and of its words that repeat the one before. It is damped, weighted by rarity, and projected on the main directions of the labelled texts.
The labelled vectors, at most ``most_examples`` of them, go to every task; each text is compared
with all of them in blocks, and its closest ones vote with their similarity as weight.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType

from shardfold.llm.shingles import text_chunks, word_hashes

#: Kinds of bytes: each small letter, capitals by pairs of letters, digits, signs, and others.
KINDS = 64
#: Columns of a histogram: the pairs, and the repeated words, each worth some pairs.
TERMS, REPEAT_WEIGHT = KINDS**2 + 1, 6
_KIND = np.full(256, 63, np.int64)
_KIND[97:123] = np.arange(26)
_KIND[65:91] = 26 + np.arange(26) // 4
_KIND[48:58] = 33
_KIND[128:256] = 34 + np.arange(128) // 16
for _place, _sign in enumerate(b" \n.,!?#*$%&|<>-'\"():;"):
    _KIND[_sign] = 42 + _place


def pair_counts(texts: pa.Array):
    """Runs of texts: for each a row with how often each pair of kinds, and last a word just said, occurs."""
    for _, data, offsets in text_chunks(texts):
        words, begins = word_hashes(data, offsets)
        again = np.concatenate([[0], np.cumsum(words[1:] == words[:-1]), [0]])
        inner = np.maximum(begins[1:] - 1, begins[:-1])
        repeats = np.where(begins[1:] > begins[:-1], again[inner] - again[begins[:-1]], 0)
        kinds = _KIND[data]
        pairs = kinds[:-1] * KINDS + kinds[1:]
        owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        same = owner[:-1] == owner[1:]
        for low in range(0, len(offsets) - 1, 256):  # a bounded number of rows at a time
            high = min(low + 256, len(offsets) - 1)
            part = slice(offsets[low], max(offsets[low], min(offsets[high], len(pairs))))
            found = (owner[part] - low) * KINDS**2 + pairs[part]
            counts = np.bincount(found[same[part]], minlength=(high - low) * KINDS**2)
            pairs_of = counts.reshape(high - low, KINDS**2)
            yield np.hstack([pairs_of, REPEAT_WEIGHT * repeats[low:high, None]]).astype(np.float32)


@F.arrow_udf(BinaryType())
def _histogram(texts: pa.Array) -> pa.Array:
    return pa.array([row.astype(np.uint32).tobytes() for counts in pair_counts(texts) for row in counts], pa.binary())


@dataclass
class NeighbourModel:
    """Projection, labelled vectors and their labels; ``prior`` is the share of good ones."""

    projection: np.ndarray
    examples: np.ndarray
    good: np.ndarray
    prior: float
    neighbours: int = 15
    sharpness: int = 8

    @staticmethod
    def fit(counts: np.ndarray, good: np.ndarray, directions: int = 48) -> NeighbourModel:
        if not len(good):
            return NeighbourModel(np.zeros((TERMS, 1), np.float32), np.zeros((0, 1), np.float32), good, 0.5)
        rarity = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))).astype(np.float32) + 1
        damped = _damped(counts)
        terms = damped * rarity
        random = np.random.default_rng(7).standard_normal((terms.shape[1], directions + 16)).astype(np.float32)
        for _ in range(4):  # the main directions, by repeated products with the matrix
            random, _ = np.linalg.qr(terms.T @ (terms @ random))
        _, _, main = np.linalg.svd(terms @ random, full_matrices=False)
        projection = (rarity[:, None] * (random @ main[:directions].T)).astype(np.float32)
        return NeighbourModel(projection, _unit(damped @ projection), good.astype(np.float32), float(good.mean()))

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Share of good ones among the closest examples, from 0 to 1; without any likeness, the prior."""
        vectors = _unit(_damped(counts) @ self.projection)
        best = np.zeros((len(vectors), 0), np.float32)
        votes = np.zeros((len(vectors), 0), np.float32)
        for low in range(0, len(self.examples), 1024):
            block = self.examples[low : low + 1024]
            best = np.concatenate([best, vectors @ block.T], axis=1)
            votes = np.concatenate([votes, np.broadcast_to(self.good[low : low + 1024], (len(vectors), len(block)))], axis=1)
            if best.shape[1] > self.neighbours:
                top = np.argpartition(best, -self.neighbours, axis=1)[:, -self.neighbours :]
                best, votes = np.take_along_axis(best, top, 1), np.take_along_axis(votes, top, 1)
        weight = np.maximum(best, 0).astype(np.float64) ** self.sharpness
        total = weight.sum(1)
        return np.where(total > 0, np.minimum((weight * votes).sum(1) / np.maximum(total, 1e-300), 1), self.prior)


def _damped(counts: np.ndarray) -> np.ndarray:
    return _unit(np.sqrt(counts))


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def train(docs: DataFrame, labels: DataFrame, most_examples: int = 3000) -> NeighbourModel:
    """Learn from up to ``most_examples`` labelled texts, picked by a hash of their id.

    ``docs`` has doc_id and text, ``labels`` doc_id and quality (1 good, 0 bad). Rows without id or
    label are left out.
    """
    chosen = labels.where("doc_id is not null and quality is not null").select("doc_id", "quality")
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(most_examples)
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = found.select("doc_id", "quality", _histogram("text").alias("counts")).toArrow()
    rows = rows.sort_by([("doc_id", "ascending"), ("quality", "ascending")])
    counts = np.empty((len(rows), TERMS), np.float32)
    for row, packed in zip(counts, rows["counts"]):  # one at a time, to hold no more copies of all of them
        row[:] = np.frombuffer(packed.as_buffer(), np.uint32)
    good = rows["quality"].to_numpy()
    del rows
    return NeighbourModel.fit(counts, good)


def quality_score(text: Column, model: NeighbourModel) -> Column:
    """Score of each text, higher for good ones; NULL and empty texts get the share of good examples."""

    @F.arrow_udf(DoubleType())
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *map(model.score, pair_counts(texts))]), pa.float64())

    return scored(text)


def _held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def document_quality(spark: SparkSession, root: str, accept: float = 0.3) -> DataFrame:
    """Quality of every document; a fifth of the labels is held out from training."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~_held_out(F.col("doc_id")))
    scored = docs.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), quality_score(F.col("text"), train(docs, labels)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= accept).cast("int"))
