"""Text quality by the votes of similar labelled texts.

A text is described by its hashed words, by which kinds of characters follow each
other, by repeated words and by its length. A truncated singular value
decomposition of labelled texts turns that into a short latent vector. The
labelled vectors are sent to every task, each text is compared with all of them
by exact cosine in blocks, and the labels of the nearest ones count by their
similarity. A label that few texts have counts for more, so that good texts, which
are many, don't outvote the rest.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.llm.text import documents, word_hashes

#: The most labelled texts of each label that the classifier learns from, chosen by a hash of their ids.
LABELLED = 2000
LATENT, NEIGHBOURS = 64, 15
#: Texts that score at least this are good.
GOOD = 0.3
_WORDS, _LENGTHS, _BLOCK = 1024, 40, 512


def _character_kinds() -> np.ndarray:
    """Kind of each byte: lower case or not ASCII, upper case, digit, blank, line feed, other control, then each mark by itself."""
    marks = [b for b in range(33, 127) if not chr(b).isalnum()]
    kinds = np.zeros(256, np.uint16)
    kinds[:33] = kinds[127] = 5
    for kind, members in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r", b"\n"), 1):
        kinds[list(members)] = kind
    kinds[marks] = range(6, 6 + len(marks))
    return kinds


_KINDS = _character_kinds()
_N_KINDS = int(_KINDS.max()) + 1
FEATURES = _N_KINDS**2 + _WORDS + _LENGTHS + 1


def text_features(text: str | None) -> np.ndarray:
    """Unit vector of the square roots of all counts; a null text is an empty one, known by its length."""
    kinds = _KINDS[np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)]
    words = word_hashes(text)
    length, repeats = np.zeros(_LENGTHS), [np.count_nonzero(words[1:] == words[:-1])]
    length[min(len(kinds).bit_length(), _LENGTHS - 1)] = 1
    pairs = np.bincount(kinds[:-1] * np.uint16(_N_KINDS) + kinds[1:], minlength=_N_KINDS**2)
    hashed = np.bincount((words >> np.uint64(40)).astype(np.int64) % _WORDS, minlength=_WORDS)
    v = np.sqrt(np.concatenate((pairs, hashed, length, repeats))).astype(np.float32)
    return v / np.linalg.norm(v)


def latent_axes(x: np.ndarray, size: int, rounds: int = 6) -> np.ndarray:
    """The leading right singular vectors of ``x``, by iterating on a random subspace."""
    axes = np.random.Generator(np.random.PCG64(1)).standard_normal((x.shape[1], min(size + 16, *x.shape))).astype(np.float32)
    for _ in range(rounds):
        axes, _ = np.linalg.qr(x.T @ (x @ axes))
    _, _, turn = np.linalg.svd(x @ axes, full_matrices=False)
    return (axes @ turn.T)[:, :size]


@dataclass
class QualityVotes:
    """Latent vectors of labelled texts with their labels, and the axes that place further texts among them."""

    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def place(self, features: np.ndarray) -> np.ndarray:
        latent = features @ self.axes
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-12)

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Share of good ones among the nearest labelled texts, by cosine and rarity of the label; 0.5 if there are none."""
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        cosines = self.place(np.array([text_features(t) for t in texts])) @ self.vectors.T
        nearest = np.argpartition(-cosines, min(NEIGHBOURS, len(self.labels)) - 1, 1)[:, :NEIGHBOURS]
        labels = self.labels[nearest]
        weights = np.maximum(np.take_along_axis(cosines, nearest, 1), 1e-9) / np.bincount(self.labels)[labels]
        return (weights * labels).sum(1) / weights.sum(1)


def fit(docs: DataFrame, labels: DataFrame, per_label: int = LABELLED) -> QualityVotes:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, quality 0 or 1), at most ``per_label`` ids of each label.

    Null labels and ids teach nothing; an id with both labels counts as bad.
    """
    known = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
    order = [F.xxhash64("doc_id"), "doc_id"]
    chosen = reduce(DataFrame.union, [known.where(F.col("quality") == k).orderBy(*order).limit(per_label) for k in (0, 1)])
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id")

    def features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = [text_features(t.as_py()).astype(np.float16).tobytes() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(v, pa.binary())], names=["doc_id", "quality", "v"])

    rows = sorted(texts.mapInArrow(features, "doc_id long, quality int, v binary").collect())
    if not rows:
        return QualityVotes(np.zeros((FEATURES, 0)), np.zeros((0, 0)), np.zeros(0, int))
    x = np.frombuffer(b"".join(r.v for r in rows), np.float16).reshape(len(rows), -1).astype(np.float32)
    model = QualityVotes(latent_axes(x, LATENT), x, np.array([r.quality for r in rows]))
    model.vectors = model.place(x)
    return model


def score_quality(docs: DataFrame, model: QualityVotes) -> DataFrame:
    """Quality of every whole text: doc_id and a score from 0 to 1. Repeated rows and null ids are returned as they come."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), _BLOCK):
                part = batch.slice(at, _BLOCK)
                scores = sent.value.score(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores)], names=["doc_id", "score"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(score, "doc_id long, score double")


def held_out(doc_id: Column) -> Column:
    """Documents kept from the learning: one in five by checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def quality_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, with the held-out ones marked; ``predicted`` is 1 for good texts."""
    docs = documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out(F.col("doc_id")))
    scored = score_quality(docs, fit(docs, labels))
    good = F.when(F.col("score") >= GOOD, 1).otherwise(0)
    return scored.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score", good.alias("predicted"))
