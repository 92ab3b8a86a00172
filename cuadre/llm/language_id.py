"""Language identification: family first, then one-versus-one linear support vector machines within it.

A text becomes the frequencies of its hashed letter trigrams, over the whole
text. One linear separator per pair of families votes for the family, one per
pair of languages of that family votes for the language. The separators are
trained with numpy on a bounded number of labelled texts per language.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuadre.llm.text import documents

#: Families of closely related languages; a language outside them is a family of its own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "fy", "is", "lb", "nl", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"],
    "slavic": ["be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "baltic": ["lt", "lv"],
    "uralic": ["et", "fi", "hu"],
    "turkic": ["az", "kk", "tr", "uz"],
    "indic": ["bn", "gu", "hi", "mr", "ne", "pa", "ur"],
}
UNDETERMINED = "und"
#: Number of trigram features, and the most labelled texts per language that the separators learn from.
FEATURES, TEXTS_PER_LANGUAGE = 2048, 1000
RESULT = "doc_id long, lang_pred string, score double"


def trigram_frequencies(text: str | None) -> np.ndarray | None:
    """Unit vector of the square roots of hashed letter-trigram counts, or None for a text without letters."""
    if not text or not any(map(str.isalpha, text)):
        return None
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    # digits, marks and white space are alike: what is not a letter separates words
    letter = (codes >= 97) & (codes <= 122) | (codes >= 170) & (codes != 215) & (codes != 247)
    codes = np.concatenate(([0], np.where(letter, codes, 0), [0])).astype(np.uint32)
    mixed = (codes[:-2] * np.uint32(0x9E3779B1) ^ codes[1:-1] * np.uint32(0x85EBCA77) ^ codes[2:] * np.uint32(0xC2B2AE3D)) * np.uint32(0x27D4EB2F)
    counts = np.bincount((mixed >> np.uint32(15)) % FEATURES, (codes[1:-1] > 0).astype(np.float64), FEATURES)
    size = np.sqrt(counts.sum())
    return (np.sqrt(counts) / size).astype(np.float32) if size else None


def linear_svm(x: np.ndarray, y: np.ndarray, steps: int = 200, penalty: float = 1e-4) -> np.ndarray:
    """Weights (bias last) of a squared-hinge support vector machine, by accelerated gradient steps. y is +1 or -1."""
    x = np.hstack((x, np.ones((len(x), 1), np.float32)))
    share = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1)).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for step in range(1, steps + 1):
        short = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - 0.2 * (penalty * ahead - 2 * x.T @ (share * y * short))
        ahead, w = new + (step - 1) / (step + 2) * (new - w), new
    return w


class LanguageModel:
    """Pairwise separators for families and, within each family, for its languages."""

    def __init__(self, x: np.ndarray, languages: np.ndarray):
        self.family = {lang: name for name, members in FAMILIES.items() for lang in members}
        of = np.array([self.family.get(lang, lang) for lang in languages], object)
        self.families = self._pairs(x, of)
        self.languages = {f: self._pairs(x[of == f], languages[of == f]) for f in sorted(set(of))}

    @staticmethod
    def _pairs(x: np.ndarray, names: np.ndarray) -> tuple[list[str], list[tuple[int, int, np.ndarray]]]:
        kinds = sorted(set(names))
        pairs = []
        for a, b in itertools.combinations(range(len(kinds)), 2):
            rows = (names == kinds[a]) | (names == kinds[b])
            pairs.append((a, b, linear_svm(x[rows], np.where(names[rows] == kinds[a], 1, -1).astype(np.float32))))
        return kinds, pairs

    @staticmethod
    def _vote(v: np.ndarray, kinds: list[str], pairs: list[tuple[int, int, np.ndarray]]) -> tuple[str, float]:
        """Winner of the pairwise votes and its weakest chance against another; ties go to the larger margins."""
        votes, chance = np.zeros(len(kinds)), np.ones(len(kinds))
        for a, b, w in pairs:
            p = 1 / (1 + np.exp(-4 * float(np.clip(v @ w[:-1] + w[-1], -20, 20))))
            votes += np.eye(len(kinds))[a if p >= 0.5 else b]
            votes[a], votes[b] = votes[a] + 1e-3 * p, votes[b] + 1e-3 * (1 - p)
            chance[a], chance[b] = min(chance[a], p), min(chance[b], 1 - p)
        best = int(votes.argmax())
        return kinds[best], float(chance[best])

    def predict(self, text: str | None) -> tuple[str, float]:
        v = trigram_frequencies(text)
        if v is None or not self.families[0]:
            return UNDETERMINED, 0.0
        family, sure = self._vote(v, *self.families)
        language, surer = self._vote(v, *self.languages[family])
        return language, sure * surer


def fit(labelled: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Learn from (doc_id, text, lang); null languages and texts without letters teach nothing.

    At most ``per_language`` texts of each language are used, chosen by a hash of
    the id, so a rerun chooses the same ones. Only the share of ids with the lowest
    hashes, about three times as many as needed, is ranked, so no task gets a whole
    language.
    """
    order = F.row_number().over(Window.partitionBy("lang").orderBy("hash", "doc_id"))
    ids = labelled.where("lang is not null and text is not null and doc_id is not null").select("doc_id", "lang")
    ids = ids.withColumn("hash", F.xxhash64("doc_id"))
    share = ids.groupBy("lang").agg((3 * per_language / F.approx_count_distinct("hash")).alias("share"))
    low = ids.join(F.broadcast(share), "lang").where(F.col("hash") / 2.0**64 + 0.5 <= F.col("share"))
    chosen = low.select("doc_id", "lang", "hash").distinct().withColumn("n", order).where(F.col("n") <= per_language).select("doc_id")
    texts = labelled.where("lang is not null").select("doc_id", "text", "lang").join(F.broadcast(chosen), "doc_id", "left_semi")

    def features(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            v = [trigram_frequencies(t) for t in batch["text"]]
            rows = [(i, lang, x.tobytes()) for i, lang, x in zip(batch["doc_id"], batch["lang"], v) if x is not None]
            yield pd.DataFrame(rows, columns=["doc_id", "lang", "v"])

    rows = sorted(texts.mapInPandas(features, "doc_id long, lang string, v binary").collect())
    x = np.frombuffer(b"".join(r.v for r in rows), np.float32).reshape(-1, FEATURES)
    return LanguageModel(x, np.array([r.lang for r in rows], object))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predicted language of every text: doc_id, lang_pred and a score from 0 to 1.

    A null text or one without letters is undetermined with score 0. Each row
    stands alone, so repeated rows and null ids come back as they are.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sent.value.predict(t.as_py()) for t in batch.column(1)]
            columns = [batch.column(0), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "lang_pred", "score"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(predict, RESULT)


def held_out(doc_id: Column) -> Column:
    """Documents kept from the learning: one in three by checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def fit_documents(docs: DataFrame) -> LanguageModel:
    """The model learned from a documents table's labels, without its held-out third."""
    return fit(docs.where(~held_out(F.col("doc_id"))))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, with the held-out ones marked."""
    docs = documents(spark, data_dir)
    found = identify(docs, fit_documents(docs))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def keep_identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Corpus stage: drop documents whose language cannot be determined, keep every column of the rest.

    Without any labelled text there is nothing to learn from; then every document
    that holds a letter stays.
    """
    model = fit_documents(documents(spark, data_dir))
    sent = spark.sparkContext.broadcast(model)

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([_kept(t.as_py(), sent.value) for t in batch.column("text")], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def _kept(text: str | None, model: LanguageModel) -> bool:
    if not model.families[0]:
        return trigram_frequencies(text) is not None
    return model.predict(text)[0] != UNDETERMINED
