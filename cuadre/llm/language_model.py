"""Scoring texts with a log-bilinear neural language model trained by noise-contrastive estimation.

The model predicts a word from the word before it: the logarithm of its
probability is its own frequency's, changed by the product of the two words'
vectors (with one word of context, the context's matrix is part of its vectors).
The number of words with vectors of their own grows with the vocabulary; all
others share those of their ending, and within an ending a word has its share of
the counts. Counts of words and of word pairs come from the whole corpus by
distributed aggregation and stay tables. Tasks fit the vectors to them in blocks
of words with numpy, and sum over all next words for each context, so that the
probabilities are normalised.

Without the counts of a word the tasks cannot score it: the frequent words are
sent to all tasks, the others are joined by their hash.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.llm.text import _IS_BLANK, documents, mix, word_hashes
from cuadre.session import materialize

#: Classes of words: one for each ending, one for the end of a text, then one for each word with vectors of its own.
ENDINGS = 111
END, FIRST_WORD = ENDINGS, ENDINGS + 1
#: Words with vectors of their own, as a multiple of the square root of the vocabulary's size. All pairs of them
#: are then as many as a fixed multiple of the vocabulary.
WORDS_PER_ROOT = 4
END_HASH = np.uint64(1)
#: Most words whose counts are sent to every task.
SENT_WORDS = 500_000
#: Length of a vector; passes over contexts and next words, and steps in each; noise pairs for each real one.
DIMENSION, PASSES, STEPS, NOISE = 16, 3, 25, 10.0
#: Noise words drawn for a pass, and counts' worth of belief that a word's neighbours are like any other's.
NOISE_WORDS, PRIOR = 512, 5.0
#: Most pairs in a block of words, unless one word alone has more.
PAIRS_IN_BLOCK = 500_000


def words_and_endings(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hash and ending (a number below ENDINGS) of every word, then of the end of the text."""
    words = word_hashes(text)
    if not len(words):
        return np.array([END_HASH]), np.array([0], np.int16)
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass").lower(), np.uint8)
    last = np.flatnonzero(~_IS_BLANK[raw] & np.append(_IS_BLANK[raw[1:]], True))
    letters = raw.astype(np.uint64)
    ending = letters[last] << np.uint64(16) | letters[np.maximum(last - 1, 0)] << np.uint64(8) | letters[np.maximum(last - 2, 0)]
    ending = np.where(_IS_BLANK[raw[np.maximum(last - 1, 0)]] | (last == 0), letters[last], ending)
    ending = np.where(_IS_BLANK[raw[np.maximum(last - 2, 0)]] | (last == 1), letters[last], ending)
    return np.append(words, END_HASH), np.append((mix(ending) % np.uint64(ENDINGS)).astype(np.int16), np.int16(0))


@dataclass
class Model:
    """Vectors of all classes as context and as next word, and what makes the probabilities add up to one."""

    context: np.ndarray
    following: np.ndarray
    usual: np.ndarray  # natural logarithm of a next word's weight in any context
    total: np.ndarray  # natural logarithm of the sum over all next words, for each context

    def log10(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Log10-probability of each class of ``after`` behind that of ``before``."""
        product = np.einsum("ij,ij->i", self.context[before], self.following[after])
        return (product + self.usual[after] - self.total[before]) / np.log(10)


def _chance(x: np.ndarray) -> np.ndarray:
    """Probability that a pair is real and not noise."""
    return 1 / (1 + NOISE * np.exp(-np.clip(x, -30, 30)))


def improve(start: np.ndarray, owner: np.ndarray, other: np.ndarray, n: np.ndarray, noise: np.ndarray) -> np.ndarray:
    """Fit the vectors of a block of words (rows of ``start``) to their pairs, with the other words' vectors held.

    Pair i is word ``owner[i]`` (ascending, every row at least once) with a word of
    vector ``other[i]``, seen ``n[i]`` times. The fitted vectors tell these from pairs
    with the words of ``noise``. The last component of a vector is added, not multiplied.
    """
    shift, noise_shift = other[:, -1].copy(), noise[:, -1].copy()
    other, noise = other.copy(), noise.copy()
    other[:, -1] = noise[:, -1] = 1
    first = np.flatnonzero(np.diff(owner, prepend=-1))
    count = np.add.reduceat(n, first)
    real = (n / (count + PRIOR)[owner]).astype(np.float32)
    held = (PRIOR / (count + PRIOR))[:, None].astype(np.float32)
    w, mean, square = start.copy(), np.zeros_like(start), np.zeros_like(start)
    for step in range(1, STEPS + 1):
        miss = real * (1 - _chance(np.einsum("ij,ij->i", w[owner], other) + shift))
        false = (1 - held) * _chance(w @ noise.T + noise_shift) * np.float32(NOISE / len(noise))
        slope = np.add.reduceat(miss[:, None] * other, first) - false @ noise - held * w
        mean += 0.2 * (slope - mean)
        square += 0.05 * (slope * slope - square)
        w += 0.2 * (1 - step / (STEPS + 1)) * (mean / (1 - 0.8**step)) / (np.sqrt(square / (1 - 0.95**step)) + 1e-4)
    return w


def fit(pairs: DataFrame, classes: int) -> Model:
    """Learn from a written table of pair counts (before, after, n) of classes below ``classes``.

    Noise-contrastive estimation: the vectors learn to tell pairs of the corpus
    from ``NOISE`` times as many with a word drawn by frequency. Next words and
    contexts are fitted in turn, each word from all its pairs in one block, so
    blocks do not depend on each other. Only vectors come back from the tasks.
    """
    spark, rng = pairs.sparkSession, np.random.default_rng(5)
    rows = pairs.groupBy("after").agg(F.sum("n").alias("n")).toPandas()
    share = np.ones(classes)
    share[rows["after"].to_numpy(np.int64)] += rows["n"]
    share /= share.sum()
    vectors = {side: np.zeros((classes, DIMENSION + 1), np.float32) for side in ("before", "after")}
    vectors["before"][:, :-1] = rng.normal(0, 0.5, (classes, DIMENSION))
    blocks = -(-classes * classes // PAIRS_IN_BLOCK)
    for own, other in [("after", "before"), ("before", "after")] * PASSES:
        sent = spark.sparkContext.broadcast((vectors[own], vectors[other], rng.choice(classes, NOISE_WORDS, p=share)))

        def learn(block: pd.DataFrame) -> pd.DataFrame:
            mine, others, noise = sent.value
            block = block.sort_values(["own", "other"])
            words, owner = np.unique(block["own"].to_numpy(), return_inverse=True)
            found = improve(mine[words], owner, others[block["other"].to_numpy()], block["n"].to_numpy(np.float64), others[noise])
            return pd.DataFrame({"word": words, "v": [v.tobytes() for v in found]})

        dealt = pairs.select((F.col(own) % blocks).alias("block"), F.col(own).alias("own"), F.col(other).alias("other"), "n")
        found = dealt.groupBy("block").applyInPandas(learn, "word int, v binary").toPandas()
        if len(found):
            vectors[own][found["word"].to_numpy()] = np.frombuffer(b"".join(found["v"]), np.float32).reshape(-1, DIMENSION + 1)

    context, following = vectors["before"][:, :-1], vectors["after"][:, :-1]
    usual = (np.log(share) + vectors["after"][:, -1]).astype(np.float32)
    sent = spark.sparkContext.broadcast((context, following, usual))

    def add_up(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        context, following, usual = sent.value
        for batch in batches:
            for at in range(0, len(batch), 200):
                ids = batch["id"].to_numpy()[at : at + 200]
                scores = context[ids].astype(np.float64) @ following.T + usual
                peak = scores.max(1)
                yield pd.DataFrame({"id": ids, "total": peak + np.log(np.exp(scores - peak[:, None]).sum(1))})

    totals = spark.range(0, classes, 1, min(blocks, 1000)).mapInPandas(add_up, "id long, total double").toPandas()
    return Model(context, following, usual, totals.sort_values("id")["total"].to_numpy())


@dataclass
class Counts:
    """What tasks need to know about the words: sorted hashes with counts, and the classes of the most frequent ones."""

    hashes: np.ndarray
    counts: np.ndarray
    own: np.ndarray  # class of each hash, or -1 if its ending decides

    def look_up(self, words: np.ndarray, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count (-1: not here) and class of each word."""
        if not len(self.hashes):
            return np.full(len(words), -1), np.where(words == END_HASH, END, endings)
        at = np.minimum(np.searchsorted(self.hashes, words), len(self.hashes) - 1)
        here = self.hashes[at] == words
        own = np.where(here, self.own[at], -1)
        kind = np.where(words == END_HASH, END, np.where(own >= 0, own, endings))
        return np.where(here, self.counts[at], -1), kind


def _count_words(docs: DataFrame) -> DataFrame:
    """(word, ending, n) over all texts; each task adds up its own words first."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def merged(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
            words, endings, n = (np.concatenate(c) for c in zip(*parts))
            kinds, first, place = np.unique(words, return_index=True, return_inverse=True)
            return kinds, endings[first], np.bincount(place, n).astype(np.int64)

        fresh, size = [], 0
        for batch in batches:
            for text in batch.column(0):
                words, endings = words_and_endings(text.as_py())
                fresh.append((words, endings, np.ones(len(words), np.int64)))
                size += len(words)
                if size > 2_000_000:
                    held, fresh, size = [merged(held + fresh)], [], 0
        if held or fresh:
            words, endings, n = merged(held + fresh)
            for at in range(0, len(words), 100_000):
                part = slice(at, at + 100_000)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words[part].view(np.int64)), pa.array(endings[part].astype(np.int32)), pa.array(n[part])], names=["word", "ending", "n"]
                )

    rows = docs.select("text").mapInArrow(count, "word long, ending int, n long")
    return rows.groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n"))


def _frequent(vocabulary: DataFrame, words: int) -> Counts:
    """The words to send to the tasks: as many of the most frequent as ``SENT_WORDS`` allows, by a least count; the first ``words`` get classes."""
    sizes = sorted(((r["n"], r["c"]) for r in vocabulary.groupBy("n").agg(F.count("*").alias("c")).collect()), reverse=True)
    least, held = 1, 0
    for n, c in sizes:
        held += c
        if held > SENT_WORDS:
            least = n + 1
            break
    rows = vocabulary.where(F.col("n") >= least).select("word", "n").toPandas()
    hashes, counts = rows["word"].to_numpy(np.int64).view(np.uint64), rows["n"].to_numpy(np.int64)
    order = np.argsort(hashes)
    hashes, counts = hashes[order], counts[order]
    own = np.full(len(hashes), -1)
    top = np.lexsort((hashes, -counts))
    top = top[hashes[top] != END_HASH][:words]
    own[top] = FIRST_WORD + np.arange(len(top))
    return Counts(hashes, counts, own)


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Log10-probability of every text of ``docs`` (doc_id, text), learned from those where ``learn`` is true.

    Returns doc_id, n_tokens, n_known (tokens seen in learning), train_tokens,
    base_score (by smoothed word counts alone) and score (the model's). The end of
    a text is a token, so a null or empty text has one. Repeated rows of an id add
    up; rows without an id share one result.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), learn.alias("learn"))
    spark, learned = docs.sparkSession, docs.where("learn")
    vocabulary = materialize(_count_words(learned), "word-counts")
    size = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    frequent = _frequent(vocabulary, round(WORDS_PER_ROOT * size["v"] ** 0.5))
    classes = FIRST_WORD + int((frequent.own >= 0).sum())
    sent = spark.sparkContext.broadcast(frequent)

    def pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, counts, fresh, size = np.zeros(0, np.int64), np.zeros(0, np.int64), [], 0

        def merged() -> tuple[np.ndarray, np.ndarray]:
            kinds, place = np.unique(np.concatenate((seen, *fresh)), return_inverse=True)
            return kinds, np.bincount(place, np.append(counts, np.ones(size, np.int64)), len(kinds)).astype(np.int64)

        for batch in batches:
            for text in batch.column(0):
                kinds = sent.value.look_up(*words_and_endings(text.as_py()))[1].astype(np.int64)
                fresh.append(np.append(END, kinds[:-1]) * classes + kinds)
                size += len(kinds)
                if size > 2_000_000:
                    (seen, counts), fresh, size = merged(), [], 0
        seen, counts = merged()
        for at in range(0, len(seen), 100_000):
            before, after = np.divmod(seen[at : at + 100_000], classes)
            columns = [before.astype(np.int32), after.astype(np.int32), counts[at : at + 100_000]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["before", "after", "n"])

    counted = learned.select("text").mapInArrow(pairs, "before int, after int, n long").groupBy("before", "after").agg(F.sum("n").alias("n"))
    neural = fit(materialize(counted, "pair-counts"), classes)

    # within an ending, a word has its smoothed share; one more share is left for words never seen
    own = [int(h) for h in np.append(frequent.hashes[frequent.own >= 0], END_HASH).view(np.int64)]
    shares = vocabulary.where(~F.col("word").isin(own)).groupBy("ending").agg(F.sum(F.col("n") + 1).alias("n")).toPandas()
    rest = np.ones(ENDINGS)
    rest[shares["ending"].to_numpy(np.int64)] += shares["n"]
    model = spark.sparkContext.broadcast((neural, np.log10(rest), np.log10(size["n"] + size["v"] + 1)))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        neural, log_rest, log_all = model.value
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = []
                for i, text in zip(*batch.slice(at, 500).columns):
                    words, endings = words_and_endings(text.as_py())
                    counts, kinds = sent.value.look_up(words, endings)
                    shared = kinds < END
                    here = counts >= 0
                    logs = np.log10(counts[here] + 1)
                    base = logs.sum() - len(words) * log_all
                    own = neural.log10(np.append(END, kinds[:-1]), kinds).sum() + logs[shared[here]].sum() - log_rest[endings[shared]].sum()
                    away, n = np.unique(words[~here].view(np.int64), return_counts=True)
                    first = np.zeros(len(away) + 1)
                    values = [first.copy() for _ in range(2)]
                    values[0][0], values[1][0] = base, own
                    # the first row has the text's sums; its word is only there to deal the rows out
                    spread = mix(np.array([i.as_py() or 0], np.int64).view(np.uint64)).view(np.int64)
                    tokens = np.append(len(words), np.zeros(len(away), np.int64))
                    known = np.append(here.sum(), np.zeros(len(away), np.int64))
                    rows.append((np.full(len(away) + 1, i.as_py(), object), np.append(spread, away), np.append(0, n), tokens, known, *values))
                columns = [np.concatenate(c) for c in zip(*rows)]
                yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), *map(pa.array, columns[1:])], names=_ROW_NAMES)

    scored = docs.select("doc_id", "text").mapInArrow(score, _ROWS)
    counts = vocabulary.select("word", F.col("n").alias("c"))
    joined = scored.join(counts, "word", "left").withColumn("log", F.col("times") * F.log10(F.coalesce("c", F.lit(0)) + 1))
    return joined.groupBy("doc_id").agg(
        F.sum("tokens").alias("n_tokens"),
        F.sum(F.col("known") + F.when(F.col("c") > 0, F.col("times")).otherwise(0)).alias("n_known"),
        F.lit(size["n"]).cast("long").alias("train_tokens"),
        F.sum(F.col("base") + F.col("log")).alias("base_score"),
        F.sum(F.col("own") + F.col("log")).alias("score"),
    )


_ROWS = "doc_id long, word long, times long, tokens long, known long, base double, own double"
_ROW_NAMES = [f.split()[0] for f in _ROWS.split(", ")]


def held_out(doc_id: Column) -> Column:
    """Documents kept from the learning: one in seven by checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents, with the held-out ones marked."""
    found = score_texts(documents(spark, data_dir), ~held_out(F.col("doc_id")))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), *found.columns[1:])
