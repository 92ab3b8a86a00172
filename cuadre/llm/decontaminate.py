"""Benchmark decontamination by spaced-seed hashing.

A spaced seed hashes a few words at fixed distances and ignores those between,
so a hit survives a replaced word. Seeds of the benchmark items are joined with
seeds of the training texts; around each hit, item and text are compared word
by word at that alignment, which tolerates substitutions. Items too short for
that are searched as a whole, word for word. Everything is built-in DataFrame
expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.llm.text import BROADCAST_ROWS, documents
from cuadre.session import materialize

#: Word positions that count; those between are ignored.
MASKS = [(0, 1, 2, 3), (0, 1, 3, 4), (0, 2, 3, 5), (0, 1, 4, 6)]
#: A text holds a passage if, of ``WINDOW`` successive words of an item (all, if fewer), this share agrees.
WINDOW, SHARE = 20, 0.8
#: Items of fewer words are searched as a whole. From ``ONE_REPLACED`` words on, one may differ; with fewer, a changed
#: item cannot be told from common phrases. Items of up to ``LINE_ONLY`` words must fill a line, as any text may hold them.
MIN_WORDS, ONE_REPLACED, LINE_ONLY = 8, 7, 3
#: Letters of scripts that put no spaces between words: Thai, Lao, Burmese, Khmer, kana, bopomofo and Han.
UNSPACED = (
    r"[\x{E00}-\x{EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3005}-\x{3007}\x{3040}-\x{312F}\x{31A0}-\x{31BF}"
    r"\x{31F0}-\x{31FF}\x{3400}-\x{4DBF}\x{4E00}-\x{9FFF}\x{F900}-\x{FAFF}\x{FF66}-\x{FF9F}\x{20000}-\x{3FFFF}]"
)


def passage_words(text: Column) -> Column:
    """Lower-cased runs of letters and digits; punctuation and spacing do not matter.

    In scripts without spaces every letter is a word.
    """
    lower = F.lower(F.coalesce(text, F.lit("")))
    return F.filter(F.split(F.regexp_replace(lower, UNSPACED, " $0 "), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _places(table: DataFrame, key: str, width: int) -> DataFrame:
    """(key, at, w) for every word of ``words``; w has it and those after it as w0, w1, ... (null behind the end)."""
    shifted = [F.slice("words", F.lit(k + 1), F.greatest(F.size("words") - k, F.lit(0))).alias(f"w{k}") for k in range(width)]
    return table.select(key, F.posexplode(F.arrays_zip(*shifted)).alias("at", "w"))


def _seeds(table: DataFrame, key: str) -> DataFrame:
    """(key, at, seed) for every mask at every word of ``words``."""
    rows = _places(table.where(F.size("words") >= min(map(len, MASKS))), key, max(map(max, MASKS)) + 1)
    seeds = F.array(*[F.xxhash64(F.lit(i), *[F.col(f"w.w{k}") for k in mask]) for i, mask in enumerate(MASKS)])
    return rows.select(key, "at", F.explode(seeds).alias("seed"))


def _phrases(words: list[Column]) -> list[Column]:
    """The words in a row, and from ``ONE_REPLACED`` words on also without each of them."""
    gaps = [None, *range(len(words))] if len(words) >= ONE_REPLACED else [None]
    return [F.concat_ws(" ", *[F.lit("*") if k == gap else w for k, w in enumerate(words)]) for gap in gaps]


def _whole_items(docs: DataFrame, items: DataFrame, lengths: list[int]) -> DataFrame:
    """Best place of every short item in every text that holds it; ``lengths`` are those of the items."""
    numbered = [(n, F.array(*_phrases([F.get("words", F.lit(k)) for k in range(n)]))) for n in lengths]
    phrases = F.coalesce(*[F.when(F.size("words") == n, p) for n, p in numbered])
    wanted = items.select("item_id", F.size("words").cast("long").alias("n_words"), F.explode(phrases).alias("phrase"))
    wanted = materialize(wanted, "short-items")
    inside, alone = [n for n in lengths if n > LINE_ONLY], [n for n in lengths if n <= LINE_ONLY]
    parts = []
    if inside:
        runs = [p for n in inside for p in _phrases([F.col(f"w.w{k}") for k in range(n)])]
        texts = docs.select("doc_id", passage_words(F.col("text")).alias("words"))
        parts.append(_places(texts, "doc_id", max(inside)).select("doc_id", "at", F.explode(F.array(*runs)).alias("phrase")))
    if alone:
        lines = docs.select("doc_id", F.explode(F.split("text", r"[\r\n]+")).alias("line")).where(F.char_length("line") < 1000)
        lines = lines.select("doc_id", passage_words(F.col("line")).alias("words")).where(F.size("words").between(1, LINE_ONLY))
        parts.append(lines.select("doc_id", F.lit(0).alias("at"), F.array_join("words", " ").alias("phrase")))
    small = wanted.count() <= BROADCAST_ROWS
    found = reduce(DataFrame.unionByName, parts).join(F.broadcast(wanted) if small else wanted, "phrase")
    agreement = F.when(F.contains("phrase", F.lit("*")), 1 - 1 / F.col("n_words")).otherwise(1.0)
    found = found.groupBy("doc_id", "item_id").agg(F.min(F.struct((-agreement).alias("order"), "at", "n_words")).alias("hit"))
    return found.select("doc_id", "item_id", F.col("hit.at").cast("long").alias("at"), "hit.n_words", (-F.col("hit.order")).alias("agreement"))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark passages in training texts: doc_id, item_id, at (word of the text), n_words, agreement.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. One row per
    document and item, at the alignment with the largest agreement (ties: the
    first). Items of 7 words may have one word replaced; those of 4 to 6 are found
    unchanged, shorter ones only as a whole line (of less than 1,000 characters), with
    ``at`` 0. Null or empty texts and items match nothing; rows without an id are left
    out; repeated rows count once.
    """
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    items = benchmark.where("item_id is not null").select("item_id", passage_words(F.col("text")).alias("words"))
    every = materialize(items.where(F.size("words") > 0).distinct(), "benchmark-words")
    items, short = every.where(F.size("words") >= MIN_WORDS), every.where(F.size("words") < MIN_WORDS)
    lengths = sorted(r["n"] for r in short.select(F.size("words").alias("n")).distinct().collect())
    wanted = materialize(_seeds(items, "item_id").withColumnRenamed("at", "item_at").distinct(), "benchmark-seeds")

    seeds = _seeds(docs.select("doc_id", passage_words(F.col("text")).alias("words")), "doc_id")
    small = wanted.count() <= BROADCAST_ROWS
    hits = seeds.join(F.broadcast(wanted) if small else wanted, "seed")
    hits = hits.select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).distinct()
    hits = materialize(hits, "seed-hits")

    found = F.broadcast(hits) if hits.count() <= BROADCAST_ROWS else hits
    texts = docs.join(found.select("doc_id").distinct(), "doc_id", "left_semi")
    texts = texts.select("doc_id", passage_words(F.col("text")).alias("text_words"))
    pairs = texts.join(found, "doc_id").join(items, "item_id")

    def agrees(word: Column, i: Column) -> Column:
        at = i + F.col("shift")
        same = (at >= 0) & (F.get("text_words", at) == word)
        return F.when(same, 1).otherwise(0)

    width = F.least(F.size("words"), F.lit(WINDOW))
    same = pairs.withColumn("same", F.transform("words", agrees)).withColumn("width", width)
    # enough agreement overall is needed before any window is looked at
    same = same.where(F.aggregate("same", F.lit(0), lambda a, b: a + b) >= F.col("width") * SHARE)
    in_window = F.transform(
        F.sequence(F.lit(1), F.size("same") - F.col("width") + 1),
        lambda s: F.aggregate(F.slice("same", s, F.col("width")), F.lit(0), lambda a, b: a + b),
    )
    scored = same.select("doc_id", "item_id", "shift", "width", in_window.alias("sums"))
    scored = scored.withColumn("best", F.array_max("sums")).where(F.col("best") >= F.col("width") * SHARE)
    at = F.col("shift") + F.array_position("sums", F.col("best")).cast("int") - 1
    rows = scored.select("doc_id", "item_id", F.struct((-F.col("best") / F.col("width")).alias("order"), at.alias("at"), "best", "width").alias("hit"))
    best = rows.groupBy("doc_id", "item_id").agg(F.min("hit").alias("hit"))
    passages = best.select(
        "doc_id", "item_id", F.greatest("hit.at", F.lit(0)).cast("long").alias("at"), F.col("hit.width").cast("long").alias("n_words"),
        (F.col("hit.best") / F.col("hit.width")).alias("agreement"),
    )
    return passages.unionByName(_whole_items(docs, short, lengths)) if lengths else passages


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the items and places."""
    return find_leaks(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Corpus stage: drop documents that hold a benchmark passage. Rows without an id can't be told apart and stay unsearched."""
    leaks = find_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    ids = materialize(leaks.select("doc_id").distinct(), "leaking-documents")
    return docs.join(F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids, "doc_id", "left_anti").select(*docs.columns)
