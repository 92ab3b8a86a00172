"""Line deduplication against levelled, sorted runs of line hashes.

The lines seen so far are kept as runs: tables of (128-bit line hash, first
document) sorted by hash. A new batch of documents is merge-joined with the
runs; lines whose hash they hold are repeats, the others are added as a run of
the batch's own. When a level holds ``fanout`` runs they are merged into one run
of the next level, so a batch meets few runs however many came before.
Everything is built-in DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.llm.text import BLANKS, ascii_lower, documents, join_counted
from cuadre.session import fresh_work_dir, materialize

#: Shorter lines (by code points, without blanks at both ends) may repeat.
MIN_CODE_POINTS = 10
HASH = ["h1", "h2"]


def line_key(line: Column) -> Column:
    """What makes two lines equal: the line without blanks at both ends, A-Z lower-cased."""
    return ascii_lower(F.btrim(line, F.lit(BLANKS)))


def _hashed(key: Column) -> list[Column]:
    return [F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2")]


def line_hashes(docs: DataFrame) -> DataFrame:
    """One row (doc_id, text_id, at, h1, h2) per line that is long enough to count; ``at`` is its place in the text."""
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_id"), F.posexplode(F.split("text", "\n")).alias("at", "line"))
    keys = lines.select("doc_id", "text_id", "at", line_key(F.col("line")).alias("key"))
    return keys.where(F.char_length("key") >= MIN_CODE_POINTS).select("doc_id", "text_id", "at", *_hashed(F.col("key")))


class LineRuns:
    """The sorted runs of the lines seen so far, by level."""

    def __init__(self, spark: SparkSession, fanout: int = 3):
        self.spark, self.fanout = spark, fanout
        self.levels: list[list[DataFrame]] = [[]]

    def _write(self, run: DataFrame) -> DataFrame:
        path = fresh_work_dir(self.spark, "line-run")
        run.repartition(*HASH).sortWithinPartitions(*HASH).write.parquet(path)
        return self.spark.read.parquet(path)

    def _known(self) -> DataFrame | None:
        runs = [run for level in self.levels for run in level]
        return reduce(DataFrame.unionByName, runs) if runs else None

    def add(self, docs: DataFrame) -> DataFrame:
        """Add a batch and return its repeats: (h1, h2, first), the document that holds the line first.

        Batches must come in the order of their ids: a batch's ids are larger than
        all earlier ones. ``first`` may be a document of the batch itself.
        """
        seen = line_hashes(docs).groupBy(*HASH).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        known = self._known()
        if known is None:
            lines = materialize(seen.withColumn("old", F.lit(None).cast("long")), "lines")
        else:
            lines = materialize(seen.join(known.withColumnRenamed("first", "old"), HASH, "left"), "lines")
        self.levels[0].append(self._write(lines.where("old is null").select(*HASH, "first")))
        self._compact()
        repeats = lines.where("old is not null or last > first")
        return repeats.select(*HASH, F.coalesce("old", "first").alias("first"))

    def _compact(self) -> None:
        for level, runs in enumerate(self.levels):
            if len(runs) >= self.fanout:
                if level + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[level + 1].append(self._write(reduce(DataFrame.unionByName, runs)))
                self.levels[level] = []


def repeated_lines(docs: DataFrame, batches: int = 4) -> DataFrame:
    """Lines to drop: (doc_id, text_id, drops), the places of the text's lines that an earlier document holds.

    The table is taken in ``batches`` consecutive ranges of ids, as it would
    arrive over time; the result does not depend on their number.
    """
    spark, docs = docs.sparkSession, docs.where("doc_id is not null and text is not null")
    edges = docs.approxQuantile("doc_id", [i / batches for i in range(1, batches)], 0.02) if batches > 1 else []
    bounds = [None, *sorted({int(e) for e in edges}), None]
    runs, found = LineRuns(spark), []
    for low, high in zip(bounds, bounds[1:]):
        batch = docs
        if low is not None:
            batch = batch.where(F.col("doc_id") > low)
        if high is not None:
            batch = batch.where(F.col("doc_id") <= high)
        repeats = runs.add(batch)
        later = join_counted(line_hashes(batch), repeats, HASH, "inner").where(F.col("doc_id") > F.col("first"))
        drops = later.groupBy("doc_id", "text_id").agg(F.collect_list("at").alias("drops"))
        found.append(materialize(drops, "line-drops"))
    return reduce(DataFrame.unionByName, found)


def drop_repeated_lines(docs: DataFrame, batches: int = 4) -> DataFrame:
    """Keep each line only in the smallest doc_id that holds it; returns all columns plus n_lines and n_dropped.

    Lines count as equal by ``line_key``; lines under ``MIN_CODE_POINTS`` stay. A
    document keeps repeats of its own first lines. A null text is one empty line
    and becomes an empty text; rows without an id keep all their lines; repeated
    rows of an id are treated alike. Clashing column names of the input are
    overwritten in the result.
    """
    drops = repeated_lines(docs, batches).select(F.col("doc_id").alias("_dropped_from"), F.col("text_id").alias("_text_id"), F.col("drops").alias("_drops"))
    same_text = (docs["doc_id"] == F.col("_dropped_from")) & (F.xxhash64(docs["text"]) == F.col("_text_id"))
    joined = docs.join(drops, same_text, "left")
    lines = F.split(F.coalesce("text", F.lit("")), "\n")

    def without(both: Column) -> Column:
        # places are taken away as a set: the time is in proportion to the lines, however many go
        places = F.array_except(F.sequence(F.lit(0), F.size(both["lines"]) - 1), both["drops"])
        return F.transform(places, lambda at: F.get(both["lines"], at))

    # as an element of an array the lines are split once, not again for every place
    both = F.array(F.struct(F.col("_lines").alias("lines"), F.col("_drops").alias("drops")))
    kept = F.when(F.col("_drops").isNull(), F.col("_lines")).otherwise(F.get(F.transform(both, without), F.lit(0)))
    out = joined.withColumn("_lines", lines).withColumn("_kept", kept)
    return out.select(
        *[F.array_join("_kept", "\n").alias("text") if c == "text" else F.col(c) for c in docs.columns if c not in ("n_lines", "n_dropped")],
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size("_kept")).cast("long").alias("n_dropped"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts and a digest of the text that stays, per document."""
    kept = drop_repeated_lines(documents(spark, data_dir).select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def keep_first_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Corpus stage: drop lines that an earlier document holds; documents left without text go."""
    row = F.struct(*docs.columns).alias("row")
    kept = drop_repeated_lines(docs.select("doc_id", "text", row)).where((F.col("n_dropped") == 0) | (F.btrim("text", F.lit(BLANKS)) != ""))
    text = F.when(F.col("row.text").isNotNull(), F.col("text")).alias("text")
    return kept.select(*[text if c == "text" else F.col(f"row.{c}") for c in docs.columns])
