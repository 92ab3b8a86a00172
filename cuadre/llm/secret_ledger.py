"""Secret scans over an incremental ledger of content-addressed texts.

Every version of every path is addressed by the SHA-256 of its text. The ledger
records which rule versions have read which blob and what they found, so a new
scan reads only blobs, and only by rules, that it does not hold yet; findings
are then joined back to all paths that have the blob. Everything is built-in
DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.llm.text import BROADCAST_ROWS, documents, join_counted
from cuadre.session import fresh_work_dir, materialize


@dataclass(frozen=True)
class Rule:
    """A kind of secret. Matches count if the group has ``least`` characters; change ``version`` with the pattern."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


#: Assigned credentials, access key ids and long hexadecimal strings, in the order in which equal starts are listed.
RULES = [
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", "AKIA[A-Z0-9]{14,}"),
    Rule("hex", "[0-9a-f]{16,}"),
]

SPANS = "array<struct<start: int, kind_order: int, kind: string, end: int>>"
LEDGER = f"blob binary, rules array<string>, spans {SPANS}"


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """Spans of a rule's matches in code points, from the lengths of the matches and of the text between them."""
    pattern = F.lit(rule.pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    lengths = F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.char_length)
    between = F.slice(F.split(text, rule.pattern, -1), F.lit(1), F.size(found))
    parts = F.arrays_zip(
        F.transform(between, F.char_length).alias("gap"), F.transform(found, F.char_length).alias("size"), lengths.alias("counted")
    )

    def add(so_far: Column, part: Column) -> Column:
        start = so_far["at"] + part["gap"]
        end = start + part["size"]
        span = F.struct(start.alias("start"), F.lit(order).alias("kind_order"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        return F.struct(
            end.alias("at"),
            F.when(part["counted"] >= rule.least, F.concat(so_far["spans"], F.array(span))).otherwise(so_far["spans"]).alias("spans"),
        )

    none = F.array().cast(SPANS)
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.when(text.rlike(rule.pattern), F.aggregate(parts, start, add, lambda x: x["spans"])).otherwise(none)


def scan(versions: DataFrame, ledger_dir: str, rules: list[Rule] = RULES) -> DataFrame:
    """Scan what the ledger in ``ledger_dir`` lacks, add it there, and return the findings of every row of ``versions``.

    ``versions`` has a ``path`` and a ``text`` for each historical version; a null
    text counts as empty. Returns path, blob and spans (sorted by start, then by
    the order of the rules), one row for each distinct path and blob. The ledger
    folder may not exist yet. A scan that is lost midway leaves nothing behind
    but complete rows, and scanning again repeats no finding.
    """
    spark, names = versions.sparkSession, [r.name for r in rules]
    text = F.coalesce(F.col("text"), F.lit(""))
    blobs = versions.select("path", text.alias("text"), F.unhex(F.sha2(text, 256)).alias("blob"))
    places = materialize(blobs.select("path", "blob").distinct(), "blob-paths")

    # an empty first row makes the ledger readable before anything was scanned
    spark.createDataFrame([], LEDGER).write.mode("append").parquet(ledger_dir)
    ledger = spark.read.schema(LEDGER).parquet(ledger_dir)
    done = ledger.select("blob", F.explode("rules").alias("rule")).groupBy("blob").agg(F.collect_set("rule").alias("done"))
    one_each = places.groupBy("blob").agg(F.min_by("path", F.struct(F.col("path").isNull(), "path")).alias("path"))
    missing = F.array_except(F.array(*map(F.lit, names)), F.coalesce("done", F.array().cast("array<string>")))
    todo = one_each.join(done, "blob", "left").select("path", "blob", missing.alias("todo")).where(F.size("todo") > 0)
    todo = materialize(todo.withColumnRenamed("path", "_path").withColumnRenamed("blob", "_blob"), "blobs-to-scan")

    small = F.broadcast(todo) if todo.count() <= BROADCAST_ROWS else todo
    texts = blobs.join(small, (F.col("blob") == F.col("_blob")) & F.col("path").eqNullSafe(F.col("_path")))
    # the same path may hold the same blob in several versions: one scan is enough, more do no harm
    found = [
        F.when(F.array_contains("todo", rule.name), _spans(F.col("text"), rule, i)).otherwise(F.array().cast(SPANS))
        for i, rule in enumerate(rules)
    ]
    texts.select("blob", F.col("todo").alias("rules"), F.concat(*found).alias("spans")).write.mode("append").parquet(ledger_dir)

    now = spark.read.schema(LEDGER).parquet(ledger_dir).where(F.size("spans") > 0)
    ours = reduce(Column.__or__, [F.array_contains("rules", r.name) & (F.col("span.kind") == r.kind) for r in rules])
    spans = now.select("blob", "rules", F.explode("spans").alias("span")).where(ours)
    per_blob = materialize(spans.groupBy("blob").agg(F.sort_array(F.collect_set("span")).alias("spans")), "blob-findings")
    joined = join_counted(places, per_blob, "blob", "left")
    return joined.select("path", "blob", F.coalesce("spans", F.array().cast(SPANS)).alias("spans"))


def _of_kind(kind: str) -> Callable[[Column], Column]:
    return lambda span: span["kind"] == kind


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, the spans and their digest, from a ledger begun by this run."""
    versions = documents(spark, data_dir).select(F.col("doc_id").alias("path"), "text")
    found = scan(versions, fresh_work_dir(spark, "secret-ledger"))
    listed = F.array_join(
        F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    counts = [F.size(F.filter("spans", _of_kind(r.kind))).cast("long").alias(f"n_{r.kind}") for r in RULES]
    return found.select(F.col("path").alias("doc_id"), *counts, F.sha2(listed, 256).alias("base_sha256"), listed.alias("spans"))
