"""Trie of conversation prefixes: where conversations part, and what a shared prompt cache would save.

Identical conversations collapse into one weighted sequence with the list of
those that end there. Sequences that others continue are found by an anti-join;
what is left are the leaves. Every sequence then adds its weight to each of its
prefixes. Texts are read once, to give each turn a digest of 128 bits and its number of
words; a prefix is known by the combined digests of its turns and their places,
so all later steps move numbers only and a long conversation costs in
proportion to its turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuadre.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
KEY = ["hi", "lo"]
NO_ENDS = hashlib.sha256(b"").hexdigest()


def turn_order() -> list[Column | str]:
    """By number, null first; turns of one number by role, then by digest."""
    return [F.asc_nulls_first("turn"), "role", *KEY]


def turn_digests(conversations: DataFrame) -> DataFrame:
    """One small row per turn: conv_id, turn, role, hi, lo (a digest of role and text) and words.

    A null role or text counts as empty. Rows without a conv_id belong to no
    conversation and are left out.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)
    rows = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), digest.alias("digest"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words")
    )
    return rows.select("conv_id", "turn", "role", F.xxhash64("digest").alias("hi"), F.xxhash64(F.lit(1), "digest").alias("lo"), "words")


def prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """A row for each conversation and depth from 0: the prefix's key, its parent's, and the words before and in its last turn."""
    starts = conversations.select("conv_id").distinct().withColumn("start", F.lit(True))
    rows = starts.unionByName(turns.withColumn("start", F.lit(False)), allowMissingColumns=True)
    path = Window.partitionBy("conv_id").orderBy(F.desc("start"), *turn_order())
    so_far = path.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("depth", F.row_number().over(path).cast("long") - 1)
    placed = {k: F.bit_xor(F.when(F.col("start"), F.lit(0).cast("long")).otherwise(F.xxhash64("depth", k))).over(so_far) for k in KEY}
    words = F.coalesce("words", F.lit(0).cast("long"))
    rows = rows.select(
        "conv_id", "depth", *[placed[k].alias(k) for k in KEY], words.alias("words"), (F.sum(words).over(so_far) - words).alias("before"), F.lead("depth").over(path).isNull().alias("last")
    )
    after = Window.partitionBy("conv_id").orderBy("depth")
    return rows.withColumns({f"parent_{k}": F.lag(k).over(after) for k in KEY})


def _ends(last: DataFrame) -> DataFrame:
    """Digest of each sequence's conversation ids, ascending and joined by commas.

    Ranges of ids are packed to strings first. What is left of a sequence that
    very many conversations share is a few long strings, which one task streams
    through the digest in order without holding them together.
    """

    def runs(batch: pa.RecordBatch) -> Iterator[tuple[int, int]]:
        hi, lo = (batch.column(i).to_numpy() for i in (0, 1))
        starts = np.flatnonzero(np.concatenate(([True], (hi[1:] != hi[:-1]) | (lo[1:] != lo[:-1]))))
        yield from zip(starts.tolist(), [*starts[1:].tolist(), len(batch)])

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                ids = [str(i) for i in batch.column(2).to_pylist()]
                spans = list(runs(batch))
                first = batch.take(pa.array([a for a, _ in spans]))
                yield pa.RecordBatch.from_arrays([*first.columns, pa.array([",".join(ids[a:b]) for a, b in spans])], names=[*KEY, "first_id", "ids"])

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_key, state = None, hashlib.sha256()
        for batch in batches:
            done: list[tuple[int, int, str]] = []
            for hi, lo, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(3)):
                if (hi, lo) == open_key:
                    state.update(b",")
                else:
                    if open_key:
                        done.append((*open_key, state.hexdigest()))
                    open_key, state = (hi, lo), hashlib.sha256()
                state.update(ids.as_buffer())
            yield _digests(done)
        if open_key:
            yield _digests([(*open_key, state.hexdigest())])

    def _digests(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [(), (), ()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))], names=[*KEY, "ends_sha256"])

    by_id = last.select(*KEY, "conv_id").repartitionByRange("conv_id").sortWithinPartitions(*KEY, "conv_id")
    packed = by_id.mapInArrow(pack, "hi long, lo long, first_id long, ids string")
    return packed.repartition(*KEY).sortWithinPartitions(*KEY, "first_id").mapInArrow(digest, "hi long, lo long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct prefix of the conversations, the empty one included.

    ``turns`` has the columns of :func:`turn_digests`; ``conversations`` names
    (conv_id) further ones that may have no turn. Columns: conv_id (the smallest
    of the conversations that start with the prefix), depth, parent_conv_id,
    n_convs, n_children, n_leaves (prefixes below that nothing continues),
    saved_tokens (words that a cache of prefixes would not read again, over the
    prefix and all below it), ends_sha256 (digest of the ids of the
    conversations that end here). Without conversations there is no row.
    """
    known = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    paths = materialize(prefixes(turns, known), "prefix-paths")
    last = paths.where("last")
    whole = last.groupBy(*KEY).agg(F.min("conv_id").alias("sequence"), F.count("*").alias("weight"), F.first(F.expr("before + words")).alias("total"))
    whole = materialize(whole, "prefix-sequences")
    continued = paths.where("not last").select(*KEY).distinct()
    leaves = whole.join(continued, KEY, "left_anti").select("sequence", F.lit(True).alias("leaf"))
    weighted = whole.drop(*KEY).join(leaves, "sequence", "left").withColumnRenamed("sequence", "conv_id")
    steps = materialize(paths.join(weighted, "conv_id"), "prefix-steps")
    nodes = steps.groupBy(*KEY).agg(
        *[F.first(c).alias(c) for c in ("depth", "parent_hi", "parent_lo", "before")],
        F.min("conv_id").alias("conv_id"),
        F.sum("weight").alias("n_convs"),
        F.count("leaf").alias("n_leaves"),
        F.min(F.when(F.col("leaf"), F.col("conv_id"))).alias("owner"),
        F.sum(F.expr("weight * (total - before)")).alias("read"),
    )
    nodes = materialize(nodes, "prefix-nodes")
    # each prefix is counted once, with the smallest leaf below it: a leaf owns the end of its path, from some depth on
    owned = nodes.groupBy(F.col("owner").alias("conv_id")).agg(F.min("before").alias("owned_from"))
    once = steps.where("leaf").join(owned, "conv_id").groupBy(*KEY).agg(F.sum(F.expr("total - greatest(before, owned_from)")).alias("distinct"))
    children = nodes.where("depth > 0").groupBy(F.col("parent_hi").alias("hi"), F.col("parent_lo").alias("lo")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("hi").alias("parent_hi"), F.col("lo").alias("parent_lo"), F.col("conv_id").alias("parent_conv_id"))
    out = nodes.join(once, KEY).join(children, KEY, "left").join(_ends(last), KEY, "left").join(parents, ["parent_hi", "parent_lo"], "left")
    return out.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        F.coalesce("n_children", F.lit(0).cast("long")).alias("n_children"),
        "n_leaves",
        F.expr("read - distinct").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"),
    )
