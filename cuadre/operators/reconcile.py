"""Matching of two feeds and enrichment from a lookup feed.

``reconcile`` pairs every row of one feed with every row of the other that has
equal keys (null equal to null by default), keeps unpaired rows of both sides,
zero-fills the amounts and flags differences above a tolerance. ``enrich`` then
attaches a lookup feed by a single key with a left join.

Both are plain Spark joins: the planner hash-partitions both sides on the join
keys (sort-merge join) or broadcasts a side whose size statistics are small.
Null-safe equality becomes ``coalesce(key, default), isnull(key)`` join keys, so
it stays an equi-join rather than a nested loop.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadre.config import (
    APPROVED,
    BALANCE,
    DEFAULT_TOLERANCE,
    MATCH_KEYS,
    MATCH_SUFFIXES,
    RISK_KEY,
    RISK_SUFFIX,
)
from cuadre.functions.columns import col, decimal_lit
from cuadre.operators.dealing import key_bucket
from cuadre.session import materialize

LEFT_MARK = "__in_left"
RIGHT_MARK = "__in_right"

# Columns that follow from the two amounts.
COMPARISON = ("difference", "abs_difference", "mismatch")

# Hot key groups are broadcast up to this many; more are joined by shuffle.
_BROADCAST_KEYS = 100_000


def key_match(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]], null_safe: bool) -> Column:
    """Conjunction of key equalities between two frames."""
    terms = [
        left[lk].eqNullSafe(right[rk]) if null_safe else left[lk] == right[rk]
        for lk, rk in pairs
    ]
    return reduce(lambda a, b: a & b, terms)


def _renames(columns: Iterable[str], other: Iterable[str], suffix: str) -> dict[str, str]:
    taken = {c.lower() for c in other}
    return {c: (c + suffix if c.lower() in taken else c) for c in columns}


def add_mismatch(
    df: DataFrame,
    left_amount: str = APPROVED,
    right_amount: str = BALANCE,
    tolerance: Decimal | float = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Zero-fill both amounts and add ``difference``, ``abs_difference``, ``mismatch``.

    ``mismatch`` is strict: a difference of exactly the tolerance is not one.
    Decimal amounts are compared with a decimal tolerance, so the boundary is
    exact to the cent.
    """
    types = dict(df.dtypes)
    filled = {
        c: F.coalesce(col(c), F.lit(0).cast(types[c])) for c in (left_amount, right_amount)
    }
    out = df.withColumns(filled)
    difference = col(left_amount) - col(right_amount)
    return out.withColumns(
        {
            "difference": difference,
            "abs_difference": F.abs(difference),
        }
    ).withColumn("mismatch", col("abs_difference") > decimal_lit(tolerance))


def _check_how(how: str) -> None:
    if how not in ("full", "right", "left", "inner"):
        raise ValueError("how must be 'full', 'right', 'left' or 'inner'")


@dataclass
class _Sides:
    """Both feeds with renamed columns, ready to join, and how to name the output."""

    lhs: DataFrame
    rhs: DataFrame
    pairs: list[tuple[str, str]]
    keys: list[str]
    left_cols: list[str]
    right_cols: list[str]
    left_amount: str
    right_amount: str


def _prepare(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_amount: str,
    right_amount: str,
    suffixes: tuple[str, str],
) -> _Sides:
    keys = list(keys)
    key_set = {k.lower() for k in keys}
    left_rest = [c for c in left.columns if c.lower() not in key_set]
    right_rest = [c for c in right.columns if c.lower() not in key_set]
    left_names = _renames(left_rest, right_rest, suffixes[0])
    right_names = _renames(right_rest, left_rest, suffixes[1])
    lhs = left.select(
        *[col(k).alias(f"__lk{i}") for i, k in enumerate(keys)],
        *[col(c).alias(left_names[c]) for c in left_rest],
        F.lit(True).alias(LEFT_MARK),
    )
    rhs = right.select(
        *[col(k).alias(f"__rk{i}") for i, k in enumerate(keys)],
        *[col(c).alias(right_names[c]) for c in right_rest],
        F.lit(True).alias(RIGHT_MARK),
    )
    return _Sides(
        lhs=lhs,
        rhs=rhs,
        pairs=[(f"__lk{i}", f"__rk{i}") for i in range(len(keys))],
        keys=keys,
        left_cols=[left_names[c] for c in left_rest],
        right_cols=[right_names[c] for c in right_rest],
        left_amount=left_names.get(left_amount, left_amount),
        right_amount=right_names.get(right_amount, right_amount),
    )


def _finish(joined: DataFrame, sides: _Sides, tolerance: Decimal | float) -> DataFrame:
    in_left = F.coalesce(col(LEFT_MARK), F.lit(False))
    in_right = F.coalesce(col(RIGHT_MARK), F.lit(False))
    merged = joined.select(
        *[F.coalesce(col(lk), col(rk)).alias(k) for (lk, rk), k in zip(sides.pairs, sides.keys)],
        *[col(c) for c in sides.left_cols],
        *[col(c) for c in sides.right_cols],
        F.when(in_left & in_right, F.lit("both"))
        .when(in_left, F.lit("left_only"))
        .otherwise(F.lit("right_only"))
        .alias("_merge"),
    )
    with_flags = add_mismatch(merged, sides.left_amount, sides.right_amount, tolerance)
    ordered = [c for c in with_flags.columns if c != "_merge"] + ["_merge"]
    return with_flags.select(*[col(c) for c in ordered])


def reconcile(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str] = MATCH_KEYS,
    left_amount: str = APPROVED,
    right_amount: str = BALANCE,
    tolerance: Decimal | float = DEFAULT_TOLERANCE,
    suffixes: tuple[str, str] = MATCH_SUFFIXES,
    null_safe: bool = True,
    how: str = "full",
    hot_key_rows: int | None = None,
) -> DataFrame:
    """Full outer match of two feeds on ``keys`` with an amount comparison.

    Output columns: the keys (taken from whichever side has them), the left
    feed's other columns, the right feed's other columns (names present on both
    sides get ``suffixes``), then ``difference``, ``abs_difference``,
    ``mismatch`` and ``_merge`` ('both', 'left_only' or 'right_only').

    Repeated keys multiply rows, as a join does; nothing is deduplicated.
    ``how="right"`` (or ``"left"``) keeps only rows that have a right-side (or
    left-side) row, ``"inner"`` only those with both.

    With ``hot_key_rows``, key groups holding at least that many rows on either
    side are matched apart (see :func:`match_with_hot_keys`), so no single task
    receives such a group; the result is the same.
    """
    _check_how(how)
    sides = _prepare(left, right, keys, left_amount, right_amount, suffixes)
    lhs, rhs, pairs = sides.lhs, sides.rhs, sides.pairs
    if hot_key_rows and not (lhs.isStreaming or rhs.isStreaming):
        joined = match_with_hot_keys(lhs, rhs, pairs, null_safe, how, hot_key_rows)
    else:
        joined = lhs.join(rhs, key_match(lhs, rhs, pairs, null_safe), how)
    return _finish(joined, sides, tolerance)


def reconcile_stream(
    static_left: DataFrame,
    stream_right: DataFrame,
    keys: Sequence[str] = MATCH_KEYS,
    left_amount: str = APPROVED,
    right_amount: str = BALANCE,
    tolerance: Decimal | float = DEFAULT_TOLERANCE,
    suffixes: tuple[str, str] = MATCH_SUFFIXES,
    null_safe: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """Match a stream of right-side rows against a static left feed.

    Each streamed row pairs with every static row of equal keys or stays alone
    as 'right_only'; the columns equal :func:`reconcile`'s. Returns the
    reconciled stream and the persisted static side (see
    :func:`partitioned_static_side`), which the caller unpersists once the
    streaming query has stopped.
    """
    sides = _prepare(static_left, stream_right, keys, left_amount, right_amount, suffixes)
    lhs = partitioned_static_side(sides.lhs, [lk for lk, _ in sides.pairs], null_safe)
    joined = lhs.join(sides.rhs, key_match(lhs, sides.rhs, sides.pairs, null_safe), "right")
    return _finish(joined, sides, tolerance), lhs


def enrich(
    df: DataFrame,
    lookup: DataFrame,
    key: str = RISK_KEY,
    suffix: str = RISK_SUFFIX,
    always_suffix: Sequence[str] = ("extracted_at",),
    null_safe: bool = True,
    hot_key_rows: int | None = None,
    null_key_salts: int = 64,
) -> DataFrame:
    """Left-join ``lookup`` onto ``df`` by ``key``.

    Every row of ``df`` pairs with every lookup row of equal key; rows without a
    partner keep null lookup columns; lookup rows matching nothing are dropped.
    Lookup columns whose names already exist in ``df``, and those listed in
    ``always_suffix``, get ``suffix``.

    Rows with a null key would all hash to one task; they are spread over
    ``null_key_salts`` salts instead, and null-key lookup rows (if any) are
    copied to every salt, so matching is unchanged. Skew on other keys of
    ``df`` is split at runtime by adaptive execution, which handles the left
    side of a left join. With ``hot_key_rows``, key groups of at least that
    many rows are matched apart, as in :func:`match_with_hot_keys`.
    """
    rest = [c for c in lookup.columns if c.lower() != key.lower()]
    names = _renames(rest, df.columns, suffix)
    forced = {c.lower() for c in always_suffix}
    names = {c: (c + suffix if c.lower() in forced else n) for c, n in names.items()}
    rhs = lookup.select(col(key).alias("__lookup_key"), *[col(c).alias(names[c]) for c in rest])
    pairs = [(key, "__lookup_key")]
    if hot_key_rows and not (df.isStreaming or lookup.isStreaming):
        joined = match_with_hot_keys(df, rhs, pairs, null_safe, "left", hot_key_rows)
        return joined.drop("__lookup_key")
    if null_key_salts > 1:
        spread = F.when(col(key).isNull(), F.pmod(F.xxhash64(*[col(c) for c in df.columns]), F.lit(null_key_salts)))
        lhs = df.withColumn("__null_salt", spread.otherwise(F.lit(0)).cast("int"))
        every = F.when(
            F.col("__lookup_key").isNull(), F.sequence(F.lit(0), F.lit(null_key_salts - 1))
        ).otherwise(F.array(F.lit(0)))
        rhs = rhs.withColumn("__null_salt", F.explode(every))
        cond = key_match(lhs, rhs, pairs, null_safe) & (lhs["__null_salt"] == rhs["__null_salt"])
        return lhs.join(rhs, cond, "left").drop("__lookup_key", lhs["__null_salt"], rhs["__null_salt"])
    joined = df.join(rhs, key_match(df, rhs, pairs, null_safe), "left")
    return joined.drop("__lookup_key")


def partitioned_static_side(df: DataFrame, keys: Sequence[str], null_safe: bool) -> DataFrame:
    """The static side of a stream-static join, hash-partitioned by its join keys and persisted.

    Every micro-batch re-plans the join; with the static rows already
    partitioned the way the join needs them (the same key expressions and the
    session's shuffle partition count), only the micro-batch's own rows are
    shuffled, instead of the whole static table on every batch.
    """
    if null_safe:
        exprs = [e for k in keys for e in (F.coalesce(F.col(k), F.lit(0).cast(dict(df.dtypes)[k])), F.col(k).isNull())]
    else:
        exprs = [F.col(k) for k in keys]
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(partitions, *exprs).persist()


def _key_counts(
    lhs: DataFrame, rhs: DataFrame, pairs: Sequence[tuple[str, str]], null_safe: bool, hot_key_rows: int
) -> DataFrame | None:
    """Rows per side of every key that holds ``hot_key_rows`` or more on one of them; None if there is none.

    Keys are first counted in a fixed number of buckets. Only those of buckets with
    enough rows are then counted one by one, so the usual case, no hot key, neither
    shuffles the keys nor keeps them in memory. Null keys form their own groups, as
    they match each other, unless matching is not ``null_safe``.
    """
    names = [f"__key{i}" for i in range(len(pairs))]
    left_keys = lhs.select(*[F.col(lk).alias(n) for (lk, _), n in zip(pairs, names)], F.lit(1).alias("__l"), F.lit(0).alias("__r"))
    right_keys = rhs.select(*[F.col(rk).alias(n) for (_, rk), n in zip(pairs, names)], F.lit(0).alias("__l"), F.lit(1).alias("__r"))
    keys = left_keys.unionByName(right_keys)
    if not null_safe:
        keys = keys.dropna(subset=names)

    def hot(groups: Sequence[str | Column]) -> DataFrame:
        counts = keys.groupBy(*groups).agg(F.sum("__l").alias("__nl"), F.sum("__r").alias("__nr"))
        return counts.where((F.col("__nl") >= hot_key_rows) | (F.col("__nr") >= hot_key_rows))

    buckets = [r["bucket"] for r in hot([key_bucket(names).alias("bucket")]).collect()]
    if not buckets:
        return None
    keys = keys.where(key_bucket(names).isin(buckets))
    return hot(names)


def match_with_hot_keys(
    lhs: DataFrame,
    rhs: DataFrame,
    pairs: Sequence[tuple[str, str]],
    null_safe: bool,
    how: str,
    hot_key_rows: int,
) -> DataFrame:
    """Outer match that splits key groups of ``hot_key_rows`` or more rows.

    Rows are counted per key and side, and the hot keys written, at most
    (rows / hot_key_rows) of them; they are broadcast if few. Cold keys take the
    ordinary shuffled join. Hot keys present on one side only cannot match and
    bypass the join. Hot keys present on both sides are salted: the larger side's
    rows are scattered over ``s`` salts and the smaller side's rows are copied to
    every salt, with ``s = ceil(larger side / hot_key_rows)``, so each pair is
    produced exactly once and no task holds more than about ``hot_key_rows`` rows
    of the larger side. A row's salt is a hash of its content, so a task that runs
    again gives it the same one. Null keys count as one key each when ``null_safe``.
    """
    names = [f"__key{i}" for i in range(len(pairs))]
    counts = _key_counts(lhs, rhs, pairs, null_safe, hot_key_rows)
    hot = None if counts is None else materialize(counts, "hot-keys")
    hot_keys = 0 if hot is None else hot.count()
    if not hot_keys:
        return lhs.join(rhs, key_match(lhs, rhs, pairs, null_safe), how)
    salts = F.ceil(F.greatest("__nl", "__nr") / F.lit(hot_key_rows)).cast("int")
    hot = hot.withColumn("__salts", salts).withColumn("__scatter_left", F.col("__nl") >= F.col("__nr"))
    if hot_keys <= _BROADCAST_KEYS:
        hot = F.broadcast(hot)

    def side(df: DataFrame, own: Sequence[str]) -> tuple[DataFrame, DataFrame]:
        cond = reduce(lambda a, b: a & b, [df[c].eqNullSafe(hot[n]) for c, n in zip(own, names)])
        cold = df.join(hot, cond, "left_anti")
        warm = df.join(hot, cond, "inner").drop(*names)
        return cold, warm

    left_cold, left_hot = side(lhs, [lk for lk, _ in pairs])
    right_cold, right_hot = side(rhs, [rk for _, rk in pairs])
    parts = [left_cold.join(right_cold, key_match(left_cold, right_cold, pairs, null_safe), how)]

    salt_range = F.sequence(F.lit(0), F.col("__salts") - 1)

    def one_salt(df: DataFrame) -> Column:
        return F.array(F.pmod(F.xxhash64(*[col(c) for c in df.columns]), F.col("__salts")).cast("int"))

    left_both = left_hot.where(F.col("__nr") > 0).withColumn(
        "__salt", F.explode(F.when(F.col("__scatter_left"), one_salt(lhs)).otherwise(salt_range))
    )
    right_both = right_hot.where(F.col("__nl") > 0).withColumn(
        "__salt", F.explode(F.when(F.col("__scatter_left"), salt_range).otherwise(one_salt(rhs)))
    )
    helpers = ["__nl", "__nr", "__salts", "__scatter_left", "__salt"]
    cond = key_match(left_both, right_both, pairs, null_safe) & (left_both["__salt"] == right_both["__salt"])
    both = left_both.join(right_both, cond, "inner").select(
        *[left_both[c] for c in lhs.columns], *[right_both[c] for c in rhs.columns]
    )
    parts.append(both)
    if how in ("full", "right"):
        parts.append(right_hot.where(F.col("__nl") == 0).drop(*helpers))
    if how in ("full", "left"):
        parts.append(left_hot.where(F.col("__nr") == 0).drop(*helpers))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out
