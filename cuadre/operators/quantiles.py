"""Exact and approximate quantiles that scale with the data.

Spark's exact ``percentile`` aggregate merges every distinct value of a group in
one task, which breaks down when one group (or the whole portfolio) holds
billions of rows. ``exact_quantiles`` instead narrows in on each wanted order
statistic with value histograms:

1. One aggregation gives count, min and max per group. The order statistics
   needed for quantile q of n values are ranks ``i = floor((n-1) q)`` and
   ``i + 1``.
2. Each round splits the current bracket [lo, hi] of every wanted rank into
   equal-width buckets and counts rows, min and max per bucket (a grouped
   aggregation with map-side combine, so a hot group costs no more than a cold
   one). The bucket holding the rank becomes the new bracket, tightened to the
   min and max actually seen in it. Counts are exact, so no step can lose the
   rank. Only rows inside the new brackets are kept for the next round.
3. Once a bracket holds at most ``candidate_limit`` rows (or a single distinct
   value), its rows are ranked in one window partition of bounded size.

The result is ``v[i] + (h - i) * (v[i+1] - v[i])`` with ``h = (n-1) q``, the
linear interpolation of the sorted values, computed in doubles.

Every round runs a few small jobs and collects one scalar to decide whether to
go on; intermediate frames are written to the shared folder and read back, so
lineage stays short and a lost executor only reruns one round.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuadre.functions.columns import col
from cuadre.session import materialize, shared_root

_BROADCAST_ROWS = 1_000_000


def _null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner", small_right: bool = False
) -> DataFrame:
    """Join on equally named columns with null equal to null; keep left's copies."""
    renamed = right.select(
        *[F.col(c).alias(f"__r_{c}") if c in on else F.col(c) for c in right.columns]
    )
    if small_right:
        renamed = F.broadcast(renamed)
    cond: Column | None = None
    for c in on:
        term = left[c].eqNullSafe(renamed[f"__r_{c}"])
        cond = term if cond is None else cond & term
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"__r_{c}" for c in on])


def _bucket(lo: Column, hi: Column, v: Column, buckets: int) -> Column:
    width = hi - lo
    raw = F.floor((v - lo) / width * F.lit(float(buckets)))
    return F.least(F.greatest(raw, F.lit(0)), F.lit(buckets - 1)).cast("int")


def _pick_buckets(hist: DataFrame, keys: Sequence[str], state: DataFrame, small: bool) -> DataFrame:
    """From per-bucket counts, the bucket holding each target rank as new bracket."""
    before = Window.partitionBy(*keys).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    cum = hist.withColumn("__cum", F.coalesce(F.sum("__c").over(before), F.lit(0)))
    joined = _null_safe_join(cum, state, keys, small_right=small)
    start = F.col("__below") + F.col("__cum")
    return joined.where((start <= F.col("__k")) & (F.col("__k") < start + F.col("__c"))).select(
        *keys,
        F.col("__bmin").alias("__lo"),
        F.col("__bmax").alias("__hi"),
        start.alias("__below"),
        F.col("__c").alias("__inside"),
    )


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    by: Sequence[str] = (),
    candidate_limit: int = 200_000,
    num_buckets: int = 1024,
    max_rounds: int = 64,
    materialize_input: bool = True,
) -> DataFrame:
    """Exact linearly interpolated quantiles of ``value`` per group of ``by``.

    Nulls and NaN are skipped. Returns one row per group with at least one value
    and per quantile: the ``by`` columns, ``quantile``, ``num_values`` and
    ``value`` (double). Groups are matched null-safely, so a null group key is a
    group of its own. The result is small and cached. Pass
    ``materialize_input=False`` when ``df`` is already a cheap scan of written
    rows.
    """
    by = list(by)
    probs = [float(q) for q in probs]
    if any(not 0.0 <= q <= 1.0 for q in probs):
        raise ValueError("quantiles must lie in [0, 1]")
    shared_root(df.sparkSession)
    # Without grouping columns a constant key stands for the single group; the
    # frames joined on it have one row per rank and are broadcast.
    groups = [f"__g{i}" for i in range(max(1, len(by)))]
    group_values = [col(b) for b in by] if by else [F.lit(0)]
    vals = df.select(
        *[c.alias(g) for c, g in zip(group_values, groups)],
        col(value).cast("double").alias("__v"),
    ).where(F.col("__v").isNotNull() & ~F.isnan("__v"))
    if materialize_input:
        # Every later step rereads these narrow rows; compute the input plan once.
        vals = materialize(vals, "quantile-values")

    # One row per group: small, kept in memory (recomputed from ``vals`` if evicted).
    stats = (
        vals.groupBy(*groups)
        .agg(F.count(F.lit(1)).alias("__n"), F.min("__v").alias("__lo"), F.max("__v").alias("__hi"))
        .cache()
    )
    summary = stats.agg(F.count(F.lit(1)).alias("groups"), F.max("__n").alias("biggest")).first()
    num_groups, biggest = summary["groups"], summary["biggest"] or 0
    small = num_groups * 2 * len(probs) <= _BROADCAST_ROWS

    # Ranks needed per group: floor((n-1) q) and the next one (capped at n-1).
    h = [(F.col("__n") - 1).cast("double") * F.lit(q) for q in probs]
    ranks = [F.floor(x).cast("long") for x in h] + [
        F.least(F.floor(x).cast("long") + 1, F.col("__n") - 1) for x in h
    ]
    keys = groups + ["__k"]
    state = stats.select(
        *groups,
        F.explode(F.array_distinct(F.array(*ranks))).alias("__k"),
        "__lo",
        "__hi",
        F.lit(0).cast("long").alias("__below"),
        F.col("__n").alias("__inside"),
    )

    cand = None
    rounds = 0
    while biggest > candidate_limit and rounds < max_rounds:
        open_ = (F.col("__inside") > candidate_limit) & (F.col("__lo") < F.col("__hi"))
        active = state.where(open_)
        if cand is None:
            # First round: one histogram per group over [min, max], shared by its ranks.
            bounds = active.select(*groups, "__lo", "__hi").distinct()
            framed = _null_safe_join(vals, bounds, groups, small_right=small)
            hist = framed.groupBy(*groups, _bucket(F.col("__lo"), F.col("__hi"), F.col("__v"), num_buckets).alias("__b")).agg(
                F.count(F.lit(1)).alias("__c"), F.min("__v").alias("__bmin"), F.max("__v").alias("__bmax")
            )
            per_rank = _null_safe_join(hist, active.select(*groups, "__k"), groups, small_right=small)
            picked = _pick_buckets(per_rank, keys, active.select(*keys, "__below"), small)
            source = vals
            source_keys = groups
        else:
            framed = _null_safe_join(cand, active.select(*keys, "__lo", "__hi"), keys, small_right=small)
            framed = framed.where(F.col("__v").between(F.col("__lo"), F.col("__hi")))
            hist = framed.groupBy(*keys, _bucket(F.col("__lo"), F.col("__hi"), F.col("__v"), num_buckets).alias("__b")).agg(
                F.count(F.lit(1)).alias("__c"), F.min("__v").alias("__bmin"), F.max("__v").alias("__bmax")
            )
            picked = _pick_buckets(hist, keys, active.select(*keys, "__below"), small)
            source = cand
            source_keys = keys
        state = materialize(state.where(~open_).unionByName(picked), "quantile-state")
        still_open = state.where(F.col("__lo") < F.col("__hi"))
        cand = materialize(
            _null_safe_join(source, still_open.select(*keys, "__lo", "__hi"), source_keys, small_right=small)
            .where(F.col("__v").between(F.col("__lo"), F.col("__hi")))
            .select(*keys, "__v"),
            "quantile-candidates",
        )
        biggest = still_open.agg(F.max("__inside")).first()[0] or 0
        rounds += 1

    # Ranks of one group usually share a bracket: rank each distinct bracket's
    # rows once, then read every wanted rank off that ranking.
    unresolved = state.where(F.col("__lo") < F.col("__hi")).select(*keys, "__lo", "__hi", "__below")
    bracket_keys = groups + ["__lo", "__hi", "__below"]
    if cand is None:
        brackets = unresolved.select(*bracket_keys).distinct()
        in_bracket = _null_safe_join(vals, brackets, groups, small_right=small).where(
            F.col("__v").between(F.col("__lo"), F.col("__hi"))
        )
    else:
        # Candidates are stored per rank; take each bracket's rows from one of its ranks.
        first_rank = unresolved.groupBy(*bracket_keys).agg(F.min("__k").alias("__k"))
        in_bracket = _null_safe_join(cand, first_rank, keys, small_right=small)
    order = Window.partitionBy(*bracket_keys).orderBy("__v")
    ranked = in_bracket.select(*bracket_keys, "__v", (F.row_number().over(order) - 1 + F.col("__below")).alias("__r"))
    found = _null_safe_join(
        ranked, unresolved.withColumnRenamed("__k", "__r"), bracket_keys + ["__r"], small_right=small
    ).select(*groups, F.col("__r").alias("__k"), F.col("__v").alias("__value"))
    settled = state.where(F.col("__lo") >= F.col("__hi")).select(*keys, F.col("__lo").alias("__value"))
    values = found.unionByName(settled)

    wanted = stats.select(
        *groups,
        "__n",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(q).alias("q"),
                        F.floor(x).cast("long").alias("i"),
                        F.least(F.floor(x).cast("long") + 1, F.col("__n") - 1).alias("j"),
                        (x - F.floor(x)).alias("frac"),
                    )
                    for q, x in zip(probs, h)
                ]
            )
        ).alias("__t"),
    ).select(*groups, "__n", "__t.*")
    # At most two ranks per quantile per group: gather them into one map per group.
    by_rank = values.groupBy(*groups).agg(
        F.map_from_entries(F.collect_list(F.struct("__k", "__value"))).alias("__ranks")
    )
    result = _null_safe_join(wanted, by_rank, groups)
    vi = F.element_at(F.col("__ranks"), F.col("i"))
    vj = F.element_at(F.col("__ranks"), F.col("j"))
    interpolated = vi + F.col("frac") * (vj - vi)
    final = result.select(
        *[F.col(g).alias(b) for g, b in zip(groups, by) if by],
        F.col("q").alias("quantile"),
        F.col("__n").alias("num_values"),
        interpolated.alias("value"),
    )
    return final.cache()


def exact_quantile_value(
    df: DataFrame, value: str, q: float, candidate_limit: int = 200_000, materialize_input: bool = True
) -> tuple[float | None, int]:
    """Portfolio-wide exact quantile and the number of values it was taken over."""
    row = exact_quantiles(
        df, value, [q], candidate_limit=candidate_limit, materialize_input=materialize_input
    ).first()
    if row is None:
        return None, 0
    return row["value"], row["num_values"]


def approx_quantiles(
    df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = (), accuracy: int = 10_000
) -> DataFrame:
    """Quantiles from Spark's mergeable rank sketch, one row per group.

    Each returned value is an input value whose rank is within ``n / accuracy``
    of the wanted rank. Columns: ``by``, ``num_values`` (exact) and
    ``quantiles`` (an array in the order of ``probs``, non-decreasing).
    """
    v = col(value).cast("double")
    kept = df.where(v.isNotNull() & ~F.isnan(v))
    return kept.groupBy(*[col(b) for b in by]).agg(
        F.count(F.lit(1)).alias("num_values"),
        F.percentile_approx(v, [float(q) for q in probs], accuracy).alias("quantiles"),
    )
