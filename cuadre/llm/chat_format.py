"""Preference formatting: pairs of chosen and rejected conversations as one prompt and two masked completions.

Both conversations of a pair usually begin with the same turns. The longest
common prefix of turns is rendered once as the prompt; what follows in each is
its completion, with the spans on which a model is trained.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role: string, text: string>>"
#: Written around each turn; the opening sign is broken up where a text holds it.
OPEN, CLOSE = "<|", "<|end|>\n"
TRAINED_ROLE = "assistant"


def conversations(turns: DataFrame) -> DataFrame:
    """One row (conv_id, turns) per conversation from rows of conv_id, turn, role and text.

    Turns are ordered by number, equal numbers by role and text; repeated rows
    count once. Rows without a conversation or a turn number are left out.
    """
    rows = turns.where("conv_id is not null and turn is not null")
    ordered = F.sort_array(F.collect_set(F.struct("turn", "role", "text")))
    turn = F.transform(ordered, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return rows.groupBy("conv_id").agg(turn.alias("turns"))


def _opening(turn: Column) -> Column:
    return F.concat(F.lit(OPEN), F.coalesce(turn["role"], F.lit("unknown")), F.lit("|>\n"))


def _body(turn: Column) -> Column:
    return F.concat(F.replace(F.coalesce(turn["text"], F.lit("")), F.lit(OPEN), F.lit("< |")), F.lit(CLOSE))


def render(turns: Column) -> Column:
    """The turns as one text."""
    return F.array_join(F.transform(turns, lambda t: F.concat(_opening(t), _body(t))), "")


def trained_spans(turns: Column) -> Column:
    """Where the assistant speaks in the rendered turns: (start, end) in characters, end exclusive; the rest is masked."""

    def add(so_far: Column, turn: Column) -> Column:
        start = so_far["at"] + F.char_length(_opening(turn))
        end = start + F.char_length(_body(turn))
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        spans = F.when(turn["role"] == TRAINED_ROLE, F.concat(so_far["spans"], span)).otherwise(so_far["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, end: int>>").alias("spans"))
    return F.aggregate(turns, start, add, lambda x: x["spans"])


def format_preferences(pairs: DataFrame) -> DataFrame:
    """Render pairs (pair_id, chosen, rejected), each conversation an array of (role, text).

    Returns pair_id, n_common (turns of the prompt), prompt, and for both sides the
    completion and its trained spans. A missing conversation has no turns, so the
    other one is all completion; equal conversations are all prompt, with two empty
    completions. Null roles and texts are rendered as ``unknown`` and empty.
    Every input row gives one row.
    """
    none = F.array().cast(TURNS)
    both = pairs.select("pair_id", *[F.coalesce(F.col(c).cast(TURNS), none).alias(c) for c in ("chosen", "rejected")])
    shorter = F.least(F.size("chosen"), F.size("rejected"))
    same = F.zip_with(F.slice("chosen", F.lit(1), shorter), F.slice("rejected", F.lit(1), shorter), lambda a, b: a.eqNullSafe(b))
    differs = F.array_position(same, F.lit(False)).cast("int")
    split = both.withColumn("n_common", F.when(differs > 0, differs - 1).otherwise(shorter))

    def rest(side: str) -> Column:
        return F.slice(side, F.col("n_common") + 1, F.size(side))

    columns = [
        column
        for side in ("chosen", "rejected")
        for column in (render(rest(side)).alias(side), trained_spans(rest(side)).alias(f"{side}_trained"))
    ]
    return split.select("pair_id", "n_common", render(F.slice("chosen", F.lit(1), F.col("n_common"))).alias("prompt"), *columns)
