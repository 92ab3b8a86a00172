"""Prepares a documents table for language-model training, one operator per stage.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps,
with all their columns; the last one returns their tokens. ``run`` writes every
stage's result to the shared working folder and gives it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cuadre.llm.byte_bpe import encode_corpus
from cuadre.llm.decontaminate import drop_leaks
from cuadre.llm.language_id import keep_identified
from cuadre.llm.line_dedup import keep_first_lines
from cuadre.llm.set_join import keep_one_of_each_group
from cuadre.llm.text import documents
from cuadre.session import materialize

STAGES = [
    ("language_id", keep_identified),
    ("line_dedup", keep_first_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark_decontamination", drop_leaks),
    ("byte_level_bpe", encode_corpus),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tokens of the documents that all stages keep."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
