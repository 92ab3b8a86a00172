"""Small tables that the tests build. All texts, names and credentials in them are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, id int, n_lines string"


def documents(spark: SparkSession, texts: dict[int | None, str | None] | list, lang: str = "en") -> DataFrame:
    """A documents table with further columns whose names the operators use themselves."""
    rows = list(texts.items()) if isinstance(texts, dict) else texts
    return spark.createDataFrame([(i, t, lang, None, None, "k", 3, "x") for i, t in rows], SCHEMA)


def sentences(seed: int, count: int) -> list[str]:
    """Invented sentences without repeats."""
    rng = random.Random(seed)
    parts = ["ba", "re", "mo", "ti", "lun", "ga", "shi", "or", "ven", "qua", "é", "ñu"]
    return [" ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(12)).capitalize() + "." for _ in range(count)]


def corpus() -> dict[int, str | None]:
    """Texts with exact and near copies, shared lines, blanks, repeated characters and one very long text."""
    s = sentences(1, 400)
    texts: dict[int, str | None] = {i: "\n".join(s[i * 5 : i * 5 + 5]) for i in range(40)}
    texts[41] = texts[3]
    texts[42] = texts[3].replace("ba", "bo", 1)
    texts[43] = f"{texts[4]}\n{s[200]}\n{s[0]}\n  {s[1].upper()}\t\r\n{s[0]}"
    texts[44] = "\n".join(s[210:390]) * 3
    texts[45], texts[46], texts[47], texts[48] = None, "", "  \n\t\n", "x"
    texts[49] = "a" * 3000
    texts[50] = "a" * 250 + "\n" + "日本語のテキスト。" * 40
    texts[51] = texts[50][120:] + " end"
    texts[52] = "one two"
    texts[53] = "One  two"
    return texts
