"""The corpus stages one by one, and the whole chain on a small folder."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from cuadre.llm import byte_bpe, decontaminate, language_id
from tests.llm.odd_texts import sentences

WORDS = {"en": "the and of with that which", "de": "der und nicht eine mit sich"}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents in two languages with a copy, a shared line, a benchmark passage and a text without letters."""
    rng, path = random.Random(7), str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, " ".join(rng.choices(WORDS[lang].split(), k=20)) + " " + " ".join(sentences(i, 2)), lang) for i in range(40) for lang in [("en", "de")[i % 2]]]
    item = " ".join(sentences(99, 3))
    rows += [(100, rows[3][1], "de"), (101, f"{' '.join(sentences(98, 2))} {item}", "en"), (102, "12 + 3 = 15", "en"), (103, None, "en"), (None, rows[0][1] + " x", "en")]
    rows += [(i, f"A line that two texts share.\n{' '.join(sentences(i, 3))}", None) for i in (104, 105)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_stages_keep_columns_and_clean_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    known = language_id.keep_identified(spark, docs, folder)
    assert known.columns == docs.columns and {r.doc_id for r in docs.collect()} - {r.doc_id for r in known.collect()} == {102, 103}
    clean = decontaminate.drop_leaks(spark, docs, folder)
    assert clean.columns == docs.columns and {r.doc_id for r in docs.collect()} - {r.doc_id for r in clean.collect()} == {101}
    assert byte_bpe.encode_corpus(spark, docs, folder).count() == docs.count()


def test_the_chain_drops_what_each_stage_should(spark, folder):
    tokens = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(tokens) == {None, *range(40), 104, 105}
    assert tokens[105].n_tokens < tokens[104].n_tokens + 40
