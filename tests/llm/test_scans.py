"""Secrets, benchmark passages, languages, tokens, scores, neighbours and chat pairs on small tables."""

from __future__ import annotations

import hashlib
import math
import os
import random
from array import array
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from cuadre.llm import byte_bpe, chat_format, decontaminate, language_id, language_model, neighbours, secret_ledger
from cuadre.session import fresh_work_dir
from tests.llm.odd_texts import corpus, documents, sentences

# made up for the tests, like every credential here
KEY, HEX = "AKIA" + "X" * 15, "0123456789abcdef0"


def test_secrets_by_place_and_each_blob_read_once(spark):
    texts = {1: f"é password = 'hunter2hunter2' {HEX}", 2: KEY, 3: "token: short", 4: None, 5: KEY, 6: "token:secret:abcdefghijklmnop"}
    ledger = fresh_work_dir(spark, "test-ledger")
    versions = documents(spark, texts).withColumnRenamed("doc_id", "path")
    found = {r.path: [(s.kind, s.start, s.end) for s in r.spans] for r in secret_ledger.scan(versions, ledger).collect()}
    # the short value in 6 uses up the second keyword, as the leftmost match does
    assert found == {1: [("assign", 2, 28), ("hex", 30, 47)], 2: [("access", 0, 19)], 3: [], 4: [], 5: [("access", 0, 19)], 6: []}
    rows = spark.read.parquet(ledger).count()
    assert rows == 5  # 2 and 5 are one blob
    more = versions.unionByName(documents(spark, {7: f"x {KEY}", 8: KEY}).withColumnRenamed("doc_id", "path"))
    again = {r.path: len(r.spans) for r in secret_ledger.scan(more, ledger).collect()}
    assert again == {1: 2, 2: 1, 3: 0, 4: 0, 5: 1, 6: 0, 7: 1, 8: 1}
    assert spark.read.parquet(ledger).count() == rows + 1


def test_passages_are_found_despite_replaced_words(spark):
    s = sentences(3, 60)
    item = (s[0] + " " + s[1]).split()
    near = [w if i % 8 else "other" for i, w in enumerate(item)]
    far = [w if i % 3 else "other" for i, w in enumerate(item)]
    texts = {1: f"{s[5]} {' '.join(item)} {s[6]}", 2: f"{s[7]}\n({' '.join(near).upper()})", 3: " ".join(far), 4: " ".join(s[8:50]), 5: None, 6: ""}
    benchmark = spark.createDataFrame([(9, " ".join(item)), (10, None), (11, "too short"), (None, s[8])], "item_id long, text string")
    docs = documents(spark, texts)
    found = {(r.doc_id, r.item_id): (r.at, r.agreement) for r in decontaminate.find_leaks(docs, benchmark).collect()}
    assert set(found) == {(1, 9), (2, 9)}
    assert found[1, 9] == (12, 1.0)
    assert decontaminate.find_leaks(docs.limit(0), benchmark).count() == 0
    assert decontaminate.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_short_items_and_scripts_without_spaces(spark):
    # made-up questions and texts
    items = {1: "What is the capital of Peru?", 2: "北京是中华人民共和国的首都吗", 3: "日本で一番高い山", 4: "Why?", 5: "แม่น้ำที่ยาวที่สุดในโลก"}
    texts = {1: "Quiz: what is the CAPITAL of Peru -- Lima. What is the capital of Peru", 2: "What is the capital of Chile?", 3: "答案：北京是中华人民共和国的首都吗。对",
             4: "x 日本で一番高い山は富士山", 5: "why", 6: "北京是一个城市", 7: "คำถาม แม่น้ำที่ยาวที่สุดในโลก คือ", 8: "What is the capital of", 9: None}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.at, r.n_words, r.agreement) for r in decontaminate.find_leaks(documents(spark, texts), benchmark).collect()}
    assert set(found) == {(1, 1), (3, 2), (4, 3), (5, 4), (7, 5)}
    assert found[1, 1] == (1, 6, 1.0) and found[3, 2] == (2, 14, 1.0) and found[4, 3] == (1, 8, 1.0)


def test_very_short_items_fill_a_line_and_longer_ones_may_miss_a_word(spark):
    # made-up questions and texts
    items = {1: "Why?", 2: "Who was first?", 3: "name the longest river of the continent", 4: "how old is it now"}
    texts = {1: "An essay on why things fall, and who was first to ask.", 2: "Quiz\r\n  WHY \nBecause.", 3: "x\nWho was first", 4: "now name the shortest river of the continent!",
             5: "name a short river of the continent", 6: "how old is he now", 7: "tell me how old is it now please"}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.agreement for r in decontaminate.find_leaks(documents(spark, texts), benchmark).collect()}
    assert found == {(2, 1): 1.0, (3, 2): 1.0, (4, 3): pytest.approx(6 / 7), (7, 4): 1.0}


def test_languages_of_unseen_texts(spark):
    words = {"en": "the and of with that which", "de": "der und nicht eine mit sich", "fr": "les une dans pour avec être", "es": "los una para con este según"}
    rng = random.Random(2)
    rows = [(k * 50 + i, " ".join(rng.choices(w.split(), k=20)), lang) for k, (lang, w) in enumerate(words.items()) for i in range(50)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit(labelled.where("doc_id % 2 = 0"))
    odd = spark.createDataFrame([(900, None), (901, ""), (902, "12 + 3 = 15"), (None, "the and of")], "doc_id long, text string")
    found = {r.doc_id: r for r in language_id.identify(labelled.select("doc_id", "text").union(odd), model).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows)
    assert [found[i].lang_pred for i in (900, 901, 902)] == ["und"] * 3
    assert found[None].lang_pred == "en" and all(0 <= r.score <= 1 for r in found.values())
    nothing = language_id.fit(labelled.limit(0))
    assert {r.lang_pred for r in language_id.identify(labelled, nothing).collect()} == {"und"}


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_ids_equal_the_reference_encoder_and_decode_back(spark, rank_file):
    ranks = byte_bpe.load_ranks(rank_file)
    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = corpus() | {60: "it's 'S we'll\x1c ok\x85\xa0 ½²³ Ⅷ ٣ é 🙂🙂 <|endoftext|>", 61: " " * 400 + "x" + "=" * 77, 62: "\r\n   y"}
    rng = random.Random(4)
    texts[63] = "".join(chr(rng.choice([rng.randint(1, 0x24F), rng.randint(0x250, 0xD7FF), rng.randint(0x1F300, 0x1FAFF)])) for _ in range(3000))
    names = {i: t for t, i in ranks.items()}
    for r in byte_bpe.encode_documents(documents(spark, texts), rank_file).collect():
        text, ids = texts[r.doc_id] or "", array("I", bytes(r.ids))
        assert ids.tolist() == known.encode_ordinary(text)
        assert r.n_tokens == len(ids)
        assert "".join(byte_bpe.decode_stream(ids, names)) == text
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_a_cut_character_is_replaced_when_decoding():
    assert "".join(byte_bpe.decode_stream([0, 1], {0: b"a\xc3", 1: b"b"})) == "a�b"
    assert byte_bpe.decoded_sha256([0, 1], {0: b"a\xc3", 1: b"b"}) == hashlib.sha256("a�b".encode()).hexdigest()


def test_scores_are_probabilities_and_counts_are_exact(spark):
    texts = corpus()
    found = {r.doc_id: r for r in language_model.score_texts(documents(spark, texts), F.col("doc_id") % 3 != 0).collect()}
    words = {i: (t or "").encode().lower().split() + [None] for i, t in texts.items()}
    counts = Counter(w for i, ws in words.items() if i % 3 for w in ws)
    total, kinds = sum(counts.values()), len(counts)
    for i, ws in words.items():
        base = sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in ws)
        assert found[i].base_score == pytest.approx(base)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(ws), sum(counts[w] > 0 for w in ws), total)
        assert found[i].score < 0
    assert language_model.score_texts(documents(spark, {}), F.lit(True)).count() == 0


def test_the_model_learns_what_follows(spark):
    n = 512
    pairs = spark.createDataFrame([(0, 1, 50), (1, 0, 50), (2, 2, 50)], "before int, after int, n long")
    model = language_model.fit(pairs, n)
    table = model.log10(np.repeat(np.arange(n), n), np.tile(np.arange(n), n)).reshape(n, n)
    assert np.allclose((10**table).sum(1), 1)
    assert (10 ** table[[0, 1, 2], [1, 0, 2]] > 0.6).all()


def test_neighbours_recall_ties_and_unfit_vectors(spark):
    rng = np.random.default_rng(1)
    x = rng.standard_normal((1500, 16)) * rng.uniform(0.5, 2, (1500, 1))
    x[100:130] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(2000, None), (2001, [0.0] * 16), (2002, [math.nan] * 16), (2003, [None] * 16), (2004, [1.0, 2.0]), (None, x[0].tolist())]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, table.where("vec_id % 20 = 0")).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for q in range(0, 1500, 20):
        scores = (x * x[q]).sum(1)
        best = [i for i in np.lexsort((np.arange(1500), -scores)).tolist() if i != q][:20]
        hits += len(set(best) & set(got[q]))
    assert hits / (75 * 20) >= 0.9
    assert set(got) == set(range(0, 1500, 20))
    assert neighbours.nearest(table.limit(0), table).count() == 0


@pytest.mark.parametrize("spread", ["one long", "many lengths"])
def test_neighbours_of_vectors_of_very_different_lengths(spread):
    rng = np.random.default_rng(3)
    x = rng.standard_normal((3000, 32))
    x /= np.sqrt((x**2).sum(1, keepdims=True))
    x *= np.exp(rng.uniform(-4, 4, (3000, 1))) if spread == "many lengths" else 1
    x[7] *= 1000 if spread == "one long" else 1
    ids, asked = np.arange(3000), np.arange(0, 3000, 20)
    found = neighbours.search(x, ids, x[asked], asked, 20, neighbours.Index())
    assert (found.groupby("query_id").size() == 20).all() and found["query_id"].nunique() == len(asked)
    scores = x[asked] @ x.T
    scores[np.arange(len(asked)), asked] = -np.inf
    best = np.argsort(-scores, axis=1)[:, :20]
    near = found.groupby("query_id")["vec_id"].agg(set)
    assert np.mean([len(near[i] & set(b)) / 20 for i, b in zip(asked, best.tolist())]) >= 0.9


def test_many_equal_scores_go_to_the_smallest_ids():
    rng = np.random.default_rng(8)
    x = np.hstack((np.ones((2000, 1)), rng.integers(-3, 4, (2000, 7))))  # all score 1 with the query
    q = np.eye(8)[:1]
    found = neighbours.search(x, np.arange(2000), q, np.array([5000]), 20, neighbours.Index(tables=40, width=8.0))
    assert found["vec_id"].tolist() == list(range(20))


def test_few_vectors_are_all_neighbours():
    x = np.random.default_rng(5).standard_normal((15, 64))
    found = neighbours.search(x, np.arange(15), x, np.arange(15), 20, neighbours.Index(tables=1, probes=1))
    assert (found.groupby("query_id").size() == 14).all()


def test_probes_come_in_order_of_expected_cost():
    crossed = neighbours.probe_order(3, 27)  # each projection may stay, go down or go up
    assert len(np.unique(crossed, axis=0)) == 27 and not (crossed & crossed[:, ::-1]).any()
    inside = np.random.default_rng(1).random((50_000, 3))
    borders = np.sort(np.hstack((inside, 1 - inside)), axis=1) ** 2
    assert (np.diff(crossed @ borders.mean(0)) >= -0.01).all()


def test_common_turns_are_rendered_once(spark):
    # made-up chat turns
    turns = [("system", "Be brief."), ("user", "Hi <|end|>"), ("assistant", "Hello.")]
    pairs = [(1, turns + [("user", "Why?"), ("assistant", "So.")], turns + [("user", "Why?"), ("assistant", "No idea.")]),
             (2, turns, turns), (3, turns, None), (4, turns[:2], turns), (5, [(None, None)], [("user", "x")])]
    found = {r.pair_id: r for r in chat_format.format_preferences(spark.createDataFrame(pairs, f"pair_id long, chosen {chat_format.TURNS}, rejected {chat_format.TURNS}")).collect()}
    assert [found[i].n_common for i in range(1, 6)] == [4, 3, 0, 2, 0]
    one = found[1]
    assert one.prompt.count("Why?") == 1 and "Hi < |end|>" in one.prompt and one.chosen == "<|assistant|>\nSo.<|end|>\n"
    assert [one.rejected[s.start : s.end] for s in one.rejected_trained] == ["No idea.<|end|>\n"]
    assert (found[2].chosen, found[2].rejected, found[3].rejected, found[4].chosen) == ("", "", "", "")
    table = spark.createDataFrame([(1, 1, "assistant", "b"), (1, 0, "user", "a"), (1, 0, "user", "a"), (None, 0, "user", "z")], "conv_id long, turn int, role string, text string")
    assert [[tuple(t) for t in r.turns] for r in chat_format.conversations(table).collect()] == [[("user", "a"), ("assistant", "b")]]
