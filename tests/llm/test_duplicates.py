"""Line, near-duplicate and substring removal against brute force."""

from __future__ import annotations

import hashlib
import time
from collections import Counter, defaultdict

import numpy as np
import pytest

from cuadre.llm import line_dedup, set_join, suffix_dedup
from tests.llm.odd_texts import corpus, documents, sentences

BLANKS = " \t\n\x0b\f\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected_lines(texts):
    first, out = {}, {}
    for i, text in sorted(texts.items()):
        lines, kept = (text or "").split("\n"), []
        for line in lines:
            key = line.strip(BLANKS).translate(LOWER)
            if len(key) < 10 or first.setdefault(key, i) == i:
                kept.append(line)
        out[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


@pytest.mark.parametrize("batches", [1, 5])
def test_lines_stay_in_their_first_document(spark, batches):
    texts = corpus()
    found = line_dedup.drop_repeated_lines(documents(spark, texts), batches).collect()
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in found} == expected_lines(texts)


def test_line_stage_keeps_columns_and_drops_emptied_documents(spark):
    docs = documents(spark, [(1, "the same line here"), (2, "The same line here "), (3, None), (4, "short"), (None, "the same line here")])
    kept = line_dedup.keep_first_lines(spark, docs, "")
    assert kept.schema == docs.schema
    assert {(r.doc_id, r.text, r.n_lines) for r in kept.collect()} == {(1, "the same line here", "x"), (3, None, "x"), (4, "short", "x"), (None, "the same line here", "x")}


def expected_components(texts, words, percent):
    sets = {}
    for i, text in texts.items():
        w = (text or "").translate(LOWER).encode().split()
        sets[i] = {tuple(w[j : j + words]) for j in range(max(1, len(w) - words + 1))} if w else set()
    root, links = {i: i for i in sets}, defaultdict(int)

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                links[i], links[j] = links[i] + 1, links[j] + 1
                a, b = top(i), top(j)
                root[max(a, b)] = min(a, b)
    return {i: (len(sets[i]), top(i), links[i]) for i in sets}


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80), (1, 60)])
def test_near_duplicates_match_all_pairs(spark, words, percent):
    texts = corpus()
    base = texts[44].split()[:300]
    for k in range(30):  # near copies that link in chains
        texts[100 + k] = " ".join(base[k : 200 + k] + [f"w{k}"])
    for k in range(12, 26):
        texts[200 + k] = " ".join(base[:k])
    found = set_join.similar_sets(documents(spark, texts), set_join.Similarity(words, percent)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in found} == expected_components(texts, words, percent)


def test_near_duplicate_stage_keeps_one_row_of_a_repeated_id(spark):
    s = sentences(21, 12)
    a, b = " ".join(s[:6]), " ".join(s[6:])
    docs = documents(spark, [(1, a), (1, a), (2, a), (3, b), (3, None), (None, b), (None, b)])
    kept = set_join.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text, r.key) for r in kept.collect()) == sorted([(0, b, "k"), (0, b, "k"), (1, a, "k"), (3, b, "k")])


def test_families_larger_than_a_block(spark, monkeypatch):
    monkeypatch.setattr(set_join, "BLOCK", 4)
    texts = {k: " ".join(f"w{j}" for j in range(k, 60 + k)) for k in range(25)}
    found = set_join.similar_sets(documents(spark, texts), set_join.Similarity(3, 90)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in found} == expected_components(texts, 3, 90)


@pytest.mark.parametrize(("hot", "size"), [(5, 200), (1000, 200), (1000, 3000)])
def test_a_frequent_passage_does_not_connect_texts_but_near_copies_do(hot, size):
    rng, rule = np.random.default_rng(1), set_join.Similarity()
    passage = rng.integers(0, 2**64, size * 3 // 10, dtype=np.uint64)
    texts = [np.unique(np.append(passage, rng.integers(0, 2**64, size * 7 // 10, dtype=np.uint64))) for _ in range(300)]
    texts += [np.unique(np.append(texts[0][k : k + size * 9 // 10], rng.integers(0, 2**64, 4, dtype=np.uint64))) for k in range(20)]
    lanes = set_join.key_lanes(Counter(map(len, texts)), rule)
    rows, edges = set_join.pack_keys([k for i, m in enumerate(texts) for k in set_join.signed_keys(i, m, rule)], 3, hot, lanes)
    found = [edges]
    for _, keys, sets in rows:
        found.append(set_join.connect_keys(np.frombuffer(keys, np.uint32), np.frombuffer(sets, set_join.SET), rule.percent))
    root = list(range(len(texts)))
    for a, b in np.concatenate(found).tolist():
        root = [root[a] if r == root[b] else r for r in root]
    assert len({root[i] for i in (0, *range(300, 320))}) == 1
    if hot == 1000:
        assert len({root[i] for i in range(300)}) > 290


def expected_cuts(texts, length=100):
    seen, out = set(), {}
    for i, text in sorted(texts.items()):
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        for p in range(len(raw) - length + 1):
            if raw[p : p + length] in seen:
                gone[p : p + length] = True
            seen.add(raw[p : p + length])
        kept = bytes(np.frombuffer(raw, np.uint8)[~gone])
        spans = int((np.diff(np.concatenate(([0], gone.astype(int)))) == 1).sum())
        out[i] = (len(raw), int(gone.sum()), spans, kept, hashlib.sha256(kept).hexdigest())
    return out


def test_repeated_substrings_match_brute_force(spark):
    texts = corpus()
    found = suffix_dedup.remove_repeats(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept), r.kept_sha256) for r in found} == expected_cuts(texts)


def test_repeated_rows_of_an_id_keep_one_whole_text(spark):
    a, b, c = (" ".join(sentences(seed, 4)) for seed in (11, 12, 13))
    small, large = sorted((b, f"{b[:-1]} {a}"))
    rows = [(1, a), (1, a), (2, large), (2, small), (3, None), (3, c), (4, c)]
    found = [(r.doc_id, bytes(r.kept).decode()) for r in suffix_dedup.remove_repeats(documents(spark, rows)).collect()]
    expected = expected_cuts({1: a, 2: small, 3: c, 4: c})
    assert sorted(found) == [(i, expected[i][3].decode()) for i in (1, 2, 3, 4)]
    assert dict(found)[1] == a and dict(found)[3] == c and dict(found)[4] == ""


def test_a_string_over_several_ranges_is_marked_once_first():
    rng = np.random.default_rng(0)
    keys = np.where(rng.random(4000) < 0.5, 7, rng.integers(0, 500, 4000)).astype(np.uint64)
    docs = np.arange(4000) // 3
    splitters = suffix_dedup.Splitters(keys[::5], docs[::5], 16)
    target = splitters.range_of(keys, docs)
    marks = np.zeros(4000, bool)
    for r in np.unique(target):
        mine = target == r
        below = int(splitters.keys[r - 1]) if r else None
        above = int(splitters.keys[r]) if r < len(splitters.keys) else None
        marks[mine] = suffix_dedup.mark_range(keys[mine], docs[mine], below, above, earlier=True)
    first = np.ones(4000, bool)
    first[np.unique(keys, return_index=True)[1]] = False
    assert len(np.unique(target[keys == 7])) > 3
    assert (marks == first).all()


def test_lines_of_a_long_text_go_in_linear_time(spark):
    lines = [f"this is the line with number {i}" for i in range(60_000)]
    docs = documents(spark, [(1, "\n".join(lines)), (2, "\n".join(["new", *lines, "last"])), (2, f"{lines[5]}\nother text of this id")])
    started = time.monotonic()
    found = {(r.doc_id, r.text, r.n_dropped) for r in line_dedup.drop_repeated_lines(docs, batches=1).collect()}
    assert found == {(1, "\n".join(lines), 0), (2, "new\nlast", 60_000), (2, "other text of this id", 1)}
    assert time.monotonic() - started < 60


@pytest.mark.parametrize("run", [
    lambda d: line_dedup.drop_repeated_lines(d),
    lambda d: set_join.similar_sets(d, set_join.Similarity()),
    lambda d: suffix_dedup.remove_repeats(d),
])
def test_empty_tables_and_repeated_rows(spark, run):
    assert run(documents(spark, {})).count() == 0
    assert run(documents(spark, [(1, "the same line here"), (1, "the same line here"), (2, None)])).count() in (2, 3)
