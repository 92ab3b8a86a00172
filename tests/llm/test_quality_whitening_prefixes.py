"""Quality votes, embedding whitening and the conversation trie against plain computations."""

from __future__ import annotations

import hashlib
import math
import random
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest

from cuadre.llm import prefix_trie, quality, whitening
from tests.llm.odd_texts import documents, sentences


def test_good_and_bad_texts_are_told_apart(spark):
    # made-up texts: whole sentences, and the same kind of words shouted, repeated or cut up by marks
    rng, texts = random.Random(1), {}
    for i in range(240):
        good = " ".join(sentences(i, rng.randint(1, 6)))
        words = good.split()
        bad = [good.upper().replace(" ", "!! "), " ".join(w for w in words[:8] for _ in range(9)), " | ".join(words)]
        texts[i] = good if i % 4 else bad[i // 4 % 3]
    docs = documents(spark, texts | {900: None, 901: ""})
    labels = spark.createDataFrame([(i, int(i % 4 > 0), None) for i in range(160)] + [(None, 1, 1), (3, None, 1)], "doc_id long, quality int, toxic int")
    model = quality.fit(docs, labels)
    found = {r.doc_id: r.score for r in quality.score_quality(docs.union(docs.where("doc_id = 7")), model).collect()}
    assert len(found) == 242 and all(0 <= s <= 1 for s in found.values())
    right = [(found[i] >= quality.GOOD) == (i % 4 > 0) for i in range(160, 240)]
    assert np.mean(right) >= 0.95
    assert len(quality.fit(docs, labels, per_label=10).labels) == 20
    nothing = quality.fit(docs, labels.limit(0))
    assert {r.score for r in quality.score_quality(docs, nothing).collect()} == {0.5}
    assert quality.score_quality(docs.limit(0), model).count() == 0


@pytest.mark.parametrize("diagonal", [[7], [5, 5, 5, 9, 9, 1, 0, 0], None])
def test_roots_and_components_of_an_integer_matrix(spark, diagonal):
    rng = np.random.default_rng(2)
    rows = rng.integers(-90, 90, (40, 6)) @ rng.integers(-3, 4, (6, 9))  # rank 6 of 9
    matrix = np.diag(diagonal).astype(object) if diagonal else (rows.T @ rows).astype(object)
    d, trace = len(matrix), int(np.trace(matrix))
    polynomial = whitening.characteristic_polynomial(spark, matrix)
    assert polynomial[d] == 1 and -polynomial[d - 1] == trace
    expected = np.linalg.eigvalsh(matrix.astype(float))[::-1]
    scaled = [c << 64 * (d - i) for i, c in enumerate(polynomial)]
    roots = [whitening.nth_root(scaled, k + 1, (trace << 64) + 1) for k in range(d)]
    assert np.allclose([r[0] / 2**64 for r in roots], expected, atol=1e-9 * trace)
    for root, place, equal in roots:
        if root:
            v = whitening.null_vectors((matrix << 64) - root * np.eye(d, dtype=int).astype(object), equal)
            assert np.allclose(v @ v.T, np.eye(equal), atol=1e-12) and place < equal
            assert np.allclose(matrix.astype(float) @ v[place], root / 2**64 * v[place], atol=1e-12 * trace)


def test_whitened_vectors_have_unit_covariance(spark):
    rng = np.random.default_rng(3)
    x = rng.standard_normal((400, 6)) @ rng.standard_normal((6, 6))
    x[7] *= 1e9
    x[:, 5] = 0.5  # no variance
    rows = [(i, v.tolist(), "k") for i, v in enumerate(x)] + [(5, x[5].tolist(), "again"), (None, x[1].tolist(), None)]
    odd = [(900, None, ""), (901, [math.nan] * 6, ""), (902, [None] * 6, ""), (903, [math.inf] * 6, ""), (904, [1.0], ""), (905, [], "")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, whitened string")
    vectors = whitening.usable(table, "embedding")
    model = whitening.fit(vectors, components=8)
    found = whitening.whiten(vectors, model).collect()
    assert len(found) == 402 and model.n == 402
    whole = np.array([r[1] for r in rows])
    ints = np.floor(64 * whole).astype(np.int64).astype(object)
    centred = 402 * ints - ints.sum(0)
    by_id = {r.vec_id: r for r in found}
    assert all(by_id[i].deviation == Decimal(int((centred[i] ** 2).sum())) for i in range(400))
    assert all(r.whitened[5] is None and len(r.whitened) == 6 for r in found)
    white = np.array([r.whitened[:5] for r in found])
    assert np.abs(white.T @ white / 402 - np.eye(5)).max() < 1e-6
    assert whitening.identity_error(whitening.whiten(vectors, model)) < 1e-6
    assert sum(model.explained) == pytest.approx(1)


@pytest.mark.parametrize("rows", [[], [(1, [0.5, 0.25])], [(1, None)]])
def test_whitening_without_variance(spark, rows):
    vectors = whitening.usable(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "embedding")
    found = whitening.whiten(vectors, whitening.fit(vectors))
    assert [r.whitened for r in found.collect()] == [[None, None] for r in rows if r[1]]
    assert whitening.identity_error(found) == 0


def expected_trie(sequences: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """Every prefix with its members, and sums over all pairs of a prefix and one below it."""
    members, children = defaultdict(list), defaultdict(set)
    for c, turns in sequences.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
            if d:
                children[tuple(turns[: d - 1])].add(tuple(turns[:d]))
    out = set()
    for p, mine in members.items():
        below = [q for q in members if q[: len(p)] == p]
        saved = sum((len(members[q]) - 1) * len(q[-1][1].split()) for q in below if q)
        ends = ",".join(map(str, sorted(c for c in mine if len(sequences[c]) == len(p))))
        parent = min(members[p[:-1]]) if p else None
        out.add((min(mine), len(p), parent, len(mine), len(children[p]), sum(not children[q] for q in below), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


def test_trie_matches_all_pairs_of_prefixes(spark):
    # made-up chat turns; few different ones, so that many conversations share their start
    rng = random.Random(5)
    kinds = [("user", "a b"), ("user", "a  c d"), ("assistant", "a b"), ("", ""), ("usera", " b")]
    sequences = {c: [rng.choice(kinds[: 1 + d % 5]) for d in range(rng.randint(1, 7))] for c in range(120)}
    sequences[500] = [("user", f"turn {d}") for d in range(300)]
    rows = [(c, None if d == 0 else d, role or None, text or None, "x") for c, turns in sequences.items() for d, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    table = spark.createDataFrame([*rows, (None, 0, "user", "lost", "x")], "conv_id long, turn long, role string, text string, depth string")
    silent = spark.createDataFrame([(1000,), (1001,), (3,)], "conv_id long")
    sequences |= {1000: [], 1001: []}
    found = prefix_trie.prefix_trie(prefix_trie.turn_digests(table), silent).collect()
    assert len(found) == len({tuple(r) for r in found})
    assert {tuple(r) for r in found} == expected_trie(sequences)


def test_trie_of_repeated_turns_and_of_nothing(spark):
    table = spark.createDataFrame([(1, 0, "user", "a"), (1, 0, "user", "a"), (2, 0, "user", "a")], "conv_id long, turn long, role string, text string")
    found = sorted(tuple(r)[:7] for r in prefix_trie.prefix_trie(prefix_trie.turn_digests(table)).collect())
    assert found == [(1, 0, None, 2, 1, 1, 1), (1, 1, 1, 2, 1, 1, 1), (1, 2, 1, 1, 0, 1, 0)]
    assert prefix_trie.prefix_trie(prefix_trie.turn_digests(table.limit(0))).count() == 0
