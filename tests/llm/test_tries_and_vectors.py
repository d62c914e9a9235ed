"""Prefix tries, fingerprints, whitening and running sums against brute-force versions.

All conversations, texts and vectors in here are made up for the tests.
"""

import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
import xxhash

from admitlens.llm import fingerprints, prefix_trie, whitening
from admitlens.llm.queries import trie_nodes
from admitlens.llm.running import running

TURNS = "conv_id long, turn long, role string, text string, node string"


def plain_trie(conversations):
    """Nodes of the trie of {id: [(role, text), ...]}, as the job returns them."""
    members, ends = defaultdict(set), defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(c)
        ends[tuple(turns)].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[k] for k in children[node])
        leaves[node] = sum(leaves[k] for k in children[node]) or 1
    return sorted((min(members[v]), len(v), min(members[v[:-1]]) if v else None, len(members[v]), len(children[v]),
                   leaves[v], saved[v], sha256(",".join(map(str, sorted(ends[v]))).encode()).hexdigest()) for v in members)


@pytest.mark.parametrize("batch_rows", [7, 10000])
def test_trie_equals_a_plain_one(spark, batch_rows):
    rng = random.Random(batch_rows)
    turn = [(rng.choice(["user", "assistant", ""]), rng.choice(["", "é", "ja", "nein, danke"]) * rng.randrange(3)) for _ in range(5)]
    conversations = {c: [rng.choice(turn[:2 + c % 3]) for _ in range(rng.choice([0, 1, 3, 6, 9]))] for c in range(-3, 120)}
    for c in range(200, 230):
        conversations[c] = conversations[7 + c % 3] + turn[:c % 4]
    conversations[500] = turn * 40
    conversations[501] = turn * 40 + turn[:1]
    rows = [(c, k or None, r or None, t or None, "x") for c, turns in conversations.items() for k, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows + [(None, 1, "user", "lost", "x")], TURNS).repartition(5)
    ids = spark.createDataFrame([(c,) for c in conversations] + [(7,), (None,)], "conv_id long")
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    try:
        got = [tuple(r) for r in trie_nodes(table, ids).collect()]
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)
    assert sorted(got) == plain_trie(conversations)


def test_trie_of_nothing(spark):
    empty = spark.createDataFrame([], TURNS)
    assert trie_nodes(empty, empty.select("conv_id")).count() == 0


def test_local_trie_finds_exits_by_few_lookups():
    rng = random.Random(5)
    trie, paths = prefix_trie.PrefixTrie(1), []
    for row in range(400):
        word = [rng.choice("ab") for _ in range(rng.randrange(1, 20))]
        path = ["".join(word[:k]) for k in range(len(word) + 1)]
        edge = trie.exit_edge(path)
        shared = max((sum(a == b for a, b in zip(path, p)) - 1 for p in paths), default=0)
        assert shared == 0 if edge is None else edge.start < shared <= edge.end or edge.path[shared] == path[shared]
        trie.insert(path, row * 100, np.ones(1, np.int64))
        paths.append(path)
    rows, totals = trie.expand()
    assert len(rows) == len({p for path in paths for p in path[1:]})
    assert totals.sum() == sum(len(p) - 1 for p in paths)


def test_running_sums_cross_tasks(spark):
    rng = random.Random(1)
    rows = [(rng.choice([1, 1, 1, 2, 3, 9]), i, rng.randrange(-5, 100)) for i in range(3000)]
    table = spark.createDataFrame(rows, "k long, i long, v long").repartition(6)
    got = sorted(tuple(r) for r in running(table, "k", ["i"], {"v": 1}).collect())
    want, place, total = [], defaultdict(int), defaultdict(int)
    for k, i, v in sorted(rows):
        place[k] += 1
        total[k] += v
        want.append((k, i, v, place[k], total[k], total[k] - v))
    assert got == want


def test_fingerprints_link_like_all_pairs(spark):
    rng, rows = random.Random(2), [(1, None), (2, ""), (3, " \n\x0b "), (None, "one two"), (None, "one two"), (4, "One\ttwo"), (4, "x" * 40000)]
    for base in range(25):
        words = [f"{rng.choice('abcdef')}{rng.randrange(300)}É" for _ in range(rng.choice([2, 30, 300, 900]))]
        for share in (0, 0, 0.003, 0.01, 0.05):
            rows.append((10 + len(rows), " ".join(w + "x" if rng.random() < share else w for w in words)))

    def plain(text):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints, group = [plain(t) for _, t in rows], list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 4 and group[a] != group[b]:
                group = [group[b] if g == group[a] else g for g in group]
    want = []
    for (i, _), f, g in zip(rows, prints, group):
        ids = [j for (j, _), h in zip(rows, group) if h == g and j is not None]
        want.append((i, f - (1 << 64) if f >> 63 else f, min(ids, default=None)))
    table = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, fingerprint int").repartition(3)
    got = [tuple(r) for r in fingerprints.near_duplicates(table).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr) and 2 * len(set(group)) < len(rows)
    assert fingerprints.near_duplicates(table.limit(0)).count() == 0


def test_large_buckets_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "BLOCK_ROWS", 16)
    rng = random.Random(3)
    centre = [rng.getrandbits(64) for _ in range(12)]
    prints = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(7))) for c in centre for _ in range(40)}
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    labels = {r.node: r.component for r in fingerprints.near_fingerprints(
        spark.createDataFrame([(p,) for p in signed], "fingerprint long")).collect()}
    group = {p: p for p in signed}
    for a in signed:
        for b in signed:
            if ((a ^ b) & (1 << 64) - 1).bit_count() <= 4 and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {p: new if g == old else g for p, g in group.items()}
    assert {p: labels.get(p, p) for p in signed} == group


def test_whitened_vectors_have_unit_covariance(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(700, 12)) * np.linspace(3, 0.5, 12) + 2
    rows = [(i, v.tolist(), 0) for i, v in enumerate([*vectors, *vectors[:50]])]
    odd = [(900, None, 0), (901, [float("nan")] * 12, 0), (902, [1.0, None] * 6, 0), (903, [float("-inf")] * 12, 0), (904, [], 0),
           (905, [1.0], 0), (906, [1e30] * 12, 0), (None, vectors[3].tolist(), 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, whitened int").repartition(4)
    model = whitening.fit_whitening(table, components=10)
    got = {r.vec_id: r for r in whitening.whiten(table, model).collect()}
    x = np.floor(64 * vectors).astype(np.int64) + 1_000_000
    assert model.n == 700 and (model.sums == x.sum(axis=0)).all() and set(got) == {*range(750), None}
    white = np.array([got[i].whitened for i in range(700)])
    assert np.abs(np.cov(white.T, bias=True) - np.eye(10)).max() < 1e-10 and model.identity_error < 1e-10
    covariance = np.cov((x - 1_000_000).T, bias=True)
    values = np.linalg.eigvalsh(covariance)[::-1]
    assert np.allclose(model.explained, values[:10] / values.sum(), rtol=1e-12)
    assert np.abs(covariance @ model.vectors - model.vectors * model.variances).max() < 1e-9
    exact = [sum((700 * int(a) - int(s)) ** 2 for a, s in zip(v, model.sums)) for v in x]
    assert [got[i].deviation for i in range(700)] == exact


def test_close_and_equal_eigenvalues_are_told_apart():
    rng = np.random.default_rng(5)
    basis = np.linalg.qr(rng.normal(size=(30, 30)))[0].astype(np.longdouble)
    for _ in range(8):
        basis = basis @ (1.5 * np.eye(30) - 0.5 * basis.T @ basis)
    values = np.concatenate([[5, 5 - 1e-9, 5 - 2e-9, 3, 3], np.linspace(2, 1, 22), [1e-7, 0, 0]])
    a = (basis * values) @ basis.T
    found, vectors = whitening.eigenvectors((a + a.T) / 2)
    assert np.abs(found - values).max() < 1e-15 * 10
    assert np.abs(vectors.T @ vectors - np.eye(30)).max() < 1e-14
    for k in (0, 1, 2):
        assert abs(abs(vectors[:, k] @ basis[:, k].astype(float)) - 1) < 1e-12


def test_vectors_without_variance_or_rows(spark):
    table = spark.createDataFrame([(1, [2.0, 1.0]), (2, [2.0, 1.0])], "vec_id long, embedding array<float>")
    model = whitening.fit_whitening(table)
    assert [tuple(r) for r in whitening.whiten(table, model).orderBy("vec_id").collect()] == [(1, 0, [None] * 2), (2, 0, [None] * 2)]
    assert whitening.fit_whitening(table.limit(0)) is None and whitening.whiten(table, None).count() == 0
