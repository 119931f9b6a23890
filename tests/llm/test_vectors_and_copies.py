"""Exact top-k search and the Jaccard join against brute force, on tables made for the tests."""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import functions as F

from corpus_pipeline import keep_one_of_each_group
from farebox.llm import jaccard_join, top_k
from farebox.llm.components import connected_components
from farebox.llm.jaccard_join import jaccard_components


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(0, 0.2, (300, 8))
    vectors[50:120] = vectors[50]  # many copies: ties go to the smaller id
    vectors[7, 0] = 5000.0
    rows = [(i, [float(x) for x in v], 1) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (910, [1.0, None] * 4, 1), (920, [float("nan")] * 8, 1), (930, [float("inf")] * 8, 1), (940, [1.0, 2.0], 1), (None, [0.0] * 8, 1), (3, rows[3][1], 1)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score int")
    found = {tuple(r) for r in top_k.exact_top_k(frame, F.col("vec_id") % 10 == 0, k=5).collect()}
    whole = np.floor(vectors * 1024).astype(np.int64)
    expected = set()
    for q in range(0, 300, 10):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        expected |= {(q, k + 1, int(i), int(scores[i])) for k, i in enumerate(order)}
    assert found == expected
    assert top_k.exact_top_k(frame.limit(0), F.lit(True)).count() == 0


def test_components_of_chains_hubs_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 200), (301, 300), (300, 301)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}, 300: 300, 301: 300}


def brute_force(rows):
    def members(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets, parent = [members(t) for _, t in rows], list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                parent[root(i)] = root(j)
    least: dict = {}
    for i, (doc_id, _) in enumerate(rows):
        least[root(i)] = min(least.get(root(i), doc_id), doc_id)
    return sorted((doc_id, len(sets[i]), least[root(i)]) for i, (doc_id, _) in enumerate(rows))


def test_groups_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    rows = [(0, None), (1, ""), (2, "  "), (3, "one two"), (4, "One  TWO"), (5, "one two three"), (6, "É"), (7, "é")]
    for group in range(12):
        base = [f"g{group}w{i}" for i in range(int(rng.integers(20, 120)))]
        for _ in range(int(rng.integers(1, 25))):  # copies of the first text and of each other, with some words changed
            copy = [w if rng.random() > rng.choice([0, 0.01, 0.04]) else f"x{rng.integers(10**6)}" for w in base]
            base = copy if rng.random() < 0.2 else base
            rows.append((len(rows), "a line that many texts share here\n" + " ".join(copy)))
    rows.append(rows[-1])
    frame = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n long")
    assert sorted(map(tuple, jaccard_components(frame).collect())) == brute_force(rows)
    assert jaccard_components(frame.limit(0)).count() == 0


def test_comparisons_grow_no_faster_than_a_group_of_near_copies(spark, monkeypatch):
    compared, answers = [], jaccard_join._answers

    def counted(pairs, members, percent):
        found = answers(pairs, members, percent)
        compared[-1] += found.count()
        return found

    monkeypatch.setattr(jaccard_join, "_answers", counted)
    rng = np.random.default_rng(8)
    for size in (150, 300):
        base = [f"w{i}" for i in range(200)]
        # Most copies are linked to few others, many to none.
        rows = [(i, " ".join(w if rng.random() > 0.03 else f"x{rng.integers(10**9)}" for w in base)) for i in range(size)]
        compared.append(0)
        found = jaccard_components(spark.createDataFrame(rows, "doc_id long, text string"))
        assert sorted(map(tuple, found.collect())) == brute_force(rows)
    assert compared[1] <= 2.5 * compared[0]


def test_different_texts_with_one_id_both_stay(spark):
    texts = [" ".join(f"{word}{i}" for i in range(30)) for word in ("one", "two")]
    docs = spark.createDataFrame([(1, texts[0]), (1, texts[1]), (1, texts[1]), (2, texts[0])], "doc_id long, text string")
    assert sorted(keep_one_of_each_group(spark, docs, "").collect()) == [(1, texts[0]), (1, texts[1])]
