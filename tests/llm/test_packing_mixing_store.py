"""Packing, mixing, the token store and toxicity on small tables made for the tests."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from farebox.llm import mixing, packing, token_store, toxicity
from farebox.llm.tables import stored


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_best_fit_meets_the_bound_and_never_overfills():
    rng = np.random.default_rng(1)
    for lengths in (rng.integers(1, 101, 500), np.full(9, 51), np.array([100]), np.array([60, 50, 40, 50])):
        used, free = packing.best_fit(lengths, 100)
        filled = np.bincount(used, weights=lengths)
        assert (filled <= 100).all() and (100 - filled == free).all()
        bound = packing.least_sequences(lengths, 100)
        assert -(-lengths.sum() // 100) <= bound <= len(free) <= bound + 2
    assert packing.least_sequences(np.full(9, 51), 100) == 9


def test_packed_pieces_give_the_documents_back(spark):
    texts = [None, "", "short text", "word " * 500, *(f"some text {i} " * (i % 9) for i in range(60))]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    docs = docs.unionAll(docs.where("doc_id = 2"))
    pieces, places = packing.packed_documents(docs, tokenizer("word_bpe_49k.json"), capacity=64)
    rows = pieces.join(places, "piece_id").collect()
    whole = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    for i, text in enumerate(texts):
        mine = sorted((r for r in rows if r.doc_id == i), key=lambda r: (r.piece, r.piece_id))
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in mine]).tolist()
        expected = [*whole.encode(text or "", add_special_tokens=False).ids, 0]
        assert ids == (expected * 2 if i == 2 else expected)
        assert all(r.length == 64 for r in mine[:-1]) or i == 2
    by_sequence: dict = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for spans in by_sequence.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= 64
    assert len(by_sequence) <= -(-sum(r.length for r in rows) // 64) + 1


def test_a_partition_at_the_bound_is_done():
    lengths = np.random.default_rng(2).integers(51, 99, 300)
    packed = packing._pack_partition(100, 0, False)((pa.scalar(0),), pa.table({"piece_id": np.arange(300), "length": lengths}))
    assert packed["sequence_id"].null_count <= packing.EMPTIEST


def test_pieces_that_never_fill_a_sequence_stay_spread_out(spark, monkeypatch):
    monkeypatch.setattr(packing, "PARTITION_SEQUENCES", 20)
    pieces = stored(spark.range(600).select(F.col("id").alias("piece_id"), F.lit(34).cast("long").alias("length")), "pieces")
    places = packing.pack_pieces(pieces, capacity=100).collect()
    partitions = np.unique([r.sequence_id >> 28 for r in places], return_counts=True)[1]
    assert len({r.piece_id for r in places}) == len(places) == 600 and partitions.max() < 120
    assert len({r.sequence_id for r in places}) <= 300 + len(partitions)


def test_an_empty_table_packs_to_nothing(spark):
    pieces, places = packing.packed_documents(spark.createDataFrame([], "doc_id long, text string"), tokenizer("word_bpe_49k.json"))
    assert pieces.count() == 0 and places.count() == 0


def test_targets_share_by_weight_up_to_twice_a_source(spark):
    sizes = {"a": 1000, "b": 1000, "c": 100, None: 900}
    drawn = spark.createDataFrame([(s, n) for s, n in sizes.items()], "source string, size long")
    found = {r.source: r.target for r in mixing.source_targets(drawn).collect()}
    # 4500 words by weights 3, 1, 2, 3: c and the null source stop at twice their sizes, a and b share the rest by 3 to 1.
    assert found == {"a": 1875, "c": 200, None: 1800, "b": 625}


def test_mix_comes_near_its_targets_and_repeats_itself(spark):
    rows = [(i, "hot" if i % 3 else f"s{i % 5}", "w " * (i % 40), i) for i in range(3000)] + [(3000, None, None, 1), (3001, None, "x y", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, size int")
    drawn = stored(mixing.draw_documents(docs.drop("size")), "drawn")
    taken = mixing.take_documents(drawn, mixing.plan_mix(drawn))
    sums = taken.groupBy("source").agg(F.first("target").alias("target"), F.sum("taken").alias("taken"), F.max("copies").alias("copies")).collect()
    assert all(abs(r.taken - r.target) <= 40 and r.copies <= 2 for r in sums)
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    assert sorted(mixed.select("doc_id").collect()) == sorted(mixing.mix_documents(docs.repartition(3)).select("doc_id").collect())
    assert mixing.mix_documents(docs.limit(0)).count() == 0


def test_ranges_of_draws_are_even_whatever_the_quality(spark):
    for text in ("plain words", "a|b|c|d"):
        drawn = mixing.draw_documents(spark.range(100_000).select(F.col("id").alias("doc_id"), F.lit(text).alias("text")))
        sizes = drawn.groupBy(mixing.draw_range(F.col("draw"), F.lit(100_000)).alias("range")).count()
        assert sizes.agg(F.max("count")).first()[0] <= 5 * mixing.FINE


def test_the_mix_takes_documents_in_the_order_of_their_draws(spark):
    rows = [(i, "ab"[i % 7 == 0], "w " * (i % 23) + "|" * (i % 5)) for i in range(2000)]
    drawn = stored(mixing.draw_documents(spark.createDataFrame(rows, "doc_id long, source string, text string")), "drawn")
    taken = mixing.take_documents(drawn, mixing.plan_mix(drawn)).collect()
    for source in "ab":
        docs = sorted((r for r in taken if r.source == source), key=lambda r: r.draw)
        whole, left = divmod(docs[0].target, docs[0].source_size)
        expected, before = [], 0
        for r in docs:
            expected.append(int(whole) + (left > 0 and before + r.size / 2 <= left))
            before += r.size
        # Behind the first document that doesn't fit, a smaller one may still: all up to the last that fits are taken.
        last = max((i for i, n in enumerate(expected) if n > whole), default=-1)
        assert [r.copies for r in docs] == [int(whole) + (i <= last) for i in range(len(docs))]


def test_perfect_hash_is_minimal_and_the_store_returns_every_document(spark):
    keys = np.random.default_rng(2).choice(10**9, 5000, replace=False)
    assert sorted(token_store.PerfectHash.build(keys)(keys).tolist()) == list(range(5000))
    texts = {9: "b c", -4: None, 7: "", 1: "some words here", 300: "end"}
    docs = spark.createDataFrame([*texts.items(), (None, "lost"), (7, "")], "doc_id long, text string")
    from farebox.session import new_work_path

    folder = new_work_path(spark, "store")
    token_store.write_store(docs, folder, tokenizer("byte_bpe_50k.json"))
    whole, start = Tokenizer.from_file(tokenizer("byte_bpe_50k.json")), 0
    rows = sorted(token_store.read_store(spark, folder).collect(), key=lambda r: (r.key, r.start))
    assert [r.key for r in rows] == [-4, 1, 7, 7, 9, 300]
    for r in rows:
        ids = [*whole.encode(texts[r.key] or "", add_special_tokens=False).ids, 2]
        assert np.frombuffer(r.ids, "<u4").tolist() == ids and r.start == start
        start += len(ids)
    found = token_store.lookup(spark, folder, [9, 8, 300])
    assert set(found) == {9, 300} and found[300].tolist() == [*whole.encode("end").ids, 2]


def test_marginals_equal_all_tag_sequences():
    odds, transitions = np.array([0.5, 3.0, 0.2, 2.0]), np.array([[0.3, -0.4], [-0.2, 0.6]])
    total, hits = 0.0, np.zeros(3)
    for code in range(8):
        tags = [code >> k & 1 for k in range(3)]
        weight = np.prod([odds[i] ** t for i, t in enumerate(tags)]) * np.exp(sum(transitions[a, b] for a, b in zip(tags, tags[1:])))
        total, hits = total + weight, hits + weight * np.array(tags)
    found = toxicity.marginals(odds, np.array([0, 3, 3, 4]), transitions)
    assert np.allclose(found[:3], hits / total) and np.isclose(found[3], 2 / 3)


def test_held_out_toxic_texts_score_high(spark):
    # Invented documents: a made-up insult marks the toxic ones.
    rng = np.random.default_rng(3)
    text = lambda bad: " ".join(("gromplix" if bad and rng.random() < 0.1 else f"w{rng.integers(300)}") for _ in range(60))
    toxic = rng.random(500) < 0.3
    rows = [(i, text(bad), int(bad)) for i, bad in enumerate(toxic)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    model = toxicity.train(docs, spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] % 4], "doc_id long, toxic int"))
    odd = spark.createDataFrame([(1000, None), (1001, ""), (1002, "you Gromplix, é gromplix!")], "doc_id long, text string")
    scores = {r.doc_id: r for r in toxicity.score_documents(docs.unionAll(odd), model).collect()}
    right = [(scores[i].score >= 0.3) == bad for i, bad in enumerate(toxic) if i % 4 == 0]
    assert np.mean(right) > 0.95
    assert scores[1000].score == scores[1001].score < 0.3 <= scores[1002].score
    assert [(s.start, s.end) for s in scores[1002].spans] == [(4, 13), (16, 25)]
    assert isinstance(toxicity.fit_model(pa.array([], pa.string()), np.zeros(0, int), np.zeros(0)), toxicity.ToxicModel)
