"""Joining near-duplicate texts by the Jaccard similarity of their word n-grams.

The join works on sets of n-grams and follows the relations between sets:

* Documents with equal sets have equal answers; only the one with the smallest id is searched.
* Index lists are split by position (which of a set's hashed minima they hold), so a lookup
  skips all others. Two sets at the threshold share one of the lists but for a chance of 1 in
  10^10, and each pair found is then compared exactly.
* In each list one set, the pivot, is compared with the others. Its answers settle most of those between
  the others: two sets that differ from the pivot in few members are both linked to it, and two that
  differ from it in many are linked only if they mostly share these differences (see :func:`_still_open`).
* What is left undecided goes on only if it can still link two components. So a group of n near copies
  costs about n comparisons rather than n squared, whether they are linked or just too different.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.components import connected_components
from farebox.llm.tables import stored
from farebox.llm.token_ids import slices
from farebox.llm.words import SLICE_BYTES, Texts, mix
from farebox.operators.joins import bounded_broadcast
from farebox.session import ship_package

#: Index lists for each set, and hashed minima that a list's sets have in common.
LISTS, MINIMA = 32, 3
#: Each round after the first has so many times the pivots of the one before.
MORE_PIVOTS = 64
#: Bits of the sketch of a set's differences from a pivot.
SKETCH_BITS = 512
#: A set's members are 52-bit hashes; the other bits hold the text's place while sorting.
MEMBER_BITS, SORTED_TEXTS = 52, 1 << 12


def ngram_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, members (sorted within each text) and bounds of the sets of runs of texts.

    A text with fewer than ``size`` words has one member for all of its words; one without words has none.
    """
    for first, run in slices(texts, SLICE_BYTES):
        for more in range(0, len(run), SORTED_TEXTS):
            t = Texts(run.slice(more, SORTED_TEXTS), fold_case=True)
            hashes, at = t.windows(size)
            owner = t.text_of_word[at]
            short = np.flatnonzero((t.n_words > 0) & (t.n_words < size))
            whole = [np.bitwise_xor.reduce(mix(t.word_hashes[a:b] + np.arange(1, b - a + 1, dtype=np.uint64))) for a, b in zip(t.first_word[short], t.first_word[short + 1])]
            hashes, owner = np.append(hashes, mix(np.array(whole, np.uint64))), np.append(owner, short)
            keys = np.sort((owner.astype(np.uint64) << np.uint64(MEMBER_BITS)) | (hashes >> np.uint64(64 - MEMBER_BITS)))
            keys = keys[np.diff(keys, prepend=~keys[:1]) != 0]
            bounds = np.searchsorted(keys >> np.uint64(MEMBER_BITS), np.arange(len(t) + 1))
            yield first + more, keys & np.uint64((1 << MEMBER_BITS) - 1), bounds


def _signatures(ngram: int):
    """Per text: its set's size, a 128-bit name of the set, and the names of its index lists."""
    seeds = mix(np.arange(1, LISTS * MINIMA + 1, dtype=np.uint64))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, members, bounds in ngram_sets(batch.column(1), ngram):
                sizes = np.diff(bounds)
                filled = np.flatnonzero(sizes)
                lists, names = np.zeros((len(sizes), LISTS), np.uint64), np.zeros((2, len(sizes)), np.uint64)
                if len(filled):
                    starts, spread = bounds[:-1][filled], mix(members + np.uint64(1))
                    names[0, filled], names[1, filled] = np.add.reduceat(spread, starts), np.bitwise_xor.reduceat(spread * seeds[0], starts)
                    for i in range(LISTS):
                        key = np.full(len(filled), i + 1, np.uint64)
                        for seed in seeds[i * MINIMA : (i + 1) * MINIMA]:
                            key = mix(key + np.minimum.reduceat((spread ^ seed) * (seed | np.uint64(1)), starts))
                        lists[filled, i] = key
                flat = pa.array(lists.view(np.int64).ravel())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(sizes)), pa.array(sizes.astype(np.int64)), *map(pa.array, names.view(np.int64)),
                     pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, LISTS, dtype=np.int32)), flat)],
                    names=["doc_id", "n", "name_a", "name_b", "lists"])

    return sign


def _member_bytes(ngram: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, members, bounds in ngram_sets(batch.column(1), ngram):
                raw = pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer((bounds * 8).astype(np.int32)), pa.py_buffer(members)])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(bounds) - 1), raw], names=["doc", "members"])

    return encode


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Exact intersection and union sizes of pairs of sets, and a sketch of the members that only one of both has."""
    for batch in batches:
        common, union, sketches = [], [], np.zeros((len(batch), SKETCH_BITS), dtype=bool)
        for i, (a, b) in enumerate(zip(batch.column(2), batch.column(3))):
            merged = np.sort(np.concatenate([np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)]))
            twice = merged[1:] == merged[:-1]
            common.append(int(twice.sum()))
            union.append(len(merged) - common[-1])
            sketches[i, merged[~(np.append(twice, False) | np.append(False, twice))] % np.uint64(SKETCH_BITS)] = True
        words = pa.array(np.packbits(sketches, axis=1).view(np.int64).ravel())
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1, dtype=np.int32) * (SKETCH_BITS // 64)), words)
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(common, pa.int64()), pa.array(union, pa.int64()), lists],
                                         names=["pivot", "doc", "common", "all", "sketch"])


def _member_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each member of each set."""
    for batch in batches:
        sizes = np.array([len(m.as_buffer()) // 8 for m in batch.column(1)], dtype=np.int64)
        members = np.frombuffer(b"".join(m.as_buffer() for m in batch.column(1)), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(batch.column(0).to_numpy(), sizes)), pa.array(members)], names=["doc", "member"])


def _answers(pairs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """``pivot``, ``doc``, whether they are ``linked``, their ``common`` members, all of both and the ``sketch`` of the others, for distinct pairs."""
    of_pivot = members.select(F.col("doc").alias("pivot"), F.col("members").alias("pivot_members"))
    ends = pairs.join(members, "doc").join(of_pivot, "pivot").select("pivot", "doc", "pivot_members", "members")
    compared = ends.mapInArrow(_compare, "pivot bigint, doc bigint, common bigint, all bigint, sketch array<bigint>")
    return stored(compared.withColumn("linked", F.col("common") * 100 >= F.col("all") * percent), "answers")


def _still_open(entries: DataFrame, links: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """The entries (``pivot``, ``doc``, ``size``, ``lacks``, ``others``, ``weight``, ``sketch``) that may still link two components, with ``component``.

    Let a set lack m of the ``size`` members of its pivot, and have e others. Two such
    sets that agree in s of these differences have a similarity of the threshold t or more exactly if
    (m + t e) of the one and of the other, less (1 - t) ``size``, come to (1 + t) s at most. ``weight`` is 100 (m + t e).
    Members that neither a pivot nor another undecided set has are in no agreement. The rest of e is ``shared``, so
    s is at most the smaller m and the smaller ``shared`` together.
    """
    docs, pivots = (stored(entries.select(F.col(c).alias("doc")).distinct(), c) for c in ("doc", "pivot"))
    held = members.join(docs.unionAll(pivots).distinct(), "doc").mapInArrow(_member_rows, "doc bigint, member bigint")
    alone = held.groupBy("member").agg(F.count("*").alias("sets"), F.min("doc").alias("doc")).where("sets = 1").groupBy("doc").agg(F.count("*").alias("alone"))
    placed = docs.join(alone, "doc", "left").join(connected_components(links), F.col("doc") == F.col("node"), "left").select(
        "doc", F.coalesce("alone", F.lit(0)).alias("alone"), F.coalesce("component", "doc").alias("component"))
    known = entries.join(placed, "doc").withColumn("shared", F.col("others") - F.col("alone")).drop("alone")
    known = stored(known, "undecided")
    gain, spare = (F.col("lacks") + F.col("shared")) * (100 + percent), F.col("size") * (100 - percent)
    best = known.groupBy("pivot").agg(F.min("weight").alias("lightest"), F.min(F.col("weight") - gain).alias("nearest"))
    able = known.join(best, "pivot").where(
        (F.col("weight") + F.col("nearest") <= spare) & (F.col("weight") - gain + F.col("lightest") <= spare)).drop("lightest", "nearest")
    several = able.groupBy("pivot").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("pivot")
    return stored(able.join(several, "pivot"), "open")


def _agreements(of: str, other: str) -> Column:
    """At most so many differences of one set are also those of another: all but the bits of its sketch that the other lacks."""
    bits = [F.bit_count(F.get(f"{of}sketch", F.lit(i)).bitwiseAND(F.bitwise_not(F.get(f"{other}sketch", F.lit(i))))) for i in range(SKETCH_BITS // 64)]
    return F.col(f"{of}lacks") + F.col(f"{of}others") - reduce(Column.__add__, bits)


def _links(docs: DataFrame, sets: DataFrame, percent: int, ngram: int) -> DataFrame:
    """Links that connect every component of the different ``sets`` (``doc_id``, ``n``, ``lists``)."""
    entries = sets.select(F.explode("lists").alias("list"), F.col("doc_id").alias("doc"))
    # The smallest id leads a list, so the lists of one group of copies mostly agree on it.
    leaders = entries.groupBy("list").agg(F.count("*").alias("entries"), F.min("doc").alias("pivot")).where("entries > 1").drop("entries")
    led = stored(entries.join(leaders, "list"), "lists")
    wanted = bounded_broadcast(led.select("doc").distinct())
    members = docs.join(wanted, F.col("doc_id") == F.col("doc"), "left_semi").select("doc_id", "text").dropDuplicates(["doc_id"])
    members = stored(members.mapInArrow(_member_bytes(ngram), "doc bigint, members binary"), "members")

    led = led.where("doc != pivot")
    answers = _answers(led.select("pivot", "doc").distinct(), members, percent)
    linked = lambda found: found.where("linked").select(F.col("pivot").alias("a"), F.col("doc").alias("b"))
    links = linked(answers)
    # Differences tell most where they are small. So a list is judged by the set that is nearest to most of
    # its sets among those they were compared with, which may lead another list.
    nearest = answers.groupBy("doc").agg(F.max_by("pivot", F.struct(F.col("common") / F.col("all"), -F.col("pivot"))).alias("near"))
    votes = led.join(nearest, "doc").groupBy("list", "near").count()
    centres = votes.groupBy("list").agg(F.max_by("near", F.struct("count", -F.col("near"))).alias("pivot"))
    judged = stored(led.select("list", "doc").join(centres, "list").where("doc != pivot").select("pivot", "doc").distinct(), "judged")
    further = _answers(judged.join(answers, ["pivot", "doc"], "left_anti"), members, percent)
    links = links.unionAll(linked(further))
    told = judged.join(answers.unionByName(further), ["pivot", "doc"])
    sizes = members.select(F.col("doc").alias("pivot"), (F.length("members") / 8).cast("bigint").alias("size"))
    lacks, others = F.col("size") - F.col("common"), F.col("all") - F.col("size")
    left, pivots = told.join(sizes, "pivot").select(
        "pivot", "doc", "size", lacks.alias("lacks"), others.alias("others"), (100 * lacks + percent * others).alias("weight"), "sketch"), MORE_PIVOTS
    while not (open_ := _still_open(left, links, members, percent)).isEmpty():
        place = F.row_number().over(Window.partitionBy("pivot").orderBy("doc"))
        first = open_.withColumn("place", place).where(F.col("place") <= pivots).select(
            "pivot", *[F.col(c).alias(f"other_{c}") for c in ("doc", "component", "weight", "lacks", "others", "shared", "sketch")])
        agree = F.least(F.least("lacks", "other_lacks") + F.least("shared", "other_shared"), _agreements("", "other_"), _agreements("other_", ""))
        able = F.col("weight") + F.col("other_weight") - F.col("size") * (100 - percent) <= agree * (100 + percent)
        pairs = open_.join(first, "pivot").where((F.col("doc") > F.col("other_doc")) & (F.col("component") != F.col("other_component")) & able)
        links = links.unionAll(linked(_answers(pairs.select(F.col("other_doc").alias("pivot"), "doc").distinct(), members, percent)))
        last = first.groupBy("pivot").agg(F.max("other_doc").alias("last"))
        left, pivots = open_.join(last, "pivot").where("doc > last").select(*left.columns), pivots * MORE_PIVOTS
    return links


def jaccard_components(docs: DataFrame, percent: int = 80, ngram: int = 5) -> DataFrame:
    """Per document ``n_shingles`` (its set's size) and ``component_id`` (the smallest id that links lead to).

    Needs ``doc_id`` (a long) and ``text``; other columns are ignored. Words are runs of anything but
    ASCII white space, with A-Z in lower case. Two documents are linked if the sets of their runs of
    ``ngram`` words have ``percent`` of their union in common. A text with fewer words has one run; a
    null text or one without words has none and is linked with nothing. Repeated rows are linked
    with each other and each stays; rows that share an id but not their text are taken as one
    document in links. An empty table gives an empty one.
    """
    ship_package(docs.sparkSession)
    signed = docs.select("doc_id", "text").mapInArrow(_signatures(ngram), "doc_id bigint, n bigint, name_a bigint, name_b bigint, lists array<bigint>")
    signed = stored(signed, "signatures")
    name = ["n", "name_a", "name_b"]
    equal = signed.where("n > 0").groupBy(*name).agg(F.min("doc_id").alias("first_id"))
    grouped = signed.drop("lists").join(equal, name, "left").select("doc_id", "n", F.coalesce("first_id", "doc_id").alias("first_id"))
    grouped = stored(grouped, "equal-sets")
    firsts = grouped.where("n > 0 and doc_id = first_id").select("doc_id").distinct()
    # One member means that other sets are equal or have nothing in common.
    sets = signed.where("n > 1").join(firsts, "doc_id", "left_semi").select("doc_id", "n", "lists")
    components = stored(connected_components(_links(docs, sets, percent, ngram)), "components")
    return grouped.join(components, F.col("first_id") == F.col("node"), "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "first_id").alias("component_id"))
