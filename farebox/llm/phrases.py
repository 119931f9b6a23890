"""Phrases whose words stand together more often than they stand apart.

Every task counts its phrases in a trie: by first word, then hash containers that burst into one for each
second word as they grow. A full trie hands over whole subtrees as sorted runs, which Spark deals by ranges of
phrases, so that a common first word is split over many tasks, and merges there. Phrases of three and four words
are counted in a second pass, and only where all their word pairs are frequent: a phrase is never more
frequent than its parts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.tables import stored
from farebox.llm.token_ids import slices
from farebox.llm.words import byte_set, mix
from farebox.session import ship_package

#: Bits of a word's number; a task that meets more words hands over its trie and starts anew.
WORD_BITS = 21
#: Phrases that a task's trie holds, and a container before it bursts.
TRIE_PHRASES, CONTAINER_PHRASES = 3_000_000, 4096
ROWS_AT_ONCE = 200_000
#: Parts that each language's phrases are ranked in before they are ranked together.
RANKED_PARTS = 64
#: Bits of the table of frequent pairs: so many for each pair, up to the most that is broadcast (16 MB).
BITS_PER_PAIR, MOST_BITS = 16, 1 << 27

BREAKS, BLANKS = byte_set(".,;:!?\n\v\f\r"), byte_set(" \t")
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class PhraseTrie:
    """Counts of words and phrases, each word being known by its number."""

    def __init__(self) -> None:
        self.numbers: dict[str, int] = {}
        self.words: list[str] = []
        self.langs: list[str] = []
        self.own = np.zeros(0, np.int64)
        self.burst = np.zeros(0, dtype=bool)
        self.containers: dict[int, Counter] = {}

    def __len__(self) -> int:
        return sum(map(len, self.containers.values()))

    def number(self, langs: list[str], words: list[str]) -> np.ndarray:
        """The number of each word in its language."""
        numbers = []
        for lang, word in zip(langs, words):
            key = f"{lang} {word}"
            found = self.numbers.get(key)
            if found is None:
                found = self.numbers[key] = len(self.words)
                self.words.append(word)
                self.langs.append(lang)
            numbers.append(found)
        more = len(self.words) - len(self.own)
        self.own, self.burst = np.pad(self.own, (0, more)), np.pad(self.burst, (0, more))
        return np.array(numbers, np.int64)

    def add_words(self, words: np.ndarray) -> None:
        self.own += np.bincount(words, minlength=len(self.own))

    def add_phrases(self, words: np.ndarray, at: np.ndarray, length: int) -> None:
        """Counts the phrases of ``length`` words that begin at the places ``at``."""
        first, rest = words[at], np.zeros(len(at), np.int64)
        for k in range(1, length):
            rest |= words[at + k] + 1 << WORD_BITS * (3 - k)
        prefix = np.where(self.burst[first], (first + 1 << WORD_BITS) + (rest >> 2 * WORD_BITS), first)
        order = np.argsort(prefix)
        prefix, rest = prefix[order], rest[order].tolist()
        bounds = np.flatnonzero(np.diff(prefix, prepend=-1, append=-1)).tolist()
        for container, start, end in zip(prefix[bounds[:-1]].tolist(), bounds, bounds[1:]):
            held = self.containers.get(container)
            if held is None:
                held = self.containers[container] = Counter()
            held.update(rest[start:end])
            if length > 2 and len(held) > CONTAINER_PHRASES and container < 1 << WORD_BITS:
                self._burst(container)

    def _burst(self, first: int) -> None:
        self.burst[first] = True
        for rest, count in self.containers.pop(first).items():
            self.containers.setdefault((first + 1 << WORD_BITS) + (rest >> 2 * WORD_BITS), Counter())[rest] = count

    def spill(self, left: int = 0) -> Iterator[pa.RecordBatch]:
        """Takes out the largest subtrees, until at most ``left`` phrases remain, and all counts of single words."""
        held, going = len(self), []
        for container in sorted(self.containers, key=lambda c: -len(self.containers[c])):
            if held <= left:
                break
            going.append((container, self.containers.pop(container)))
            held -= len(going[-1][1])
        sizes = [len(c) for _, c in going]
        prefix = np.repeat(np.array([c for c, _ in going], np.int64), sizes)
        alone = np.flatnonzero(self.own)
        first = np.concatenate([alone, np.where(prefix >> WORD_BITS, (prefix >> WORD_BITS) - 1, prefix)])
        rest = np.concatenate([np.zeros(len(alone), np.int64), np.fromiter(chain.from_iterable(c for _, c in going), np.int64, sum(sizes))])
        count = np.concatenate([self.own[alone], np.fromiter(chain.from_iterable(c.values() for _, c in going), np.int64, sum(sizes))])
        self.own[:] = 0
        words, langs = pa.array(self.words, pa.string()), pa.array(self.langs, pa.string())
        order = np.lexsort((rest, first))
        for i in range(0, len(order), ROWS_AT_ONCE):
            some = order[i : i + ROWS_AT_ONCE]
            numbers = [first[some]] + [(rest[some] >> WORD_BITS * (3 - k) & (1 << WORD_BITS) - 1) - 1 for k in (1, 2, 3)]
            parts = [words.take(pa.array(n, mask=n < 0)) for n in numbers]
            yield pa.RecordBatch.from_arrays([
                langs.take(pa.array(first[some])), pc.binary_join_element_wise(*parts, " ", null_handling="skip"),
                pa.array(sum((n >= 0).astype(np.int32) for n in numbers)), pa.array(count[some])],
                names=["lang", "phrase", "words", "count"])


def _read_words(texts: pa.Array, langs: pa.Array) -> tuple[np.ndarray, list[str], list[str], np.ndarray]:
    """Per word its place among the distinct words, these with their languages, and whether the next word belongs to the same piece of text."""
    ended = pc.binary_join_element_wise(pc.fill_null(texts, ""), "", "\n")
    offsets = np.frombuffer(ended.buffers()[1], np.int32)[: len(ended) + 1]
    data = LOWER[np.frombuffer(ended.buffers()[2], np.uint8)[: offsets[-1]]]
    breaks = BREAKS[data]
    word = ~(breaks | BLANKS[data])
    edges = np.flatnonzero(np.diff(word, prepend=False)).astype(np.int32)  # each word's start and end in turn
    starts = edges[::2]
    piece = np.cumsum(breaks, dtype=np.int32)[starts]
    # Words and what parts them are neighbouring strings of the same bytes; every other one is a word.
    bounds = pa.py_buffer(np.append(edges, np.int32(len(data))))
    coded = pa.Array.from_buffers(pa.string(), len(edges), [None, bounds, pa.py_buffer(data)]).dictionary_encode()
    langs = pc.fill_null(langs, "und").dictionary_encode()
    of_word = np.repeat(langs.indices.to_numpy(), np.diff(np.searchsorted(starts, offsets)))
    distinct, at = np.unique(of_word * np.int64(len(coded.dictionary)) + coded.indices.to_numpy()[::2], return_inverse=True)
    lang, text = np.divmod(distinct, max(1, len(coded.dictionary)))
    return at, langs.dictionary.take(pa.array(lang)).to_pylist(), coded.dictionary.take(pa.array(text)).to_pylist(), piece[1:] == piece[:-1]


def _pair_places(langs: list[str], words: list[str], pairs: tuple[np.ndarray, np.ndarray], bits: int) -> np.ndarray:
    """The place of each word pair in the table of frequent pairs."""
    hashes = pd.util.hash_array(np.array(words, dtype=object), categorize=False) ^ mix(pd.util.hash_array(np.array(langs, dtype=object)))
    return mix(mix(hashes)[pairs[0]] + hashes[pairs[1]]) & np.uint64(bits - 1)


def count_runs(docs: DataFrame, text: str, lang: str, frequent: Broadcast | None = None) -> DataFrame:
    """``(lang, phrase, words, count)``: sorted runs of words and pairs, or with ``frequent`` pairs of phrases of three and four words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PhraseTrie()
        for batch in batches:
            for start, texts in slices(batch.column(0)):
                at, langs, words, joined = _read_words(texts, batch.column(1).slice(start, len(texts)))
                if not len(at):
                    continue
                if len(trie.words) + len(words) >= 1 << WORD_BITS:
                    yield from trie.spill()
                    trie = PhraseTrie()
                if frequent is None:
                    numbers = trie.number(langs, words)[at]
                    trie.add_words(numbers)
                    trie.add_phrases(numbers, np.flatnonzero(joined), 2)
                else:
                    table = frequent.value
                    pairs = np.flatnonzero(joined)
                    places = _pair_places(langs, words, (at[pairs], at[pairs + 1]), 8 * len(table))
                    joined[pairs] = table[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8) & 1
                    three = np.flatnonzero(joined[:-1] & joined[1:])
                    numbers = trie.number(langs, words)[at]
                    trie.add_phrases(numbers, three, 3)
                    trie.add_phrases(numbers, three[:-1][np.diff(three) == 1], 4)
                if len(trie) > TRIE_PHRASES:
                    yield from trie.spill(TRIE_PHRASES // 2)
        yield from trie.spill()

    return docs.select(text, lang).mapInArrow(count, "lang string, phrase string, words int, count bigint")


def _frequent(runs: DataFrame, least: int) -> DataFrame:
    """Merges the runs, each range of phrases in one task, and keeps what occurs often enough."""
    merged = runs.repartitionByRange("lang", "phrase").groupBy("lang", "phrase").agg(F.first("words").alias("words"), F.sum("count").alias("f"))
    return stored(merged.where(F.col("f") >= least), "phrases")


def pair_table(pairs: DataFrame) -> np.ndarray:
    """A bit for each frequent pair, in at most 16 MB. Pairs that meet by chance only let more phrases be counted."""
    bits = min(MOST_BITS, 1 << max(10, (BITS_PER_PAIR * pairs.count()).bit_length()))
    block = min(bits, 1 << 20)

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, phrases = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            words = list(chain.from_iterable(p.split(" ") for p in phrases))
            first = np.arange(0, len(words), 2)
            found = _pair_places([x for x in langs for _ in "12"], words, (first, first + 1), bits).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found // block), pa.array(found % block)], names=["block", "place"])

    def pack(key: tuple, rows: pa.Table) -> pa.Table:
        marked = np.zeros(block, dtype=bool)
        marked[rows["place"].to_numpy()] = True
        return pa.table({"block": [key[0].as_py()], "bits": [np.packbits(marked, bitorder="little").tobytes()]})

    placed = pairs.select("lang", "phrase").mapInArrow(places, "block bigint, place bigint").distinct()
    table = np.zeros(bits // 8, np.uint8)
    for row in placed.groupBy("block").applyInArrow(pack, "block bigint, bits binary").collect():
        table[row.block * block // 8 : (row.block + 1) * block // 8] = np.frombuffer(row.bits, np.uint8)
    return table


def count_phrases(docs: DataFrame, least: int = 30, text: str = "text", lang: str = "lang") -> tuple[DataFrame, DataFrame]:
    """``(lang, phrase, words, f)`` for words and phrases of two to four words that occur ``least`` times or more, and ``(lang, n)``: all words.

    A-Z count as a-z. Stops, commas, colons, semicolons, question and exclamation marks and line breaks part
    phrases, spaces and tabs part words. A null language is ``und``, a null text is empty.
    """
    spark = docs.sparkSession
    ship_package(spark)
    runs = stored(count_runs(docs, text, lang), "phrase-runs")
    short = _frequent(runs, least)
    table = spark.sparkContext.broadcast(pair_table(short.where("words = 2")))
    long = _frequent(stored(count_runs(docs, text, lang, table), "phrase-runs"), least)
    return short.unionAll(long), runs.where("words = 1").groupBy("lang").agg(F.sum("count").alias("n"))


def score_phrases(counts: DataFrame) -> DataFrame:
    """``(lang, phrase, a, l, r, score)`` for every phrase of :func:`count_phrases` with two words or more.

    A phrase is cut in two where that gives the lowest score: two million times its count ``a`` over the
    sum of the parts' counts ``l`` and ``r``, rounded down. Equal scores go to the first cut.
    """
    phrases = counts.where("words > 1").select("lang", "phrase", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = phrases.withColumn("left", F.expr("substring_index(phrase, ' ', k)")).withColumn("right", F.expr("substring(phrase, length(left) + 2)"))
    for part, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(part), F.col("f").alias(name)), ["lang", part])
    score = F.expr("cast(a as decimal(20,0)) * 2000000 div (cast(l as decimal(20,0)) + r)")
    best = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    return best.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def without_fragments(scored: DataFrame, percent: int = 80) -> DataFrame:
    """Leaves out phrases that mostly occur as part of one longer phrase: in ``percent`` of cases or more."""
    words = F.split("phrase", " ")
    longer = scored.select("lang", "a", words.alias("w")).where(F.size("w") > 2)
    spans = longer.select("*", F.explode(F.expr("sequence(2, size(w) - 1)")).alias("size")).select(
        "*", F.explode(F.expr("sequence(1, size(w) - size + 1)")).alias("start"))
    most = spans.groupBy("lang", F.expr("array_join(slice(w, start, size), ' ')").alias("phrase")).agg(F.max("a").alias("most"))
    found = scored.join(most, ["lang", "phrase"], "left")
    return found.where(F.col("most").isNull() | (100 * F.col("most") < percent * F.col("a"))).drop("most")


def collocations(docs: DataFrame, top: int = 2000, least: int = 30, text: str = "text", lang: str = "lang") -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: each language's best phrases.

    Ties go to the more frequent phrase, then to the first in byte order. ``n`` is the language's number of words. An empty table gives an empty one.
    """
    counts, totals = count_phrases(docs, least, text, lang)
    scored = stored(score_phrases(counts), "phrase-scores")
    place = lambda *group: F.row_number().over(Window.partitionBy("lang", *group).orderBy(F.desc("score"), F.desc("a"), "phrase"))
    # The best of each part first, so that the last task of a language has a bounded number of phrases to sort.
    some = without_fragments(scored).withColumn("rank", place(F.pmod(F.hash("phrase"), F.lit(RANKED_PARTS)))).where(F.col("rank") <= top)
    ranked = some.withColumn("rank", place()).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
