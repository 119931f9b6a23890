"""Token ids on disk, with constant-time access by document key.

A store is a folder of shards in ascending key order. ``<shard>.ids`` holds nothing but the
ids, one document after the other, as little-endian unsigned integers of 16 bits, or of 32 if the
vocabulary needs them; trainers can map it into memory. ``<shard>.idx`` is an Arrow file of small tables:

* ``levels``: bit arrays of a minimal perfect hash function over the shard's distinct keys,
* ``slots``: per hash value a 32-bit fingerprint of the key and its first document's place,
* ``documents``: per document its key and where its ids end,
* ``format``: the bytes of an id.

``manifest`` is a Parquet folder with one row per shard: its files, first and last key,
documents, ids, and the number of ids before it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm.token_ids import encoder, slices
from farebox.llm.words import mix
from farebox.session import ship_package
from farebox.sources.fetch import filesystem_path

#: Bits of a level for each key that it has to place.
BITS_PER_KEY = 2
MANIFEST = "shard string, first_key bigint, last_key bigint, documents bigint, ids bigint"


class PerfectHash:
    """A minimal perfect hash function: distinct 64-bit keys to 0, 1, 2, ... without gaps.

    Each level has a bit for every place that exactly one key takes; keys that collide go on to
    the next level. A key's value is the number of set bits before its own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        counts = [0, *np.cumsum([int(bits.sum()) for bits in levels])]
        self.ranks = [np.cumsum(bits) - bits + before for bits, before in zip(levels, counts)]

    @staticmethod
    def place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys.astype(np.int64).view(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            size = max(8, BITS_PER_KEY * len(keys))
            at = cls.place(keys, len(levels), size)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(alone)
            keys = keys[~alone[at]]
        return cls(levels)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Each key's value; -1 for some keys that it wasn't built from, any value for others."""
        found, left = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, (bits, ranks) in enumerate(zip(self.levels, self.ranks)):
            at = self.place(keys[left], level, len(bits))
            hit = bits[at]
            found[left[hit]] = ranks[at[hit]]
            left = left[~hit]
        return found


def fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mix(keys.astype(np.int64).view(np.uint64) ^ np.uint64(0xA5A5A5A5A5A5A5A5)) >> np.uint64(32)).astype(np.uint32)


def _index(keys: np.ndarray, lengths: np.ndarray, width: int) -> bytes:
    distinct, firsts = np.unique(keys, return_index=True)
    function = PerfectHash.build(distinct)
    value = function(distinct)
    marks, places = np.zeros(len(distinct), np.uint32), np.zeros(len(distinct), np.int64)
    marks[value], places[value] = fingerprints(distinct), firsts
    parts = {
        "levels": pa.table({"size": pa.array([len(b) for b in function.levels], pa.int64()),
                            "bits": pa.array([np.packbits(b).tobytes() for b in function.levels], pa.binary())}),
        "slots": pa.table({"fingerprint": marks, "place": places}),
        "documents": pa.table({"key": keys, "end": np.cumsum(lengths)}),
        "format": pa.table({"width": [width]}),
    }
    sink = pa.BufferOutputStream()
    blobs = pa.table({name: pa.array([_ipc(part)], pa.large_binary()) for name, part in parts.items()})
    sink.write(_ipc(blobs))
    return sink.getvalue().to_pybytes()


def _ipc(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


class Shard:
    """One shard open for reading."""

    def __init__(self, path: str):
        fs, inner = filesystem_path(path)
        with fs.open_input_stream(f"{inner}.idx") as f:
            blobs = pa.ipc.open_file(pa.BufferReader(f.read())).read_all()
        parts = {name: pa.ipc.open_file(pa.BufferReader(blobs[name][0].as_buffer())).read_all() for name in blobs.column_names}
        levels = zip(parts["levels"]["size"].to_pylist(), parts["levels"]["bits"].to_pylist())
        self.function = PerfectHash([np.unpackbits(np.frombuffer(b, np.uint8), count=n).astype(bool) for n, b in levels])
        self.marks, self.places = parts["slots"]["fingerprint"].to_numpy(), parts["slots"]["place"].to_numpy()
        self.keys, self.ends = parts["documents"]["key"].to_numpy(), parts["documents"]["end"].to_numpy()
        self.width = parts["format"]["width"][0].as_py()
        self.file = fs.open_input_file(f"{inner}.ids")

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key's first document, -1 if the fingerprint shows that the shard lacks it."""
        value = self.function(keys)
        known = value >= 0
        known[known] = self.marks[value[known]] == fingerprints(keys[known])
        return np.where(known, self.places[np.where(known, value, 0)] if len(self.places) else -1, -1)

    def span(self, place: int) -> tuple[int, int]:
        return (int(self.ends[place - 1]) if place else 0), int(self.ends[place])

    def ids(self, place: int) -> np.ndarray:
        start, end = self.span(place)
        return np.frombuffer(self.file.read_at(self.width * (end - start), self.width * start), f"<u{self.width}").astype("<u4")


def write_store(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 2, key: str = "doc_id", text: str = "text") -> None:
    """Encodes whole texts, adds ``end_id`` to each and writes the store into a new ``folder``.

    Documents are range-partitioned by key, so each task writes one shard of neighbouring keys.
    Null texts count as empty; rows without a key are left out; rows that share a key stay
    side by side, and the index leads to the first. Other columns are ignored. Shards have names
    that no other attempt uses, and the manifest lists only those of tasks that succeeded, so a
    task that runs again does no harm.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = uuid.uuid4().hex
        fs, inner = filesystem_path(f"{folder.rstrip('/')}/{name}")
        keys, lengths, out = [], [], None
        width = 2 if max(encoder(tokenizer).tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        for batch in batches:
            for first, texts in slices(batch.column(1)):
                if out is None:
                    fs.create_dir(inner.rsplit("/", 1)[0], recursive=True)
                    out = fs.open_output_stream(f"{inner}.ids")
                ids, bounds = encoder(tokenizer).encode(texts)
                out.write(np.insert(ids, bounds[1:], end_id).astype(f"<u{width}").tobytes())
                keys.append(batch.column(0).slice(first, len(texts)).to_numpy())
                lengths.append(np.diff(bounds) + 1)
        if out is None:
            return
        out.close()
        all_keys, all_lengths = np.concatenate(keys), np.concatenate(lengths)
        with fs.open_output_stream(f"{inner}.idx") as index:
            index.write(_index(all_keys, all_lengths, width))
        yield pa.RecordBatch.from_pydict({
            "shard": [name], "first_key": [int(all_keys[0])], "last_key": [int(all_keys[-1])],
            "documents": [len(all_keys)], "ids": [int(all_lengths.sum())]})

    ship_package(docs.sparkSession)
    rows = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange("key").sortWithinPartitions("key")
    ordered.mapInArrow(write, MANIFEST).write.parquet(f"{folder.rstrip('/')}/manifest")


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest with ``before``, the number of ids in all earlier shards (one row per shard)."""
    rows = spark.read.schema(MANIFEST).parquet(f"{folder.rstrip('/')}/manifest")
    earlier = Window.partitionBy().orderBy("first_key", "last_key", "shard").rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumn("before", F.coalesce(F.sum("ids").over(earlier), F.lit(0)))


def read_store(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a store: ``key``, ``start`` (ids of all documents before it) and ``ids`` (as little-endian unsigned 32-bit integers).

    Each key is looked up through the index; only documents that repeat a key are read by place.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, before in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                shard = Shard(f"{folder.rstrip('/')}/{name}")
                place = shard.find(shard.keys)
                repeats = np.flatnonzero(np.diff(shard.keys, prepend=shard.keys[0] - 1) == 0)
                place[repeats] = repeats
                for first in range(0, len(place), 1000):
                    part = place[first : first + 1000].tolist()
                    yield pa.RecordBatch.from_pydict({
                        "key": shard.keys[first : first + 1000], "start": [before + shard.span(p)[0] for p in part],
                        "ids": pa.array([shard.ids(p).tobytes() for p in part], pa.binary())})

    ship_package(spark)
    listed = shards(spark, folder).select("shard", "before")
    count = max(1, spark.read.parquet(f"{folder.rstrip('/')}/manifest").count())
    return listed.repartition(count, "shard").mapInArrow(read, "key bigint, start bigint, ids binary")


def lookup(spark: SparkSession, folder: str, keys: list[int]) -> dict[int, np.ndarray]:
    """The ids of a few documents by key; keys that the store lacks are left out."""
    found, listed = {}, shards(spark, folder)
    for key in keys:
        for row in listed.where(F.lit(key).between(F.col("first_key"), F.col("last_key"))).orderBy("before").collect():
            shard = opened(f"{folder.rstrip('/')}/{row.shard}")
            place = int(shard.find(np.array([key]))[0])
            if place >= 0 and key not in found:
                found[key] = shard.ids(place)
    return found


@lru_cache(maxsize=64)
def opened(path: str) -> Shard:
    return Shard(path)
