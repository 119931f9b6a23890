"""Packing documents into training sequences: best fit, repaired where a bound shows a gap.

Documents become pieces of at most one sequence. Each partition packs its pieces by best-fit
decreasing, and dual-feasible functions tell it how few sequences could do. A partition that
needs no more than that is done but for its emptiest sequences. What the others could not fill
is dealt anew in the next round, until nothing is left to win.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.tables import stored
from farebox.llm.token_ids import encoder, slices
from farebox.session import ship_package

#: Sequences and pieces that one partition packs, on average.
PARTITION_SEQUENCES, PARTITION_PIECES = 500, 20_000
#: A sequence with more free space than this share is opened again.
SLACK = 0.01
#: Sequences that a partition opens again at most if it has as few as the bound.
EMPTIEST = 4


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's ids and an end id, cut into pieces of ``capacity`` ids; the last may be shorter.

    Returns ``piece_id`` (unique), the key, ``piece`` (from 0), ``start`` (the document's ids before
    it), ``length`` and ``ids`` (little-endian unsigned 32-bit integers). A null or empty text has
    the end id only. One pass without a shuffle.
    """
    key_type = docs.schema[key].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = TaskContext.get().partitionId() << 36
        for batch in batches:
            for first, texts in slices(batch.column(1)):
                ids, bounds = encoder(tokenizer).encode(texts)
                ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
                bounds = bounds + np.arange(len(bounds))
                counts = -(-np.diff(bounds) // capacity)
                document = np.repeat(np.arange(len(texts)), counts)
                piece = np.arange(len(document)) - np.repeat(np.cumsum(counts) - counts, counts)
                start = piece * capacity
                length = np.minimum(np.diff(bounds)[document] - start, capacity)
                ends = np.concatenate([[0], np.cumsum(length)]) * 4
                raw = pa.Array.from_buffers(pa.binary(), len(document), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(ids)])
                keys = batch.column(0).slice(first, len(texts)).take(pa.array(document))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(made + np.arange(len(document))), keys, pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), raw],
                    names=["piece_id", key, "piece", "start", "length", "ids"])
                made += len(document)

    ship_package(docs.sparkSession)
    schema = f"piece_id bigint, `{key}` {key_type}, piece int, start bigint, length bigint, ids binary"
    return docs.select(key, text).mapInArrow(cut, schema)


def least_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A proven lower bound: the best of some dual-feasible functions.

    For a threshold k, lengths over ``capacity - k`` count as a whole sequence, those under k
    as nothing and the rest as they are; each such sum is at most the number of sequences.
    """
    count = np.bincount(lengths, minlength=capacity + 1)
    units = count * np.arange(capacity + 1)
    counts, sums = np.concatenate([[0], np.cumsum(count)]), np.concatenate([[0], np.cumsum(units)])
    k = np.arange(capacity // 2 + 1)
    whole = counts[-1] - counts[capacity - k + 1]
    middle = sums[capacity - k + 1] - sums[k]
    return int((whole + -(-middle // capacity)).max())


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Best-fit decreasing: each length's sequence, and the free space of each sequence."""
    open_by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    spaces, used, free = 0, np.empty(len(lengths), np.int64), []
    order = np.argsort(-lengths, kind="stable")
    for i, length in zip(order.tolist(), lengths[order].tolist()):
        fitting = spaces >> length  # bit s: a sequence with s free ids more than needed
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = open_by_space[space].pop()
            if not open_by_space[space]:
                spaces ^= 1 << space
        else:
            space, sequence = capacity, len(free)
            free.append(0)
        space -= length
        used[i], free[sequence] = sequence, space
        if not open_by_space[space]:
            spaces |= 1 << space
        open_by_space[space].append(sequence)
    return used, np.array(free, dtype=np.int64)


def _pack_partition(capacity: int, number: int, last: bool):
    """Packs one partition; pieces of poorly filled sequences come back without a sequence unless it's the last round."""

    def pack(key: tuple, pieces: pa.Table) -> pa.Table:
        lengths = pieces["length"].to_numpy()
        used, free = best_fit(lengths, capacity)
        order = np.lexsort((pieces["piece_id"].to_numpy(), used))
        before = np.cumsum(lengths[order]) - lengths[order]
        firsts = np.flatnonzero(np.diff(used[order], prepend=-1))
        offset = np.empty(len(lengths), np.int64)
        offset[order] = before - np.repeat(before[firsts], np.diff(np.append(firsts, len(order))))
        sequence = (number << 58) + (key[0].as_py() << 28) + used
        reopened = free > SLACK * capacity
        # The certificate: with as few sequences as the bound, only the rest of the last ones can be shared with other partitions.
        if len(free) == least_sequences(lengths, capacity):
            reopened[np.argsort(-free, kind="stable")[EMPTIEST:]] = False
        again = reopened[used] & (not last)
        return pa.table({
            "piece_id": pieces["piece_id"], "length": pieces["length"],
            "sequence_id": pa.array(sequence, mask=again), "offset": pa.array(offset, mask=again),
        })

    return pack


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """A place for every piece: ``piece_id``, ``sequence_id`` and ``offset`` (gapless from 0).

    ``pieces`` needs a unique ``piece_id`` and a ``length`` from 1 to ``capacity``, and should be a
    stored table. Partitions are dealt by a hash and so are even, and each round has as many as its
    pieces need, so none outgrows a task. The last round is the one that fits in one partition, or
    the one after a round that left more than half of its partitions' work, as pieces that don't
    fit together now won't do so later. An empty table gives an empty one.
    """
    spark = pieces.sparkSession
    ship_package(spark)

    def partitions_for(some: DataFrame) -> int:
        n, total = some.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
        return max(1, -(-total // (capacity * PARTITION_SEQUENCES)), -(-n // PARTITION_PIECES))

    left = pieces.select("piece_id", "length")
    partitions = partitions_for(left)
    placed, number, last = [], 0, partitions == 1
    while True:
        group = F.pmod(F.xxhash64("piece_id", F.lit(number)), F.lit(partitions))
        packed = left.withColumn("partition", group).groupBy("partition").applyInArrow(
            _pack_partition(capacity, number, last),
            "piece_id bigint, length bigint, sequence_id bigint, offset bigint")
        packed = stored(packed, "packed")
        placed.append(packed.where("sequence_id is not null").select("piece_id", "sequence_id", "offset"))
        if last:
            break
        left, number = packed.where("sequence_id is null").select("piece_id", "length"), number + 1
        before, partitions = partitions, partitions_for(left)
        last = partitions == 1 or partitions > before // 2
    out = placed[0]
    for more in placed[1:]:
        out = out.unionAll(more)
    return out


def packed_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> tuple[DataFrame, DataFrame]:
    """The stored token pieces of all documents, and the places of :func:`pack_pieces`.

    Join them on ``piece_id``; a sequence's ids are its pieces' ids in the order of ``offset``.
    """
    pieces = stored(token_pieces(docs, tokenizer, capacity, end_id), "pieces")
    return pieces, pack_pieces(pieces, capacity)
