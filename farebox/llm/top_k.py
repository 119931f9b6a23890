"""Exact nearest vectors by inner product, through vector-approximation files.

Vectors lie in blocks. A block keeps a one-byte cell per component beside its vectors; the
cells bound every inner product from both sides. Exact vectors are read in the order of their
upper bounds until no unread one can reach the k-th best score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.tables import stored
from farebox.session import ship_package

#: Rows of a block and queries that meet it at once, on average.
BLOCK_ROWS, BLOCK_QUERIES = 2048, 8192
#: Exact vectors read at a time.
READ = 64


class Approximation:
    """A block's cells: 256 equal steps for each component, from its least to its largest value."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.low = vectors.min(axis=0)
        self.step = np.floor((vectors.max(axis=0) - self.low) / 256) + 1
        self.cells = ((vectors - self.low) // self.step).astype(np.uint8)

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Score of every query with every cell's lowest corner, and per query the least and most that its place in the cell adds."""
        corner = (queries * self.step) @ self.cells.T.astype(np.float64) + (queries @ self.low)[:, None]
        inside = self.step - 1
        # The margin covers rounding where scores pass 2^53.
        margin = np.abs(corner).max(axis=1, initial=0) * 1e-12
        return corner, np.minimum(queries, 0) @ inside - margin, np.maximum(queries, 0) @ inside + margin


def _scores(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers; what passes 64 bits saturates."""
    most = float((np.abs(vectors).max(axis=0, initial=0) * np.abs(query)).sum())
    if most < 2**53:
        return (vectors @ query).astype(np.int64)
    if most < 2**62:
        return vectors.astype(np.int64) @ query.astype(np.int64)
    return np.clip(vectors @ query, -(2.0**63), 2.0**63 - 1024).astype(np.int64)


def _search_block(k: int):
    """The ``k`` best rows of one block for each query of one query block."""

    def search(rows: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if rows.num_rows and queries.num_rows:
            matrix = lambda t: t["vector"].combine_chunks().flatten().to_numpy().reshape(t.num_rows, t["length"][0].as_py()).astype(np.float64)
            ids, query_ids, asked = rows["id"].to_numpy(), queries["id"].to_numpy(), matrix(queries)
            block = Approximation(matrix(rows))
            for first in range(0, len(asked), 256):
                part = asked[first : first + 256]
                for query_id, query, corner, less, more in zip(query_ids[first:], part, *block.bounds(part)):
                    order = np.flatnonzero(ids != query_id)
                    if len(order) > k:  # those that k others surely beat needn't be ordered
                        order = order[corner[order] + more >= np.partition(corner[order], -k)[-k] + less]
                    order = order[np.argsort(-corner[order], kind="stable")]
                    best_ids, best = np.zeros(0, np.int64), np.zeros(0, np.int64)
                    for at in range(0, len(order), READ):
                        if len(best) == k and corner[order[at]] + more < best[-1]:
                            break
                        read = order[at : at + READ]
                        best_ids, best = np.append(best_ids, ids[read]), np.append(best, _scores(block.vectors[read], query))
                        top = np.lexsort((best_ids, ~best))[:k]  # ~ turns the order of whole numbers round
                        best_ids, best = best_ids[top], best[top]
                    found.append((np.full(len(best), query_id), best_ids, best))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    return search


def whole_vector(vector: Column) -> Column:
    """True for a vector without null, NaN or infinite components."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def exact_top_k(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` rows with the highest scores for every row that ``is_query`` marks.

    A component x counts as floor(``scale`` * x); the score is the inner product of these whole
    numbers. Ties go to the smaller id, and no row is found for its own id. Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``; all candidates if there are fewer than ``k``.
    Rows without an id and vectors that are null or hold null or non-finite components take no
    part. Vectors meet only vectors of their own length. Of rows with one id the largest vector
    counts. Other columns are ignored, and an empty table gives an empty result.

    Rows and queries are dealt into blocks by a hash of their ids, and every query block meets
    every row block once, so equal vectors spread evenly however many there are.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    whole = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = vectors.where(F.col(key).isNotNull() & whole_vector(F.col(vector))).select(
        F.col(key).cast("long").alias("id"), whole.alias("vector"), is_query.alias("asks"))
    rows = rows.groupBy("id").agg(F.max("vector").alias("vector"), F.max("asks").alias("asks"))
    rows = stored(rows.withColumn("length", F.size("vector")), "vectors")
    n, asked = rows.agg(F.count("*"), F.count_if("asks")).first()
    row_blocks, query_blocks = max(1, -(-n // BLOCK_ROWS)), max(1, -(-asked // BLOCK_QUERIES))
    dealt = lambda blocks: F.pmod(F.xxhash64("id"), F.lit(blocks))
    each = lambda blocks: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    left = rows.select("id", "vector", "length", dealt(row_blocks).alias("r"), each(query_blocks).alias("q"))
    right = rows.where("asks").select("id", "vector", "length", each(row_blocks).alias("r"), dealt(query_blocks).alias("q"))
    keys = ("length", "r", "q")
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(_search_block(k), "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
