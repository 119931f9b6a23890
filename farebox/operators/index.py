"""A gapless 0-based row index in input order, computed without a global sort.

``row_number()`` over an un-partitioned window would pull every row into one task, and
``monotonically_increasing_id()`` alone leaves gaps between partitions. Instead:

1. Tag each row with its source file, the start of its input split in that file, and
   ``monotonically_increasing_id()`` right after the scan. The rows of one split are read by
   one task, in file order.
2. Count rows per split: one small row each.
3. A running sum over the splits, ordered by file path then start, gives each split its
   offset; the index is ``offset + id - first id of the split``.

The table of splits is estimated before any job runs (splits times the mean path length
plus three longs); up to ``max_broadcast_bytes`` it is broadcast, beyond that the join
shuffles. Splits are named by file and start, not by task, so it doesn't matter how a
session deals them to tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Broadcast the segment offsets (file path and three longs per segment) up to this size.
MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def _split_of(df: DataFrame) -> tuple[Column, Column] | None:
    """File path and start of each row's input split, or ``None`` for a frame that isn't a file scan."""
    split = F.col("_metadata.file_path"), F.col("_metadata.file_block_start")
    try:
        df.select(*split).schema
    except AnalysisException:
        return None
    return split


def with_row_index(
    df: DataFrame,
    name: str = "index",
    *,
    order_by: Sequence[str] | None = None,
    split_columns: tuple[str, str] | None = None,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Prepends ``name``: the row's 0-based position, files in path order, rows in file order.

    ``df`` should come from a file scan, optionally filtered or projected, with no
    shuffle in between. The splits come from the scan's metadata, or from ``split_columns``
    (file path and split start, left out of the result) where a union hides it; a frame that
    is neither is indexed in partition order. Filtered-out rows take no position.

    With ``order_by`` the position follows those columns instead (ascending, nulls
    first): rows are range-partitioned on them and sorted within each partition, so no
    task sorts more than its range. Rows with equal keys keep their input order, which
    is also the last sort key, so a key shared by a large share of the rows is split
    over several tasks rather than sorted in one. The sorted rows are checkpointed to the
    shared folder, so counting and numbering see the same ranges.
    """
    cols = [c for c in df.columns if c not in (split_columns or ())]
    if order_by:
        keys = [F.col(f"`{c}`") for c in order_by] + [F.col("_ri_input")]
        ranged = df.select("*", F.monotonically_increasing_id().alias("_ri_input")).repartitionByRange(*keys)
        df = ranged.sortWithinPartitions(*keys).select(*[F.col(f"`{c}`") for c in cols]).checkpoint(eager=True)
        split = None
    else:
        split = tuple(F.col(f"`{c}`") for c in split_columns) if split_columns else _split_of(df)
    row_id = F.monotonically_increasing_id()
    path, start = split or (F.lit(""), F.shiftright(row_id, 33))
    tagged = df.select(
        *[F.col(f"`{c}`") for c in cols], path.alias("_ri_file"), start.alias("_ri_part"), row_id.alias("_ri_id")
    )

    segments = tagged.groupBy("_ri_file", "_ri_part").agg(
        F.count(F.lit(1)).alias("_ri_rows"), F.min("_ri_id").alias("_ri_first")
    )
    before = Window.orderBy("_ri_file", "_ri_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = segments.select(
        "_ri_file",
        "_ri_part",
        "_ri_first",
        F.coalesce(F.sum("_ri_rows").over(before), F.lit(0)).alias("_ri_offset"),
    )

    files = [] if order_by else df.inputFiles()
    segments_bound = len(files) + df.rdd.getNumPartitions()
    mean_path = sum(len(f) for f in files) / len(files) if files else 0
    estimate = segments_bound * (mean_path + 3 * 8 + 16)
    side = F.broadcast(offsets) if estimate <= max_broadcast_bytes else offsets
    joined = tagged.join(side, ["_ri_file", "_ri_part"], "inner")
    index = (F.col("_ri_offset") + F.col("_ri_id") - F.col("_ri_first")).alias(name)
    return joined.select(index, *[F.col(f"`{c}`") for c in cols])
