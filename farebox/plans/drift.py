"""Columns of a new monthly file that are distributed unlike the month before."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions.dates import file_period
from farebox.operators.joins import nan_as_null
from farebox.plans.feeds import FeedSpec


def _value_counts(df: DataFrame, spec: FeedSpec) -> DataFrame:
    """How often each file holds each value of each number column; missing ones count as null."""
    numbers = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.LongType, T.DoubleType))]
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), nan_as_null(F.col(f"`{c}`").cast("double")).alias("value")) for c in numbers])
    rows = df.select(F.lit(spec.dataset).alias("dataset"), "src_file", F.explode(pairs).alias("p"))
    return rows.groupBy("dataset", "src_file", "p.column_name", "p.value").agg(F.count(F.lit(1)).alias("n"))


def feed_drift(feeds: Mapping[FeedSpec, DataFrame]) -> DataFrame:
    """``(dataset, src_file, column_name, missing_share, previous_missing_share, distance)`` for each file with a predecessor.

    ``distance`` is the largest difference between the shares of values up to any number x in the file and in the one before
    (the Kolmogorov-Smirnov statistic): 0 for equal distributions, 1 where no values overlap, null if either has none.
    Trips are counted by value in every task; only these counts are shuffled, sorted and compared.
    """
    counts = reduce(DataFrame.unionAll, [_value_counts(df, spec) for spec, df in feeds.items()])
    files = counts.select("dataset", "src_file").distinct()
    in_order = Window.partitionBy("dataset").orderBy(file_period("src_file"), "src_file")
    pairs = files.withColumn("next", F.lead("src_file").over(in_order))
    # Each file is compared twice: with the one before and with the one after.
    sides = counts.join(pairs, ["dataset", "src_file"]).select("dataset", "column_name", "value", "n", F.explode(F.array(
        F.struct(F.col("src_file").alias("file"), F.lit(1).alias("now")), F.struct(F.col("next").alias("file"), F.lit(0).alias("now")))).alias("s"))
    now, then = F.col("s.now") * F.col("n"), (1 - F.col("s.now")) * F.col("n")
    both = sides.where("s.file is not null").groupBy("dataset", F.col("s.file").alias("src_file"), "column_name", "value").agg(
        F.sum(now).alias("now"), F.sum(then).alias("then"))
    one = Window.partitionBy("dataset", "src_file", "column_name")
    up_to = one.orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    present = lambda c: F.when(F.col("value").isNotNull(), F.col(c)).otherwise(0)
    share = lambda c: F.try_divide(F.sum(present(c)).over(up_to), F.sum(present(c)).over(one))
    apart = both.withColumn("apart", F.when(F.col("value").isNotNull(), F.abs(share("now") - share("then"))))
    missing = lambda c: F.try_divide(F.sum(F.when(F.col("value").isNull(), F.col(c)).otherwise(0)), F.sum(c))
    return apart.groupBy("dataset", "src_file", "column_name").agg(
        missing("now").alias("missing_share"), missing("then").alias("previous_missing_share"), F.max("apart").alias("distance"),
    ).where("previous_missing_share is not null")  # the first file has nothing before it
