"""Writing counted rows out again, so that a row repeated any number of times never gathers in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Copies of one row that a task writes at once; more of them are dealt to several tasks.
COPIES_AT_ONCE = 10_000


def each_copy(counted: DataFrame, copies: str, number: str) -> DataFrame:
    """Every row as many times as its column ``copies`` says, which gives way to ``number``, from 1 on."""
    one, most = F.lit(1).cast("bigint"), F.lit(COPIES_AT_ONCE).cast("bigint")
    few = counted.where(F.col(copies) <= most).withColumn("_from", one)
    many = counted.where(F.col(copies) > most).withColumn("_from", F.explode(F.sequence(one, F.col(copies), most)))
    many = many.repartition(*[F.col(f"`{c}`") for c in many.columns])
    last = F.least(F.col(copies), F.col("_from") + most - 1)
    return few.unionAll(many).withColumn(number, F.explode(F.sequence("_from", last))).drop("_from", copies)
