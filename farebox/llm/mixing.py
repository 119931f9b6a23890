"""Mixing sources to target weights, by weighted sampling without replacement.

Every document draws an exponential number from its id, divided by its quality weight
(Efraimidis and Spirakis). In the order of these draws a source's documents are
taken until their sizes fill what its target leaves after whole passes over the source.
The running sums are built in three levels of draw ranges, so that no task holds more
than a small range of one source, however large that source is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.tables import stored
from farebox.operators.joins import bounded_broadcast

WORD = r"[^\x20\x09-\x0D]+"
#: Documents in a finest range of draws, and finest ranges in a coarse one, on average.
FINE, COARSE = 100, 300
#: The quality weight of the documents with the most markup.
LEAST_WEIGHT = 0.25


def quality_weight(text: Column) -> Column:
    """From 1 for plain prose down to ``LEAST_WEIGHT`` for a text with as many markup symbols as one in ten characters."""
    symbols = F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))
    return F.coalesce(F.greatest(F.lit(LEAST_WEIGHT), 1 - 7.5 * symbols / F.greatest(F.length(text), F.lit(1))), F.lit(1.0))


def draw_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Adds ``size`` (words; 0 for a null text) and ``draw`` (zero or more, the smallest are taken first)."""
    uniform = (F.xxhash64(F.lit(seed), "doc_id") / F.lit(2.0**64) + 0.5).cast("double")
    inside = F.greatest(F.lit(1e-12), F.least(F.lit(1 - 1e-12), uniform))
    return docs.withColumns({
        "size": F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"),
        "draw": -F.ln(inside) / quality_weight(F.col("text")),
    })


def draw_range(draw: Column, n_docs: Column) -> Column:
    """The finest range that a draw falls into, in the order of the draws.

    The ranges are even for documents of the least weight. Those of weight 1 are at most four times
    as dense anywhere, so no range holds more than some four times the average, whatever the weights.
    """
    ranges = F.ceil(n_docs / FINE)
    return F.floor((1 - F.exp(-LEAST_WEIGHT * draw)) * ranges)


def source_targets(drawn: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Per source its documents, ``source_size`` and ``target`` in words.

    Sources in code-point order, null last, get the weights in turn and split ``share`` times
    the size of everything. None gets more than ``most`` times its own size; the rest goes to
    the others by weight. With the sources ordered by how soon they fill up, the level at which
    the last one stops is the largest of the levels that each one would set. The windows see
    one row for each source.
    """
    everything = Window.partitionBy()
    order = everything.orderBy(F.col("source").isNull(), F.col("source"))
    sums = drawn.groupBy("source").agg(F.count("*").alias("n_docs"), F.sum("size").alias("source_size"))
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    weighed = sums.withColumns({"weight": weight, "cap": most * F.col("source_size")})
    fill = everything.orderBy(F.col("cap") / F.col("weight"), F.col("source"))
    left = share * F.sum("source_size").over(everything) - F.sum("cap").over(fill.rowsBetween(Window.unboundedPreceding, -1))
    left = F.coalesce(left, share * F.sum("source_size").over(everything))
    level = left / F.sum("weight").over(fill.rowsBetween(0, Window.unboundedFollowing))
    return (
        weighed.withColumn("level", level)
        .withColumn("target", F.least(F.col("cap"), F.max("level").over(everything) * F.col("weight")))
        .select("source", "n_docs", "source_size", "target")
    )


def plan_mix(drawn: DataFrame, **shares) -> DataFrame:
    """Per source: size, target, whole ``passes`` over it, and the last draw taken once more.

    ``drawn`` needs ``doc_id``, ``source``, ``size`` and ``draw``, and is read twice.
    """
    targets = (
        source_targets(drawn, **shares)
        .withColumn("passes", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-12)).otherwise(0))
        .withColumn("budget", F.col("target") - F.col("passes") * F.col("source_size"))
    )
    targets = stored(targets, "mix-targets")
    # Each level's ranges are summed before the next is: documents, fine ranges, coarse ranges.
    fine = draw_range(F.col("draw"), F.col("n_docs"))
    ranged = (
        drawn.select("source", "doc_id", "size", "draw").withColumnRenamed("source", "of")
        .join(bounded_broadcast(targets), F.col("of").eqNullSafe(F.col("source"))).drop("of")
        .where(F.col("budget") > 0)
        .withColumn("fine", fine).withColumn("coarse", F.floor(F.col("fine") / COARSE))
    )
    before = lambda column, *keys: F.coalesce(F.sum("size").over(
        Window.partitionBy("source", *keys).orderBy(*column).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    fines = ranged.groupBy("source", "coarse", "fine").agg(F.sum("size").alias("size"))
    coarses = fines.groupBy("source", "coarse").agg(F.sum("size").alias("size"))
    coarses = coarses.select(F.col("source").alias("s"), F.col("coarse").alias("c"), before(["coarse"]).alias("before_coarse"))
    fines = fines.withColumn("before_fine", before(["fine"], "coarse")).join(
        coarses, F.col("s").eqNullSafe(F.col("source")) & (F.col("c") == F.col("coarse")))
    fines = fines.select("s", F.col("fine").alias("f"), (F.col("before_fine") + F.col("before_coarse")).alias("before_range"))
    placed = ranged.withColumn("before_doc", before(["draw", "doc_id"], "fine")).join(
        fines, F.col("s").eqNullSafe(F.col("source")) & (F.col("f") == F.col("fine")))
    # A document goes in when more than half of it fits, so the sum ends nearest to the budget.
    last = placed.where(F.col("before_range") + F.col("before_doc") + F.col("size") / 2 <= F.col("budget")) \
        .groupBy("source").agg(F.max("draw").alias("last_draw")).withColumnRenamed("source", "s")
    plan = targets.join(last, F.col("s").eqNullSafe(F.col("source")), "left").drop("s", "n_docs", "budget")
    return stored(plan, "mix-plan")


def take_documents(drawn: DataFrame, plan: DataFrame) -> DataFrame:
    """Adds ``source_size``, ``target``, ``copies`` and ``taken`` (words, repeats counted) to drawn documents."""
    side = bounded_broadcast(plan.withColumnRenamed("source", "of"))
    once_more = F.coalesce(F.col("draw") <= F.col("last_draw"), F.lit(False)).cast("long")
    return (
        drawn.join(side, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("copies", F.col("passes") + once_more)
        .withColumn("taken", F.col("copies") * F.col("size"))
        .drop("of", "passes", "last_draw")
    )


def mix_documents(docs: DataFrame, seed: int = 0, **shares) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, with its own columns.

    Needs ``doc_id``, ``source`` and ``text``; other columns may have any name. Null sources form
    a source of their own. Empty texts have no size and come along with their draw. Rows with one
    id share their draw and are taken or left together, and an empty table gives an empty one.
    Texts aren't shuffled: only ids, sizes and draws are.
    """
    drawn = stored(draw_documents(docs, seed).select("doc_id", "source", "size", "draw"), "mix-draws")
    whole = docs.select("doc_id", "source", "text", F.struct("*").alias("row"))
    taken = take_documents(draw_documents(whole, seed), plan_mix(drawn, **shares)).where("copies > 0")
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
