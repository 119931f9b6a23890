"""Removing passages that many documents share, by chunks of whole lines.

Every line is hashed once, and a chunk is a run of these hashes. A chunk begins at every line
and takes in the lines that begin within a fixed length of it, so the same passage gives the
same chunks wherever it stands. The chunks overlap; those that occur in several texts cover all
of a shared passage and nothing else. The lines behind them are compared byte by byte before
any is removed. The first document keeps the passage and the others lose its lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.tables import stored
from farebox.operators.joins import bounded_broadcast

#: Characters from which a run of lines is a passage: some 40 words.
LONG = 200


def chunks_of(text: Column) -> Column:
    """The text's lines, which are the smallest chunks; joined with line feeds they give the text back."""
    return F.split(text, "\n", -1)


def line_hash(line: Column) -> Column:
    """Names a line. Different lines with one name are told apart by their bytes later."""
    return F.xxhash64(line)


def line_chunks(docs: DataFrame) -> DataFrame:
    """The chunks of every text: ``doc_id``, ``of`` (the text's hash), ``key`` and ``place``.

    ``key`` holds the hashes of the chunk's lines, ``place`` its first line and its end (the line
    after the last). Chunks that grow forwards leave out short lines after a passage's last long
    one; chunks that grow backwards have these, and are left out where a forward one equals them.
    A chunk has at most ``LONG`` lines, however long a line is.
    """
    hashed = F.transform(chunks_of(F.col("text")), lambda line: F.struct(line_hash(line).alias("hash"), F.length(line).alias("n")))
    # An outer explode, as Spark would hash the lines a second time to filter for an inner one.
    lines = docs.where("doc_id is not null").select("doc_id", F.xxhash64("text").alias("of"), F.posexplode_outer(hashed).alias("line", "found"))
    lines = lines.where("line is not null").select("doc_id", "of", "line", "found.hash", "found.n")
    lines = lines.repartition("doc_id", "of").dropDuplicates(["doc_id", "of", "line"])  # repeated rows count once

    text = Window.partitionBy("doc_id", "of")
    placed = lines.withColumn("end", F.sum(F.col("n") + 1).over(text.orderBy("line").rowsBetween(Window.unboundedPreceding, 0)))
    placed = placed.withColumn("start", F.col("end") - F.col("n") - 1)
    ahead, back = text.orderBy("start").rangeBetween(0, LONG - 1), text.orderBy("end").rangeBetween(1 - LONG, 0)
    chunks = placed.select(
        "doc_id", "of", "line", "start", "end",
        F.collect_list("hash").over(ahead).alias("ahead"), F.max("end").over(ahead).alias("ahead_end"),
        F.collect_list("hash").over(back).alias("back"), F.min("start").over(back).alias("back_start"))
    place = lambda first, end: F.struct(first.cast("int").alias("first"), end.cast("int").alias("end"))
    forwards = F.when(F.col("ahead_end") - F.col("start") > LONG, F.struct(
        F.col("ahead").alias("key"), place(F.col("line"), F.col("line") + F.size("ahead")).alias("place")))
    backwards = F.when(F.col("start") - F.col("back_start") >= LONG, F.struct(
        F.col("back").alias("key"), place(F.col("line") + 1 - F.size("back"), F.col("line") + 1).alias("place")))
    both = chunks.select("doc_id", "of", F.explode(F.array(forwards, backwards)).alias("chunk"))
    return both.where("chunk is not null").select("doc_id", "of", "chunk.key", "chunk.place")


def _pairs(places: Column, first: Column, last: Column) -> tuple[Column, Column]:
    """The places with one more before them, and with one more after them."""
    edge = lambda at: F.array(F.struct(at.cast("int").alias("first"), at.cast("int").alias("end")))
    return F.concat(edge(first), places), F.concat(places, edge(last))


def _lines_at(text: Column, runs: Column) -> Column:
    """The text's lines in runs of ``first`` and ``end``. One split serves all, as a lambda's variable is computed once."""
    return F.transform(F.array(chunks_of(text)), lambda lines: F.flatten(F.transform(
        runs, lambda r: F.slice(lines, r["first"] + 1, r["end"] - r["first"]))))[0]


def _without(text: Column, lost: Column) -> Column:
    """The text without the lines of ``lost``, whose places are in order; the steps are linear in both."""
    before, after = _pairs(lost, F.lit(0), F.size(chunks_of(text)))
    gaps = F.zip_with(before, after, lambda b, a: F.struct(b["end"].alias("first"), a["first"].alias("end")))
    return F.array_join(_lines_at(text, F.filter(gaps, lambda g: g["end"] > g["first"])), "\n")


def _covered(places: Column) -> Column:
    """Places in order, cut so that none overlaps the one before."""
    before, _ = _pairs(places, F.lit(0), F.lit(0))
    return F.zip_with(F.slice(before, 1, F.size(places)), places, lambda b, p: F.struct(F.greatest(b["end"], p["first"]).alias("first"), p["end"].alias("end")))


def _named_lines(rows: DataFrame, places: str) -> DataFrame:
    """Name and text of the lines at some places of each row."""
    lines = rows.where(F.col(places).isNotNull()).select("doc_id", "of", F.explode(_lines_at(F.col("text"), _covered(F.col(places)))).alias("line"))
    return lines.select("doc_id", "of", line_hash(F.col("line")).alias("hash"), "line")


def _keep_doubtful(rows: DataFrame, doubtful: DataFrame) -> DataFrame:
    """Takes chunks out of ``lost`` that have a line whose name is among ``doubtful``."""
    found = _named_lines(rows, "lost").join(bounded_broadcast(doubtful), "hash").groupBy(F.col("doc_id").alias("found_id"), F.col("of").alias("found_of"))
    rows = rows.join(found.agg(F.collect_set("hash").alias("names")), (F.col("doc_id") == F.col("found_id")) & (F.col("of") == F.col("found_of")), "left")
    sure = lambda place: ~F.exists(_lines_at(F.col("text"), F.array(place)), lambda line: F.array_contains("names", line_hash(line)))
    return rows.withColumn("lost", F.when(F.col("names").isNull(), F.col("lost")).otherwise(F.filter("lost", sure)))


def remove_repeated_chunks(docs: DataFrame) -> DataFrame:
    """The documents without passages that an earlier one has, and ``removed_chars``.

    Needs ``doc_id`` and ``text``; other columns may have any name, except that one named
    ``removed_chars`` is replaced. A passage is a run of whole lines with at least ``LONG``
    characters. It stays in the smallest ``doc_id`` that has it, and in documents whose whole text
    equals that one's; other documents lose it, also if little or nothing of them is left. Equal
    texts so stay equal, for near-duplicate removal to find. Repeats within one document are no
    matter of this step. Chunks with a line whose hash also stands for other bytes stay. Null and
    empty texts and rows without an id pass unchanged, repeated rows are treated alike, and an
    empty table gives an empty one. A line may have any length.

    Grouping first combines equal chunks within each task, so a passage in a third of all
    documents arrives as one row per task.
    """
    chunks = stored(line_chunks(docs), "chunks")
    repeated = chunks.groupBy("key").agg(
        F.min("doc_id").alias("first_id"), F.min_by("of", "doc_id").alias("first_of"), F.min("of").alias("least"), F.max("of").alias("most"))
    shared = chunks.join(repeated.where("least < most").drop("least", "most"), "key").withColumn("goes", F.expr("doc_id > first_id and of != first_of"))
    shared = shared.where("goes or (doc_id = first_id and of = first_of)").groupBy(F.col("doc_id").alias("shared_id"), F.col("of").alias("shared_of")).agg(
        F.array_sort(F.collect_set("place")).alias("places"),
        F.array_sort(F.collect_set(F.when(F.col("goes"), F.col("place")))).alias("lost"))

    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text", "removed_chars")]
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("of"), F.struct(F.lit(0), *others).alias("row"))
    rows = stored(rows.join(shared, (F.col("doc_id") == F.col("shared_id")) & (F.col("of") == F.col("shared_of")), "left").drop("shared_id", "shared_of"), "shared-passages")

    # Equal lines first combine within each task, so a common one arrives as one row per task.
    bytes_of = _named_lines(rows, "places").groupBy("hash").agg(F.min("line").alias("least"), F.max("line").alias("most"))
    doubtful = stored(bytes_of.where("least != most").select("hash"), "doubtful-lines")
    if not doubtful.isEmpty():
        rows = _keep_doubtful(rows, doubtful)

    cleaned = rows.withColumn("cleaned", F.when(F.size("lost") > 0, _without(F.col("text"), F.col("lost"))).otherwise(F.col("text")))
    order = [F.col("cleaned").alias("text") if c == "text" else F.col("doc_id") if c == "doc_id" else F.col(f"row.`{c}`") for c in docs.columns if c != "removed_chars"]
    return cleaned.select(*order, F.coalesce(F.length("text") - F.length("cleaned"), F.lit(0)).cast("long").alias("removed_chars"))
