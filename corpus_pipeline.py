"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame, which is written as
Parquet and read again as the next one's ``docs``. All but the last return the columns of
``documents``. ``run`` applies them to the table ``documents`` of a folder of tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.jaccard_join import jaccard_components
from farebox.llm.line_dedup import remove_repeated_chunks
from farebox.llm.mixing import mix_documents
from farebox.llm.packing import packed_documents
from farebox.llm.quality import clean_documents
from farebox.llm.tables import stored
from farebox.sources.tables import read_table


def _as_documents(docs: DataFrame, like: DataFrame) -> DataFrame:
    """The columns of ``like``, with the character count of the text as it is now."""
    if "n_chars" in like.columns:
        docs = docs.withColumn("n_chars", F.length("text").cast("long"))
    return docs.select(like.columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes failing lines out and drops rejected documents."""
    return _as_documents(clean_documents(docs).where("kept"), docs)


def remove_shared_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves each passage that several documents share in the first of them."""
    return _as_documents(remove_repeated_chunks(docs), docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near-duplicates.

    Rows without an id stay. Of rows that share an id, each different text stays or goes with that id.
    """
    firsts = jaccard_components(docs.where("doc_id is not null")).where("doc_id = component_id").select("doc_id")
    one_each = docs.join(firsts, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return one_each.unionAll(docs.where("doc_id is null"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats, keeps or leaves out documents so that sources come near their target sizes."""
    return mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in training sequences: one row per piece of a document, with its sequence and place there."""
    pieces, places = packed_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pieces.join(places, "piece_id").select("sequence_id", "offset", "doc_id", "piece", "start", "length", "ids")


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_shared_passages),
    ("near_duplicates", keep_one_of_each_group),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in turn over the documents of a folder of tables."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
