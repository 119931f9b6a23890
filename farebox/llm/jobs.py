"""The text operators as jobs over a folder of tables: ``job(spark, tables_dir)``.

Jobs that need a tokenizer take the folder of tokenizer files as an argument, which
defaults to the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import (
    jaccard_join,
    licenses,
    line_dedup,
    mixing,
    packing,
    phrases,
    quality,
    sentence_pieces,
    token_store,
    top_k,
    toxicity,
    url_rules,
    whitening,
)
from farebox.llm.tables import stored
from farebox.session import new_work_path
from farebox.sources.tables import read_table


def _tokenizer(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return quality.clean_documents(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_lost_words")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the mix takes every document, and what its source was to get."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    drawn = stored(mixing.draw_documents(docs).drop("text"), "mix-draws")
    return mixing.take_documents(drawn, mixing.plan_mix(drawn)).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids."""
    docs = read_table(spark, tables_dir, "documents")
    pieces, places = packing.packed_documents(docs, _tokenizer(tokenizer_dir, "word_bpe_49k.json"))
    digests = pieces.select("piece_id", "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return digests.join(places, "piece_id").drop("piece_id")


#: The web addresses that the crawl may and may not use.
URL_RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The longest rule that fits each page's address, and its verdict."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, url_rules.rule_table(spark, URL_RULES)).select("page_id", "host", "path", "rule", "verdict")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors by inner product for every hundredth vector."""
    return top_k.exact_top_k(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def token_store_digest(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes all documents into a token store, reads it back and sums up what it holds."""
    folder = new_work_path(spark, "token-store")
    token_store.write_store(read_table(spark, tables_dir, "documents"), folder, _tokenizer(tokenizer_dir, "byte_bpe_50k.json"))
    return token_store.read_store(spark, folder).select(
        F.col("key").alias("doc_id"), "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's set size and its group of near-duplicates."""
    return jaccard_join.jaccard_components(read_table(spark, tables_dir, "documents"))


def documents_without_shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without the passages that an earlier document has."""
    return line_dedup.remove_repeated_chunks(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity score and toxic words. A quarter of the ids is held out from training."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = toxicity.train(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return toxicity.score_documents(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "spans")


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence notices in every document."""
    return licenses.find_licenses(read_table(spark, tables_dir, "documents"), licenses.template_table(spark))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector along the sixteen directions of largest variance, in steps of 1/64 and standard deviations."""
    rows = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64).cast("bigint") + 1_000_000)
    vectors = rows.where(F.col("embedding").isNotNull() & finite).select("vec_id", steps.alias("x"))
    model = whitening.fit_whitening(vectors)
    return whitening.whiten(vectors, model).select(
        "vec_id", "component", F.lit(model.n if model else 0).cast("bigint").alias("n"), F.col("deviation").cast("bigint").alias("deviation"),
        "whitened", "explained", F.lit(model.identity_error if model else 0.0).alias("identity_error"))


def sentence_piece_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's number of ids, with checksums of the ids and of the text decoded from them."""
    model = _tokenizer(tokenizer_dir, "piece_bpe_32k.model")
    encoded = sentence_pieces.encode_texts(read_table(spark, tables_dir, "documents"), model)
    return sentence_pieces.decode_ids(encoded, model).select(
        "doc_id", (F.length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def collocated_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's two thousand phrases whose words belong together most."""
    return phrases.collocations(read_table(spark, tables_dir, "documents"))
