"""The corpus operators applied to the tables of a folder, one function for each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellthrough.llm import alignment, backoff, close_vectors, contamination, digests, html_text, langid, packing, quality, repeats, simhash, token_files
from sellthrough.llm.arrays import staged


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash and the smallest document id that near copies lead to."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of 4096 tokens: the place and checksum of each piece."""
    pieces = packing.token_pieces(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), 4096)
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32"))
    return packing.pack(digests, 4096)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality score; a fifth of the documents, by checksum, lends no labels."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    statistics = staged(quality.with_statistics(_table(spark, folder, "documents").select("doc_id", "text")).drop("text"), "text-statistics")
    labels = _table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label")).where(~held_out)
    score = quality.fit_score(quality.labelled_statistics(statistics, labels))
    return statistics.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int"))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language; a third of the documents, by checksum, is not learned from."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    docs = _table(spark, folder, "documents")
    trees = langid.train(docs.where(~held_out))
    return langid.predict(docs, trees).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    return html_text.main_texts(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def digest_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """How well each document's digest recognises a half-edited copy and tells the next document apart."""
    found = digests.edited_likeness(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_chars", F.sha2("edited_text", 256).alias("edited_sha256"), "fingerprint",
                        "edited_fingerprint", "near_edited", "near_next")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How well the corpus's own bigram model predicts each document."""
    return backoff.document_scores(_table(spark, folder, "documents"))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without any 200-byte string that occurs twice."""
    found = repeats.without_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.col("_bytes").alias("n_bytes"), F.col("_removed").alias("n_removed"),
                        F.col("_spans").alias("n_spans"), F.sha2("_kept", 256).alias("kept_sha256"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Which benchmark passages occur in which documents."""
    return contamination.contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's number of near duplicates, and the smallest id that they lead to."""
    found = close_vectors.near_duplicate_vectors(_table(spark, folder, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary overlap in each document."""
    return alignment.aligned_documents(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"),
                                       tokenizer_file("piece_bpe_32k.model"))
