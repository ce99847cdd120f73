"""A corpus made ready for training: filtered, deduplicated, decontaminated and packed.

Each stage is a function of (spark, docs, folder) that works on all documents the stage before it
kept.  All stages but the last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellthrough.llm import contamination, packing, quality, repeats, simhash
from sellthrough.llm.arrays import staged
from sellthrough.llm.queries import tokenizer_file

SEQUENCE_TOKENS = 4096


def reject_poor_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules, learned from the labelled ones, do not reject."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    return quality.keep_good(docs, labels)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose SimHashes lead to each other in steps of up to 3 bits."""
    return simhash.keep_one_of_each(docs, shingle=3, distance=3)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any passage of 200 bytes or more that an earlier place has already."""
    return repeats.cut_repeats(docs).withColumn("n_chars", F.length("text").cast("long"))


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark passage, copied or reworded."""
    return contamination.without_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of all documents, placed in as few training sequences as possible."""
    pieces = packing.token_pieces(docs, tokenizer_file("word_bpe_49k.json"), SEQUENCE_TOKENS)
    # Written first: in one task with the packing, a second Python worker would come to hold a tokenizer too.
    return packing.pack(staged(pieces, "token-pieces"), SEQUENCE_TOKENS)


STAGES = [
    ("quality classifier", reject_poor_texts),
    ("SimHash near-dedup", drop_near_copies),
    ("suffix-array dedup", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_copies),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in order over the documents of ``folder``; each result is written and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.lower().replace(" ", "-"))
    return docs
