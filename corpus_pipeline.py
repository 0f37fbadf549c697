"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and returns what it keeps of ``docs``, with
the same columns; the last returns the packed pieces with their token ids. ``sf_dir`` holds the
tables as Parquet; the classifiers learn from its ``labels``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm import exact_dedup, packing, quality, simhash, toxicity
from lendscope.llm.queries import prepare, table, tokenizer_file
from lendscope.llm.sampling import remainder
from lendscope.session import run_folder


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are rather bad than good."""
    labels = table(spark, sf_dir, "labels").where(remainder("doc_id", 3) != 1)
    model = quality.fit(docs, labels)
    return docs.where(quality.quality_score(F.col("text"), model) >= 0.5)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are rather toxic than not."""
    labels = table(spark, sf_dir, "labels").where(remainder("doc_id", 5) != 0)
    model = toxicity.fit(docs, labels)
    return docs.where(toxicity.toxicity_score(F.col("text"), model)["score"] < 0.5)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of equal texts, keep the one with the largest doc_id."""
    prepare(spark)
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies, keep the one with the smallest doc_id."""
    prepare(spark)
    return simhash.drop_near_copies(docs, shingle=4, distance=4)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents into sequences of at most 1024 tokens."""
    prepare(spark)
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), capacity=1024)


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each to the stored result of the one before."""
    docs = table(spark, sf_dir, "documents")
    folder = run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
