"""The operators of this package, each applied to its whole table.

Every function takes ``(spark, folder)``, where ``folder`` holds the tables as
Parquet, and returns a DataFrame. Tokenizer files are looked up in the folder that
``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm import (
    boilerplate,
    exact_dedup,
    filter_audit,
    language,
    neighbour_graph,
    packing,
    quality,
    repeated_passages,
    sentencepiece_bpe,
    sharding,
    simhash,
    toxicity,
)
from lendscope.llm.sampling import remainder
from lendscope.llm.shipping import ship_library
from lendscope.session import checkpoint_root


#: Rows handed to a Python worker at a time: whole texts are long.
BATCH_ROWS = 1000


def prepare(spark: SparkSession) -> None:
    """Make checkpoints and this library's functions work in a session, in bounded memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    checkpoint_root(spark)
    ship_library(spark)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    prepare(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is of good quality, learnt from two thirds of the labels."""
    documents = table(spark, folder, "documents")
    held_out = remainder("doc_id", 3) == 1
    model = quality.fit(documents, table(spark, folder, "labels").where(~held_out))
    return documents.select(
        "doc_id", held_out.alias("held_out"), quality.quality_score(F.col("text"), model).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learnt from four fifths of the rows."""
    documents = table(spark, folder, "documents")
    held_out = remainder("doc_id", 5) == 0
    model = language.fit(documents, documents.where(~held_out))
    return documents.select(
        "doc_id", held_out.alias("held_out"),
        language.predicted_language(F.col("text"), model).alias("found")
    ).select("doc_id", "held_out", "found.*")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is toxic, with the examples that speak for it.

    Learnt from four fifths of the labels.
    """
    documents = table(spark, folder, "documents")
    held_out = remainder("doc_id", 5) == 0
    model = toxicity.fit(documents, table(spark, folder, "labels").where(~held_out))
    return documents.select(
        "doc_id", held_out.alias("held_out"),
        toxicity.toxicity_score(F.col("text"), model).alias("found")
    ).select("doc_id", "held_out", "found.score",
             (F.col("found.score") >= 0.5).cast("int").alias("predicted"), "found.examples")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of each document."""
    documents = table(spark, folder, "documents")
    digest = sentencepiece_bpe.token_digest(
        F.col("text"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return documents.select("doc_id", digest.alias("tokens")).select("doc_id", "tokens.*")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of at most 1024 tokens; one row with a digest of its ids for each piece."""
    pieces = packing.pack_documents(table(spark, folder, "documents"),
                                    tokenizer_file("byte_bpe_50k.json"), capacity=1024)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents on 16 shards whose row counts are at most one apart."""
    documents = table(spark, folder, "documents")
    text = F.coalesce("text", F.lit(""))
    sized = documents.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                             F.crc32(text).alias("text_crc32"))
    return sharding.assign_shards(sized, shards=16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For each document the row that stays of those with the same text."""
    return exact_dedup.find_copies(table(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near copies of each document."""
    return simhash.near_groups(table(spark, folder, "documents"), shingle=4, distance=4)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    vectors = table(spark, folder, "embeddings")
    return neighbour_graph.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), count=20)


def pages_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Text of each web page without the lines that its site repeats."""
    return boilerplate.drop_boilerplate(table(spark, folder, "pages"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five text filters removes from each source, in every order of the filters."""
    judged, filters = filter_audit.text_filters(table(spark, folder, "documents"))
    labels = table(spark, folder, "labels").groupBy("doc_id").agg(
        F.max("quality").alias("good"), F.max("toxic").alias("toxic"))
    return filter_audit.audit(judged.join(labels, "doc_id", "left"), filters, "source")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's words, those removed as repeated passages, and a digest of the rest."""
    kept = repeated_passages.drop_repeated_passages(table(spark, folder, "documents"), width=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
