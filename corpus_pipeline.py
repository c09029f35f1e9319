"""From raw documents to token ids, in five stages that each store what they keep.

``STAGES`` lists the stages in order. Each takes the session, the documents that the stage
before kept and the delivery folder, and returns the documents that go on; the last one
returns token ids. Every stage accepts null and empty texts, repeated rows, empty tables
and additional columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.llm import benchmark_overlap, personal_data, piece_encoding, quality, similar_documents
from roadflow.llm.jobs import read, tokenizer_file
from roadflow.session import work_dir


def keep_good_quality(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    scored = quality.score_quality(documents, read(spark, folder, "labels"), work_dir(spark, "quality"))
    rejected = scored.where("predicted = 0").select(F.col("doc_id").alias("_rejected"))
    return documents.join(rejected, documents["doc_id"] == F.col("_rejected"), "left_anti")


def keep_one_of_similar(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    grouped = similar_documents.similar_components(documents, work_dir(spark, "similar-documents"))
    extra = grouped.where("component_id <> doc_id").select(F.col("doc_id").alias("_extra"))
    return documents.join(extra, documents["doc_id"] == F.col("_extra"), "left_anti")


def drop_benchmark_copies(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return benchmark_overlap.without_benchmark(documents, read(spark, folder, "benchmark"))


def redact_personal_data(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Replace personal data and revealing terms in the texts by their kind."""
    clean = personal_data.without_personal_data(documents, work_dir(spark, "personal-data"))
    return clean.withColumn("n_chars", F.when(F.col("text").isNotNull(), F.length("text")).cast(documents.schema["n_chars"].dataType))


def encode_pieces(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Turn the texts into token ids: doc_id and ids."""
    return piece_encoding.encode_texts(documents, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("quality", keep_good_quality),
    ("similar documents", keep_one_of_similar),
    ("benchmark", drop_benchmark_copies),
    ("personal data", redact_personal_data),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the delivery's documents; each result is stored before the next stage reads it."""
    documents = read(spark, folder, "documents")
    target = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, documents, folder).write.parquet(f"{target}/{number}")
        documents = spark.read.parquet(f"{target}/{number}")
    return documents
