"""Jobs over a delivery folder: each takes a session and the folder and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from roadflow.llm import (
    benchmark_overlap,
    hard_negatives,
    nearest_vectors,
    personal_data,
    phrases,
    piece_encoding,
    quality,
    repeated_passages,
    sharding,
    similar_documents,
    text_model,
    token_shards,
    url_filter,
)
from roadflow.session import work_dir


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality."""
    return quality.score_quality(read(spark, folder, "documents"), read(spark, folder, "labels"), work_dir(spark, "quality"))


def sharding_job(spark: SparkSession, folder: str) -> DataFrame:
    """Put all documents into eight shards of near equal bytes."""
    return sharding.shard_documents(read(spark, folder, "documents"), work_dir(spark, "slot-map"))


def benchmark_job(spark: SparkSession, folder: str) -> DataFrame:
    """Find benchmark items in all documents."""
    return benchmark_overlap.benchmark_matches(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def token_shards_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token shards in training order and list the stored sequences."""
    target = work_dir(spark, "token-shards")
    token_shards.write_token_shards(read(spark, folder, "documents"), target, tokenizer_file("byte_bpe_50k.tiktoken"))
    return token_shards.shard_manifest(spark, target)


def url_filter_job(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the url of every page."""
    model = url_filter.train_url_model(url_filter.labelled_urls(spark))
    return url_filter.judge_urls(read(spark, folder, "pages"), model)


def personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Find personal data and revealing terms in every document."""
    return personal_data.personal_data_report(read(spark, folder, "documents"), work_dir(spark, "personal-data"))


def piece_encoding_job(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document with the SentencePiece vocabulary."""
    return piece_encoding.encoding_digests(read(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def nearest_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest vectors of every twentieth one."""
    return nearest_vectors.nearest_vectors(read(spark, folder, "embeddings"), "vec_id % 20 = 0", work_dir(spark, "distinct-vectors"))


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 400 bytes and more that occur anywhere else."""
    return repeated_passages.without_repeats_report(read(spark, folder, "documents"), work_dir(spark, "repeated-passages"))


def similar_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose shingle sets overlap by 80 percent or more."""
    return similar_documents.similar_components(read(spark, folder, "documents"), work_dir(spark, "similar-documents"))


def hard_negatives_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mine hard negatives for every hundredth vector; every seventh vector's label is moved on by one."""
    label = "if(vec_id % 7 = 0, (label + 1) % 10, label)"
    return hard_negatives.hard_negatives(read(spark, folder, "embeddings"), "vec_id % 100 = 0", work_dir(spark, "hard-negatives"), label)


def text_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by a model learned from six sevenths of them."""
    learns = "crc32(cast(doc_id as string)) % 7 <> 2"
    return text_model.score_texts(read(spark, folder, "documents"), learns, work_dir(spark, "text-model"))


def collocations_job(spark: SparkSession, folder: str) -> DataFrame:
    """Find each language's 2000 strongest phrases."""
    return phrases.collocations(read(spark, folder, "documents"), work_dir(spark, "phrases"))
