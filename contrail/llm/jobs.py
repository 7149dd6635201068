"""Corpus jobs over a folder of tables, each taking ``(spark, input_dir)``.

They run the operators of this package with production settings over the
whole ``documents`` or ``embeddings`` table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.alignment import align_documents
from contrail.llm.chaining import fuzzy_passages
from contrail.llm.lattice import vector_groups
from contrail.llm.line_cleaning import clean_lines
from contrail.llm.mixing import mix_sources
from contrail.llm.packing import pack_documents
from contrail.llm.personal_data import find_personal_data
from contrail.llm.pitman_yor import score_documents
from contrail.llm.quality_model import score_quality
from contrail.llm.shards import write_training_order
from contrail.llm.simhash import simhash_groups
from contrail.llm.suffixes import repeated_passages
from contrail.session import new_run_dir


def documents(spark: SparkSession, input_dir: str) -> DataFrame:
    return spark.read.parquet(f"{input_dir}/documents.parquet")


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer, the byte-level one by default, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def judge_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Text measures of each document, and whether line-first cleaning keeps it."""
    return clean_lines(documents(spark, input_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def group_near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and near-duplicate group."""
    return simhash_groups(documents(spark, input_dir))


def locate_personal_data(spark: SparkSession, input_dir: str) -> DataFrame:
    """Where each document holds e-mail and IP addresses, payment cards and phone numbers."""
    return find_personal_data(documents(spark, input_dir)).drop("redacted")


def mix_by_source(spark: SparkSession, input_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return mix_sources(documents(spark, input_dir))


def pack_sequences(spark: SparkSession, input_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 2048 tokens."""
    return pack_documents(documents(spark, input_dir), tokenizer_path())


def group_similar_vectors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each embedding's links at a cosine of 0.95 or more, and its group."""
    return vector_groups(spark.read.parquet(f"{input_dir}/embeddings.parquet"))


def score_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each document's probability under a language model learnt from four fifths of the corpus."""
    return score_documents(documents(spark, input_dir), F.crc32(F.col("doc_id").cast("string")) % 5 == 1)


def find_repeated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Passages of 50 words or more that two documents share word for word."""
    return repeated_passages(documents(spark, input_dir))


def find_fuzzy_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Passages that nearly equal one in another document."""
    return fuzzy_passages(documents(spark, input_dir))


def write_shuffled_shards(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write all documents as token shards in a keyed random order; where each sequence lies."""
    return write_training_order(documents(spark, input_dir), tokenizer_path(), new_run_dir(spark, "shards"))


def align_tokens(spark: SparkSession, input_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer line up in each document."""
    return align_documents(documents(spark, input_dir), tokenizer_path(), tokenizer_path("piece_bpe_32k.model"))


def judge_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """How likely each document is of good quality, learnt from three quarters of the labelled documents."""
    labels = spark.read.parquet(f"{input_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    return score_quality(documents(spark, input_dir), labels, F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
