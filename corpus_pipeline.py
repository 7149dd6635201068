"""From raw documents to packed training sequences.

``STAGES`` names the steps in order.  Each takes ``(spark, docs, input_dir)``
and works on all documents that the step before it kept; every step but the
last returns the columns of ``documents``.  ``run`` writes each step's result
to the shared work folder and reads it back for the next one.  Null and empty
texts go in the first step; an empty table passes every step and stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.jobs import documents, tokenizer_path
from contrail.llm.line_cleaning import clean_lines
from contrail.llm.mixing import mix_sources
from contrail.llm.packing import pack_documents
from contrail.llm.personal_data import redacted_documents
from contrail.llm.shared import store
from contrail.llm.simhash import simhash_groups


def clean(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Drop low-quality documents, and failing lines from the others."""
    kept = clean_lines(docs).filter("kept")
    return kept.withColumns({"text": F.col("clean_text"), "n_chars": F.length("clean_text").cast("long")}).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.  Rows that repeat its id stay too."""
    first = simhash_groups(docs).filter("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").select(docs.columns)


def redact(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Replace personal data in the texts."""
    return redacted_documents(docs)


def mix(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Drop or repeat documents so that the sources reach their target weights."""
    copies = mix_sources(docs).groupBy("doc_id").agg(F.max("copies").alias("copies")).filter("copies > 0")
    return docs.join(copies, "doc_id").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Lay the documents out in training sequences."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("clean lines", clean),
    ("drop near-duplicates", drop_near_duplicates),
    ("redact personal data", redact),
    ("mix sources", mix),
    ("pack sequences", pack),
]


def run(spark: SparkSession, input_dir: str) -> DataFrame:
    docs = documents(spark, input_dir)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, input_dir), name.replace(" ", "-"))
    return docs
