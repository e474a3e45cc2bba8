"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the SparkSession, the previous stage's output, and the data directory. Its result is written to
Parquet and read back, so losing an executor only reruns tasks from the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.language import fit_language_filters, filter_by_language_score
from holdfast.llm.mixing import apply_mixture, plan_mixture
from holdfast.llm.packing import pack_documents
from holdfast.llm.pii import PiiTagger, redact_pii
from holdfast.llm.queries import (
    END_OF_DOCUMENT_ID,
    MAX_HAMMING_DISTANCE,
    SEQUENCE_TOKENS,
    SHINGLE_WORDS,
)
from holdfast.llm.simhash import drop_near_duplicates
from holdfast.llm.tokens import Encoder
from holdfast.sources.scratch import new_scratch_path, repartition_across_cores
from holdfast.sources.tables import table_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Detect `lang` from the text and drop documents that have no letters or match no labelled language."""
    docs = repartition_across_cores(docs, "doc_id")
    return filter_by_language_score(docs, fit_language_filters(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs, SHINGLE_WORDS, MAX_HAMMING_DISTANCE)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`. No documents are dropped."""
    redacted_df = redact_pii(docs, PiiTagger.from_corpus(docs))
    return redacted_df.withColumn("n_chars", F.length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, preserving the token count. Copies keep their original id."""
    return apply_mixture(docs, plan_mixture(docs, Encoder().count()))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and pack the resulting chunks into sequences."""
    return pack_documents(docs, Encoder(), END_OF_DOCUMENT_ID, SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("pii", redact),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed chunks with their token ids.

    Each stage writes to a new directory named after it under `output_dir`, which defaults to shared scratch space.
    """
    base_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        stage_df = stage(spark, docs, sf_dir)
        stage_df.write.parquet(f"{base_dir}/{name}")
        docs = spark.read.schema(stage_df.schema).parquet(f"{base_dir}/{name}")
    return docs
