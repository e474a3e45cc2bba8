"""Predefined jobs. Each applies one operator, with production settings, to a full table in a data directory."""

from __future__ import annotations

import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.arrays import sizes_to_offsets
from holdfast.llm.chat import digest_conversations, format_conversations
from holdfast.llm.chat_grammar import ChatTemplate
from holdfast.llm.extraction import extract_main_text
from holdfast.llm.language import fit_language_filters, identify_languages
from holdfast.llm.mixing import plan_mixture
from holdfast.llm.neighbours import PartitionIndex
from holdfast.llm.packing import pack_documents
from holdfast.llm.pii import PiiTagger, detect_pii
from holdfast.llm.pii_patterns import PATTERN_KINDS
from holdfast.llm.pii_tokens import LABELS
from holdfast.llm.quality import score_quality
from holdfast.llm.simhash import near_duplicate_groups
from holdfast.llm.suffixes import remove_repeated_passages
from holdfast.llm.tokens import Encoder
from holdfast.sources.scratch import repartition_across_cores
from holdfast.sources.tables import table_path

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 1
N_NEIGHBOURS = 20
QUERY_STRIDE = 20
HOLDOUT_STRIDE = 5


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count per pattern, a hash of those matches, and all spans as `kind:start:end`."""
    docs = _read_documents(spark, data_dir)
    detections = detect_pii(
        repartition_across_cores(docs, "doc_id"), PiiTagger.from_corpus(docs)
    )

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter("pattern_spans", lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return detections.select(
        "doc_id",
        *map(count_matches, PATTERN_KINDS),
        F.sha2(_format_spans(F.col("pattern_spans")), 256).alias("base_sha256"),
        _format_spans(F.concat("pattern_spans", "model_spans")).alias("spans"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest ID in its near-duplicate group."""
    groups = near_duplicate_groups(
        repartition_across_cores(_read_documents(spark, data_dir), "doc_id"),
        SHINGLE_WORDS,
        MAX_HAMMING_DISTANCE,
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sampling plan for a mixture with near-uniform source weights and as many tokens as the corpus."""
    return plan_mixture(
        repartition_across_cores(_read_documents(spark, data_dir), "doc_id"),
        Encoder().count(),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every 20th embedding, excluding self-matches."""
    embeddings = spark.read.parquet(table_path(data_dir, "embeddings"))
    neighbours = PartitionIndex.build(embeddings).search(
        embeddings.where(F.col("vec_id") % QUERY_STRIDE == 0), N_NEIGHBOURS
    )
    return neighbours.withColumnRenamed("neighbour_id", "vec_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, using filters fitted without the 20% marked `held_out`."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % HOLDOUT_STRIDE == 0
    docs = repartition_across_cores(
        _read_documents(spark, data_dir), "doc_id"
    ).withColumn("held_out", is_held_out)
    filters = fit_language_filters(docs.where("NOT held_out"))
    return identify_languages(docs, filters).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences and a checksum of its token IDs."""
    docs = repartition_across_cores(_read_documents(spark, data_dir), "doc_id")
    chunks = pack_documents(docs, Encoder(), END_OF_DOCUMENT_ID, SEQUENCE_TOKENS)
    checksum = F.arrow_udf(_checksums, "bigint")("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic text metrics, its quality probability, and whether it passes the filter."""
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    scored = score_quality(
        repartition_across_cores(_read_documents(spark, data_dir), "doc_id")
    )
    return scored.select(
        "doc_id", *measures, "base_failed", "kept", "quality_probability"
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Return digests of each conversation's turns and loss mask, parsed back from its ChatML rendering."""
    template = ChatTemplate()
    return digest_conversations(format_conversations(turns, template), template)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length."""
    pages = extract_main_text(
        repartition_across_cores(
            spark.read.parquet(table_path(data_dir, "pages")), "page_id"
        )
    )
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 50 or more words, keeping the first occurrence, and report the removed spans."""
    return remove_repeated_passages(_read_documents(spark, data_dir))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def _format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string, ordered by kind and then start."""
    kinds = F.lit(list(LABELS))
    ranked = F.transform(
        spans,
        lambda span: F.struct(F.array_position(kinds, span.kind), span.alias("span")),
    )
    sorted_spans = F.array_sort(ranked)["span"]
    return F.array_join(
        F.transform(
            sorted_spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def _checksums(ids: pa.Array) -> pa.Array:
    values = ids.flatten().to_numpy().astype("<u4")
    offsets = sizes_to_offsets(ids.value_lengths().to_numpy())
    return pa.array(
        [zlib.crc32(values[start:end]) for start, end in pairwise(offsets)], pa.int64()
    )
