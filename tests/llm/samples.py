"""Small test corpora. All words and languages are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdfast.sources.scratch import create_small_dataframe

DOCUMENT_COLUMNS = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

SYLLABLES = {
    "aa": "ka lo mi nu ta re so".split(),
    "bb": "sch ung ver eit ach pf ü".split(),
    "cc": "eau que ment oi é ch aux".split(),
    "dd": "на ко ли ст ро ва ще".split(),
}

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "id key row lane shard fingerprint root node seed lanes block origin epoch part vector guess found clean "
    "measures n_words count place section score position label a.b"
).split()


def generate_text(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    """Generate random sentences from words of one to four syllables."""
    words, is_sentence_start = [], True
    for _ in range(num_words):
        word = "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        separator = rng.choice([" "] * 16 + [", ", ". ", ".\n"])
        words.append((word.capitalize() if is_sentence_start else word) + separator)
        is_sentence_start = "." in separator
    return "".join(words).rstrip()


def table(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str, num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from `rows`, filling missing trailing values with null."""
    schema = StructType.fromDDL(ddl)
    return create_small_dataframe(
        spark, [dict(zip(schema.names, row)) for row in rows], schema
    ).repartition(num_partitions)


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of documents with sequential IDs starting at 0."""
    return table(spark, enumerate(texts), "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *[
            F.lit("extra").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ],
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long texts, a duplicate row and duplicate texts."""
    rng = random.Random(1)
    duplicate_row_text = generate_text(rng, 80)
    shared_text = generate_text(rng, 70, "bb")
    return [
        (1, None, "aa", "web"),
        (2, "", "aa", "web", 0),
        (3, " \t\r\n\x0b\x0c", None, None),
        (4, "12 + 34 = 46", "bb", "web"),
        (5, duplicate_row_text, "aa", "books"),
        (5, duplicate_row_text, "aa", "books"),
        (6, shared_text, "bb", None),
        (7, shared_text, None, "web"),
        (8, generate_text(rng, 120_000, "cc"), "cc", "web"),
        (9, "x" * 30_000, None, "web"),
        (-10, "Ünï cödé \0 🙂 İ <|endoftext|>", None, "books"),
        (None, generate_text(rng, 60), "aa", "web"),
    ]
