"""Conversation formatting for training, with round-trip validation against the template grammar.

Message content cannot inject or terminate a turn: all output is parsed and compared with its source, and conflicting
content is escaped until the two match.
"""

from __future__ import annotations

import hashlib
from collections.abc import Collection, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.llm.chat_grammar import ChatTemplate, MalformedChatError, Turn
from holdfast.llm.frames import keyed_schema
from holdfast.llm.texts import BLOCK_BYTES, blocks, sanitize_text

_PARTS_SCHEMA = (
    "section bigint, part int, formatted string, loss_spans array<struct<start: bigint, end: bigint>>,"
    " n_turns bigint, escaped_turns bigint"
)
_DIGESTS_SCHEMA = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
_LAST_SECTION = (1 << 63) - 1


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate,
    trained_roles: Collection[str] = ("assistant",),
    turns_per_section: int = 256,
    part_chars: int = 1 << 20,
    key: str = "conv_id",
) -> DataFrame:
    """Render rows of `key`, `turn`, `role` and `text` as one string per conversation, splitting long ones into parts.

    Returns `key`, `section`, `part`, the `formatted` text, `n_turns`, `escaped_turns`, and the loss mask as
    `loss_spans`: the code point offsets in `formatted` of the text from `trained_roles`.

    Turn numbers are bucketed into independently processed sections of `turns_per_section`. A new part starts once
    the current one reaches `part_chars` characters, but turns are never split. To rebuild a conversation, concatenate
    its parts ordered by `section` and `part`.

    Null roles and texts become empty strings. Null turn numbers sort last, and ties are broken by role and text.
    Duplicate rows produce duplicate turns, and rows with a null key form one conversation. Other columns are ignored,
    and empty input produces empty output.
    """
    turn_number = F.col("turn").cast("bigint")
    section = F.coalesce(
        F.call_function("div", turn_number, F.lit(turns_per_section)),
        F.lit(_LAST_SECTION),
    )
    keyed_df = turns_df.select(
        F.col(key), section, turn_number, sanitize_text("role"), sanitize_text("text")
    )
    keyed_df = keyed_df.toDF("key", "section", "turn", "role", "text")
    schema = keyed_schema(keyed_df, _PARTS_SCHEMA)

    def iter_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for (conv_id, section_id), section_rows in groupby(
            _rows(batches, "text"), itemgetter("key", "section")
        ):
            for part_id, turns in enumerate(
                _chunk_turns(
                    (Turn(row["role"], row["text"]) for row in section_rows), part_chars
                )
            ):
                key_fields = {"key": conv_id, "section": section_id, "part": part_id}
                yield key_fields | _format_part(turns, template, trained_roles)

    sorted_df = keyed_df.repartition("key", "section").sortWithinPartitions(
        *keyed_df.columns
    )
    return sorted_df.mapInArrow(
        lambda batches: _to_record_batches(iter_parts(batches), schema), schema
    ).withColumnRenamed("key", key)


def digest_conversations(
    parts_df: DataFrame, template: ChatTemplate, key: str = "conv_id"
) -> DataFrame:
    """Audit the output of `format_conversations` by parsing it, without using the source data.

    Returns one row per conversation: `n_turns`; `turns_sha256` over each turn's newline-terminated role and text;
    `loss_chars` and `loss_sha256` over the unescaped text in the loss spans; and `formatted_chars`. Partial SHA-256
    digests cannot be merged, so each conversation streams through a single task, one part at a time.
    """
    keyed_df = parts_df.select(
        F.col(key).alias("key"), "section", "part", "formatted", "loss_spans"
    )
    schema = keyed_schema(keyed_df, _DIGESTS_SCHEMA)

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for conv_id, parts in groupby(_rows(batches, "formatted"), itemgetter("key")):
            yield {"key": conv_id} | _compute_digest(parts, template)

    sorted_df = keyed_df.repartition("key").sortWithinPartitions(
        "key", "section", "part"
    )
    return sorted_df.mapInArrow(
        lambda batches: _to_record_batches(iter_digests(batches), schema), schema
    ).withColumnRenamed("key", key)


def _chunk_turns(turns: Iterable[Turn], part_chars: int) -> Iterator[list[Turn]]:
    chunk, chunk_chars = [], 0
    for turn in turns:
        if chunk_chars >= part_chars:
            yield chunk
            chunk, chunk_chars = [], 0
        chunk.append(turn)
        chunk_chars += len(turn.role) + len(turn.text) + 1
    yield chunk


def _format_part(
    turns: list[Turn], template: ChatTemplate, trained_roles: Collection[str]
) -> dict:
    rendered, escape_passes = zip(*map(template.render, turns))
    formatted = "".join(rendered)
    parsed_turns = template.parse(formatted)
    if [parsed.turn for parsed in parsed_turns] != turns:
        raise MalformedChatError(
            "Turns that read back one by one do not read back together"
        )
    return {
        "formatted": formatted,
        "loss_spans": [
            (start, end)
            for turn, start, end in parsed_turns
            if turn.role in trained_roles
        ],
        "n_turns": len(turns),
        "escaped_turns": sum(map(bool, escape_passes)),
    }


def _compute_digest(parts: Iterable[dict], template: ChatTemplate) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        counts["formatted_chars"] += len(part["formatted"])
        for (role, text), _, _ in template.parse(part["formatted"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            counts["n_turns"] += 1
        for span in part["loss_spans"]:
            loss_text = template.unescape(
                part["formatted"][span["start"] : span["end"]]
            )
            loss_hash.update(loss_text.encode())
            counts["loss_chars"] += len(loss_text)
    return counts | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def _rows(batches: Iterable[pa.RecordBatch], text_col: str) -> Iterator[dict]:
    return (
        row
        for batch in batches
        for row_slice in blocks(batch[text_col])
        for row in batch[row_slice].to_pylist()
    )


def _to_record_batches(
    rows: Iterable[dict], schema: StructType
) -> Iterator[pa.RecordBatch]:
    buffer = []
    buffered_chars = 0
    arrow_schema = to_arrow_schema(schema)
    for row in rows:
        buffer.append(row)
        buffered_chars += sum(
            len(value) for value in row.values() if isinstance(value, str)
        )
        if buffered_chars >= BLOCK_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
            buffer, buffered_chars = [], 0
    yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
