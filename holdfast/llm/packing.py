"""Pack documents into training sequences with sum-of-squares bin packing (Csirik et al., 2006).

A histogram counts the partially filled windows at each fill level. Each document is placed to minimize the sum of
the squared counts, which keeps a variety of gap sizes available so that later documents can fill windows exactly.
Each task tokenizes and packs its own partition in a streaming pass, without a shuffle.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from holdfast.llm.arrays import to_list_array
from holdfast.llm.frames import keyed_schema
from holdfast.llm.texts import blocks, sanitize_text
from holdfast.llm.tokens import ENCODE_BLOCK_BYTES, Encoder

_PIECES_SCHEMA = "start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids array<int>"
_WINDOWS_PER_BATCH = 256


class Piece(NamedTuple):
    """A contiguous slice of a document's token `ids`, beginning at offset `start`."""

    key: Any
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


class SumOfSquaresPacker:
    """Online bin packer that tracks one task's open windows and yields completed ones as lists of pieces."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.levels = np.zeros(capacity, np.int32)
        self.open_windows = 0
        self._at_level: dict[int, list[list[Piece]]] = defaultdict(list)

    def best_level(self, size: int) -> int:
        """Return the fill level (0 for a new window) where adding `size` tokens minimizes the sum of squared counts.

        Removing a window from a level with n windows changes the sum by 1 - 2n, and adding one changes it by 1 + 2n.
        Empty and full windows are not counted. Ties go to the fullest window.
        """
        window_counts = self.levels[: self.capacity - size + 1]
        deltas = np.where(window_counts > 0, 1 - 2 * window_counts, 1 << 30)
        deltas[0] = 0
        deltas[:-1] += 1 + 2 * self.levels[size:]
        return len(deltas) - 1 - int(deltas[::-1].argmin())

    def place(self, piece: Piece) -> Iterator[list[Piece]]:
        """Add a document, first splitting off full windows if it exceeds the capacity."""
        while len(piece.ids) > self.capacity:
            head, piece = piece.cut(self.capacity)
            yield [head]
        level = self.best_level(len(piece.ids))
        window = self._take(level) if level else []
        window.append(piece._replace(ids=piece.ids.copy()))
        level += len(piece.ids)
        if level == self.capacity:
            yield window
        else:
            self._at_level[level].append(window)
            self.levels[level] += 1
            self.open_windows += 1

    def close(self, tolerated_gap: int) -> Iterator[list[Piece]]:
        """Flush all open windows, filling gaps above `tolerated_gap` with pieces split from the emptiest ones."""
        levels = np.repeat(np.arange(self.capacity), self.levels).tolist()
        windows = deque(self._take(level) for level in levels)
        while windows:
            window = windows.pop()
            gap = self.capacity - sum(len(piece.ids) for piece in window)
            while gap > tolerated_gap and windows:
                head, remainder = windows[0].pop().cut(gap)
                window.append(head)
                gap -= len(head.ids)
                if len(remainder.ids):
                    windows[0].append(remainder)
                elif not windows[0]:
                    windows.popleft()
            yield window

    def _take(self, level: int) -> list[Piece]:
        self.levels[level] -= 1
        self.open_windows -= 1
        return self._at_level[level].pop()


def pack_documents(
    docs: DataFrame,
    encoder: Encoder,
    eos_id: int,
    capacity: int = 2048,
    tolerated_gap: int = 8,
    max_open_windows: int = 4096,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Pack each row's tokens, followed by `eos_id`, into sequences of at most `capacity` tokens.

    Returns one row per piece: `key`, `start` and `length` within the document, `doc_tokens`, `sequence_id`, `offset`
    within the sequence, and `ids`. Every token is in exactly one piece. Sequence ids are unique but not consecutive.

    Documents that fit in a window are not split, except when the open windows are flushed: at the end of a task, or
    on reaching `max_open_windows`. Gaps above `tolerated_gap` are then filled by splitting the emptiest windows; set
    it to `capacity` to disable this. Each task processes its rows in key order, so retries are deterministic.

    A null or empty text produces only `eos_id`. Duplicate rows are each packed, and null keys are preserved. Other
    columns are ignored, and empty input gives no pieces.
    """
    sorted_docs = docs.select(
        F.col(key).alias("key"), sanitize_text(text).alias("text")
    ).sortWithinPartitions("key", "text")
    schema = keyed_schema(sorted_docs, _PIECES_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def iter_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[list[Piece]]:
        packer = SumOfSquaresPacker(capacity)
        for document in _tokenize_documents(batches, encoder, eos_id):
            yield from packer.place(document)
            if packer.open_windows >= max_open_windows:
                yield from packer.close(tolerated_gap)
        yield from packer.close(tolerated_gap)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexed_windows = enumerate(
            iter_windows(batches), TaskContext.get().partitionId() << 32
        )
        while window_batch := list(islice(indexed_windows, _WINDOWS_PER_BATCH)):
            yield _to_record_batch(window_batch, arrow_schema)

    return sorted_docs.mapInArrow(pack_partition, schema).withColumnRenamed("key", key)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return one row per sequence with `sequence_id`, `n_tokens`, `ids` and the start `offsets` of its pieces.

    Sequences are padded to `capacity` with `pad_id`, unless their length is a power of two.
    """
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    pad_length = (
        F.when(F.bit_count("n_tokens") == 1, 0)
        .otherwise(capacity - F.col("n_tokens"))
        .cast("int")
    )
    ids = F.concat(F.flatten("pieces.ids"), F.array_repeat(F.lit(pad_id), pad_length))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        ids.alias("ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _tokenize_documents(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, eos_id: int
) -> Iterator[Piece]:
    for batch in batches:
        for row_slice in blocks(batch["text"], ENCODE_BLOCK_BYTES):
            encoded = encoder.encode(batch["text"][row_slice])
            ends = encoded.offsets.to_numpy()[1:]
            ids = np.insert(encoded.values.to_numpy(), ends, eos_id)
            for key, doc_token_ids in zip(
                batch["key"][row_slice].to_pylist(),
                np.split(ids, ends + np.arange(1, len(ends) + 1)),
            ):
                yield Piece(key, len(doc_token_ids), 0, doc_token_ids)


def _to_record_batch(
    windows: list[tuple[int, list[Piece]]], schema: pa.Schema
) -> pa.RecordBatch:
    rows, ids = [], []
    for sequence_id, window in windows:
        offset = 0
        for piece in window:
            rows.append(
                (
                    piece.key,
                    piece.start,
                    len(piece.ids),
                    piece.doc_tokens,
                    sequence_id,
                    offset,
                )
            )
            ids.append(piece.ids)
            offset += len(piece.ids)
    columns = [
        pa.array(values, field.type) for values, field in zip(zip(*rows), schema)
    ]
    return pa.record_batch(
        [
            *columns,
            to_list_array(
                np.array([len(token_ids) for token_ids in ids]), np.concatenate(ids)
            ),
        ],
        schema=schema,
    )
