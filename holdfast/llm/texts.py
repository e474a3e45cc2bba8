"""Vectorised processing of a text column in bounded-size blocks, as bytes, code points or words."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.llm.arrays import sizes_to_offsets, segment_ids

BLOCK_BYTES = 1 << 19


def sanitize_text(column: str) -> Column:
    """Prepare a text column for any operator: replace nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts totalling about `block_bytes`, to bound task memory regardless of batch size."""
    block_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64) + 1)
        // block_bytes
    )
    boundaries = [0, *(np.flatnonzero(np.diff(block_ids)) + 1).tolist(), len(texts)]
    return (slice(start, end) for start, end in pairwise(boundaries) if end > start)


def apply_text_kernel(
    kernel: Callable[..., pa.Array],
    return_type: str,
    text: Column,
    *extra_cols: Column,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply `kernel` as an Arrow UDF to blocks of non-null texts and the corresponding rows of `extra_cols`."""

    def apply(texts: pa.Array, *columns: pa.Array) -> pa.Array:
        inputs = (
            [column[rows] for column in (texts, *columns)]
            for rows in blocks(texts, block_bytes)
        )
        return pa.concat_arrays([kernel(*block) for block in inputs])

    # Kernels are deterministic, but this flag stops Catalyst from re-evaluating the UDF in a filter on its result.
    return F.arrow_udf(apply, return_type).asNondeterministic()(text, *extra_cols)


def as_strings(texts: pa.Array) -> list[str]:
    """Convert the texts to Python strings."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Convert the texts to UTF-8 bytes, so `split`, `strip` and `lower` only act on ASCII characters."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def to_raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the offsets that delimit its values."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_raw_bytes(
    data: np.ndarray, offsets: np.ndarray, arrow_type: pa.DataType
) -> pa.Array:
    """Build a `pa.string()` or `pa.binary()` array from bytes and offsets. The inverse of `to_raw_bytes`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(arrow_type, len(offsets) - 1, buffers)


def to_code_points(texts: Sequence[str], padding: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of the texts with `padding` around each, and their start offsets plus the total length."""
    code_points = np.frombuffer(
        padding.join(["", *texts, ""]).encode("utf-32-le"), np.uint32
    )
    return code_points, sizes_to_offsets(
        np.array([len(text) + len(padding) for text in texts])
    ) + len(padding)


def translate(
    code_points: np.ndarray, map_char: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Map code points through a lookup table, calling `map_char` once per distinct character."""
    alphabet = [*range(256), *np.unique(code_points[code_points > 255]).tolist()]
    lookup = np.zeros(alphabet[-1] + 1, dtype)
    lookup[alphabet] = [map_char(chr(code_point)) for code_point in alphabet]
    return lookup.take(code_points)


class Words:
    """A block of texts split into words on ASCII whitespace (space and U+0009 to U+000D).

    For each word, `codes` holds its index in the block's `vocabulary`, `byte_starts` its byte offset in the block,
    and `text_no` the index of its text. `counts` and `bounds` hold each text's word count and word offsets.
    """

    def __init__(self, texts: pa.Array):
        data, text_offsets = to_raw_bytes(texts)
        is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        follows_boundary = np.concatenate([[True], ~is_word_byte])
        follows_boundary[text_offsets] = True
        is_word_start = is_word_byte & follows_boundary[:-1]
        word_bytes = data[is_word_byte]
        word_offsets = np.append(
            np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)
        )
        encoded = from_raw_bytes(
            word_bytes, word_offsets, pa.string()
        ).dictionary_encode()
        self.vocabulary: pa.StringArray = encoded.dictionary
        self.codes = encoded.indices.to_numpy()
        self.byte_starts = np.flatnonzero(is_word_start)
        self.bounds = np.searchsorted(self.byte_starts, text_offsets)
        self.counts = np.diff(self.bounds)
        self.text_no = segment_ids(self.counts)

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        return np.diff(sizes_to_offsets(word_values)[self.bounds])

    def windows(self, length: int) -> np.ndarray:
        """Return the start index of every window of `length` words that lies within a single text."""
        end_text_idx = self.text_no[length - 1 :]
        return np.flatnonzero(self.text_no[: len(end_text_idx)] == end_text_idx)
