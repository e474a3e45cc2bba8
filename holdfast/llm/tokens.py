"""Encode whole texts as token ids using a pretrained `tokenizers` file."""

from __future__ import annotations

import json
import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import tokenizers
from pyspark.sql import Column

from holdfast.llm.arrays import to_list_array
from holdfast.llm.texts import (
    as_strings,
    from_raw_bytes,
    apply_text_kernel,
    to_raw_bytes,
    sanitize_text,
)

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# Each distinct word is encoded once per block, so larger blocks are faster. A task needs about 20x this in memory.
ENCODE_BLOCK_BYTES = 3 << 20

# Pre-tokenization pattern that byte-level BPE applies before merging bytes.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Latin or Cyrillic words of moderate length, whose character classes are stable across Unicode versions.
_ORDINARY_WORD = r"^[\t\n\r -~\x{C0}-\x{24F}\x{400}-\x{481}\x{2010}-\x{2027}]{1,200}$"


class Encoder:
    """Produces the same token ids as `Tokenizer.encode(text, add_special_tokens=False)`.

    For byte-level BPE, only distinct words are encoded, and ordinary ones use `tiktoken` as a fast path, which applies
    the same merges three times as fast. `path` is the tokenizer file, by default `$TOKENIZER_DIR/byte_bpe_50k.json`.
    It is read on the driver and serialised with the tasks, so executors do not need access to it.
    """

    def __init__(self, path: str | None = None):
        self._definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        ).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        self._ranks = (
            _merge_ranks(config["model"]) if _splits_at_spaces(config) else None
        )
        self._added = (
            "|".join(re.escape(token["content"]) for token in config["added_tokens"])
            or "^$"
        )
        self._general: tokenizers.Tokenizer | None = None
        self._fast: tiktoken.Encoding | None = None

    def __getstate__(self) -> dict:
        return vars(self) | {"_general": None, "_fast": None}

    def count(self, text: str = "text") -> Column:
        """Count the tokens in each row of a text column. Null texts have zero tokens."""

        def kernel(texts: pa.Array) -> pa.Array:
            return self.encode(texts).value_lengths().cast(pa.int64())

        return apply_text_kernel(
            kernel, "bigint", sanitize_text(text), block_bytes=ENCODE_BLOCK_BYTES
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode a block of non-null texts as lists of 32-bit token ids."""
        if self._ranks is None:
            return self._encode_any(texts)
        data, text_offsets = to_raw_bytes(texts)
        word_offsets = _find_word_boundaries(data, text_offsets)
        words = from_raw_bytes(data, word_offsets, pa.string()).dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        return to_list_array(
            np.diff(
                ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)]
            ),
            ids.values,
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        is_ordinary = pc.and_not(
            *(
                pc.match_substring_regex(words, pattern)
                for pattern in (_ORDINARY_WORD, self._added)
            )
        )
        fallback_ids = self._encode_any(words.filter(pc.invert(is_ordinary)))
        ordinary_ids = self._encode_ordinary(words.filter(is_ordinary))
        return pa.concat_arrays([fallback_ids, ordinary_ids]).take(
            pc.sort_indices(pc.sort_indices(is_ordinary))
        )

    def _encode_ordinary(self, words: pa.Array) -> pa.ListArray:
        """Encode all words in one `tiktoken` call, terminating each with an out-of-vocabulary separator."""
        separator_id = max(self._ranks.values()) + 1
        self._fast = self._fast or tiktoken.Encoding(
            "words",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={"\0": separator_id},
        )
        ids = self._fast.encode_to_numpy(
            "\0".join([*as_strings(words), ""]), allowed_special="all"
        )
        return to_list_array(
            np.diff(np.flatnonzero(ids == separator_id), prepend=-1) - 1,
            ids[ids != separator_id].astype(np.int32),
        )

    def _encode_any(self, texts: pa.Array) -> pa.ListArray:
        if len(texts) and self._general is None:
            self._general = tokenizers.Tokenizer.from_str(self._definition)
            self._general.no_truncation()
            self._general.no_padding()
        ids_per_text = (
            self._general.encode(text, add_special_tokens=False).ids
            for text in as_strings(texts)
        )
        return pa.array(
            [np.array(ids, np.int32) for ids in ids_per_text], pa.list_(pa.int32())
        )


def _splits_at_spaces(config: dict) -> bool:
    """Check that no token can span a visible character and the next space, so words can be encoded independently."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["rstrip"] or " " in token["content"]
            for token in config["added_tokens"]
        )
    )


def _merge_ranks(model: dict) -> dict[bytes, int] | None:
    """Map each byte and merged token to its id. Return None unless the model is plain BPE with ids in merge order."""
    if "merges" not in model or any(
        map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix"))
    ):
        return None
    # The tokenizer file stores printable bytes as is and maps the rest, in order, to code points starting at U+0100.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_decoder = dict(enumerate(sorted(set(range(0x100)) - set(printable)), 0x100))
    merged = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    tokens = [*map(chr, [*printable, *byte_decoder]), *merged]
    vocab = model["vocab"]
    if not vocab.keys() >= set(tokens) or merged != sorted(merged, key=vocab.get):
        return None
    return {
        token.translate(byte_decoder).encode("latin-1"): vocab[token]
        for token in tokens
    }


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries and of spaces that follow a visible ASCII or U+00C0-U+07FF character."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:] = (data > 0x20) & (data < 0x7F)
    is_boundary[2:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_boundary[:-1] &= data == 0x20
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
