"""PII detection and redaction with patterns and a skip-chain conditional random field (CRF).

Patterns match PII with a fixed format. The CRF adds names, secrets and phone numbers without a prefix, which can
only be identified from context. Its skip edges propagate that evidence to every other mention in the document: after
"Dr. Okafor", a bare "Okafor" pages later is also tagged as a name. It also recovers card and phone numbers whose
pattern fails because the match runs into an adjacent number.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.arrays import to_struct_array
from holdfast.llm.frames import bounded_sample, wrap_input_row, release
from holdfast.llm.pii_examples import Example, generate_examples
from holdfast.llm.pii_patterns import Span, pattern_spans
from holdfast.llm.pii_tokens import LABELS, N_FEATURES, TokenGraph
from holdfast.llm.skip_chain import SkipChainCRF
from holdfast.llm.texts import as_strings, apply_text_kernel, sanitize_text

_SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


@dataclass(frozen=True)
class PiiTagger:
    """Combines pattern matching with a trained CRF, which tags a token when a label reaches `min_probability`."""

    field: SkipChainCRF
    min_probability: float = 0.6

    @classmethod
    def from_examples(cls, examples: Sequence[Example]) -> PiiTagger:
        """Train on annotated texts. Every span's kind must be in `LABELS`."""
        texts = [example.text for example in examples]
        tokens = TokenGraph(texts, [pattern_spans(text) for text in texts])
        labels = tokens.labels_of([example.spans for example in examples])
        return cls(SkipChainCRF.fit(tokens.graph, labels, len(LABELS), N_FEATURES))

    @classmethod
    def from_corpus(
        cls,
        docs: DataFrame,
        text: str = "text",
        examples: int = 600,
        max_bytes: int = 4000,
    ) -> PiiTagger:
        """Train without annotations, on a sample of at most `examples` texts of up to `max_bytes` bytes each."""
        short_docs = docs.select(sanitize_text(text).alias("text")).where(
            F.octet_length("text") <= max_bytes
        )
        sample = bounded_sample(short_docs, "text", examples, docs.count())
        return cls.from_examples(
            generate_examples(sample["text"].to_pylist(), examples)
        )

    def tag(self, texts: Sequence[str]) -> tuple[list[list[Span]], list[list[Span]]]:
        """Return each text's pattern spans, and the spans the CRF predicts among the remaining tokens."""
        pattern_matches = [pattern_spans(text) for text in texts]
        tokens = TokenGraph(texts, pattern_matches)
        marginals = self.field.marginals(tokens.graph)
        use_prediction = (marginals.max(0) >= self.min_probability) & (
            tokens.labels_of(pattern_matches) == 0
        )
        return pattern_matches, tokens.spans_of(marginals.argmax(0) * use_prediction)


def detect_pii(docs: DataFrame, tagger: PiiTagger, text: str = "text") -> DataFrame:
    """Add `pattern_spans` and `model_spans`: arrays of `kind`, `start` and `end` in code points, end exclusive.

    Pattern spans keep the order returned by `pattern_spans`, and model spans are sorted by start. Each text is tagged
    independently and in full, without a shuffle. Ties between labels resolve to non-PII. Null and empty texts have no
    spans, duplicate rows get identical spans, existing output columns are overwritten, and empty input gives empty
    output.
    """

    def tag_batch(texts: pa.Array) -> pa.Array:
        pattern_matches, model_spans = tagger.tag(as_strings(texts))
        return to_struct_array(
            patterns=pa.array(pattern_matches, _SPANS_ARROW_TYPE),
            added=pa.array(model_spans, _SPANS_ARROW_TYPE),
        )

    tagged = wrap_input_row(
        docs,
        found=apply_text_kernel(
            tag_batch,
            f"patterns {_SPANS_SCHEMA}, added {_SPANS_SCHEMA}",
            sanitize_text(text),
        ),
    )
    return release(
        tagged, pattern_spans=F.col("found.patterns"), model_spans=F.col("found.added")
    )


def redact_pii(docs: DataFrame, tagger: PiiTagger, text: str = "text") -> DataFrame:
    """Replace each span found by `detect_pii` with its kind in brackets, such as `[EMAIL]`.

    Overlapping spans are merged and take the first span's kind. Null texts stay null, and all rows and other columns
    are preserved.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        strings = as_strings(texts)
        return pa.array(
            [
                _redact(string, [*pattern_matches, *model_spans])
                for string, pattern_matches, model_spans in zip(
                    strings, *tagger.tag(strings)
                )
            ]
        )

    redacted = wrap_input_row(
        docs, clean=apply_text_kernel(redact_batch, "string", sanitize_text(text))
    )
    return release(
        redacted, **{text: F.when(F.col("row")[text].isNotNull(), F.col("clean"))}
    )


def _redact(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span.start):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
