"""Tests for PII detection and redaction. All names, addresses, numbers and secrets are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm.pii import PiiTagger, detect_pii, redact_pii
from holdfast.llm.pii_examples import Example, generate_examples
from holdfast.llm.pii_patterns import Span, find_formatted_spans, pattern_spans
from holdfast.llm.queries import personal_data_spans
from holdfast.llm.skip_chain import Graph, SkipChainCRF
from tests.llm import samples


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(char) for char in value if char.isdigit()]

    def is_luhn_valid(value: str) -> bool:
        return (
            sum(
                sum(divmod(digit * (1 + i % 2), 10))
                for i, digit in enumerate(extract_digits(value)[::-1])
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 13 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(value),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


def _make_corpus(seed: int, size: int) -> list[str]:
    rng = random.Random(seed)
    return [
        samples.generate_text(rng, 150, rng.choice([*samples.SYLLABLES]))
        for _ in range(size)
    ]


@pytest.fixture(scope="module")
def tagger() -> PiiTagger:
    return PiiTagger.from_examples(generate_examples(_make_corpus(1, 200), 600))


def _added(tagger: PiiTagger, text: str) -> list[tuple[str, str]]:
    return [(kind, text[start:end]) for kind, start, end in tagger.tag([text])[1][0]]


@settings(max_examples=1000, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a_@.-+( 1é",
                "255",
                "256",
                "007.",
                "1.2.",
                "b.c",
                "+49 30",
                "4242424242424242",
            ]
        )
    )
)
def test_optimised_patterns_match_reference(fragments):
    assert pattern_spans("".join(fragments)) == reference_spans("".join(fragments))


def test_long_character_runs_are_scanned_in_linear_time():
    text = "a" * 300_000 + " @ " + "1" * 300_000 + " " + "0" * 9000 + "1.2.3.4"
    assert pattern_spans(text) == [("ip", 600_004, len(text))]
    assert find_formatted_spans(text + " 4242" * 60_000 + "+1" * 100_000) == []


@pytest.mark.parametrize(
    "chain, tolerance", [([(0, 1), (2, 3)], 1e-5), ([(0, 1), (1, 2), (2, 3)], 0.02)]
)
def test_marginals_are_exact_on_trees_and_approximate_on_loopy_graphs(chain, tolerance):
    rng = np.random.default_rng(0)
    crf = SkipChainCRF(rng.normal(size=(3, 4)), rng.normal(size=(3, 3)) / 2, 1.0)
    expected = np.zeros((3, 4))
    for labels in product(range(3), repeat=4):
        transition_score = sum(
            crf.transitions[labels[src], labels[dst]] for src, dst in chain
        )
        expected[labels, range(4)] += np.exp(
            crf.emissions[labels, range(4)].sum()
            + transition_score
            + (labels[0] == labels[3])
        )

    actual = crf.marginals(
        Graph(np.arange(4)[None], np.array(chain).T, np.array([[0], [3]]))
    )
    np.testing.assert_allclose(actual, expected / expected.sum(axis=0), atol=tolerance)


def test_evidence_propagates_along_long_skip_chain():
    num_mentions, agreement = 200, 8.0
    crf = SkipChainCRF(np.array([[0.0, 0.0], [0.0, 30.0]]), np.zeros((2, 2)), agreement)
    nodes = np.arange(num_mentions)
    graph = Graph(
        (nodes == 0).astype(int)[None],
        np.empty((2, 0), int),
        np.array([nodes[:-1], nodes[1:]]),
    )
    np.testing.assert_allclose(
        crf.marginals(graph)[1], (1 + np.tanh(agreement / 2) ** nodes) / 2, atol=1e-3
    )


def test_belief_propagation_converges_on_loops_with_conflicting_edges():
    rng = np.random.default_rng(1)
    nodes = np.arange(40)
    crf = SkipChainCRF(rng.normal(size=(2, 40)), -6 * np.eye(2), 6.0)
    graph = Graph(
        nodes[None],
        np.array([nodes[:-1], nodes[1:]]),
        np.array([nodes[:-3], nodes[3:]]),
    )
    np.testing.assert_allclose(crf.marginals(graph).sum(0), 1, atol=1e-5)


def test_cue_labels_all_mentions_in_same_document_only(tagger):
    text_without_cue = (
        f"{_make_corpus(2, 1)[0]}\nOkafor agreed, and Lisbon thanked OKAFOR."
    )
    text_with_cue = f"We met Dr. Amara Okafor in Lisbon. {text_without_cue}"

    assert tagger.field.agreement > 1
    assert _added(tagger, text_with_cue) == [
        ("name", "Amara Okafor"),
        ("name", "Okafor"),
        ("name", "OKAFOR"),
    ]
    assert tagger.tag([text_with_cue, text_without_cue])[1][1] == []


# These names and passwords are synthetic.
@pytest.mark.parametrize(
    "kind, sentence, values",
    [
        (
            "secret",
            'Set password = "{}" and send {} to us.',
            ["correcthorsebattery"] * 2,
        ),
        ("secret", 'Set password = "{}" for now.', ["secret"]),
        ("secret", "The password is {}.", ["swordfish"]),
        ("name", "We met Dr. {} in Lisbon, where {} lives.", ["Okafor", "okafor"]),
        (
            "name",
            "We met Dr. {} today. Later {} drove a van home.",
            ["Anna van Dorel", "Dorel"],
        ),
        ("name", "Ask Mrs. {} about it.", ["de la Torvega"]),
        (
            "name",
            "my name is {}, and {} is spelled as it sounds.",
            ["amara okafor", "okafor"],
        ),
        ("name", "We met Dr. {} in 北京, where {} lives.", ["周明", "周明"]),
        ("name", "Name: {}, from دمشق.", ["سمير خالد"]),
        ("name", "Dear {}, it has come.", ["सीमा वर्मा"]),
    ],
)
def test_detects_names_and_secrets_without_capitalisation(
    tagger, kind, sentence, values
):
    assert _added(tagger, sentence.format(*values)) == [
        (kind, value) for value in values
    ]


@pytest.mark.parametrize(
    "text",
    [
        "The password reset failed, so reset the token cache and call support.",
        "A password is required, and the name of the author appears below.",
        'The "password" field stays hidden.',
        "Hello everyone, it was signed by the board.",
        "Le nombre de pages augmente.",
    ],
)
def test_cue_words_in_ordinary_prose_cause_no_false_positives(tagger, text):
    assert _added(tagger, text) == []


def test_learns_lowercase_names_without_cues_from_annotations():
    names = ["vane", "okafor", "dorel", "amara"]
    examples = [
        Example(f"it came from ({name}) at noon", [Span("name", 14, 14 + len(name))])
        for name in names
    ]
    assert _added(
        PiiTagger.from_examples(examples), "it went to (torvega) at dawn"
    ) == [("name", "torvega")]


def test_labels_propagate_to_similar_numbers_and_secrets(tagger):
    text = 'Call 555-0134 about order 555-9999, or 555.0134. Set token = "f00dfeed42beef77" and send f00dfeed42beef77.'
    assert _added(tagger, text) == [
        ("phone", "555-0134"),
        ("phone", "555.0134"),
        *[("secret", "f00dfeed42beef77")] * 2,
    ]


@pytest.mark.parametrize(
    "kind, number, sentence",
    [
        ("card", "4242424242424242", "It was paid with {} 12/27 in full."),
        ("card", "4242 4242 4242 4242", "It was paid with {} 12/27 in full."),
        ("card", "4242-4242-4242-4242", "See order 7 {} for it."),
        ("phone", "1 (843) 555-0172", "It came from +{} 192.0.2.171 at noon."),
        ("phone", "49 30 5550172", "It came from +{} 2024-12-18 at noon."),
    ],
)
def test_model_detects_numbers_that_patterns_miss_due_to_adjacent_digits(
    tagger, kind, number, sentence
):
    text = sentence.format(number)
    assert kind not in [span.kind for span in pattern_spans(text)]
    assert _added(tagger, text) == [(kind, number)]


@pytest.mark.parametrize(
    "text",
    [
        "So it goes. Kalo 4242424242424241 mi nu.",
        "It reads, 4242424242424241 in all.",
        "The gauge shows 7 0.4242424242424242 5 today.",
        "The rows hold 4242 4242 4242 4242 4242 parts.",
    ],
)
def test_model_ignores_numbers_that_only_resemble_cards(tagger, text):
    assert _added(tagger, text) == []


def test_held_out_precision_and_recall(tagger):
    examples = generate_examples(_make_corpus(3, 150), 150, seed=9)
    regex_spans, model_spans = tagger.tag([example.text for example in examples])
    expected = {
        (i, span)
        for i, example in enumerate(examples)
        for span in example.spans
        if span not in regex_spans[i]
    }
    actual = {(i, span) for i, spans in enumerate(model_spans) for span in spans}

    assert len(actual & expected) > 0.9 * len(actual) and len(
        actual & expected
    ) > 0.9 * len(expected)
    assert not any(tagger.tag([*_make_corpus(4, 300), "The " * 5000])[1])


def test_redaction_merges_overlaps_and_uses_code_point_offsets(spark, tagger):
    docs_df = samples.make_documents(
        spark, ["🙂 a1.2.3.4@b.org, Mr. Vane; +1 (555) 010-0199. Vane left."]
    )
    assert (
        redact_pii(docs_df, tagger).first().text
        == "🙂 [EMAIL], Mr. [NAME]; [PHONE]. [NAME] left."
    )


def test_job_reports_all_pattern_spans_and_does_not_flag_clean_documents(
    spark, medium_dir
):
    texts = {
        doc["doc_id"]: doc["text"]
        for doc in pq.read_table(f"{medium_dir}/documents.parquet").to_pylist()
    }
    results = personal_data_spans(spark, medium_dir).collect()

    assert len(results) == len(texts) and any("secret" in row.spans for row in results)
    for row in results:
        spans = reference_spans(texts[row.doc_id])
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        )
        assert row.base_sha256 == hashlib.sha256(serialised_spans.encode()).hexdigest()
        assert set(serialised_spans.split(",")) <= {"", *row.spans.split(",")}
        assert not row.spans or re.search("[0-9@]", texts[row.doc_id])


def test_handles_edge_case_rows(odd_docs, no_docs, tagger):
    result_df = detect_pii(odd_docs.withColumn("model_spans", odd_docs.doc_id), tagger)

    assert result_df.columns == [*odd_docs.columns, "model_spans", "pattern_spans"]
    assert [row.pattern_spans + row.model_spans for row in result_df.collect()] == [
        []
    ] * len(samples.make_edge_case_rows())
    assert redact_pii(odd_docs, tagger).collect() == odd_docs.collect()
    assert tagger.tag([""]) == tagger.tag(["only small words"]) == ([[]], [[]])
    assert (
        redact_pii(no_docs, PiiTagger.from_corpus(no_docs, examples=5)).collect() == []
    )
