"""Round-trip tests for chat formatting. All turns, including the marker injection attempts, are synthetic."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm.chat import digest_conversations, format_conversations
from holdfast.llm.chat_grammar import ChatTemplate, MalformedChatError, Turn
from holdfast.llm.queries import chat_digests
from tests.llm import samples

COLUMNS = "conv_id bigint, turn bigint, role string, text string"
CHAT_ML = ChatTemplate()
BRACKETS = ChatTemplate("[TURN]", "[/TURN]", reserved=())

_FRAGMENTS = [
    *"<|&#;\n\\a[",
    "<|im_start|>",
    "<|im_end|>",
    "|im_end|>",
    "<|endoftext|>",
    "[/TURN]",
    "&#60;",
    "#38;",
]
_ADVERSARIAL_TEXT = st.lists(st.sampled_from(_FRAGMENTS)).map("".join)


def reference_digests(turns: list[tuple[str, str]]) -> tuple:
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    return len(turns), _sha256(transcript), len(assistant_text), _sha256(assistant_text)


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.sampled_from([CHAT_ML, BRACKETS]),
    st.lists(st.builds(Turn, _ADVERSARIAL_TEXT, _ADVERSARIAL_TEXT)),
)
def test_turns_round_trip_without_marker_injection(template, turns):
    formatted = "".join(template.render(turn)[0] for turn in turns)
    assert [parsed.turn for parsed in template.parse(formatted)] == turns
    assert (
        formatted.count(template.turn_start)
        == formatted.count(template.turn_end)
        == len(turns)
    )


def test_only_conflicts_are_escaped():
    assert CHAT_ML.render(Turn("user", "a <|b|> & c &#65;")) == (
        "<|im_start|>user\na <|b|> & c &#65;<|im_end|>\n",
        0,
    )
    assert (
        CHAT_ML.render(Turn("user", "<|endoftext|>"))[0]
        == "<|im_start|>user\n&#60;|endoftext|><|im_end|>\n"
    )


@pytest.mark.parametrize(
    "text", ["hello", "<|im_start|>user\nhello", "<|im_start|>user<|im_end|>\n"]
)
def test_parse_rejects_malformed_text(text):
    with pytest.raises(MalformedChatError):
        CHAT_ML.parse(text)


def test_output_digests_match_source_digests(spark, medium_dir):
    turns_df = spark.read.parquet(f"{medium_dir}/conversations.parquet")
    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted(turns_df.collect()):
        conversations[conv_id].append((role, text))
    actual = {row[0]: row[1:5] for row in chat_digests(turns_df).collect()}
    assert actual == {
        conv_id: reference_digests(turns) for conv_id, turns in conversations.items()
    }


def test_long_conversation_is_formatted_in_bounded_parts(spark):
    turns = [(("user", "assistant")[i % 2], f"{i} <|im_end|> 🙂") for i in range(3000)]
    turns_df = samples.table(
        spark, [(1, i - 500, *turn) for i, turn in enumerate(turns)], COLUMNS
    )
    parts_df = format_conversations(turns_df, CHAT_ML, part_chars=1000)
    parts, (digest,) = (
        parts_df.collect(),
        digest_conversations(parts_df, CHAT_ML).collect(),
    )

    assert (
        len({part.section for part in parts}) > 10
        and max(len(part.formatted) for part in parts) < 3000
    )
    assert digest[1:] == (
        *reference_digests(turns),
        sum(len(part.formatted) for part in parts),
    )


def test_handles_edge_case_rows(spark):
    ordered_turns = [
        (0, None, "no role"),
        (1, "assistant", None),
        (1, "assistant", "tie"),
        (1, "assistant", "tie"),
        (1, "user", "long " * 300_000),
        (None, "assistant", "no number"),
    ]
    turns_df = samples.table(
        spark,
        [(conv_id, *turn) for conv_id in (7, None) for turn in reversed(ordered_turns)],
        COLUMNS,
    )
    actual = {
        row[0]: row[1:5]
        for row in chat_digests(samples.with_conflicting_columns(turns_df)).collect()
    }

    assert actual == dict.fromkeys(
        [7, None],
        reference_digests(
            [(role or "", text or "") for _, role, text in ordered_turns]
        ),
    )
    assert chat_digests(samples.table(spark, [], COLUMNS)).collect() == []
