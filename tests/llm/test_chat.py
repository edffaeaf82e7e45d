"""Tests for rebuilding messages from chat events and for formatting round trips. All conversations are synthetic."""

from __future__ import annotations

import hashlib
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from platewatch.llm.chat import (
    DEFAULT_TEMPLATE,
    Message,
    ChatTemplate,
    turns_to_events,
    fingerprint_conversations,
    format_conversations,
)
from tests.llm.samples import make_df

CHAT_LOG_SCHEMA = (
    "conv_id bigint, turn int, seq int, kind string, role string, text string"
)
TEXT_FRAGMENTS = [
    "<turn>",
    "</turn>",
    "<says>",
    "<\\turn>",
    "\\",
    "<",
    "turn>",
    "\n",
    "🙂",
]
EDGE_CASE_TEXT_STRATEGY = st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)


def group_messages_by_conversation(formatted_df) -> dict:
    messages = {}
    for row in sorted(formatted_df.collect(), key=lambda row: row.part):
        messages.setdefault(row.conv_id, []).extend(
            DEFAULT_TEMPLATE.parse(row.formatted)
        )
    return messages


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.builds(
            Message,
            st.just("assistant") | EDGE_CASE_TEXT_STRATEGY,
            EDGE_CASE_TEXT_STRATEGY,
        )
    )
)
def test_escaping_prevents_turn_injection(messages):
    formatted, mask = DEFAULT_TEMPLATE.render(messages)
    assert DEFAULT_TEMPLATE.parse(formatted) == messages
    assert formatted.count("<turn>") == formatted.count("</turn>") == len(messages)
    trainable_texts = [
        DEFAULT_TEMPLATE.unescape(formatted[start:stop]) for start, stop in mask
    ]
    assert trainable_texts == [text for role, text in messages if role == "assistant"]


def test_rejects_markers_that_can_overlap():
    with pytest.raises(ValueError, match="markers"):
        ChatTemplate(opening="###")


@pytest.mark.parametrize("turns_per_part", [1, 2, 1024])
def test_applies_deltas_edits_and_regenerations(spark, turns_per_part):
    events = [
        (1, 0, 1, "message", "user", "Helo"),
        (1, 1, 2, "message", "assistant", "A"),
        (1, 1, 3, "delta", None, " draft"),
        (1, 2, 4, "message", "user", "reply to the draft"),
        (1, 3, 5, "message", "assistant", "answer to that reply"),
        (1, 1, 6, "regenerate", None, "Good"),
        (1, 1, 7, "delta", None, " day"),
        (1, 1, 7, "delta", None, " day"),
        (1, 1, 8, "delta", None, " day"),
        (1, 0, 9, "edit", None, "Hello"),
        (1, 2, 10, "message", "user", "Thanks"),
        (1, 2, 11, "typing", None, "ignored"),
        (1, 4, 12, "message", "user", "sent by mistake"),
        (1, 4, 13, "delete", None, None),
        (2, 0, 1, "delta", "assistant", "no opening"),
    ]
    random.Random(0).shuffle(events)
    assert group_messages_by_conversation(
        format_conversations(
            make_df(spark, CHAT_LOG_SCHEMA, events), turns_per_part=turns_per_part
        )
    ) == {
        1: [("user", "Hello"), ("assistant", "Good day day"), ("user", "Thanks")],
        2: [("assistant", "no opening")],
    }


def test_fingerprints_edge_cases_and_multipart_conversations(spark):
    conversations = {
        1: [
            (0, "user", None),
            (1, "assistant", "b"),
            (1, "assistant", "b"),
            (1, "user", "a"),
            (None, None, "last"),
        ],
        2: [
            (turn, ("user", "assistant")[turn % 2], f"\\</turn>🙂{turn}")
            for turn in range(-2000, 5000)
        ],
        None: [(0, "assistant", "long " * 600_000)],
    }
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ][::-1]
    turns = make_df(
        spark, "conv_id bigint, turn bigint, role string, text string", rows
    )
    formatted_df = format_conversations(
        turns_to_events(turns.selectExpr("*", "1 AS kind")).selectExpr("*", "2 AS part")
    )

    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    fingerprints = {
        row.conv_id: row[1:5]
        for row in fingerprint_conversations(formatted_df).collect()
    }
    for conv_id, turns in conversations.items():
        full_text = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        assistant_text = "".join(text for _, role, text in turns if role == "assistant")
        assert fingerprints.pop(conv_id) == (
            len(turns),
            sha256_hex(full_text),
            len(assistant_text),
            sha256_hex(assistant_text),
        )
    assert not fingerprints


def test_empty_log_returns_no_rows(spark):
    assert (
        fingerprint_conversations(
            format_conversations(make_df(spark, CHAT_LOG_SCHEMA, []))
        ).collect()
        == []
    )
