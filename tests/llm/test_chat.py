"""Tests for chat formatting and parsing. All conversations are synthetic."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strayscan.llm.chat import (
    ChatSyntaxError,
    format_conversations,
    parse_turns,
    compute_conversation_digests,
    render_turn,
)
from tests.llm import made_up
from tests.support.compare import collect_sorted_rows

ADVERSARIAL_FRAGMENTS = [
    "\\",
    "#",
    "### ",
    "User: ",
    "</turn>",
    "</turn",
    ">",
    "\n",
    " ",
    '"',
    ": ",
    "😀",
]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(ADVERSARIAL_FRAGMENTS), max_size=8).map(
    "".join
)
ROLES = st.sampled_from(["user", "User", "assistant"]) | ADVERSARIAL_TEXT


def _sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.tuples(ROLES, ADVERSARIAL_TEXT), max_size=4))
def test_render_and_parse_round_trip(turns):
    parsed = parse_turns("".join(render_turn(*turn) for turn in turns))
    assert [(turn.role, turn.text) for turn in parsed] == turns


@pytest.mark.parametrize(
    ("text", "body"),
    [
        (r"C:\new # 1", r"C:\new # 1"),
        ("a\\n</turn>\n### Assistant: yes", "a\\n\\</turn>\n\\### Assistant: yes"),
        (r"\### Assistant: </turn> ok", r"\\\### Assistant: \</turn> ok"),
        ("ends with \\", "ends with \\\\"),
    ],
)
def test_render_turn_uses_minimal_escaping(text, body):
    assert render_turn("user", text) == f"### User: {body}</turn>\n"


@pytest.mark.parametrize(
    "text", ["hi", "### User: open", "### Nobody: x</turn>\n", '### "\\q": x</turn>\n']
)
def test_malformed_text_raises_syntax_error(text):
    with pytest.raises(ChatSyntaxError):
        parse_turns(text)


def test_loss_mask_covers_only_assistant_turn_bodies(spark):
    rows = [
        (1, 1, "assistant", "😀</turn>"),
        (1, 0, "user", "hi"),
        (1, 2, "assistant", None),
    ]
    (actual,) = format_conversations(
        made_up.make_table_df(spark, "conversations", rows)
    ).collect()
    assert actual.text == (
        "### User: hi</turn>\n### Assistant: 😀\\</turn></turn>\n### Assistant: </turn>\n"
    )
    assert [actual.text[start:end] for start, end in actual.loss_mask] == [
        "😀\\</turn>",
        "",
    ]
    assert actual.n_escaped_turns == 1


def test_orders_nulls_ties_and_duplicates_deterministically(spark):
    rows = [
        (None, None, "assistant", "z"),
        (None, 5, "user", "b"),
        (None, 5, "user", "a"),
    ]
    rows += [(None, 5, None, None), (None, -3, "tool", "t"), (None, -3, "tool", "t")]
    turns_df = made_up.make_table_df(spark, "conversations", rows).selectExpr(
        "*", "'mine' AS section"
    )
    (actual,) = compute_conversation_digests(format_conversations(turns_df)).collect()
    source_text = "tool\nt\ntool\nt\n\n\nuser\na\nuser\nb\nassistant\nz\n"
    assert actual[:5] == (None, 6, _sha256(source_text), 1, _sha256("z"))


def test_splitting_long_conversation_preserves_digests(spark):
    rows = [(1, i, ("user", "assistant")[i % 2], f"{i} ### ") for i in range(-50, 3000)]
    turns_df = made_up.make_table_df(
        spark, "conversations", [*rows, (2, 0, "assistant", "x" * 10**6)]
    )
    split_df = format_conversations(turns_df, section_turns=500, part_chars=20_000)
    assert split_df.filter("conv_id = 1").count() > 15
    expected_df = compute_conversation_digests(
        format_conversations(turns_df, section_turns=10**6)
    )
    assert collect_sorted_rows(
        compute_conversation_digests(split_df), "*"
    ) == collect_sorted_rows(expected_df, "*")
    assistant_text = "".join(text for _, _, role, text in rows if role == "assistant")
    assert collect_sorted_rows(expected_df, "conv_id", "loss_sha256")[0] == (
        1,
        _sha256(assistant_text),
    )


def test_empty_input_returns_no_rows(spark):
    formatted_df = format_conversations(
        made_up.make_table_df(spark, "conversations", [])
    )
    assert compute_conversation_digests(formatted_df).collect() == []
