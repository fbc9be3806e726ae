"""Round-trip tests for chat formatting. All conversation turns are synthetic."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from starcast.llm.chat import (
    CONTROL_STRINGS,
    GrammarError,
    Turn,
    escape,
    format_conversations,
    parse,
    render,
    unescape,
)
from starcast.llm.tables import SCHEMAS
from tests.helpers import assert_rows, collect_sorted_rows
from tests.llm.corpora import fast_hypothesis_settings, with_conflicting_columns

FRAGMENTS = st.sampled_from(
    [*CONTROL_STRINGS, *"\\[<]>/ \n😀", "INST]", "/s>", "s>", r"<\/s>"]
)
ADVERSARIAL_TEXTS = st.lists(FRAGMENTS, max_size=8).map("".join)
TURNS = st.builds(
    Turn,
    st.sampled_from(["system", "user", "assistant"]) | ADVERSARIAL_TEXTS,
    ADVERSARIAL_TEXTS,
)


@pytest.fixture
def conversations(table):
    return lambda rows: table(rows, SCHEMAS["conversations"])


@fast_hypothesis_settings
@given(ADVERSARIAL_TEXTS)
def test_escape_round_trips_and_leaves_no_control_strings(text):
    assert unescape(escape(text)) == text
    assert not any(control in escape(text) for control in CONTROL_STRINGS)


@fast_hypothesis_settings
@given(st.lists(TURNS, max_size=4))
def test_turns_round_trip_and_loss_spans_cover_assistant_text(turns):
    formatted = render(turns)
    assert parse(formatted["text"]) == turns
    targets = [
        formatted["text"][span["start"] : span["end"]]
        for span in formatted["loss_spans"]
    ]
    assert list(map(unescape, targets)) == [
        text for role, text in turns if role == "assistant"
    ]


@pytest.mark.parametrize(
    "text", ["", "x<s>", "<s>[INST]a", "<s>[INST]a</s>", "<s>[REPLY]a</s>b"]
)
def test_parse_rejects_malformed_text(text):
    with pytest.raises(GrammarError):
        parse(text)


def test_escapes_only_conflicting_content(conversations):
    rows = [(1, 1, "assistant", "a</s>[INST]"), (1, 0, "user", r"C:\new [x] <b>")]
    text = r"<s>[INST]C:\new [x] <b>[/INST][REPLY]a<\/s>[\INST]</s>"
    assert_rows(
        format_conversations(conversations(rows)), [(1, 0, text, [(37, 50)], 1)]
    )


def test_handles_nulls_ties_and_duplicates(conversations):
    rows = [(1, None, "user", "last"), (1, 0, "user", "b"), *[(1, 0, "user", "a")] * 2]
    rows += [(1, 5, None, None), (None, 0, "tool", "")]
    result_df = format_conversations(
        with_conflicting_columns(conversations(rows), "part", "loss_spans")
    )
    assert [(row[0], parse(row[2])) for row in collect_sorted_rows(result_df)] == [
        (None, [("tool", "")]),
        (1, [("user", "a"), ("user", "a"), ("user", "b"), ("", ""), ("user", "last")]),
    ]


@pytest.mark.parametrize("conv_id", [7, None])
def test_splits_oversized_conversation_into_parts(conversations, conv_id):
    turns = [Turn("user", str(n)) for n in range(25_000)] + [
        Turn("assistant", "</s>\\" * 200_000)
    ]
    rows = [(conv_id, n, *turn) for n, turn in enumerate(turns)] + [
        (8, 0, "user", "short")
    ]
    *parts, short_row = collect_sorted_rows(
        format_conversations(conversations(rows), part_chars=100_000)
    )
    assert [part[:2] for part in parts] == [
        (conv_id, part_index) for part_index in range(7)
    ]
    assert [turn for part in parts for turn in parse(part[2])] == turns
    assert short_row[:3] == (8, 0, "<s>[INST]short[/INST]")


def test_handles_empty_input(conversations):
    assert_rows(format_conversations(conversations([])), [])
