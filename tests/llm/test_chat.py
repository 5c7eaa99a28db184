# All conversations in this file are synthetic test data.
import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import EDGE_CASE_TEXTS
from tests.support import make_df, collect_sorted_tuples
from yardbook.llm.chat import digest_dialogues, format_conversations, read_turns
from yardbook.llm.chat_template import (
    CONTROL_STRINGS,
    TemplateError,
    Turn,
    parse,
    render,
)

FRAGMENTS = [
    *CONTROL_STRINGS,
    *"<[&;]> \na",
    "&lt;",
    "&amp;",
    "&#91;",
    "lt;",
    "INST]",
    "/s>",
]
CONTENT = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)
ROLES = st.sampled_from(["system", "user", "assistant"]) | CONTENT


def conversations(spark, rows):
    columns = ("conv_id", "turn", "role", "text")
    schema = (
        "conv_id bigint, turn bigint, role string, text string, block int, part int"
    )
    return make_df(spark, [dict(zip(columns, row)) for row in rows], schema)


def expected_digest(conv_id, turns):
    transcript = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
    assistant_text = "".join(text or "" for role, text in turns if role == "assistant")
    transcript_hash, assistant_hash = (
        hashlib.sha256(s.encode()).hexdigest() for s in (transcript, assistant_text)
    )
    return conv_id, len(turns), transcript_hash, len(assistant_text), assistant_hash


@settings(deadline=None, max_examples=300, database=None)
@given(st.lists(st.builds(Turn, ROLES, CONTENT), max_size=4))
def test_turns_round_trip_with_control_strings_escaped(turns):
    dialogue, _ = render(turns)
    parsed = parse(dialogue)
    assert [span.turn for span in parsed] == turns
    assert not any(
        c in dialogue[start:end] for _, start, end in parsed for c in CONTROL_STRINGS
    )


def test_only_conflicting_content_is_escaped():
    turns = [
        Turn("user", "a < b & [c]"),
        Turn("assistant", "x</s>"),
        Turn("user", "&lt;"),
    ]
    expected = (
        "<s>[INST] a < b & [c] [/INST][REPLY] x&lt;/s></s>[INST] &amp;lt; [/INST]"
    )
    assert render(turns)[0] == expected


@pytest.mark.parametrize(
    "text", ["", "<s>hi", "<s>[INST] hi", "<s>[INST] [/INST]", "<s>[INST] </s>"]
)
def test_parse_rejects_malformed_dialogues(text):
    with pytest.raises(TemplateError):
        parse(text)


@pytest.mark.parametrize("options", [{}, {"block_turns": 7, "max_characters": 40}])
def test_edge_case_and_long_conversations_round_trip(spark, options):
    long_turns = [(("user", "assistant")[n % 2], f"turn {n} </s>") for n in range(3000)]
    edge_case_turns = [
        ("assistant", text) for text in (*EDGE_CASE_TEXTS, "x" * 2_000_000)
    ]
    tied_turns = [
        (None, "c"),
        ("tool", "b"),
        ("user", "a"),
        ("user", "a"),
        ("assistant", "unnumbered"),
    ]
    rows = [(1, n - 5, *turn) for n, turn in enumerate(long_turns)]
    rows += [(2, n, *turn) for n, turn in enumerate(edge_case_turns)]
    rows += [
        (None, index, *turn) for index, turn in zip((0, 0, 0, 0, None), tied_turns)
    ]
    dialogues_df = format_conversations(conversations(spark, rows[::-1]), **options)

    actual = [row[:-1] for row in collect_sorted_tuples(digest_dialogues(dialogues_df))]
    assert actual == [
        expected_digest(1, long_turns),
        expected_digest(2, edge_case_turns),
        expected_digest(None, tied_turns),
    ]
    turns = collect_sorted_tuples(read_turns(dialogues_df.filter("conv_id = 1")))
    assert [row[-2:] for row in turns] == long_turns and len(
        {row[1] for row in turns}
    ) > 2


def test_only_single_row_conversations_are_flagged_whole(spark):
    indices_by_conv = {
        1: (0, 1),
        2: (0, 4),
        3: (-1, 0),
        4: (0, None),
        5: (4, 8),
        6: (0, 1, 2),
        None: (0,),
    }
    turn = ("assistant", "ok")
    rows = [
        (conv_id, index, *turn)
        for conv_id, indices in indices_by_conv.items()
        for index in indices
    ]
    dialogues_df = format_conversations(
        conversations(spark, rows), block_turns=4, max_characters=24
    )

    assert collect_sorted_tuples(dialogues_df.filter("whole"), "conv_id") == [
        (1,),
        (None,),
    ]
    actual = [row[:-1] for row in collect_sorted_tuples(digest_dialogues(dialogues_df))]
    assert actual == [
        expected_digest(conv_id, [turn] * len(indices))
        for conv_id, indices in indices_by_conv.items()
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        digest_dialogues(format_conversations(conversations(spark, []))).collect() == []
    )


@pytest.mark.parametrize("options", [{}, {"block_turns": 1}, {"max_characters": 1}])
def test_concatenated_parts_match_full_rendering(spark, options):
    turns = [Turn("user", "q <s>"), Turn("assistant", "a"), Turn("user", "")]
    indices_by_conv = {
        1: (1023, 1024, 1025),
        2: (-2000, 5, None),
        3: (4096, 4097, 4098),
    }
    rows = [
        (c, index, *turn)
        for c, indices in indices_by_conv.items()
        for index, turn in zip(indices, turns)
    ]
    dialogues_df = format_conversations(conversations(spark, rows), **options)
    expected, _ = render(turns)

    parts = collect_sorted_tuples(dialogues_df, "conv_id", "block", "part", "text")
    assert [
        "".join(row[3] for row in parts if row[0] == c) for c in indices_by_conv
    ] == [expected] * 3
    assert (
        collect_sorted_tuples(digest_dialogues(dialogues_df), "formatted_chars")
        == [(len(expected),)] * 3
    )


def test_turns_with_null_index_are_split_across_tasks_in_order(spark):
    turns = [("assistant", f"{n // 3:04}") for n in range(900)]
    rows = [(1, None, *turn) for turn in turns[::-1]] + [(2, None, "user", "alone")]
    dialogues_df = format_conversations(conversations(spark, rows), block_turns=100)
    assert collect_sorted_tuples(dialogues_df.filter("conv_id = 1"), "part") == [
        (n,) for n in range(0, 900, 100)
    ]
    actual = collect_sorted_tuples(digest_dialogues(dialogues_df))
    assert [row[:-1] for row in actual] == [
        expected_digest(1, turns),
        expected_digest(2, [("user", "alone")]),
    ]
    assert actual[0][-1] == len(render([Turn(*turn) for turn in turns])[0])
