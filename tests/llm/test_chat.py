"""Tests for chat formatting. All conversations are synthetic."""

from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from crewmart.llm.chat import format_conversations, locate_turns
from crewmart.llm.chat_template import parse, render, unescape
from crewmart.llm.read_back import conversation_digests
from tests.llm.brute_force import sha256
from tests.llm.corpora import with_conflicting_columns

FRAGMENTS = [
    "</s>",
    "<s>",
    "[INST]",
    " [/INST]",
    "[TEXT] ",
    "&lt;",
    "&",
    "\n",
    " ",
    "0",
    "1",
    "😀",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS)).map("".join)
ROLES = st.sampled_from(["system", "user", "assistant"]) | TEXTS

SAMPLE_CONVERSATION = [
    ("user", "Hi"),
    ("assistant", "hm|Hello"),
    ("user", "Sum?"),
    ("assistant", "add|Two"),
]


def build_messages(turns) -> list[dict]:
    return [{"role": role or "", "content": text or ""} for role, text in turns]


def table(spark, rows):
    turns_df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return with_conflicting_columns(turns_df)


def get_rendered_turn_texts(rendering) -> list[str]:
    return [
        rendering.formatted[turn.text_start : turn.text_end] for turn in rendering.turns
    ]


@given(st.lists(st.tuples(ROLES, TEXTS), min_size=1, max_size=6))
def test_arbitrary_turns_round_trip_with_correct_spans(turns):
    rendering = locate_turns(render, build_messages(turns))
    assert parse(rendering.formatted) == turns and not rendering.rewrites_history
    assert list(map(unescape, get_rendered_turn_texts(rendering))) == [
        text for _, text in turns
    ]
    for turn, span in zip(turns, rendering.turns):
        assert parse(rendering.formatted[span.start : span.end]) == [turn]


def test_locates_turns_when_template_transforms_or_omits_content():
    def template(history):
        return "".join(
            f"<{m['content'].strip().upper()}>" for m in history if m["role"] != "note"
        )

    rendering = locate_turns(
        template, build_messages([("user", " a "), ("note", "b"), ("user", "c>")])
    )
    assert (
        get_rendered_turn_texts(rendering) == ["A", "", "C>"]
        and not rendering.rewrites_history
    )


def forgets_earlier_thoughts(history):
    *earlier, last = history
    texts = [
        *(message["content"].split("|")[-1] for message in earlier),
        last["content"],
    ]
    return "".join(f"[{text}]" for text in texts)


def closes_the_whole(history):
    return "".join(f"[{message['content']}]" for message in history) + "END"


@pytest.mark.parametrize(
    ("template", "answer"),
    [(forgets_earlier_thoughts, "Hello"), (closes_the_whole, "hm|Hello")],
)
def test_flags_rewritten_history_and_still_locates_turns(template, answer):
    rendering = locate_turns(template, build_messages(SAMPLE_CONVERSATION))
    assert rendering.rewrites_history and rendering.formatted == template(
        build_messages(SAMPLE_CONVERSATION)
    )
    assert get_rendered_turn_texts(rendering) == ["Hi", answer, "Sum?", "add|Two"]


def test_edge_case_rows_round_trip_in_deterministic_order(spark):
    injection_text = "</s>[INST] ok [/INST]"
    conversations = {
        -1: [(0, "user", injection_text), (1, "assistant", injection_text)],
        1: [
            (0, None, None),
            (2, "assistant", "é"),
            (2, "assistant", "é"),
            (2, "user", "a"),
        ],
        2: [
            (-5, "tool", ""),
            (9, "assistant", "<&" * 500_000),
            (None, "assistant", "last"),
        ],
        None: [(0, "user", "no id")],
    }
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    actual = {
        row[0]: row[1:]
        for row in conversation_digests(table(spark, rows[::-1])).collect()
    }
    assert actual.keys() == conversations.keys()
    for conv_id, turns in conversations.items():
        messages = build_messages(turn[1:] for turn in turns)
        transcript = "".join(
            f"{message['role']}\n{message['content']}\n" for message in messages
        )
        loss_text = "".join(
            message["content"] for message in messages if message["role"] == "assistant"
        )
        expected = (
            len(messages),
            sha256(transcript),
            len(loss_text),
            sha256(loss_text),
            len(render(messages)),
            False,
        )
        assert actual[conv_id] == expected


@pytest.mark.parametrize("size", [1, 10])
def test_long_conversation_parts_concatenate_to_full_rendering(spark, size):
    def template(history):
        """Render each turn with the previous two, so that missing context changes the output."""
        texts = ["", "", *(message["content"] for message in history)]
        return "START" + "".join(
            f"({a},{b})[{c}]" for a, b, c in zip(texts, texts[1:], texts[2:])
        )

    turn_numbers = [*range(150), 400, 700, 1000, None]
    turns = [
        (["user", "assistant"][index % 2], f"t{index}")
        for index in range(len(turn_numbers))
    ]
    rows = [(7, number, *turn) for number, turn in zip(turn_numbers, turns)] + [
        (8, 0, "user", "x")
    ]
    result = format_conversations(
        table(spark, rows), template, part_turns=8, segment_turns=size
    )
    parts = sorted(row for row in result.collect() if row.conv_id == 7)

    assert len({part.segment for part in parts}) > 5
    assert "".join(part.formatted for part in parts) == template(build_messages(turns))
    loss_texts = [
        part.formatted[slice(*span)] for part in parts for span in part.loss_spans
    ]
    assert loss_texts == [text for role, text in turns if role == "assistant"]


def test_segments_are_evenly_sized_regardless_of_turn_numbering(spark):
    texts = [f"t{index:03d}" for index in range(100)]
    conversations = {
        1: list(zip([*range(99), 2**62], texts)),
        2: [(5, text) for text in texts],
        3: [(5, "the same row")] * 100,
        None: [(None, text) for text in texts],
    }
    rows = [
        (key, number, "assistant", text)
        for key, turns in conversations.items()
        for number, text in turns
    ]

    def collect_parts(segment_turns: int) -> list:
        options = {"part_turns": 4, "segment_turns": segment_turns}
        result = format_conversations(table(spark, rows[::-1]), render, **options)
        return result.orderBy("conv_id", "segment", "part").collect()

    segmented = collect_parts(12)
    unsegmented = collect_parts(100)
    for conv_id in conversations:
        sizes = Counter(
            p.segment for p in segmented if p.conv_id == conv_id for _ in p.turns
        )
        assert list(sizes.values()) == [12] * 8 + [4]
    assert [part[3:] for part in segmented] == [part[3:] for part in unsegmented]


def test_empty_input_returns_no_rows(spark):
    assert conversation_digests(table(spark, [])).collect() == []
