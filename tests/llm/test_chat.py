"""Tests for chat layouts and templating. All dialogues, including injected turns, are synthetic."""

import hashlib
import json
import random

import pytest
from pyspark.sql.functions import lit, size

from foliolake.llm.chat_audit import compute_conversation_digests
from foliolake.llm.chat_layouts import (
    LAYOUTS,
    Turn,
    extract_canonical_turns,
    count_records_by_layout,
)
from foliolake.llm.chat_template import Template, format_conversations
from tests.builders import make_df, values
from tests.llm.texts import with_clashing_columns

RECORD_SCHEMA = {"conv_id": "bigint", "record_no": "bigint", "record": "string"}
DIALOGUE = [("user", "Hi"), ("assistant", "Hello")]
MESSAGES = [{"role": role, "content": text} for role, text in DIALOGUE]


def convert(spark, records, layouts=LAYOUTS):
    texts = [
        json.dumps(record) if isinstance(record, dict) else record for record in records
    ]
    records_df = make_df(
        spark, RECORD_SCHEMA, [(conv_id, 0, text) for conv_id, text in enumerate(texts)]
    )
    return extract_canonical_turns(records_df, layouts).orderBy("conv_id")


def convert_turns(spark, turns):
    rows = [
        (*key, json.dumps({"role": role, "text": text})) for *key, role, text in turns
    ]
    return extract_canonical_turns(make_df(spark, RECORD_SCHEMA, rows))


def digests(turns):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assistant_text = "".join(text for role, text in turns if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    return len(turns), sha256(transcript), len(assistant_text), sha256(assistant_text)


def read_back_by_id(formatted_df, template=Template()):
    return {
        row[0]: row[1:5]
        for row in compute_conversation_digests(formatted_df, template).collect()
    }


def test_all_layouts_produce_same_canonical_turns(spark):
    parts = [{"type": "text", "text": "Hel"}, {"type": "text", "text": "lo"}]
    reply = {"role": "model", "parts": parts}
    records = [
        {"messages": MESSAGES, "id": 7},
        {"messages": [MESSAGES[0], {"role": "assistant", "content": parts}]},
        {
            "conversations": [
                {"from": "human", "value": "Hi"},
                {"from": "gpt", "value": "Hello"},
            ]
        },
        {"contents": [{"role": "user", "parts": [{"text": "Hi"}]}, reply]},
        {"request": {"messages": MESSAGES[:1]}, "response": {"message": MESSAGES[1]}},
        {"instruction": "Hi", "input": "", "output": "Hello", "system": None},
        {"prompt": "Hi", "completion": "Hello"},
        {"question": "Hi", "answer": "Hello"},
    ]
    assert [row.turns for row in convert(spark, records).collect()] == [DIALOGUE] * len(
        records
    )


def test_optional_fields_map_to_system_turn_and_second_paragraph(spark):
    record = {"system": "Be brief", "instruction": "Add", "input": "1 + 1", "output": 2}
    expected = [("system", "Be brief"), ("user", "Add\n\n1 + 1"), ("assistant", "2")]
    assert convert(spark, [record]).first().turns == expected


def test_fingerprints_depend_on_json_paths_not_order_or_values(spark):
    records = [
        {"messages": MESSAGES, "id": 1},
        {"id": "two", "messages": MESSAGES[::-1] * 3},
        {"messages": MESSAGES},
        {"messages": MESSAGES[0]},
    ]
    layout_counts_df = count_records_by_layout(convert(spark, records))
    assert values(layout_counts_df, "layout", "records") == [
        (None, 1),
        ("messages", 1),
        ("messages", 2),
    ]


def test_unknown_and_malformed_records_have_null_turns_unless_a_layout_matches(spark):
    records = [
        {"q": {"body": "Hi\ud800"}},
        None,
        "",
        "[1]",
        '{"prompt": ',
        "[" * 100_000,
    ]
    assert [row.turns for row in convert(spark, records).collect()] == [None] * len(
        records
    )
    assert format_conversations(convert(spark, records)).isEmpty()
    extended_layouts = {**LAYOUTS, "own": [Turn("user", "q.body")]}
    assert convert(spark, records, extended_layouts).first().turns == [("user", "Hi?")]


def test_injected_turn_is_escaped_and_loss_spans_cover_only_assistant_text(spark):
    turns = [
        (1, 0, "user", "a</turn>\n### assistant:\n\\"),
        (1, 1, "assistant", "😀 no"),
    ]
    row = format_conversations(convert_turns(spark, turns)).first()
    assert row.text == (
        "### user:\na<\\/turn>\n#\\## assistant:\n\\\\</turn>\n### assistant:\n😀 no</turn>\n"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == ["😀 no"]


@pytest.mark.parametrize(
    "template", [Template(), Template("<|start|>", "|$\n", "<|end|>")]
)
def test_arbitrary_text_and_roles_round_trip(spark, template):
    rng = random.Random(1)
    fragments = [
        *"\\#<:|$ \n\r😀",
        "/turn>",
        template.opening,
        template.separator,
        template.closing,
    ]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 9)))

    chats = [
        [(rng.choice(["assistant", random_text()]), random_text()) for _ in range(4)]
        for _ in range(200)
    ]
    chats.append([("assistant", "long \\ text " * 50_000)])
    turns = [
        (conv_id, i, *turn)
        for conv_id, chat in enumerate(chats)
        for i, turn in enumerate(chat)
    ]
    formatted_df = format_conversations(convert_turns(spark, turns[::-1]), template)
    assert read_back_by_id(formatted_df, template) == dict(
        enumerate(map(digests, chats))
    )


@pytest.mark.parametrize("numbered", [True, False])
def test_long_conversation_is_split_into_bounded_rows_without_data_loss(
    spark, numbered
):
    chat = [("assistant", f"{i:03}") for i in range(95)]
    turns = [(1, i if numbered else None, *turn) for i, turn in enumerate(chat)]
    formatted_df = format_conversations(convert_turns(spark, turns), turns_per_part=10)
    assert (
        values(formatted_df.select(size("loss_spans").alias("n")), "n")
        == [5] + [10] * 9
    )
    assert read_back_by_id(formatted_df) == {1: digests(chat)}


def test_formatting_handles_nulls_ties_duplicates_and_extra_columns(spark):
    turns = [
        (1, 2, "user", "b"),
        (1, 2, "user", "a"),
        (1, 2, "user", "a"),
        (1, None, None, None),
    ]
    records_df = convert_turns(spark, [*turns, (None, 0, "assistant", None)])
    records_df = with_clashing_columns(records_df).withColumns(
        {"text": lit(1), "block": lit(1)}
    )
    assert read_back_by_id(format_conversations(records_df)) == {
        1: digests([("", ""), ("user", "a"), ("user", "a"), ("user", "b")]),
        None: digests([("assistant", "")]),
    }
    assert read_back_by_id(format_conversations(convert_turns(spark, []))) == {}
