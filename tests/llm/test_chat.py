"""Tests for chat layouts and the chat template. All conversations are synthetic."""

import json
import random
from hashlib import sha256

import pytest

from airshed.llm.chat_layouts import (
    LAYOUTS,
    Layout,
    TurnMapping,
    explode_turns,
    convert_records,
)
from airshed.llm.chat_template import ChatTemplate, audit_formatted, format_turns
from airshed.session import configured
from airshed.sources.scratch import stored
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose
from tests.support import assert_same_rows, records, table, values

EXCHANGE = [("user", "Hi"), ("assistant", "Hello")]
MESSAGES = [{"role": role, "content": text} for role, text in EXCHANGE]
SHAREGPT_MESSAGES = [
    {"from": "human", "value": "Hi"},
    {"from": "gpt", "value": "Hello"},
]
MULTIPART_MESSAGES = [
    {"role": "user", "content": [{"type": "text", "text": "A"}, {"text": "B"}]}
]
RECORDS = [
    ({"messages": MESSAGES}, "messages", EXCHANGE),
    ({"messages": [{"content": None, "role": None}]}, "messages", [("", "")]),
    (
        {"messages": MULTIPART_MESSAGES, "system": "S"},
        "messages",
        [("system", "S"), ("user", "A\n\nB")],
    ),
    ({"conversations": SHAREGPT_MESSAGES, "meta": {"id": 1}}, "speakers", EXCHANGE),
    ({"instruction": "Hi", "input": "", "output": "Hello"}, "instruction", EXCHANGE),
    ({"prompt": "Hi", "completion": "Hello"}, "prompt", EXCHANGE),
    (
        {"question": "\ud800", "answer": 42},
        "question",
        [("user", "?"), ("assistant", "42")],
    ),
    ({"role": "human", "text": "Hi"}, "turn", [("human", "Hi")]),
    ({"pair": {"ask": "Hi", "reply": "Hello"}}, "own", EXCHANGE),
    ({"title": "Hi"}, None, []),
    ([1], None, []),
]
TURN_SCHEMA = "conv_id BIGINT, position BIGINT, step INT, role STRING, text STRING, part INT, head INT"


def make_records_df(spark, texts):
    rows = ({"conv_id": conv_id, "record": text} for conv_id, text in enumerate(texts))
    return table(
        spark, "conv_id BIGINT, position INT, record STRING, turns INT, found INT", rows
    )


def test_detects_layout_from_schema_fingerprint(spark):
    mappings = TurnMapping(("pair.ask",), "user"), TurnMapping(
        ("pair.reply",), "assistant"
    )
    custom_layout = Layout("own", ("pair.ask",), mappings)
    texts = [*(json.dumps(record) for record, _, _ in RECORDS), '{"prompt": "cut', None]
    converted_df = convert_records(
        make_records_df(spark, texts), (*LAYOUTS, custom_layout)
    )
    actual = records(converted_df.orderBy("conv_id"))
    assert [row["layout"] for row in actual] == [layout for _, layout, _ in RECORDS] + [
        None
    ] * 2
    fingerprints = [row["fingerprint"] for row in actual]
    assert (fingerprints[0], len(set(fingerprints[1:-3])), fingerprints[-3:]) == (
        fingerprints[1],
        9,
        [None] * 3,
    )
    assert values(explode_turns(converted_df), "conv_id", "step", "role", "text") == [
        (conv_id, step, *turn)
        for conv_id, (_, _, turns) in enumerate(RECORDS)
        for step, turn in enumerate(turns)
    ]


def test_loss_spans_cover_only_assistant_text(spark):
    turns = [{"role": "user", "text": "</turn>"}, {"role": "assistant", "text": "😀\\"}]
    turns_df = table(
        spark,
        TURN_SCHEMA,
        [{"position": position} | turn for position, turn in enumerate(turns)],
    )
    (actual,) = records(format_turns(turns_df))
    assert (
        actual["text"]
        == "<turn>user<says><\\/turn></turn>\n<turn>assistant<says>😀\\\\</turn>\n"
    )
    assert [
        actual["text"][span["start"] : span["end"]] for span in actual["loss_spans"]
    ] == ["😀\\\\"]


def test_adversarial_and_edge_case_turns_round_trip_across_parts(spark):
    rng = random.Random(1)
    fragments = ["<turn>", "</turn>", "<says>", "\\", "<", "turn>", "\n", "é"]
    adversarial_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(150)
    ]
    texts = [*adversarial_texts, *EDGE_CASE_TEXTS, generate_prose(40_000)]
    roles = ["user", "assistant", None, "assistant<says>"]
    long_conversation = [
        (position, rng.choice(roles), text) for position, text in enumerate(texts)
    ]
    tied_turns = [
        (0, "assistant", "a"),
        (0, "assistant", "a"),
        (0, "user", "b"),
        (None, "assistant", ""),
    ]
    conversations = {1: long_conversation, 2: tied_turns, None: [(5, "user", None)]}
    rows = [
        {"conv_id": conv_id, "position": position, "role": role, "text": text}
        for conv_id, turns in conversations.items()
        for position, role, text in reversed(turns)
    ]
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        formatted_df = stored(format_turns(table(spark, TURN_SCHEMA, rows)))
    assert formatted_df.filter("conv_id = 1").count() > 3
    assert "".join(values(formatted_df, "text")).count("<turn>") == len(rows)

    expected = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        loss_text = "".join(
            text or "" for _, role, text in turns if role == "assistant"
        )
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        expected.append((conv_id, len(turns), digests[0], len(loss_text), digests[1]))
    assert_same_rows(
        values(audit_formatted(formatted_df).drop("formatted_chars")), expected
    )


def test_rejects_control_strings_that_could_overlap():
    with pytest.raises(ValueError, match="overlap"):
        ChatTemplate(closing="###")


def test_empty_input(spark):
    turns_df = explode_turns(convert_records(make_records_df(spark, [])))
    assert values(audit_formatted(format_turns(turns_df))) == []
