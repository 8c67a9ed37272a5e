"""All conversations generated by these tests are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from tests.llm.support import read_parquet_rows, table, uses_python_udf
from wickwatch.llm.chat import ChatTemplate, format_chats
from wickwatch.llm.jobs import compute_chat_digests
from wickwatch.llm.tables import read_corpus

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "?": None}


def reference_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    digests = {}
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        assistant_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests[conv_id] = (
            len(turns),
            sha256(transcript.encode()).hexdigest(),
            len(assistant_text),
            sha256(assistant_text.encode()).hexdigest(),
        )
    return digests


def test_sample_conversations_round_trip(spark, sample_dir):
    result = compute_chat_digests(read_corpus(spark, sample_dir, "conversations"))
    rows = read_parquet_rows(
        sample_dir, "conversations", "conv_id", "turn", "role", "text"
    )
    assert {row.conv_id: row[1:5] for row in result.collect()} == reference_digests(
        rows
    )
    assert not uses_python_udf(result)


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|start|>", ": ", "<|end|>", "", "&")]
)
def test_adversarial_text_and_edge_cases_round_trip(spark, template):
    rng = random.Random(3)
    markers = [
        template.turn_start,
        template.role_end,
        template.turn_end,
        template.escape_character,
    ]
    fragments = [
        *markers,
        *(marker[:-1] for marker in markers),
        *"0123>\n😀é",
        "assistant",
    ]
    rows = [
        (
            rng.choice([None, *range(20)]),
            rng.choice([None, -5, 5000, *range(6)]),
            rng.choice(
                [*ROLES.values(), "assistant", "".join(rng.choices(fragments, k=2))]
            ),
            rng.choice([None, "", *["".join(rng.choices(fragments, k=8))] * 6]),
        )
        for _ in range(300)
    ]
    rows += [
        *rows[:20],
        (30, 0, "assistant", "long " * 200_000),
        *((31, turn, "user", "hi") for turn in range(3000)),
    ]
    result = compute_chat_digests(
        table(spark, TURNS_SCHEMA, rows, clashing=True), template
    ).collect()
    assert len(result) == len(reference_digests(rows)) and {
        row.conv_id: row[1:5] for row in result
    } == reference_digests(rows)


def test_segments_include_loss_mask(spark):
    turns = table(
        spark, TURNS_SCHEMA, [(1, 1, "assistant", "</turn>\\"), (1, 0, "user", "hi")]
    )
    row = format_chats(turns, ChatTemplate(loss_on_turn_end=True)).first()
    assert [tuple(segment) for segment in row.segments] == [
        ("<turn>user\n", False),
        ("hi", False),
        ("</turn>\n", False),
        ("<turn>assistant\n", False),
        ("\\2\\0", True),
        ("</turn>\n", True),
    ]


@pytest.mark.parametrize("turns_per_part", [1, 3, 1024])
def test_state_machine_validates_role_order_across_parts(spark, turns_per_part):
    expected = dict.fromkeys(["ua", "suaua", "uattaua"], "valid") | dict.fromkeys(
        ["s", "uau", "uat"], "unfinished"
    )
    expected |= dict.fromkeys(["a", "uaa", "uuaua", "uasua", "u?a"], "out_of_order")
    rows = [
        (sequence, turn, ROLES[role_code], "x")
        for sequence in expected
        for turn, role_code in enumerate(sequence)
    ]
    parts = format_chats(
        table(spark, TURNS_SCHEMA.replace("bigint", "string", 1), rows),
        turns_per_part=turns_per_part,
    ).collect()
    assert {(row.conv_id, row.status) for row in parts} == set(expected.items())
    assert max(len(row.segments) for row in parts) <= 3 * turns_per_part


def test_empty_table(spark):
    assert compute_chat_digests(table(spark, TURNS_SCHEMA, [])).count() == 0


@pytest.mark.parametrize(
    "settings",
    [
        {"turn_start": "###"},
        {"turn_end": "<turn>"},
        {"role_end": ""},
        {"escape_character": "/"},
        {"accepting": ("x",)},
    ],
)
def test_rejects_invalid_templates(settings):
    with pytest.raises(ValueError):
        ChatTemplate(**settings)
