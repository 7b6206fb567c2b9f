"""Tests for lossless chat formatting and role order validation. All conversation turns are synthetic."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from quotemill.llm.chat import ChatTemplate, format_chats, audit_formatted_chats
from quotemill.session import create_small_dataframe
from tests.comparing import assert_same_rows
from tests.llm.texts import as_dicts

ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "x": "narrator"}


def turns(spark, rows):
    conflicting_columns = {
        name: lit("other")
        for name in ("position", "segments", "stretch", "place", "state")
    }
    return create_small_dataframe(
        spark, rows, "conv_id long, turn long, role string, text string"
    ).withColumns(conflicting_columns)


def compute_expected_digests(rows: list[tuple]) -> list[tuple]:
    """Return each conversation's ID, turn count, transcript digest, and assistant text length and digest."""
    conversations = {}
    for conv_id, turn, role, text in rows:
        conversations.setdefault(conv_id, []).append(
            (turn is None, turn, role or "", text or "")
        )
    result = []
    for conv_id, conv_turns in conversations.items():
        transcript = "".join(
            f"{role}\n{text}\n" for *_, role, text in sorted(conv_turns)
        )
        assistant_text = "".join(
            text for *_, role, text in sorted(conv_turns) if role == "assistant"
        )
        transcript_digest, assistant_digest = (
            sha256(text.encode()).hexdigest() for text in (transcript, assistant_text)
        )
        result.append(
            (
                conv_id,
                len(conv_turns),
                transcript_digest,
                len(assistant_text),
                assistant_digest,
            )
        )
    return result


def test_formats_segments_with_loss_flags(spark):
    rows = [(1, 1, "assistant", r"a\b </turn>"), (1, 0, "user", "hi")]
    formatted = format_chats(
        turns(spark, rows), ChatTemplate(train_on_closing=True)
    ).orderBy("position")
    assert [
        tuple(segment.values())
        for row in as_dicts(formatted)
        for segment in row["segments"]
    ] == [
        ("<turn>user<text>", False),
        ("hi", False),
        ("</turn>\n", False),
        ("<turn>assistant<text>", False),
        (r"a\\b <\/turn>", True),
        ("</turn>\n", True),
    ]


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("<|start|>", "<|body|>\n", "<|end|>", ("$1", ".*"))],
)
def test_control_strings_are_escaped_and_round_trip(spark, template):
    rng = random.Random(1)
    parts = [
        *template.controls,
        "\\",
        "<",
        ">",
        "/",
        "#",
        "|",
        "turn",
        "\n",
        " ",
        "é",
        "😀",
    ]

    def make_adversarial_text() -> str:
        return "".join(rng.choices(parts, k=rng.randrange(9)))

    rows = [
        (
            i // 6,
            i % 6,
            rng.choice(["user", "assistant", make_adversarial_text()]),
            make_adversarial_text(),
        )
        for i in range(900)
    ]
    formatted = format_chats(turns(spark, rows), template)
    bodies = [row["segments"][1]["text"] for row in as_dicts(formatted)]
    assert not any(control in body for body in bodies for control in template.controls)
    assert_same_rows(
        audit_formatted_chats(formatted, template).drop(
            "formatted_chars", "n_problems"
        ),
        compute_expected_digests(rows),
    )


@pytest.mark.parametrize("stretch_turns", [256, 2], ids=["whole", "in stretches"])
def test_state_machine_flags_invalid_turns(spark, monkeypatch, stretch_turns):
    monkeypatch.setattr("quotemill.llm.chat.STRETCH_TURNS", stretch_turns)
    role_sequences = ["suaua", "uatta", "aua", "uauua", "uau", "uxua", "uasua"]
    rows = [
        (conv_id, i, ROLES[letter], "")
        for conv_id, roles in enumerate(role_sequences)
        for i, letter in enumerate(roles)
    ]
    assert_same_rows(
        format_chats(turns(spark, rows))
        .filter("problem IS NOT NULL")
        .select("conv_id", "position", "problem"),
        [
            (2, 0, "out_of_order"),
            (3, 3, "out_of_order"),
            (4, 2, "unfinished"),
            (5, 1, "unknown_role"),
            (5, 2, "out_of_order"),
            (6, 2, "out_of_order"),
        ],
    )


def test_long_conversation_spans_partitions_and_edge_case_rows_are_preserved(
    spark, many_partitions
):
    rows = [(1, 3 * i - 500, ROLES["ua"[i % 2]], f"turn {i}") for i in range(3_000)]
    rows += [
        *[(2, 0, "user", None)] * 2,
        (2, None, None, "last"),
        (2, 1, "assistant", "long " * 400_000),
    ]
    rows += [
        (None, 1, "assistant", "b"),
        (None, 1, "assistant", "a"),
        (None, 900, "user", ""),
    ]
    formatted = format_chats(turns(spark, rows))
    assert (
        formatted.filter("conv_id = 1")
        .groupBy(spark_partition_id())
        .agg(F.max("position"))
        .toArrow()
        .num_rows
        > 4
    )
    result = audit_formatted_chats(formatted).toArrow()
    assert_same_rows(
        result.drop_columns(["formatted_chars", "n_problems"]),
        compute_expected_digests(rows),
    )
    assert_same_rows(
        result.select(["conv_id", "n_problems"]), [(1, 0), (2, 2), (None, 3)]
    )


def test_empty_input_returns_no_conversations(spark):
    assert audit_formatted_chats(format_chats(turns(spark, []))).count() == 0


@pytest.mark.parametrize(
    "markers", [("###", "::", "END"), ("<a>", "\n", "</a>"), ("<a>", "<b>", "<\\a>")]
)
def test_rejects_markers_that_cannot_round_trip(markers):
    with pytest.raises(ValueError):
        ChatTemplate(*markers)
