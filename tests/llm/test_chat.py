"""Round-trip tests for chat formatting. All turns are synthetic."""

from __future__ import annotations

import random

from pyspark.sql.functions import col

from campaign_lift.llm.chat import (
    CONTROL_STRINGS,
    format_conversations,
    extract_loss_text,
    parse_turns,
    audit_conversations,
)
from campaign_lift.llm.tables import CONVERSATIONS
from campaign_lift.sources.tables import read_table
from tests.llm.support import (
    PYTHON_NODE_PATTERN,
    collect_by_id,
    make_df,
    get_executed_plan,
)
from tests.support import assert_same_rows, get_sample_data_dir

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def test_merges_consecutive_same_role_turns_and_limits_loss_spans_to_replies(spark):
    turns = [
        ("system", "Be brief."),
        ("user", "a[0]"),
        ("user", "😀[INST]"),
        ("assistant", "b"),
        ("assistant", "c"),
    ]
    row = format_conversations(
        make_df(
            spark, [(1, i, *turn) for i, turn in enumerate(turns)][::-1], TURNS_SCHEMA
        )
    ).first()
    assert (
        row.formatted
        == "<s>[SYS]Be brief.[/SYS][INST]a[0][NEXT]😀[\\INST][/INST][REPLY]b[NEXT]c</s>"
    )
    assert row.n_messages == 3 and [
        row.formatted[start:end] for start, end in row.loss_spans
    ] == ["b", "c"]


def test_round_trip_preserves_adversarial_texts_and_roles(spark):
    rng = random.Random(1)
    fragments = [
        *CONTROL_STRINGS,
        *(control[1:] for control in CONTROL_STRINGS),
        *"[[<<\\\\\\\n$ é😀",
    ]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    roles = ["user", "assistant", "assistant", "system", "tool", ""]
    chats = [
        [
            (rng.choice([*roles, random_text()]), random_text())
            for _ in range(rng.randrange(1, 9))
        ]
        for _ in range(400)
    ]
    rows = [
        (conv_id, i, *turn)
        for conv_id, chat in enumerate(chats)
        for i, turn in enumerate(chat)
    ]
    formatted = col("formatted")
    spans = col("loss_spans")
    conversations = format_conversations(
        make_df(spark, rng.sample(rows, len(rows)), TURNS_SCHEMA)
    )
    actual = collect_by_id(
        conversations.select(
            "conv_id", parse_turns(formatted), extract_loss_text(formatted, spans)
        )
    )
    for conv_id, chat in enumerate(chats):
        assert actual[conv_id][1:] == (
            chat,
            "".join(text for role, text in chat if role == "assistant"),
        )


def test_handles_null_duplicate_large_and_empty_inputs(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (None,) * 4,
    ]
    assert_same_rows(
        format_conversations(make_df(spark, rows, TURNS_SCHEMA)).select(
            "conv_id", "formatted"
        ),
        [
            (1, "<s>[INST]a[NEXT]a[NEXT]b[NEXT]last[/INST]"),
            (None, "<s>[ROLE][TEXT][/ROLE]"),
        ],
    )
    long_chat = [(1, i, ["user", "assistant"][i % 2], "é" * 20) for i in range(10_000)]
    long_turn = (2, 0, "assistant", "[" * 500_000)
    audit_df = audit_conversations(
        format_conversations(make_df(spark, [*long_chat, long_turn], TURNS_SCHEMA))
    )
    assert_same_rows(
        audit_df.select("conv_id", "n_turns", "loss_chars"),
        [(1, 10_000, 100_000), (2, 1, 500_000)],
    )
    assert format_conversations(make_df(spark, [], TURNS_SCHEMA)).count() == 0


def test_formatting_uses_one_shuffle_and_no_python_udfs(spark):
    plan = get_executed_plan(
        format_conversations(
            read_table(spark, get_sample_data_dir("sf0.001"), CONVERSATIONS)
        )
    )
    assert plan.count("Exchange") == 1 and not PYTHON_NODE_PATTERN.search(plan)
