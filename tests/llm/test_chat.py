"""Test chat formatting. All conversations are synthetic, and some attempt to inject turns."""

import random

import pytest

from footfall.llm.chat import (
    CHATML,
    ChatTemplate,
    format_conversations,
    valid_conversations,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_random_texts,
    table,
    with_extra_columns,
)
from tests.support import assert_rows
from tests.test_scale import assert_no_shuffle_skew

BRACKET_TEMPLATE = ChatTemplate(
    "[turn]", "[/turn]", learned_roles=["user"], learned_parts=["body", "footer"]
)


def collect_formatted_turns(spark, rows, *format_args):
    turns_df = with_extra_columns(
        table(spark, rows, "conversations"), "block", "position", "previous", "segments"
    )
    return (
        format_conversations(turns_df, *format_args)
        .orderBy("conv_id", "position")
        .collect()
    )


def get_turn_text(turn):
    return "".join(segment.text for segment in turn.segments)


def test_loss_mask_includes_only_assistant_text(spark):
    user_turn, assistant_turn = collect_formatted_turns(
        spark, [(1, 1, "assistant", "a <|im_end|> b\\"), (1, 0, "user", "hi")]
    )
    assert get_turn_text(user_turn) == "<|im_start|>user\nhi<|im_end|>\n"
    assert [
        segment.text
        for turn in (user_turn, assistant_turn)
        for segment in turn.segments
        if segment.loss
    ] == ["a <\\|im_end|> b\\"]


def test_template_controls_delimiters_and_loss_mask(spark):
    (turn,) = collect_formatted_turns(spark, [(1, 0, "user", "hi")], BRACKET_TEMPLATE)
    assert turn.segments == [
        ("header", "[turn]user\n", False),
        ("body", "hi", True),
        ("footer", "[/turn]\n", True),
    ]


@pytest.mark.parametrize("template", [CHATML, BRACKET_TEMPLATE])
def test_escaping_round_trips_and_prevents_turn_injection(spark, template):
    delimiters = [template.opening, template.closing]
    fragments = [
        *delimiters,
        delimiters[0][0],
        *(delimiter[1:] for delimiter in delimiters),
        "\\",
        "\n",
        "% +",
        "\U0001f41f",
    ]
    texts = [
        *generate_random_texts(1, fragments, longest=8),
        *EDGE_CASE_TEXTS,
        template.closing * 100_000,
        "<" + "\\" * 300_000,
    ]
    rows = [(1, i, texts[-3 - i % 100], text) for i, text in enumerate(texts)]
    for turn, (_, _, role, text) in zip(
        collect_formatted_turns(spark, rows, template), rows, strict=True
    ):
        assert template.read_turn(get_turn_text(turn)) == (role or "", text or "")
        assert [get_turn_text(turn).count(delimiter) for delimiter in delimiters] == [
            1,
            1,
        ]


@pytest.mark.parametrize("block_turns", [3, 1024])
def test_violations_match_sequential_state_machine(spark, block_turns):
    rng = random.Random(2)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "robot", None]
    conversations = {
        conv_id: [
            (rng.choice([None, *range(-5, 20)]), rng.choice(roles))
            for _ in range(rng.randint(1, 25))
        ]
        for conv_id in [None, *range(30)]
    }
    expected = []
    for conv_id, turns in conversations.items():
        allowed_roles = CHATML.first_roles
        sorted_turns = sorted(
            (turn is None, turn or 0, role or "") for turn, role in turns
        )
        for position, (*_, role) in enumerate(sorted_turns):
            violations = {
                "unknown_role": role not in CHATML.next_roles,
                "out_of_order": role not in allowed_roles,
                "unfinished": position == len(turns) - 1 and role != "assistant",
            }
            expected.append(
                (
                    conv_id,
                    position,
                    role,
                    next(filter(violations.get, violations), None),
                )
            )
            allowed_roles = CHATML.next_roles.get(role, [])
    rows = [
        (conv_id, *turn, "text")
        for conv_id, turns in conversations.items()
        for turn in turns
    ]
    assert [
        (
            turn.conv_id,
            turn.position,
            CHATML.read_turn(get_turn_text(turn))[0],
            turn.violation,
        )
        for turn in collect_formatted_turns(spark, rows, CHATML, block_turns)
    ] == expected


def test_large_conversation_does_not_cause_shuffle_skew(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 32)
    select_exprs = (
        "IF(id % 3 = 0, -1, id DIV 9) AS conv_id",
        "id DIV 3 AS turn",
        "'user' AS role",
        "md5(string(id)) AS text",
    )
    assert_no_shuffle_skew(
        format_conversations(session.range(150_000).selectExpr(*select_exprs))
    )


def test_filters_out_all_turns_of_invalid_conversations(spark):
    roles_by_conv_id = {
        1: ["system", "user", "assistant"],
        2: ["user", "user", "assistant"],
        None: ["user"],
    }
    rows = [
        (conv_id, turn, role, "")
        for conv_id, roles in roles_by_conv_id.items()
        for turn, role in enumerate(roles)
    ]
    turns_df = table(spark, rows, "conversations")
    assert_rows(
        valid_conversations(format_conversations(turns_df)).select("conv_id"),
        [(1,)] * 3,
    )
    assert format_conversations(turns_df.limit(0)).isEmpty()


@pytest.mark.parametrize("closing", ["#", "##", "\\end", "[a<b]"])
def test_rejects_delimiters_that_cannot_be_escaped(closing):
    with pytest.raises(ValueError, match="reversibly"):
        ChatTemplate(closing=closing)
