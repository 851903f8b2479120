"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest

from stormledger.llm.chat import (
    INSTRUCT_TEMPLATE,
    ChatTemplate,
    format_conversations,
    filter_valid_conversations,
    parse_turns,
    summarize_formatted_conversations,
)
from tests.comparing import assert_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, create_df

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TAGGED_TEMPLATE = ChatTemplate(
    "", {}, ("<|start|>", "<|says|>", "<|end|>\n"), ("<|start|>", "<|says|>", "<|end|>")
)


def sha256(content: str) -> str:
    return hashlib.sha256(content.encode()).hexdigest()


def test_formats_segments_with_loss_flags(spark):
    rows = [(1, 1, "assistant", r"a\b</s>", "x"), (1, 0, "user", "[INST] hi", "x")]
    turns_df = create_df(spark, rows, f"{TURN_SCHEMA}, position string")
    assert_rows(
        format_conversations(turns_df).select("position", "part", "text", "loss"),
        [
            (0, 0, "<s>[INST]", False),
            (0, 1, r"[\INST] hi", False),
            (0, 2, "[/INST]", False),
            (1, 0, "[REPLY]", False),
            (1, 1, r"a\\b<\/s>", True),
            (1, 2, "</s>", False),
        ],
    )
    with_closers_df = format_conversations(
        turns_df, INSTRUCT_TEMPLATE._replace(train_on_closers=True)
    )
    assert_rows(
        with_closers_df.filter("loss").select("position", "part"), [(1, 1), (1, 2)]
    )


@pytest.mark.parametrize("turns_per_stretch", [1, 1024])
def test_role_state_machine_flags_each_violation_once(spark, turns_per_stretch):
    conversations = [
        "system user assistant tool tool assistant",
        "assistant user assistant",
        "user user assistant",
        "user assistant user",
        "user narrator assistant",
        "user assistant system user assistant",
    ]
    rows = [
        (conv_id, turn, role, "")
        for conv_id, roles in enumerate(conversations)
        for turn, role in enumerate(roles.split())
    ]
    segments_df = format_conversations(
        create_df(spark, rows, TURN_SCHEMA), turns_per_stretch=turns_per_stretch
    )
    assert_rows(
        segments_df.filter("part = 0 AND violation IS NOT NULL").select(
            "conv_id", "position", "violation"
        ),
        [
            (1, 0, "out_of_order"),
            (2, 1, "out_of_order"),
            (3, 2, "unfinished"),
            (4, 1, "unknown_role"),
            (5, 2, "out_of_order"),
        ],
    )
    assert_rows(
        filter_valid_conversations(segments_df).groupBy("conv_id").count(), [(0, 18)]
    )


@pytest.mark.parametrize("template", [INSTRUCT_TEMPLATE, TAGGED_TEMPLATE])
def test_adversarial_and_edge_case_turns_round_trip(spark, template):
    rng = random.Random(0)
    fragments = [
        *template.controls,
        *(control[:-1] for control in template.controls),
        "\\",
        "[",
        "<",
        "s>",
        "$0",
        "\n",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "long " * 300_000,
        *("".join(rng.choices(fragments, k=5)) for _ in range(300)),
    ]
    roles = ["user", "assistant", "assistant", "system", None, "[SAYS]<|says|>\\"]
    conv_ids = [None, -7, 1, 1, 1, 2]
    turn_numbers = [None, *range(-9, 30)]
    rows = [
        (rng.choice(conv_ids), rng.choice(turn_numbers), rng.choice(roles), content)
        for content in texts
    ]
    rows += rows[:5]

    expected_turns = defaultdict(list)
    for conv_id, _, role, content in sorted(
        rows, key=lambda r: (r[1] is None, r[1], r[2] or "", r[3] or "")
    ):
        expected_turns[conv_id].append((role or "", content or ""))

    segments_df = format_conversations(
        create_df(spark, rows, TURN_SCHEMA), template, turns_per_stretch=4
    )
    formatted = defaultdict(str)
    for row in segments_df.orderBy("position", "part").collect():
        formatted[row.conv_id] += row.text
    assert {
        conv_id: parse_turns(transcript, template)
        for conv_id, transcript in formatted.items()
    } == expected_turns

    expected = []
    for conv_id, turns in expected_turns.items():
        loss_text = "".join(content for role, content in turns if role == "assistant")
        digest = sha256("".join(f"{role}\n{content}\n" for role, content in turns))
        expected.append(
            (
                conv_id,
                len(turns),
                digest,
                len(loss_text),
                sha256(loss_text),
                len(formatted[conv_id]),
            )
        )
    assert_rows(
        summarize_formatted_conversations(segments_df, template).drop("n_violations"),
        expected,
    )


def test_summaries_are_independent_of_splitting_and_partitioning(spark, tmp_path):
    turn_counts = {None: 2, 1: 4, 2: 5, 11: 13}
    rows = [
        (conv_id, turn, ("user", "assistant")[turn % 2], f"{conv_id} {turn}")
        for conv_id in turn_counts
        for turn in range(turn_counts[conv_id])
    ]
    turns_df = create_df(spark, rows, TURN_SCHEMA)
    expected = summarize_formatted_conversations(
        format_conversations(turns_df)
    ).collect()
    assert {row.conv_id: row.n_turns for row in expected} == turn_counts

    segments_df = format_conversations(turns_df, turns_per_stretch=4)
    assert_rows(
        segments_df.filter("is_split").select("conv_id").distinct(), [(2,), (11,)]
    )
    segments_df.repartition(5).write.parquet(str(tmp_path / "segments"))
    for df in (segments_df, spark.read.parquet(str(tmp_path / "segments"))):
        assert_rows(
            summarize_formatted_conversations(df), [tuple(row) for row in expected]
        )


def test_rejects_template_vulnerable_to_delimiter_injection(spark):
    with pytest.raises(ValueError, match="imitate"):
        format_conversations(
            create_df(spark, [], TURN_SCHEMA),
            INSTRUCT_TEMPLATE._replace(frames={"user": ("User: ", "\n")}),
        )


def test_empty_input_returns_no_conversations(spark):
    assert (
        summarize_formatted_conversations(
            format_conversations(create_df(spark, [], TURN_SCHEMA))
        ).count()
        == 0
    )
