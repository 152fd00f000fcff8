"""Tests for reply-tree paths against a reference traversal and chat template round trips. All turns are synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from marketlake.llm.chat_template import (
    ChatTemplate,
    format_conversations,
    extract_loss_texts,
)
from marketlake.llm.reply_trees import select_best_paths, turns_to_messages
from tests.llm.texts import make_df

MESSAGES_SCHEMA = "conv_id bigint, message_id bigint, parent_id bigint, role string, text string, score double"
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def collect_branch_texts(paths) -> list[tuple]:
    return sorted(
        (row.conv_id, row.branch, [turn.text for turn in row.turns])
        for row in paths.collect()
    )


@pytest.mark.parametrize("n_best", [1, 3, None])
def test_best_paths_match_leaf_to_root_traversal(spark, n_best):
    rng, rows, expected = random.Random(0), [], []
    for conv_id, (n_messages, max_parent_distance) in enumerate(
        [(1, 1), (2, 1), (64, 1), (65, 1), (90, 3), (200, 200)]
    ):
        parents = [
            None,
            *(
                rng.randrange(max(i - max_parent_distance, 0), i)
                for i in range(1, n_messages)
            ),
        ]
        scores = [rng.randrange(3) for _ in parents]
        rows += [
            (conv_id, i, parents[i], "user", str(i), scores[i])
            for i in range(n_messages)
        ]
        paths = [[leaf] for leaf in range(n_messages) if leaf not in parents]
        for path in paths:
            while parents[path[0]] is not None:
                path.insert(0, parents[path[0]])
        paths.sort(
            key=lambda path: (
                -sum(scores[i] for i in path) / len(path),
                -len(path),
                path[-1],
            )
        )
        expected += [
            (conv_id, branch, list(map(str, path)))
            for branch, path in enumerate(paths[:n_best], 1)
        ]
    assert (
        collect_branch_texts(
            select_best_paths(make_df(spark, MESSAGES_SCHEMA, rows), n_best)
        )
        == expected
    )


def test_handles_orphans_cycles_nulls_and_duplicates(spark):
    rows = [
        (1, 5, 99, None, "orphan", None),
        (1, 6, 5, "user", None, float("nan")),
        (2, 1, 2, "user", "in a cycle", 9),
        (2, 2, 1, "user", "in a cycle", 9),
        (2, 3, 2, "user", "below a cycle", 9),
        (2, 4, None, "user", "first draft", 1),
        (2, 4, None, "user", "better draft", 2),
        (2, 4, None, "user", "better draft", 2),
        (None, 1, None, "user", "no conversation", 0),
        (3, None, None, "user", "no id", 0),
    ]
    messages = make_df(spark, MESSAGES_SCHEMA, rows).withColumns(
        {name: F.lit("clash") for name in ("id", "length", "turns")}
    )
    assert collect_branch_texts(select_best_paths(messages, None)) == [
        (1, 1, ["orphan", ""]),
        (2, 1, ["better draft"]),
    ]
    assert format_conversations(select_best_paths(messages.limit(0))).count() == 0


def test_turn_order_is_deterministic(spark):
    rows = [
        (1, None, "user", "d"),
        (1, 7, "user", "c"),
        (1, 7, "user", "c"),
        (1, 7, "assistant", "b"),
        (1, -2, None, None),
    ]
    assert collect_branch_texts(
        select_best_paths(turns_to_messages(make_df(spark, TURNS_SCHEMA, rows)))
    ) == [(1, 1, ["", "b", "c", "c", "d"])]


def test_formats_conversation_with_loss_mask(spark):
    rows = [(1, 0, "user", "😀 [INST]"), (1, 1, "assistant", "a\\b</s>")]
    result = format_conversations(
        select_best_paths(turns_to_messages(make_df(spark, TURNS_SCHEMA, rows)))
    )
    (row,) = result.collect()
    assert (
        row.formatted
        == r"<s>[ROLE]user[/ROLE]😀 [\INST]</s>[ROLE]assistant[/ROLE]a\\b<\/s></s>"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [r"a\\b<\/s>"]
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("EvalPython", "InPandas", "InArrow"))


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("<|begin|>", "<|head|>", "<|body|>", "<|end|>", ())],
)
def test_template_round_trips_arbitrary_text(spark, template):
    rng = random.Random(0)
    fragments = [
        *template.control_strings,
        "\\",
        "\\\\",
        "<",
        "[",
        "/s>",
        "$1",
        "\n",
        "é",
        "assistant",
        "",
    ]

    def random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    chats = [
        [
            {"role": rng.choice(["assistant", random_text()]), "text": random_text()}
            for _ in range(i % 6)
        ]
        for i in range(400)
    ]
    chats.append([{"role": "assistant", "text": "</s>\\😀" * 100_000}])
    chats.append(
        [{"role": "assistant", "text": random_text() * 9} for _ in range(20_480)]
    )
    formatted_df = format_conversations(
        make_df(
            spark,
            "at int, turns array<struct<role string, text string>>",
            enumerate(chats),
        ),
        template,
    )
    for row in formatted_df.select(
        "at", "formatted", template.parse("formatted"), extract_loss_texts(template)
    ).collect():
        chat_idx, formatted_text, turns, loss_texts = row
        assert [turn.asDict() for turn in turns] == chats[chat_idx]
        assert loss_texts == [
            turn["text"] for turn in chats[chat_idx] if turn["role"] == "assistant"
        ]
        assert sum(map(formatted_text.count, template.control_strings)) == 1 + 3 * len(
            chats[chat_idx]
        )


def test_rejects_markers_that_message_text_could_spoof():
    with pytest.raises(ValueError):
        ChatTemplate(role_end="\n")
