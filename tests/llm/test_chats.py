"""Tests for chat formatting. All conversations are synthetic."""

import random
from collections import defaultdict

from stayline.llm.chats import ChatTemplate, format_chats
from tests.llm.corpus import get_physical_plan, with_clashing_columns

SCHEMA = "conv_id long, turn long, role string, text string"
PLAIN_TEMPLATE = ChatTemplate(before_role="", after_role=": ", after_text="\n")


def test_maximal_conversations_match_brute_force(spark, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    rng = random.Random(3)
    chats = [
        [
            (rng.choice(["user", "assistant"]), rng.choice("ab"))
            for _ in range(rng.randint(1, 4))
        ]
        for _ in range(200)
    ]
    long_chat = [("user", str(n)) for n in range(400)]
    chats += [long_chat[:-1], long_chat]
    rows = [
        (i, 10 * n + i, *turn)
        for i, chat in enumerate(chats)
        for n, turn in enumerate(chat)
    ]
    rng.shuffle(rows)
    expected = {
        (i, chats.count(chat)): "".join(f"{role}: {text}\n" for role, text in chat)
        for i, chat in enumerate(chats)
        if chats.index(chat) == i
        and not any(
            len(other) > len(chat) and other[: len(chat)] == chat for other in chats
        )
    }
    actual = defaultdict(str)
    for row in sorted(
        format_chats(
            spark.createDataFrame(rows, SCHEMA), PLAIN_TEMPLATE, turns_per_part=150
        ).collect()
    ):
        assert row.n_turns <= 150
        actual[row.conv_id, row.copies] += row.text
    assert actual == expected


def test_renders_template_and_marks_trained_spans(spark):
    rows = [
        (1, 0, "user", "Ça va?"),
        (1, 1, "assistant", "Très bien"),
        (2, 0, "user", "Ça va?"),
    ]
    chats_df = format_chats(with_clashing_columns(spark.createDataFrame(rows, SCHEMA)))
    (chat,) = chats_df.collect()
    assert (
        chat.text
        == "<|im_start|>user\nÇa va?<|im_end|>\n<|im_start|>assistant\nTrès bien<|im_end|>\n"
    )
    assert [
        chat.text.encode()[start:end].decode() for start, end in chat.trained_spans
    ] == ["Très bien<|im_end|>\n"]
    assert not any(
        keyword in get_physical_plan(chats_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_handles_edge_case_rows(spark):
    long_text = "x" * 1_000_000
    rows = [
        *[
            (1, 0, None, None),
            (1, 0, None, None),
            (1, None, "user", "last"),
            (1, 5, "user", long_text),
        ],
        *[
            (2, 0, "user", "tie"),
            (2, 0, "user", "other"),
            (3, 7, "user", "other"),
            (3, 7, "user", "tie"),
        ],
        *[(4, 0, "ab", "c"), (5, 0, "a", "bc"), (None, 0, "user", "nobody's")],
    ]
    chats = {
        row.conv_id: row
        for row in format_chats(
            spark.createDataFrame(rows, SCHEMA), PLAIN_TEMPLATE
        ).collect()
    }
    assert {i: (chat.n_turns, chat.copies) for i, chat in chats.items()} == {
        1: (3, 1),
        2: (2, 2),
        4: (1, 1),
        5: (1, 1),
    }
    assert chats[1].text == f"unknown: \nuser: {long_text}\nuser: last\n"


def test_handles_empty_input(spark):
    assert format_chats(spark.createDataFrame([], SCHEMA)).collect() == []
