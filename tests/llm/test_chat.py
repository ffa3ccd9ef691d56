"""All chat turns in this file are synthetic test data."""

import hashlib
import random

from pyspark.sql import functions as F

from tallyhouse.llm.chat import audit_examples, expand_examples
from tests.llm.support import EDGE_CASE_TEXTS

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def digest(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def test_creates_one_example_per_reply_with_loss_on_that_reply_only(spark):
    messages = [
        ("user", "hi"),
        ("assistant", "é</s>"),
        ("user", "more"),
        ("assistant", "no"),
    ]
    rows = [
        (1, turn, *message) for turn, message in enumerate([*messages, ("user", "bye")])
    ]
    turns = spark.createDataFrame(
        [*reversed(rows), (2, 0, "user", "alone")], TURNS_SCHEMA
    )
    first, second = expand_examples(turns).orderBy("n_turns").collect()

    assert (
        first.text == r"<s>[ROLE]user[/ROLE]hi</s><s>[ROLE]assistant[/ROLE]é<\/s></s>"
    )
    assert (
        second.text
        == first.text + "<s>[ROLE]user[/ROLE]more</s><s>[ROLE]assistant[/ROLE]no</s>"
    )
    assert [row.text[row.loss_start : row.loss_end] for row in (first, second)] == [
        r"é<\/s>",
        "no",
    ]


def test_arbitrary_conversations_round_trip(spark, spread_out):
    rng = random.Random(1)
    fragments = [
        "<",
        "[",
        "\\",
        "/",
        "s>",
        "ROLE]",
        "INST]",
        "</s>",
        "<s>[ROLE]",
        "\n",
        "😀",
        "%s$1",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=8)) for _ in range(200)),
    ]
    roles = ["user", "assistant", "assistant", "system", None, "[/ROLE]"]
    conv_ids = [None, *range(40), *[7] * 20]
    turn_numbers = [None, *range(30)]
    rows = [
        tuple(map(rng.choice, (conv_ids, turn_numbers, roles, texts)))
        for _ in range(600)
    ]
    rows += [*rows[:20], (50, 0, "assistant", "long " * 400_000), (51, 0, "user", None)]
    turns = spark.createDataFrame(rows, TURNS_SCHEMA).withColumns(
        {"end": F.lit(1), "n_turns": F.lit("x")}
    )

    audit_rows = audit_examples(expand_examples(turns, keep_unanswered=True)).collect()
    assert {row.conv_id for row in audit_rows} == {row[0] for row in rows}
    for row in audit_rows:
        expected_turns = sorted(
            (turn is None, turn or 0, role or "", text or "")
            for conv_id, turn, role, text in rows
            if conv_id == row.conv_id
        )
        replies = [text for *_, role, text in expected_turns if role == "assistant"]
        lines = [f"{role}\n{text}\n" for *_, role, text in expected_turns]
        assert row[1:5] == (
            len(expected_turns),
            digest(lines),
            sum(map(len, replies)),
            digest(replies),
        )


def test_empty_input_produces_no_examples(spark):
    assert audit_examples(
        expand_examples(spark.createDataFrame([], TURNS_SCHEMA))
    ).isEmpty()
