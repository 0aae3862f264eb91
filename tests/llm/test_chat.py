"""Tests for chat event folding and formatting. All conversations are synthetic."""

from random import Random

import pytest
from pyspark.sql import functions as F

from pricelake.llm.chat import ChatTemplate, fold_events, format_conversations
from tests.llm.corpus import EDGE_CASE_TEXTS, table, with_conflicting_columns
from tests.support import collect_dicts, explain_plan, values

EVENT_SCHEMA = "conv_id long, turn long, seq long, kind string, role string, text string, message_id long"
INST_TEMPLATE = ChatTemplate("[INST]", "[/INST]", "</s>", reserved=("<s>",))

HISTORIES = [
    ([("message", "user", "Hi")], ("user", "Hi")),
    (
        [("message", "bot", "A"), ("delta", None, "b"), ("delta", None, "b")],
        ("bot", "Abb"),
    ),
    (
        [("message", "user", "tpyo"), ("delta", None, "!"), ("edit", None, "typo")],
        ("user", "typo"),
    ),
    (
        [("delta", "bot", "no"), ("regenerate", None, None), ("delta", None, "yes")],
        ("bot", "yes"),
    ),
    (
        [("message", "user", "oops"), ("delete", None, None), ("delta", None, "late")],
        None,
    ),
    ([("delete", "user", None), ("message", "tool", "back")], ("tool", "back")),
    ([("delta", None, "only"), ("delta", None, None)], ("", "only")),
    (
        [("message", "user", None), ("typing", "tool", "x"), (None, "tool", "y")],
        ("user", ""),
    ),
]


@pytest.mark.parametrize("hot_from", [250_000, 2])
def test_fold_events_handles_out_of_order_and_duplicate_events(
    spark, max_group_rows, hot_from
):
    max_group_rows(hot_from)
    events = [
        (1, turn, seq, *event)
        for turn, (history, _) in enumerate(HISTORIES)
        for seq, event in enumerate(history)
    ]
    event_log = events + events[::2]
    Random(1).shuffle(event_log)
    folded = fold_events(
        with_conflicting_columns(table(spark, EVENT_SCHEMA, event_log), "part", "live")
    )
    expected = [
        (turn, *final_message)
        for turn, (_, final_message) in enumerate(HISTORIES)
        if final_message
    ]
    assert values(folded, "turn", "role", "text") == expected


def test_ties_and_nulls_are_ordered_deterministically(spark):
    events = [
        (None, None, 0, "message", "user", "last"),
        (None, 0, 1, "delta", "user", "c"),
        (None, 0, 1, "delta", "user", "b"),
        (None, 0, 1, "message", "user", "a"),
        (None, 0, None, "message", "user", "unnumbered"),
        (None, 0, 0, "message", "system", "same turn", 9),
    ]
    formatted = format_conversations(table(spark, EVENT_SCHEMA, events), INST_TEMPLATE)
    assert values(formatted, "part", "formatted") == [
        (None, "[INST]user[/INST]last</s>"),
        (0, "[INST]system[/INST]same turn</s>[INST]user[/INST]abc</s>"),
    ]


def test_loss_mask_matches_escaped_assistant_text(spark):
    events = [
        (1, 0, 0, "message", "user", "🪙</s>"),
        (1, 1, 0, "message", "assistant", "a\\[INST]"),
    ]
    [row] = collect_dicts(
        format_conversations(table(spark, EVENT_SCHEMA, events), INST_TEMPLATE)
    )
    assert (
        row["formatted"]
        == r"[INST]user[/INST]🪙<\/s></s>[INST]assistant[/INST]a\\[\INST]</s>"
    )
    [span] = row["loss_spans"]
    assert row["formatted"][span["start"] :][: span["length"]] == r"a\\[\INST]"


@pytest.mark.parametrize("template", [ChatTemplate(), INST_TEMPLATE])
def test_adversarial_texts_round_trip_in_multipart_conversation(spark, template):
    rng = Random(2)
    controls = template.control_strings
    fragments = [
        *controls,
        *(control[:-1] for control in controls),
        *"\\\\<>[]|\n$1é🪙",
        "\\E",
    ]
    texts = EDGE_CASE_TEXTS + ["".join(rng.choices(fragments, k=5)) for _ in range(400)]
    turns = [(rng.choice(["user", "assistant", controls[1]]), text) for text in texts]
    events = [(1, turn, 0, "message", *message) for turn, message in enumerate(turns)]

    parts = format_conversations(
        table(spark, EVENT_SCHEMA, events), template, turns_per_part=50
    )
    parsed = parts.orderBy("part").select(
        template.parse(F.col("formatted")).alias("turns"),
        template.masked_text(F.col("formatted"), F.col("loss_spans")).alias("loss"),
    )
    rows = parsed.collect()
    assert max(len(row.turns) for row in rows) == 50
    expected_turns = [(role, text or "") for role, text in turns]
    assert [turn for row in rows for turn in row.turns] == expected_turns
    assistant_texts = [text for role, text in expected_turns if role == "assistant"]
    assert "".join(row.loss for row in rows) == "".join(assistant_texts)


def test_formatting_shuffles_once_without_python_udfs_and_handles_empty_input(
    spark, tmp_path
):
    table(spark, EVENT_SCHEMA, []).write.parquet(str(tmp_path / "log"))
    formatted = format_conversations(spark.read.parquet(str(tmp_path / "log")))
    assert explain_plan(formatted).count("hashpartitioning") == 1
    assert "Python" not in explain_plan(formatted)
    assert formatted.collect() == []


@pytest.mark.parametrize("reserved", ["#", "<a\\>", "<<SYS>>", "<|im_end|>\n"])
def test_rejects_templates_that_cannot_round_trip(reserved):
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(reserved=(reserved,))
