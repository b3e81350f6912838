"""All chat turns in these tests are synthetic."""

import random
import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from shelfpick.llm.chat import (
    INSTRUCTION_TEMPLATE,
    Role,
    format_conversations,
    formatted_text,
    merge_parts,
    parse_turns,
)
from shelfpick.llm.plans import chat_digests
from tests.llm.corpus import EDGE_CASE_TEXTS, create_test_df, generate_text, sha256
from tests.support import physical_plan, collect_sorted_rows

TURNS_SCHEMA = "conv_id bigint, turn int, role string, text string"


def test_segments_contain_markers_escaped_text_and_loss_flags(spark):
    rows = [
        (1, 2, "assistant", "a\\b</s>"),
        (1, 1, "user", "[INST] hi"),
        (1, 0, "system", None),
    ]
    (row,) = format_conversations(create_test_df(spark, rows, TURNS_SCHEMA)).collect()
    texts = [
        "<s>",
        "[SYS]",
        "",
        "[/SYS]",
        "[INST]",
        "[\\INST] hi",
        "[/INST]",
        "[REPLY]",
        "a\\\\b<\\/s>",
        "</s>",
    ]
    assert row.segments == [(text, index == 8) for index, text in enumerate(texts)]


@pytest.mark.parametrize("turns_per_part", [1, 3, 256])
def test_role_order_validation_is_independent_of_part_size(spark, turns_per_part):
    role_names = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "n": None}
    role_orders = [
        "ua",
        "sua",
        "suau",
        "s",
        "a",
        "uu",
        "usa",
        "uaa",
        "uat",
        "una",
        "ua" * 300,
        "ua" * 150 + "aua",
    ]
    rows = [
        (i, 2 * turn - 5, role_names[role], "x")
        for i, order in enumerate(role_orders)
        for turn, role in enumerate(order)
    ]
    parts = format_conversations(
        create_test_df(spark, rows, TURNS_SCHEMA), turns_per_part=turns_per_part
    )
    roles = parse_turns(formatted_text(F.col("segments")))["role"]
    assert collect_sorted_rows(
        merge_parts(parts), "conv_id", "valid", "complete", roles
    ) == [
        (
            conv_id,
            bool(re.fullmatch("s?(ua)*u?", order)),
            bool(re.fullmatch("s?(ua)+", order)),
            [role_names[role] or "" for role in order],
        )
        for conv_id, order in enumerate(role_orders)
    ]
    assert parts.agg(F.max(F.size("segments"))).first()[0] <= 3 * 2 * turns_per_part + 1


def test_arbitrary_turns_round_trip_through_formatted_text(spark):
    rng = random.Random(3)
    fragments = [*INSTRUCTION_TEMPLATE.markers, *"\\\\[]</s$\n🙂", "INST]", "$1"]

    def generate_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    def generate_role():
        return rng.choice(
            [
                "user",
                "assistant",
                "assistant",
                "system",
                None,
                generate_adversarial_text(),
            ]
        )

    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 100_000),
        *(generate_adversarial_text() for _ in range(900)),
    ]
    rows = [
        (
            rng.choice([None, *range(99)]),
            rng.choice([None, 300, *range(8)]),
            generate_role(),
            text,
        )
        for text in texts
    ]
    rows += rows[:30]
    expected = set()
    for conv_id in {row[0] for row in rows}:
        turns = sorted(
            (turn is None, turn, role or "", text or "")
            for i, turn, role, text in rows
            if i == conv_id
        )
        assistant_text = "".join(
            text for *_, role, text in turns if role == "assistant"
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        expected.add(
            (
                conv_id,
                len(turns),
                sha256(transcript),
                len(assistant_text),
                sha256(assistant_text),
            )
        )
    digests = chat_digests(create_test_df(spark, rows, TURNS_SCHEMA))
    assert {row[:5] for row in digests.collect()} == expected
    assert not re.search("Python|InArrow|Pandas", physical_plan(digests))


def test_many_tied_turns_are_split_into_ordered_parts(spark):
    rows = [(None, None, "user", str(i % 3)) for i in range(300)] + [
        (None, 0, "system", "s")
    ]
    parts = format_conversations(
        create_test_df(spark, rows, TURNS_SCHEMA), turns_per_part=10
    )
    assert parts.agg(F.count("*"), F.max(F.size("segments"))).first() == (31, 30)
    texts = (
        merge_parts(parts)
        .select(parse_turns(formatted_text(F.col("segments")))["text"])
        .first()[0]
    )
    assert texts == ["s", *sorted(row[3] for row in rows[:-1])]


def test_empty_input(spark):
    assert chat_digests(create_test_df(spark, [], TURNS_SCHEMA)).collect() == []


@pytest.mark.parametrize("marker", ["#", "[a\\b]", "[INST]!", "<<tool>>"])
def test_rejects_markers_vulnerable_to_injection(marker):
    with pytest.raises(ValueError, match="marker"):
        replace(INSTRUCTION_TEMPLATE, stranger=Role(marker, "[END]"))
