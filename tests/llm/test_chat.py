import random
import re
from dataclasses import replace
from itertools import product

import pytest

from shopmill.llm.chat import (
    CHATML,
    INSTRUCT,
    Role,
    apply_chat_template,
    parse_turns,
    filter_valid_conversations,
)
from shopmill.session import create_literal_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    with_conflicting_columns,
)

# All conversation turns in this file are synthetic.
SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def test_segments_include_role_markers_and_loss_mask(spark):
    rows = [
        (1, 7, "assistant", "a\\</s>"),
        (1, 0, "system", "s"),
        (1, 3, "user", "[INST] u"),
    ]
    turns = (
        apply_chat_template(create_literal_df(spark, rows, SCHEMA))
        .orderBy("position")
        .collect()
    )
    assert [tuple(segment) for turn in turns for segment in turn.segments] == [
        *[("<s><<SYS>>", False), ("s", False), ("<</SYS>>", False)],
        *[("[INST]", False), ("[\\INST] u", False), ("[/INST]", False)],
        *[("[REPLY]", False), ("a\\\\<\\/s>", True), ("</s>", False)],
    ]


def test_state_machine_accepts_exactly_the_valid_role_sequences(spark, many_partitions):
    role_names = {
        "s": "system",
        "u": "user",
        "a": "assistant",
        "t": "tool",
        "x": "narrator",
    }
    sequences = [
        "".join(codes)
        for length in range(1, 6)
        for codes in product(role_names, repeat=length)
    ]
    rows = [
        (conv_id, turn, role_names[code], "hi")
        for conv_id, sequence in enumerate(sequences)
        for turn, code in enumerate(sequence)
    ]
    formatted_df = apply_chat_template(create_literal_df(spark, rows, SCHEMA))
    accepted = {
        sequences[row.conv_id]
        for row in filter_valid_conversations(formatted_df).collect()
    }
    assert accepted == {
        sequence for sequence in sequences if re.fullmatch("s?ua(ua|t+a)*", sequence)
    }
    errors = {
        (sequences[row.conv_id], row.position): row.problem
        for row in formatted_df.collect()
    }
    assert [errors["uau", 2], errors["uua", 1], errors["ux", 1], errors["a", 0]] == [
        *("ends_early", "out_of_order", "unknown_role", "out_of_order")
    ]


@pytest.mark.parametrize("template", [INSTRUCT, CHATML])
def test_adversarial_and_edge_case_turns_round_trip(spark, many_partitions, template):
    rng = random.Random(0)
    fragments = [
        *template.controls,
        *(token[:-1] for token in template.controls),
        *"\\\\<>[]\n$é",
        "\\E",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(600)),
    ]
    roles = [
        "user",
        "assistant",
        "assistant",
        "system",
        None,
        template.other_role[1] + "\\",
    ]
    column_choices = [None, 1, 1, 1, 2], [None, *range(200)], roles
    rows = [(*map(rng.choice, column_choices), text) for text in texts]
    rows += rows[:20]
    turns_df = with_conflicting_columns(
        create_literal_df(spark, rows, SCHEMA), "segments", "previous"
    )
    parsed = (
        parse_turns(apply_chat_template(turns_df, template), template)
        .orderBy("position")
        .collect()
    )
    control_pattern = "|".join(map(re.escape, template.controls))
    closing = template.roles["assistant"].closing if template.learn_closing else ""
    for conv_id in (None, 1, 2):
        actual = [row for row in parsed if row.conv_id == conv_id]
        expected = [row for row in rows if row[0] == conv_id]
        expected = sorted(
            (row[1] is None, row[1] or 0, row[2] or "", row[3] or "")
            for row in expected
        )
        assert [(row.position, row.role, row.text) for row in actual] == [
            (position, *row[2:]) for position, row in enumerate(expected)
        ]
        assert [row.loss_text for row in actual] == [
            text + closing if role == "assistant" else "" for *_, role, text in expected
        ]
        marker_count = sum(
            2 if row[2] in template.roles else 3 for row in expected
        ) + bool(template.begin)
        assert (
            len(re.findall(control_pattern, "".join(row.formatted for row in actual)))
            == marker_count
        )


def test_empty_input_returns_no_rows(spark):
    assert not collect_multiset(
        parse_turns(apply_chat_template(create_literal_df(spark, [], SCHEMA))), "text"
    )


@pytest.mark.parametrize(
    "change",
    [
        {"controls": (*INSTRUCT.controls, "#")},
        {"controls": (*INSTRUCT.controls, "]]")},
        {"roles": {"user": Role("User:", "</s>")}},
        {"roles": {"user": Role("[INST]", "</s>", ["nobody"])}},
    ],
)
def test_rejects_ambiguous_or_invalid_templates(change):
    with pytest.raises(ValueError):
        replace(INSTRUCT, **change)
