"""Format conversations for training using a declarative chat template.

A finite-state machine over roles validates the turn order. Its state is the previous turn's role,
so each turn depends only on its predecessor and a conversation of any length can span multiple
tasks. Each turn is rendered as a few text segments, each with a loss mask flag.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, field
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    isnotnull,
    length,
    lit,
    map_from_arrays,
    regexp_replace,
    split,
    struct,
    substr,
    substring,
    try_element_at,
    when,
)

from shopmill.operators.joins import join_aggregate
from shopmill.operators.ordering import sort_into_ranges, with_position_in_group


@dataclass(frozen=True)
class Role:
    """A chat role's state machine transitions and turn formatting.

    Attributes:
        opening, closing: the markers around the text.
        followed_by: the roles allowed in the next turn.
        may_begin, may_end: whether a conversation may begin or end with this role.
        learned: whether the text contributes to the training loss.
    """

    opening: str
    closing: str
    followed_by: Collection[str] = ()
    may_begin: bool = False
    may_end: bool = False
    learned: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """The roles of a chat format and the control strings used to build its markers.

    Text is escaped by inserting a backslash after each backslash and after the first character of
    each control string. Escaped text cannot be mistaken for a marker, and ``unescape`` restores the
    original exactly.

    Attributes:
        begin: the prefix written before a conversation's first turn.
        other_role: the markers before and after the name of an unknown role, and after its text.
        learn_closing: whether the closing marker of a ``learned`` role also contributes to the
            loss, which teaches the model when to stop.
    """

    roles: Mapping[str, Role] = field(hash=False)
    controls: tuple[str, ...]
    other_role: tuple[str, str, str]
    begin: str = ""
    learn_closing: bool = False

    def __post_init__(self):
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        for left, right in product(self.controls, repeat=2):
            if any(right.startswith(left[start:]) for start in range(1, len(left))):
                raise ValueError(
                    f"the end of {left!r} could be taken for the start of {right!r}"
                )
        markers = [
            marker
            for role in self.roles.values()
            for marker in (role.opening, role.closing)
        ]
        if not all(
            marker.startswith(self.controls) for marker in (*markers, *self.other_role)
        ):
            raise ValueError("every marker must begin with a control string")
        if any(set(role.followed_by) - set(self.roles) for role in self.roles.values()):
            raise ValueError("a role is followed by one that the template lacks")

    def escape(self, text: Column) -> Column:
        return regexp_replace(
            text, rf"(?s)\\|(?={_literal_alternation(self.controls)}).", r"$0\\"
        )

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")


INSTRUCT = ChatTemplate(
    roles={
        "system": Role("<<SYS>>", "<</SYS>>", ["user"], may_begin=True),
        "user": Role("[INST]", "[/INST]", ["assistant"], may_begin=True),
        "assistant": Role(
            "[REPLY]", "</s>", ["user", "tool"], may_end=True, learned=True
        ),
        "tool": Role("[TOOL]", "[/TOOL]", ["assistant", "tool"]),
    },
    controls=(
        *("<s>", "</s>", "<<SYS>>", "<</SYS>>", "[INST]", "[/INST]", "[REPLY]"),
        *("[TOOL]", "[/TOOL]", "[ROLE]", "[SAYS]", "[/ROLE]"),
    ),
    other_role=("[ROLE]", "[SAYS]", "[/ROLE]"),
    begin="<s>",
)

CHATML = ChatTemplate(
    roles={
        "system": Role(
            "<|im_start|>system\n", "<|im_end|>\n", ["user"], may_begin=True
        ),
        "user": Role(
            "<|im_start|>user\n", "<|im_end|>\n", ["assistant"], may_begin=True
        ),
        "assistant": Role(
            "<|im_start|>assistant\n",
            "<|im_end|>\n",
            ["user"],
            may_end=True,
            learned=True,
        ),
    },
    controls=("<|im_start|>", "<|im_end|>", "<|im_role|>", "<|im_sep|>"),
    other_role=("<|im_role|>", "<|im_sep|>", "<|im_end|>\n"),
    learn_closing=True,
)


def apply_chat_template(
    turns_df: DataFrame, template: ChatTemplate = INSTRUCT
) -> DataFrame:
    """Apply a chat template to rows of ``conv_id, turn, role, text``.

    Returns one row per turn: ``conv_id``; the zero-based ``position``; ``segments``, an array of
    ``text, loss`` structs whose texts concatenate in position order to the formatted conversation;
    and ``problem``, which is null, ``unknown_role``, ``out_of_order`` or ``ends_early``. Invalid
    turns are still formatted; use ``filter_valid_conversations`` to drop their conversations.

    A null text or role is treated as empty, and text is never truncated. Null turn numbers sort
    last, ties are broken by role and text, and duplicate rows count as separate turns. Rows with a
    null ``conv_id`` form one conversation. Other columns are ignored, and empty input produces
    empty output.
    """
    role, text = col("role"), col("text")
    filled_df = turns_df.select("conv_id", "turn", "role", "text").fillna(
        "", ["role", "text"]
    )
    sorted_df = sort_into_ranges(
        filled_df, ["conv_id", asc_nulls_last("turn"), role, text]
    )
    return with_position_in_group(sorted_df, ["conv_id"], "role").select(
        "conv_id",
        "position",
        _build_segments(template, role, text).alias("segments"),
        _validation_error(template, role).alias("problem"),
    )


def filter_valid_conversations(formatted_df: DataFrame) -> DataFrame:
    """Keep only the turns of conversations that have no validation errors."""
    invalid_ids_df = (
        formatted_df.filter(isnotnull("problem")).select("conv_id").distinct()
    )
    return join_aggregate(formatted_df, invalid_ids_df, ["conv_id"], "left_anti")


def parse_turns(
    formatted_df: DataFrame, template: ChatTemplate = INSTRUCT
) -> DataFrame:
    """Parse each formatted turn using its markers and loss mask.

    Adds ``formatted``, the concatenated segments; the ``role`` and ``text`` parsed from it; and
    ``loss_text``, the unescaped text that contributes to the loss.
    """
    formatted_text = col("formatted")
    turn = substr(
        formatted_text, when(col("position") == 0, len(template.begin) + 1).otherwise(1)
    )

    def strip_markers(opening: str, closing: str) -> Column:
        return substring(
            turn, len(opening) + 1, length(turn) - len(opening) - len(closing)
        )

    before_name, after_name, after_text = template.other_role
    parts = split(
        strip_markers(before_name, after_text), _literal_alternation([after_name]), 2
    )
    for name, role in sorted(
        template.roles.items(), key=lambda item: len(item[1].opening)
    ):
        role_parts = array(
            template.escape(lit(name)), strip_markers(role.opening, role.closing)
        )
        parts = when(turn.startswith(role.opening), role_parts).otherwise(parts)
    loss_texts = F.filter("segments", lambda segment: segment["loss"])["text"]
    return formatted_df.withColumn(
        "formatted", array_join("segments.text", "")
    ).withColumns(
        {
            "role": template.unescape(parts[0]),
            "text": template.unescape(parts[1]),
            "loss_text": template.unescape(array_join(loss_texts, "")),
        }
    )


def _build_segments(template: ChatTemplate, role: Column, text: Column) -> Column:
    def get_role_attribute(attribute: str, default: Column) -> Column:
        values = lit(
            [getattr(role_spec, attribute) for role_spec in template.roles.values()]
        )
        values_by_role = map_from_arrays(lit(list(template.roles)), values)
        return coalesce(try_element_at(values_by_role, role), default)

    before_name, after_name, after_text = map(lit, template.other_role)
    prefix = when(col("position") == 0, template.begin).otherwise("")
    opening = get_role_attribute(
        "opening", concat(before_name, template.escape(role), after_name)
    )
    include_in_loss = get_role_attribute("learned", lit(False))
    segments = [
        (concat(prefix, opening), lit(False)),
        (template.escape(text), include_in_loss),
        (
            get_role_attribute("closing", after_text),
            include_in_loss & lit(template.learn_closing),
        ),
    ]
    return array(
        *(struct(part.alias("text"), loss.alias("loss")) for part, loss in segments)
    )


def _validation_error(template: ChatTemplate, role: Column) -> Column:
    roles = template.roles
    previous_role = col("previous")
    is_valid_start = role.isin([name for name in roles if roles[name].may_begin])
    is_allowed = when(previous_role.isNull(), is_valid_start)
    for name in roles:
        is_allowed = is_allowed.when(
            previous_role == name, role.isin(list(roles[name].followed_by))
        )
    is_valid_end = role.isin([name for name in roles if roles[name].may_end])
    return (
        when(~role.isin(list(roles)), "unknown_role")
        .when(~is_allowed.otherwise(False), "out_of_order")
        .when(col("is_last") & ~is_valid_end, "ends_early")
    )


def _literal_alternation(strings: Iterable[str]) -> str:
    return "|".join(rf"\Q{string}\E" for string in strings)
