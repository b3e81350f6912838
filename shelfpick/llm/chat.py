"""Chat formatting from a declarative template, using only built-in DataFrame functions."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpick.llm.texts import text_or_empty
from shelfpick.operators.joins import lookup_join
from shelfpick.operators.numbering import number_rows
from shelfpick.sources.scratch import materialize

# The state entered on an invalid role transition. It has no outgoing transitions.
_REJECTED = "rejected"


@dataclass(frozen=True)
class Role:
    """The markers around a role's text, and whether that text contributes to the training loss."""

    opening: str
    closing: str
    loss: bool = False


@dataclass(frozen=True)
class Template:
    """A chat format and the state machine that validates the order of roles.

    `transitions` maps each state and allowed role to the next state; its first key is the initial state.
    Roles missing from `roles` fall back to `stranger`, with the role name and `name_end` before the text.
    """

    begin: str
    roles: Mapping[str, Role]
    stranger: Role
    name_end: str
    transitions: Mapping[str, Mapping[str, str]]
    final_states: frozenset[str]

    def __post_init__(self):
        first_chars = {marker[:1] for marker in self.markers}
        for marker in self.markers:
            is_ambiguous = sum(
                other.startswith(marker) for other in self.markers
            ) > 1 or first_chars & set(marker[1:])
            if len(marker) < 2 or "\\" in marker or is_ambiguous:
                raise ValueError(
                    f"the marker {marker!r} cannot be escaped or told from the others"
                )

    @property
    def markers(self) -> list[str]:
        role_markers = [
            marker
            for role in (*self.roles.values(), self.stranger)
            for marker in (role.opening, role.closing)
        ]
        return sorted({self.begin, self.name_end, *role_markers})


INSTRUCTION_TEMPLATE = Template(
    begin="<s>",
    roles={
        "system": Role("[SYS]", "[/SYS]"),
        "user": Role("[INST]", "[/INST]"),
        "assistant": Role("[REPLY]", "</s>", loss=True),
    },
    stranger=Role("[ROLE]", "[/ROLE]"),
    name_end="[SAYS]",
    transitions={
        "new": {"system": "briefed", "user": "asked"},
        "briefed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    },
    final_states=frozenset({"answered"}),
)


def _regex_alternation(strings: Iterable[str]) -> str:
    return "|".join(map(re.escape, strings))


def _look_up(mapping: Mapping, key: Column, default: Column) -> Column:
    return F.coalesce(
        F.try_element_at(
            F.create_map(*(F.lit(x) for item in mapping.items() for x in item)), key
        ),
        default,
    )


def escape(text: Column, template: Template) -> Column:
    """Escape template markers by doubling existing backslashes and inserting one after each marker's first character."""
    escaped_text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(
        escaped_text, f"(?s)(?={_regex_alternation(template.markers)})(.)", "$1\\\\"
    )


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _segment(text: Column, loss: Column | bool = False) -> Column:
    return F.struct(text.alias("text"), F.lit(loss).alias("loss"))


def _build_turn_segments(turn: Column, template: Template) -> Column:
    fallback_role = template.stranger
    role = turn["role"]

    def get_role_field(field: str, default: Column) -> Column:
        return _look_up(
            {
                name: getattr(role_spec, field)
                for name, role_spec in template.roles.items()
            },
            role,
            default,
        )

    fallback_header = F.concat(
        F.lit(fallback_role.opening), escape(role, template), F.lit(template.name_end)
    )
    return F.array(
        _segment(get_role_field("opening", fallback_header)),
        _segment(
            escape(turn["text"], template),
            get_role_field("loss", F.lit(fallback_role.loss)),
        ),
        _segment(get_role_field("closing", F.lit(fallback_role.closing))),
    )


def _with_parts(turns: DataFrame, part_size: int) -> DataFrame:
    """Add a `part` column that splits each conversation into ordered groups of up to roughly `part_size` turns.

    Bucketing by turn number avoids a sort. Only buckets skewed by many duplicate turn numbers are split by row number.
    """
    bucket_keys = ["conv", "stretch"]
    turns = turns.withColumn("stretch", F.expr(f"turn div {part_size:d}"))
    skewed_buckets = materialize(
        turns.groupBy(*bucket_keys)
        .count()
        .filter(F.col("count") > 2 * part_size)
        .select(*bucket_keys),
        "overfull",
    )
    indexed_turns = turns.withColumn("place", F.lit(0))
    if not skewed_buckets.isEmpty():
        skewed_turns = lookup_join(
            turns, skewed_buckets, bucket_keys, "left_semi"
        ).withColumn("copy", F.monotonically_increasing_id())
        numbered_turns = number_rows(
            skewed_turns, ["conv", "turn", "role", "text", "copy"], "place"
        ).drop("copy")
        indexed_turns = lookup_join(
            indexed_turns, skewed_buckets, bucket_keys, "left_anti", like=turns
        ).unionByName(numbered_turns)
    return indexed_turns.withColumn(
        "part", F.expr(f"struct(stretch, place div {part_size:d} AS piece)")
    )


def _run_state_machine(turns: DataFrame, template: Template) -> DataFrame:
    """Return one row per part with its index and its conversation's part count and end state.

    Each part is evaluated independently from every start state, and the results are then composed in order.
    """
    targets = (
        target
        for allowed in template.transitions.values()
        for target in allowed.values()
    )
    states = list(dict.fromkeys([*template.transitions, *targets, _REJECTED]))
    transition_table = {
        f"{states.index(state)} {role}": states.index(target)
        for state, allowed in template.transitions.items()
        for role, target in allowed.items()
    }

    def get_next_state(state: Column, turn: Column) -> Column:
        return _look_up(
            transition_table,
            F.concat_ws(" ", state, turn["role"]),
            F.lit(states.index(_REJECTED)),
        )

    parts = turns.groupBy("conv", "part").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role"))).alias("turns")
    )
    part_end_states = F.transform(
        F.lit(list(range(len(states)))),
        lambda state: F.aggregate("turns", state, get_next_state),
    )
    part_summary = F.struct("part", part_end_states.alias("to"))
    conversations = parts.groupBy("conv").agg(
        F.sort_array(F.collect_list(part_summary)).alias("all")
    )
    end_state = F.aggregate("all", F.lit(0), lambda state, part: part["to"][state])
    conversation_states = conversations.select(
        "conv",
        "all",
        F.size("all").alias("n_parts"),
        F.lit(states)[end_state].alias("state"),
    )
    return conversation_states.select(
        "conv", "n_parts", "state", F.posexplode("all.part").alias("part_no", "part")
    )


def format_conversations(
    df: DataFrame, template: Template = INSTRUCTION_TEMPLATE, turns_per_part: int = 256
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `text` as `segments`, each with a `text` and a `loss` flag.

    Each conversation is split into `n_parts` rows of about `turns_per_part` turns, indexed from 0 by `part_no`,
    so no task has to hold all of a very long conversation. `valid` is true if the state machine allows the
    conversation's full role sequence, and `complete` if it also ends in a final state. Invalid conversations
    are still formatted; the caller is responsible for filtering them out.

    A null role or text is treated as empty, a null turn sorts last, and rows with a null `conv_id` form one
    conversation. Rows with the same turn number are all kept, ordered by role and text. Empty input gives
    empty output, and other columns are ignored.
    """
    turns = df.select(
        F.struct("conv_id").alias("conv"),
        F.coalesce(F.col("turn").cast("bigint"), F.lit(2**63 - 1)).alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        text_or_empty().alias("text"),
    )
    turns = _with_parts(turns, turns_per_part)
    sorted_turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias(
        "turns"
    )
    parts = (
        turns.groupBy("conv", "part")
        .agg(sorted_turns)
        .join(_run_state_machine(turns, template), ["conv", "part"])
    )
    prefix = F.array_repeat(
        _segment(F.lit(template.begin)), (F.col("part_no") == 0).cast("int")
    )
    body = F.flatten(
        F.transform("turns", lambda turn: _build_turn_segments(turn, template))
    )
    return parts.select(
        "conv.conv_id",
        "part_no",
        "n_parts",
        (F.col("state") != _REJECTED).alias("valid"),
        F.col("state").isin(*template.final_states).alias("complete"),
        F.concat(prefix, body).alias("segments"),
    )


def merge_parts(parts: DataFrame) -> DataFrame:
    """Merge parts into one row per conversation when the full text is needed. Only multi-part conversations are shuffled."""
    group_cols = ["conv_id", "valid", "complete"]
    segments = F.flatten(
        F.sort_array(F.collect_list(F.struct("part_no", "segments")))["segments"]
    )
    merged_df = (
        parts.filter("n_parts > 1").groupBy(*group_cols).agg(segments.alias("segments"))
    )
    return parts.filter("n_parts = 1").select(*group_cols, "segments").union(merged_df)


def formatted_text(segments: Column) -> Column:
    return F.array_join(segments["text"], "")


def extract_training_text(segments: Column) -> Column:
    """Concatenate the segments flagged with `loss`, in order, and unescape the result."""
    return unescape(formatted_text(F.filter(segments, lambda segment: segment["loss"])))


def parse_turns(formatted: Column, template: Template = INSTRUCTION_TEMPLATE) -> Column:
    """Parse a formatted conversation string back into the `role` and `text` of each turn."""
    fallback_role = template.stranger
    all_roles = [*template.roles.values(), template.stranger]
    fallback_pattern = (
        f"{re.escape(fallback_role.opening)}(.*?){re.escape(template.name_end)}"
    )
    marker_to_role = {role.opening: name for name, role in template.roles.items()}
    turn_pattern = F.lit(
        f"(?s)({_regex_alternation(marker_to_role)}|{fallback_pattern})(.*?)(?:{_regex_alternation(role.closing for role in all_roles)})"
    )

    def parse_turn(opening: Column, text: Column) -> Column:
        role = _look_up(
            marker_to_role,
            opening,
            unescape(F.regexp_extract(opening, f"(?s){fallback_pattern}", 1)),
        )
        return F.struct(role.alias("role"), unescape(text).alias("text"))

    return F.zip_with(
        F.regexp_extract_all(formatted, turn_pattern, 1),
        F.regexp_extract_all(formatted, turn_pattern, 3),
        parse_turn,
    )
