"""Chat formatting: a declarative template converts conversation turns into text segments with loss flags."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    get,
    length,
    lit,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

TURNS_PER_PART = 1024

# Sink state: entered on an unexpected role and has no outgoing transitions.
_REJECTED_STATE = 0


def _default_role_transitions() -> dict[str, dict[str, str]]:
    return {
        "start": {"system": "instructed", "user": "asked"},
        "instructed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked", "tool": "informed"},
        "informed": {"tool": "informed", "assistant": "answered"},
    }


@dataclass(frozen=True)
class ChatTemplate:
    """Defines the turn format, the roles that contribute to the loss, and the valid role order.

    A turn is rendered as `turn_start`, role, `role_end`, text, `turn_end`, `between_turns`. Within text and roles, the
    escape character and the markers are encoded as the escape character plus a digit, which prevents turn injection.
    `transitions` maps a state and a role to the next state; the first state listed is the initial state.
    """

    turn_start: str = "<turn>"
    role_end: str = "\n"
    turn_end: str = "</turn>"
    between_turns: str = "\n"
    escape_character: str = "\\"
    loss_roles: tuple[str, ...] = ("assistant",)
    loss_on_turn_end: bool = False
    transitions: Mapping[str, Mapping[str, str]] = field(
        default_factory=_default_role_transitions
    )
    accepting: tuple[str, ...] = ("answered",)

    def __post_init__(self) -> None:
        markers = (self.turn_start, self.turn_end, self.role_end)
        if len(self.escape_character) != 1 or self.escape_character.isdigit():
            raise ValueError("the escape character must be one character and no digit")
        if any(
            not marker or marker[0].isdigit() or self.escape_character in marker
            for marker in markers
        ):
            raise ValueError(
                "a marker must not be empty, start with a digit or hold the escape character"
            )
        for (i, left), (j, right) in product(enumerate(markers), repeat=2):
            if (i != j and left in right) or any(
                right.startswith(left[pos:]) for pos in range(1, len(left))
            ):
                raise ValueError(
                    f"the markers {left!r} and {right!r} can overlap, so turns could not be read back"
                )
        referenced = {
            *self.accepting,
            *(
                state
                for targets in self.transitions.values()
                for state in targets.values()
            ),
        }
        if unknown := referenced - set(self.transitions):
            raise ValueError(f"states missing from the transitions: {sorted(unknown)}")

    def escape(self, text: Column, is_role: bool = False) -> Column:
        """Escape the template markers in `text`. `role_end` is escaped only if `is_role` is set."""
        codes = self._codes() if is_role else self._codes()[:-1]
        return reduce(lambda acc, code: replace(acc, *code), codes, text)

    def unescape(self, text: Column) -> Column:
        """Restore text encoded by `escape`."""
        return reduce(
            lambda acc, code: replace(acc, *reversed(code)),
            reversed(self._codes()),
            text,
        )

    def segments(self, turn: Column) -> Column:
        """Return a turn's header, body and footer as (text, loss) structs."""
        is_loss_role = turn["role"].isin(list(self.loss_roles))
        header = concat(
            lit(self.turn_start),
            self.escape(turn["role"], is_role=True),
            lit(self.role_end),
        )
        parts = (
            (header, lit(False)),
            (self.escape(turn["text"]), is_loss_role),
            (
                lit(self.turn_end + self.between_turns),
                is_loss_role & lit(self.loss_on_turn_end),
            ),
        )
        return array(
            *(struct(text.alias("text"), loss.alias("loss")) for text, loss in parts)
        )

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into (role, text) turns using only its markers."""

        def parse_turn(raw_turn: Column) -> Column:
            role = substring_index(raw_turn, self.role_end, 1)
            text = substr(
                substring_index(raw_turn, self.turn_end, 1),
                length(role) + len(self.role_end) + 1,
            )
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return transform(
            array_remove(split(formatted, rf"\Q{self.turn_start}\E"), ""), parse_turn
        )

    def state_number(self, state: str) -> int:
        """Return the 1-based index of `state` in `transitions`."""
        return list(self.transitions).index(state) + 1

    def next_state(self, state: Column, role: Column) -> Column:
        """Return the next state number given the current state number and a role."""
        branches = (
            when(
                (state == self.state_number(source)) & (role == expected_role),
                self.state_number(target),
            )
            for source, targets in self.transitions.items()
            for expected_role, target in targets.items()
        )
        return coalesce(*branches, lit(_REJECTED_STATE))

    def _codes(self) -> list[tuple[Column, Column]]:
        reserved = (
            self.escape_character,
            self.turn_start,
            self.turn_end,
            self.role_end,
        )
        return [
            (lit(token), lit(f"{self.escape_character}{digit}"))
            for digit, token in enumerate(reserved)
        ]


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format `turns` (conv_id, turn, role, text) and validate their order with the template's state machine.

    Returns conv_id, part, segments (text, loss), and the conversation-level part count and status. A part covers
    `turns_per_part` turn numbers, so a typical conversation is one row and a very long one is split across tasks.
    The status is `valid`, `unfinished` (the final state is not accepting) or `out_of_order`. Conversations are
    formatted regardless of status.

    Every row counts as a turn, including duplicates. Ties on turn number are broken by role and text, and null turn
    numbers sort last. A null role or text is treated as empty. Rows with a null conv_id form one conversation. Other
    columns are ignored.
    """
    turn_number = coalesce(col("turn").cast("long"), lit(2**63 - 1))
    normalized = turns.select(
        struct("conv_id").alias("conversation"),
        call_function("div", turn_number, lit(turns_per_part)).alias("part"),
        turn_number.alias("turn"),
        coalesce("role", lit("")).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    segments = flatten(
        transform(collect_sorted("turn", "role", "text"), template.segments)
    )
    parts = normalized.groupBy("conversation", "part").agg(segments.alias("segments"))
    validated = parts.join(
        _validate_turn_order(normalized, template).hint("shuffle_hash"),
        ["conversation", "part"],
    )
    return validated.select(
        "conversation.conv_id", "part", "segments", "parts", "status"
    )


def formatted_text(segments: Column) -> Column:
    """Concatenate the segments into the full training text."""
    return array_join(segments["text"], "")


def loss_text(segments: Column) -> Column:
    """Concatenate the segments that contribute to the loss, without unescaping them."""
    return formatted_text(F.filter(segments, lambda segment: segment["loss"]))


def collect_sorted(*columns: str) -> Column:
    """Collect a group's rows into an array of structs, sorted by `columns` from left to right."""
    return sort_array(collect_list(struct(*columns)))


def _validate_turn_order(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Return the conversation's part count and validation status for each part.

    Each part is evaluated from every start state. Composing these small transition tables gives the final state.
    """

    def get_end_state(start_state: Column) -> Column:
        return aggregate(
            "turns",
            start_state,
            lambda state, turn: template.next_state(state, turn["role"]),
        )

    states = sequence(lit(_REJECTED_STATE), lit(len(template.transitions)))
    parts = turns.groupBy("conversation", "part").agg(
        collect_sorted("turn", "role").alias("turns")
    )
    transitions = parts.select(
        "conversation", "part", transform(states, get_end_state).alias("ends")
    )
    chains = transitions.groupBy("conversation").agg(
        collect_sorted("part", "ends").alias("chain")
    )
    final_state = aggregate(
        "chain", lit(1), lambda state, part: get(part["ends"], state)
    )
    is_accepted = final_state.isin(
        [template.state_number(state) for state in template.accepting]
    )
    status = (
        when(is_accepted, "valid")
        .when(final_state == _REJECTED_STATE, "out_of_order")
        .otherwise("unfinished")
    )
    validated = chains.withColumns({"parts": size("chain"), "status": status})
    return validated.select(
        "conversation", explode("chain.part").alias("part"), "parts", "status"
    )
