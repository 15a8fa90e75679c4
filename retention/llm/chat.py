"""Chat formatting: turn order checked by a finite-state machine, turns written as segments with loss flags.

The template is a table, the machine another; both become column expressions. Control strings inside texts are
escaped, so a reader finds every turn again and nobody can fake one.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ESCAPE = "\\"


@dataclass(frozen=True)
class Template:
    """Marks around a turn. ``turns`` maps a role to (opening, closing, whether its text is trained on).

    A role without an entry stands by name between ``other`` = (opening, end of the name, closing). No mark may start
    another one, and none contains the escape character.
    """

    turns: dict[str, tuple[str, str, bool]]
    other: tuple[str, str, str]

    def controls(self) -> list[str]:
        marks = {mark.strip() for opening, closing, _ in self.turns.values() for mark in (opening, closing)}
        return sorted((marks | {mark.strip() for mark in self.other}) - {""}, key=lambda mark: (-len(mark), mark))


#: Instruction marks: the assistant's text ends with the end-of-sequence mark.
INSTRUCT = Template(
    turns={
        "system": ("<<SYS>>", "<</SYS>>", False),
        "user": ("[INST] ", " [/INST]", False),
        "assistant": ("<s> ", " </s>", True),
    },
    other=("[ROLE] ", " [TEXT] ", " [/ROLE]"),
)

#: Allowed roles by state: an optional system turn, then questions and answers in turn.
TURN_ORDER = {
    "start": {"system": "ready", "user": "asked"},
    "ready": {"user": "asked"},
    "asked": {"assistant": "answered"},
    "answered": {"user": "asked"},
}
FINAL_STATES = ("answered",)


def _escape(text: Column, template: Template) -> Column:
    """Double every escape character, then put one behind the first character of every control string."""
    controls = "|".join(f"{re.escape(mark[0])}(?={re.escape(mark[1:])})" for mark in template.controls())
    doubled = F.replace(text, F.lit(ESCAPE), F.lit(ESCAPE * 2))
    return F.regexp_replace(doubled, f"({controls})", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _segments(turn: Column, template: Template) -> Column:
    part = lambda text, loss: F.struct(text.alias("text"), F.lit(loss).alias("loss"))
    text = _escape(turn["text"], template)
    opening, named, closing = template.other
    result = F.array(
        part(F.concat(F.lit(opening), _escape(turn["role"], template), F.lit(named)), False), part(text, False), part(F.lit(closing), False)
    )
    for role, (opening, closing, loss) in template.turns.items():
        known = F.array(part(F.lit(opening), False), part(text, loss), part(F.lit(closing), False))
        result = F.when(turn["role"] == role, known).otherwise(result)
    return result


def _final_state(roles: Column, order: dict[str, dict[str, str]]) -> Column:
    moves = [F.lit(x) for state, by_role in order.items() for role, then in by_role.items() for x in (f"{state} {role}", then)]
    step = lambda state, role: F.coalesce(F.element_at(F.create_map(*moves), F.concat_ws(" ", state, role)), F.lit("broken"))
    return F.aggregate(roles, F.lit("start"), step)


def format_conversations(
    turns: DataFrame, template: Template = INSTRUCT, order: dict[str, dict[str, str]] = TURN_ORDER, final: tuple[str, ...] = FINAL_STATES
) -> DataFrame:
    """One row per conversation of the table ``(conv_id, turn, role, text)``: ``segments``, an array of ``text`` and
    ``loss``, whose texts joined are the formatted conversation, and ``valid``, whether the roles follow the order.

    Turns go by number (null first), equal numbers by role and text, and repeated rows are repeated turns. A null text or
    role counts as empty. Conversations in a wrong order are formatted too. A null ``conv_id`` is one conversation. Extra
    columns are ignored. The texts of a conversation meet in one row, as that is the result.
    """
    blank = lambda name: F.coalesce(F.col(name), F.lit("")).alias(name)
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", blank("role"), blank("text")))).alias("turns"))
    return grouped.select(
        "conv_id",
        F.flatten(F.transform("turns", lambda turn: _segments(turn, template))).alias("segments"),
        _final_state(F.col("turns.role"), order).isin(*final).alias("valid"),
    )


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda part: part["text"]), "")


def trained_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return unescape(F.array_join(F.transform(F.filter(segments, lambda part: part["loss"]), lambda part: part["text"]), ""))


def read_turns(formatted: Column, template: Template = INSTRUCT) -> Column:
    """Roles and texts read back from formatted text, as an array of ``role`` and ``text``."""
    opening, named, closing = map(re.escape, template.other)
    patterns = [f"{opening}.*?{named}.*?{closing}"] + [f"{re.escape(a)}.*?{re.escape(b)}" for a, b, _ in template.turns.values()]
    found = F.regexp_extract_all(formatted, F.lit(f"(?s)({'|'.join(patterns)})"), F.lit(1))

    def turn(one: Column) -> Column:
        pair = lambda role, text: F.struct(unescape(role).alias("role"), unescape(text).alias("text"))
        begin, middle, end = template.other
        split = F.instr(one, middle)
        inner = lambda start, stop: F.substring(one, F.lit(start + 1), F.length(one) - start - stop)
        result = pair(
            F.substring(one, F.lit(len(begin) + 1), split - 1 - len(begin)),
            F.substring(one, split + len(middle), F.length(one) - len(end) - split - len(middle) + 1),
        )
        for role, (a, b, _) in template.turns.items():
            result = F.when(F.startswith(one, F.lit(a)), pair(F.lit(role), inner(len(a), len(b)))).otherwise(result)
        return result

    return F.transform(found, turn)
