"""Formats conversations as training text, with the parts that count for the loss.

A template declares the marks around turns, which roles are learned, and which role may
follow which: a state machine over roles.  Marks inside texts are escaped, so a formatted
conversation can be read back exactly.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Template(NamedTuple):
    """A turn reads: turn_start, role, role_end, text, turn_end."""
    turn_start: str = "### "
    role_end: str = ": "
    turn_end: str = "</turn>\n"
    learned: tuple[str, ...] = ("assistant",)
    #: Roles that may follow each state; a conversation begins in the state "".
    follows: tuple[tuple[str, tuple[str, ...]], ...] = (
        ("", ("system", "user")), ("system", ("user",)), ("user", ("assistant",)), ("assistant", ("user",)))
    #: States in which a conversation may end.
    final: tuple[str, ...] = ("assistant",)
    #: What stands for control strings inside texts and roles; the escape character comes first.
    escapes: tuple[tuple[str, str], ...] = (("\\", "\\s"), ("###", "\\h"), ("</turn>", "\\e"))
    #: Inside roles, the same for role_end.
    escaped_role_end: str = "\\c"


CHAT = Template()


def escape(text: Column, template: Template = CHAT) -> Column:
    for plain, escaped in template.escapes:
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def unescape(text: Column, template: Template = CHAT) -> Column:
    for plain, escaped in reversed(template.escapes):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def format_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text", template: Template = CHAT) -> DataFrame:
    """One row per conversation: its id, segments, and valid.

    segments: the formatted text in order, as structs of text and learned (whether it counts
    for the loss).  valid: whether the state machine accepts the order of roles; others are
    formatted all the same.  Null roles and texts are empty.  Turns with equal or null numbers
    are ordered by role and text, nulls first; repeated rows stay.
    """
    t = template
    rows = turns.select(F.col(conversation), F.struct(
        F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
        F.coalesce(text, F.lit("")).alias("text")).alias("_turn"))
    grouped = rows.groupBy(conversation).agg(F.array_sort(F.collect_list("_turn"), _by_turn).alias("_turns"))
    segments = F.flatten(F.transform("_turns", lambda x: F.array(
        _segment(F.concat(F.lit(t.turn_start), F.replace(
            escape(x["role"], t), F.lit(t.role_end), F.lit(t.escaped_role_end)), F.lit(t.role_end)), F.lit(False)),
        _segment(escape(x["text"], t), x["role"].isin(*t.learned)),
        _segment(F.lit(t.turn_end), F.lit(False)))))
    steps = [f"{state}\n{after}" for state, roles in t.follows for after in roles]
    state = F.aggregate(F.transform("_turns", lambda x: x["role"]), F.lit(""), lambda state, after: F.when(
        F.concat(state, F.lit("\n"), after).isin(*steps), after).otherwise(F.lit("\n")))
    return grouped.select(conversation, segments.alias("segments"), state.isin(*t.final).alias("valid"))


def _by_turn(a: Column, b: Column) -> Column:
    order = F.lit(0)
    for field in ("text", "role", "turn"):
        x, y = a[field], b[field]
        order = F.when(x.eqNullSafe(y), order).when(x.isNull() | (x < y), -1).otherwise(1)
    return order


def _segment(text: Column, learned: Column) -> Column:
    return F.struct(text.alias("text"), learned.alias("learned"))


def formatted_text(segments: str = "segments") -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: str = "segments", template: Template = CHAT) -> Column:
    """All text that counts for the loss, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["learned"]),
                                    lambda s: unescape(s["text"], template)), "")


def read_turns(formatted: Column, template: Template = CHAT) -> Column:
    """The turns of a formatted conversation: an array of structs of role and text."""
    t = template
    parts = F.split(formatted, r"\Q" + t.turn_end + r"\E")

    def turn(part: Column) -> Column:
        role = F.substr(F.split_part(part, F.lit(t.role_end), F.lit(1)), F.lit(len(t.turn_start) + 1))
        text = F.substr(part, F.locate(t.role_end, part) + len(t.role_end))
        return F.struct(unescape(F.replace(role, F.lit(t.escaped_role_end), F.lit(t.role_end)), t).alias("role"),
                        unescape(text, t).alias("text"))

    return F.transform(F.slice(parts, 1, F.size(parts) - 1), turn)
