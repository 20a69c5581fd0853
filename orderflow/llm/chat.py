"""Formatting conversations for training, with a loss flag for each piece of text.

A template declares the marks around a turn, the roles whose text is learned
and which role may follow which. The roles of a conversation are checked as a
finite-state machine whose state is the role that spoke last. Control strings
inside texts are escaped so that marks are found only where the template put
them, and the formatted text can be read back exactly.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """``follows`` maps a state to the roles allowed next; the state "" is the start.

    ``begin`` and ``end`` must start with ``<|``; ``last`` holds the roles that may end a conversation.
    """

    begin: str = "<|im_start|>"
    end: str = "<|im_end|>"
    learned: tuple[str, ...] = ("assistant",)
    last: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})


CHATML = Template()


def escape(text: Column) -> Column:
    r"""``<|`` as ``<\|``, and one more backslash where there are some already, so that no ``<|`` is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """What ``escape`` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def valid_order(roles: Column, template: Template = CHATML) -> Column:
    """Whether an array of roles is accepted by the template's state machine."""
    moves = [f"{state}\n{role}" for state, nexts in template.follows.items() for role in nexts]
    known = F.array(*map(F.lit, moves))
    step = lambda state, role: F.when(F.array_contains(known, F.concat(state, F.lit("\n"), role)), role)
    return F.coalesce(F.aggregate(roles, F.lit(""), step).isin(*template.last), F.lit(False))


def format_conversations(turns: DataFrame, template: Template = CHATML, conv_id: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: ``conv_id``, ``valid`` and ``segments``, an array of ``text`` and ``loss``.

    The segments' texts joined are the formatted conversation. ``loss`` is true
    for exactly the texts of learned roles. Turns are put in order of ``turn``,
    then role and text; null texts count as empty, null roles as an empty role,
    null turns come first and null ids form one conversation. Roles are written
    URL-encoded, which leaves plain words as they are. Conversations whose order
    of roles is not allowed are formatted too and have ``valid`` false.
    """
    said = F.struct(F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
                    F.coalesce(F.col(text), F.lit("")).alias("text"))
    chats = turns.groupBy(F.col(conv_id).alias("conv_id")).agg(F.sort_array(F.collect_list(said)).alias("turns"))

    def pieces(one: Column) -> Column:
        head = F.concat(F.lit(template.begin), F.url_encode(one["role"]), F.lit("\n"))
        piece = lambda words, loss: F.struct(words.alias("text"), loss.alias("loss"))
        return F.array(piece(head, F.lit(False)), piece(escape(one["text"]), one["role"].isin(*template.learned)),
                       piece(F.lit(template.end + "\n"), F.lit(False)))

    return chats.select("conv_id", valid_order(F.col("turns.role"), template).alias("valid"),
                        F.flatten(F.transform("turns", pieces)).alias("segments"))


def formatted(segments: Column) -> Column:
    """The formatted conversation."""
    return F.array_join(segments["text"], "")


def read_turns(conversation: Column, template: Template = CHATML) -> Column:
    """The turns of a formatted conversation, as an array of ``role`` and ``text``."""
    bodies = F.slice(F.split(conversation, _literal(template.begin)), 2, 1 << 30)

    def turn(body: Column) -> Column:
        line = F.instr(body, "\n")
        words = F.substr(body, line + 1, F.length(body) - line - len(template.end) - 1)
        return F.struct(F.url_decode(F.substr(body, F.lit(1), line - 1)).alias("role"), unescape(words).alias("text"))

    return F.transform(bodies, turn)


def learned_text(segments: Column) -> Column:
    """All text under the loss flag, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def _literal(text: str) -> str:
    return "".join(f"\\{c}" if not c.isalnum() and c != "_" else c for c in text)
