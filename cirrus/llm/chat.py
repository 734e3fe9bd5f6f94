"""Formatting conversations as training text, with a loss mask per segment.

A template declares the markers, which roles may follow which, and on whose words the loss is
taken. A conversation runs through that finite-state machine turn by turn; each turn gives three
segments: its opening marker with the role, its text, and its closing marker. Texts are escaped so
that nothing in them can be taken for a marker, and the result can be read back exactly.

Everything is made of Spark SQL expressions over one grouped row per conversation.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Markers start with ``<|``, which escaped text never holds."""

    opening: str = "<|turn|>"
    after_role: str = "<|says|>"
    closing: str = "<|end|>"
    loss_roles: tuple[str, ...] = ("assistant",)
    #: Roles that may follow each role; the empty role is the start of a conversation.
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})


def escape(text: Column) -> Column:
    """``text`` with one tilde more between each ``<`` and the ``|`` that follows it or its tildes."""
    return F.regexp_replace(text, r"<(~*)\|", r"<~$1|")


def unescape(text: Column) -> Column:
    """The inverse of ``escape``."""
    return F.regexp_replace(text, r"<~(~*)\|", r"<$1|")


def _first_misplaced(turns: Column, template: ChatTemplate) -> Column:
    """Number (from 1) of the first turn whose role may not stand there; null if all may."""
    allowed = F.array(*[F.lit(f"{a}\n{b}") for a, roles in template.follows.items() for b in roles])
    start = F.struct(F.lit("").alias("role"), F.lit(0).alias("n"), F.lit(None).cast("int").alias("bad"))
    return F.aggregate(turns, start, lambda state, turn: F.struct(
        turn["role"].alias("role"), (state["n"] + 1).alias("n"),
        F.coalesce(state["bad"], F.when(
            ~F.array_contains(allowed, F.concat(state["role"], F.lit("\n"), turn["role"])),
            state["n"] + 1)).alias("bad")))["bad"]


def format_chats(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """One row per ``conv_id``: ``formatted`` text, its ``segments`` (text, loss) and ``bad_turn``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Rows are taken by turn, those
    without a turn number last, and equal turns by role and text; repeated rows stay. A null role
    or text is empty. ``bad_turn`` is the number, from 1, of the first turn that the template does
    not allow in its place, or null; such conversations are formatted all the same, for the
    caller to keep or drop. Rows with a null ``conv_id`` form one conversation. Other columns are
    not used. The segments joined are the formatted text, which as one value holds at most 2 GB.
    """
    t = template or ChatTemplate()
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    row = F.struct(F.col("turn").isNull().alias("unnumbered"), F.col("turn").alias("turn"),
                   role.alias("role"), text.alias("text"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))

    def segment(text: Column, loss: Column | bool) -> Column:
        return F.struct(text.alias("text"), (loss if isinstance(loss, Column) else F.lit(loss)).alias("loss"))

    segments = F.flatten(F.transform("turns", lambda x: F.array(
        segment(F.concat(F.lit(t.opening), escape(x["role"]), F.lit(t.after_role)), False),
        segment(escape(x["text"]), x["role"].isin(*t.loss_roles)),
        segment(F.lit(t.closing), False))))
    return (grouped.select("conv_id", segments.alias("segments"), _first_misplaced(F.col("turns"), t).alias("bad_turn"))
            .select("conv_id", F.array_join(F.col("segments")["text"], "").alias("formatted"), "segments", "bad_turn"))


def read_turns(formatted: Column, template: ChatTemplate | None = None) -> Column:
    """The turns (role, text) that a formatted conversation holds, as an array."""
    t = template or ChatTemplate()
    pieces = F.split(formatted, r"\Q" + t.closing + r"\E", -1)
    bodies = F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1),
                         lambda x: F.split(F.substring(x, F.lit(len(t.opening) + 1), F.length(x)),
                                           F.lit(r"\Q" + t.after_role + r"\E"), F.lit(-1)))
    return F.transform(bodies, lambda x: F.struct(unescape(x[0]).alias("role"), unescape(x[1]).alias("text")))


def read_loss_text(segments: Column) -> Column:
    """All text under the loss mask, in order, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
