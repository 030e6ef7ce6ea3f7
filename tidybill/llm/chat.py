"""Conversations as training text: a state machine over roles checks the turns, a template marks them up.

Texts cannot fake the markup: one backslash more is put inside every control string that a text holds, with or without
backslashes in it already, so ``unescaped`` restores every text.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: From each state, named for the role last read, the roles that may follow. The empty state is the start.
TURN_ORDER = {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}


@dataclass(frozen=True)
class ChatTemplate:
    """Each turn is ``opening``, the role, ``between``, the text, ``closing``; the texts of ``learned`` roles bear the loss.

    ``reserved`` strings are control strings of other templates, which tokenizers may know too.
    """

    opening: str = "<|im_start|>"
    between: str = "<|im_sep|>"
    closing: str = "<|im_end|>"
    learned: tuple[str, ...] = ("assistant",)
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]")

    def _inside(self) -> tuple[str, str]:
        """Patterns for the place behind the first character of a control string, and for the rest of the string."""
        controls = (self.opening, self.between, self.closing, *self.reserved)
        return rf"(?<=[{''.join(sorted({rf'\{c[0]}' for c in controls}))}])", rf"(?={'|'.join(rf'\Q{c[1:]}\E' for c in controls)})"

    def escaped(self, text: Column) -> Column:
        before, after = self._inside()
        return F.regexp_replace(text, F.lit(rf"{before}(\\*){after}"), F.lit(r"\\$1"))

    def unescaped(self, text: Column) -> Column:
        before, after = self._inside()
        return F.regexp_replace(text, F.lit(rf"{before}\\(\\*){after}"), F.lit("$1"))

    def segments(self, role: Column, text: Column) -> Column:
        """One turn as an array of (text, loss)."""
        part = lambda value, loss: F.struct(value.alias("text"), loss.alias("loss"))
        return F.array(part(F.concat(F.lit(self.opening), self.escaped(role), F.lit(self.between)), F.lit(False)),
                       part(self.escaped(text), role.isin(*self.learned)), part(F.lit(self.closing), F.lit(False)))

    def turns(self, formatted: Column) -> Column:
        """The (role, text) pairs of a formatted conversation."""
        whole = F.split(formatted, rf"\Q{self.closing}\E")
        return F.transform(F.slice(whole, F.lit(1), F.size(whole) - 1), lambda turn: F.struct(
            self.unescaped(F.substr(F.substring_index(turn, self.between, 1), F.lit(len(self.opening) + 1))).alias("role"),
            self.unescaped(F.substring_index(turn, self.between, -1)).alias("text")))


def format_turns(turns: DataFrame, template: ChatTemplate = ChatTemplate(), order: Mapping[str, tuple[str, ...]] = TURN_ORDER) -> DataFrame:
    """``conv_id``, ``place`` from 1, ``role``, ``legal`` and ``segments`` for each row of ``turns``.

    Turns of a conversation are taken by ``turn``, nulls first, ties by role and text. ``legal`` says whether the state
    machine ``order`` allows the role after the one before; after an illegal turn it goes on from that turn's role.
    ``segments`` holds the marked-up text in pieces that bear the loss or not. Null roles and texts are empty, rows of
    null ``conv_id`` are one conversation, repeated rows are turns of their own, texts may have any length, and other
    columns are ignored. An empty table gives an empty one. Turns are streamed, never held together.
    """
    rows = turns.select("conv_id", "turn", *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    talk = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    state = F.coalesce(F.lag("role").over(talk), F.lit(""))
    moves = [F.lit(f"{state}\n{role}") for state, following in order.items() for role in following]
    placed = rows.select("conv_id", "role", "text", F.row_number().over(talk).alias("place"), state.alias("state"))
    return placed.select("conv_id", "place", "role", F.concat_ws("\n", "state", "role").isin(*moves).alias("legal"),
                         template.segments(F.col("role"), F.col("text")).alias("segments"))


def conversation_digests(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """What can be read back from each formatted conversation: its turns, the text under the loss, and digests of both.

    ``legal_order`` says whether every turn follows a role that it may follow. A digest needs its conversation as one
    value, so a conversation may have up to 2 GB of text.
    """
    whole = format_turns(turns, template).groupBy("conv_id").agg(
        F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("place", "segments"))), lambda t: t["segments"])).alias("segments"),
        F.bool_and("legal").alias("legal_order"))
    joined = lambda parts: F.array_join(parts, "")
    read = whole.select(
        "conv_id", "legal_order", joined(F.transform("segments", lambda s: s["text"])).alias("formatted"),
        joined(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: template.unescaped(s["text"]))).alias("learned"))
    back = read.select("*", template.turns(F.col("formatted")).alias("turns"))
    return back.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(joined(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))).cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"), F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"), "legal_order")
