"""Conversations as training text, with a mark of what the model shall learn.

A formatted conversation is an array of segments ``text, loss``. Their texts,
joined, are the training text; ``loss`` is true for the segments that hold what
the assistant said, and for nothing else. All steps are Spark expressions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Writes merged turns as ``begin`` role ``says`` text (``again`` text)* ``end``.

    These four control strings, and the ``reserved`` ones that tokenizers know
    from other templates, are escaped inside texts and roles: a backslash follows
    their first character, one more than the text had there. So every text reads
    back exactly, and no text can begin or end a turn.
    """

    begin: str = "<|turn|>"
    says: str = "<|says|>"
    again: str = "<|again|>"
    end: str = "<|end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]")

    def __post_init__(self) -> None:
        for mark in self.controls:
            # Neither a text's end nor its start can then complete a control string.
            if not re.fullmatch(r"[<\[][^<\[\\]+", mark) or any(o != mark and o.startswith(mark) for o in self.controls):
                raise ValueError(f"control strings start with their only '<' or '[' and none starts another: {mark!r}")

    @property
    def controls(self) -> tuple[str, ...]:
        return self.begin, self.says, self.again, self.end, *self.reserved

    def _control(self, slashes: str) -> str:
        return rf"([<\[]){slashes}({'|'.join(re.escape(mark[1:]) for mark in self.controls)})"

    def escaped(self, text: Column) -> Column:
        return F.regexp_replace(text, self._control(r"(\\*)"), r"$1\\$2$3")

    def unescaped(self, text: Column) -> Column:
        return F.regexp_replace(text, self._control(r"\\(\\*)"), "$1$2$3")

    def turns(self, formatted: Column) -> Column:
        """The turns of a formatted text, as an array of ``role, text``."""
        written = F.split(formatted, re.escape(self.end), -1)
        blocks = F.slice(written, 1, F.size(written) - 1)

        def spoken(block: Column) -> Column:
            head = F.split(block, re.escape(self.says), -1)
            role = self.unescaped(F.substring(head[0], len(self.begin) + 1, 2**31 - 1))
            return F.transform(F.split(head[1], re.escape(self.again), -1), lambda text: F.struct(role.alias("role"), self.unescaped(text).alias("text")))

        return F.flatten(F.transform(blocks, spoken))

    def learned(self, segments: Column) -> Column:
        """All text under the loss mask, as it was said."""
        return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: self.unescaped(s["text"])), "")


def formatted_text(segments: Column | str) -> Column:
    """The whole training text of a conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def format_conversations(rows: DataFrame, template: ChatTemplate = ChatTemplate(), assistant: str = "assistant") -> DataFrame:
    """Format the turns ``conv_id, turn, role, text`` of every conversation: ``conv_id, segments``.

    Turns follow their number; equal numbers go by role and text, and turns
    without a number come first. Neighbours of the same role become one block in which
    every text stays apart. Null roles and texts count as empty. Repeated rows
    are turns of their own. Rows without a conversation id form one
    conversation. Other columns are ignored. As a conversation leaves as one
    row, its text must fit in one (2 GB).
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("turns"))

    def merge(blocks: Column, turn: Column) -> Column:
        """Add a turn to the last block if it has the same role, else as a new block."""
        last = F.get(blocks, F.size(blocks) - 1)
        text = F.array(template.escaped(turn["text"]))
        longer = F.array(F.struct(turn["role"].alias("role"), F.concat(last["texts"], text).alias("texts")))
        new = F.array(F.struct(turn["role"].alias("role"), text.alias("texts")))
        return F.when(last["role"] == turn["role"], F.concat(F.slice(blocks, 1, F.size(blocks) - 1), longer)).otherwise(F.concat(blocks, new))

    blocks = F.aggregate("turns", F.array().cast("array<struct<role:string,texts:array<string>>>"), merge)

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def written(block: Column) -> Column:
        no = F.lit(False)
        head = segment(F.concat(F.lit(template.begin), template.escaped(block["role"]), F.lit(template.says)), no)
        texts = F.transform(block["texts"], lambda text: F.array(segment(F.lit(template.again), no), segment(text, block["role"] == assistant)))
        # The first text follows the head instead of the mark between texts.
        return F.concat(F.array(head), F.slice(F.flatten(texts), 2, 2 * F.size(texts)), F.array(segment(F.lit(template.end), no)))

    return sorted_turns.withColumn("blocks", blocks).select("conv_id", F.flatten(F.transform("blocks", written)).alias("segments"))
