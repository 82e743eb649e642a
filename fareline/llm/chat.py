"""Format conversations for training: a state machine over roles and a declarative template give text with a loss mask."""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Which role may follow which; ``None`` is the start of a conversation. A conversation should end with the assistant.
TURN_ORDER = {None: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}


@dataclass(frozen=True)
class Template:
    """How turns are marked. A turn of a role without marks of its own names the role between ``other`` marks."""

    marks: dict[str, tuple[str, str]] = field(
        default_factory=lambda: {"system": ("<<SYS>>", "<</SYS>>"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")}
    )
    other: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/ROLE]")
    trained_roles: tuple[str, ...] = ("assistant",)

    @property
    def controls(self) -> list[str]:
        return sorted({*self.other, *(mark for pair in self.marks.values() for mark in pair)}, key=len, reverse=True)

    def escape(self, text: str) -> str:
        """Double every backslash and put one behind the first character of each control string."""
        return re.sub("|".join(map(re.escape, self.controls)), lambda m: m[0][0] + "\\" + m[0][1:], text.replace("\\", "\\\\"))

    def unescape(self, text: str) -> str:
        return re.sub(r"\\(\\?)", r"\1", text)

    def segments(self, turns: list[tuple[str, str]]) -> list[tuple[str, bool]]:
        """Text segments in order, each with its loss flag; marks are never trained on."""
        found = []
        for role, text in turns:
            if role in self.marks:
                start, end = self.marks[role]
            else:
                start, end = self.other[0] + self.escape(role) + self.other[1], self.other[2]
            found += [(start, False), (self.escape(text), role in self.trained_roles), (end, False)]
        return found

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Read the turns back from formatted text: the inverse of :meth:`segments`."""
        starts = {start: role for role, (start, _) in self.marks.items()}
        pieces = re.split("(" + "|".join(map(re.escape, self.controls)) + ")", formatted)
        turns, at = [], 1
        while at < len(pieces):
            if pieces[at] == self.other[0]:
                turns.append((self.unescape(pieces[at + 1]), self.unescape(pieces[at + 3])))
                at += 6
            else:
                turns.append((starts[pieces[at]], self.unescape(pieces[at + 1])))
                at += 4
        return turns


def follows_order(roles: list[str]) -> bool:
    """Whether the roles pass the state machine of :data:`TURN_ORDER` and end with the assistant."""
    state = None
    for role in roles:
        if role not in TURN_ORDER[state]:
            return False
        state = role
    return state == "assistant"


def format_conversations(turns: DataFrame, template: Template | None = None) -> DataFrame:
    """One row per conversation: ``conv_id, n_turns, valid_order, segments``.

    ``segments`` is an array of ``(text, loss)``; joined, the texts are the
    training string. Turns are ordered by ``turn``, then by role and text, nulls
    first, so repeated or unnumbered turns have a fixed place and none is
    dropped. Null roles and texts count as empty, and a null ``conv_id`` is a
    conversation of its own. A conversation whose roles break the order is
    formatted like any other and has ``valid_order`` false. Further columns are
    not read.
    """
    template = template or Template()

    def of_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            talks = [[(t["role"] or "", t["text"] or "") for t in talk] for talk in batch["turns"]]
            yield pd.DataFrame(
                {
                    "conv_id": batch["conv_id"],
                    "n_turns": [len(t) for t in talks],
                    "valid_order": [follows_order([role for role, _ in t]) for t in talks],
                    "segments": [[{"text": text, "loss": loss} for text, loss in template.segments(t)] for t in talks],
                }
            )

    talks = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    kind = dict(turns.dtypes)["conv_id"]
    return talks.mapInPandas(of_batch, f"conv_id {kind}, n_turns long, valid_order boolean, segments array<struct<text:string,loss:boolean>>")
