"""Repair the turn structure of conversations with the fewest edits, solved once for all endings that conversations share."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.session import stage

WHITE_SPACE = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = (".", "!", "?")

#: What an edit costs; a turn that is kept or given another role though it is cut off costs ``CUT_OFF`` more.
REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3

#: The grammar of a conversation, an optional system turn, then user and assistant in turn: per state, which role leads where.
GRAMMAR = {
    "start": {"s": "opened", "u": "asked"},
    "opened": {"u": "asked"},
    "asked": {"a": "answered"},
    "answered": {"u": "asked"},
}
#: States in which a conversation may end.
COMPLETE = ("start", "answered")
ROLES = {"u": "user", "a": "assistant"}

#: A turn in a signature: ``d`` must go; else the role's initial (``o`` for others), in upper case when the text is cut off.
MUST_GO, OTHER = "d", "o"

#: Per grammar state the cost to go, the first edit and the state behind it; no edit at the end.
Node = dict[str, tuple[int, str, str]]


def _with_inserts(choices: dict[str, list[tuple[int, str, str]]]) -> Node:
    """The best first edit per state, where a turn may also be inserted first. Ties go to the letter that comes first."""
    best = {state: min(options, default=(1 << 60, "", "")) for state, options in choices.items()}
    for _ in ROLES:  # after two inserts a complete pair stands there, which never helps twice
        for state, moves in GRAMMAR.items():
            for role in moves.keys() & ROLES.keys():
                best[state] = min(best[state], (best[moves[role]][0] + INSERT, "I", moves[role]))
    return best


def _node(symbol: str, after: Node) -> Node:
    """What is best from a turn on, given the best from the next turn on."""
    choices = {state: [(after[state][0] + DELETE, "D", state)] for state in GRAMMAR}
    if symbol != MUST_GO:
        extra = CUT_OFF if symbol.isupper() else 0
        for state, moves in GRAMMAR.items():
            for role, to in moves.items():
                if role == symbol.lower():
                    choices[state].append((after[to][0] + extra, "K", to))
                if role in ROLES:
                    choices[state].append((after[to][0] + extra + REROLE, "R", to))
    return _with_inserts(choices)


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Costs and edits of signatures that come ordered from their ends.

    Neighbours share the longest endings, so the nodes of the last signature are
    kept as a stack: what an ending has in common with it is not solved again.
    """
    end = _with_inserts({state: [(0, "", "")] if state in COMPLETE else [] for state in GRAMMAR})
    nodes, before = [end], ""
    for batch in batches:
        costs, audits = [], []
        for signature in batch["signature"].to_pylist():
            turns = signature[::-1]
            shared = next((i for i, (a, b) in enumerate(zip(turns, before)) if a != b), min(len(turns), len(before)))
            del nodes[shared + 1 :]
            for symbol in turns[shared:]:
                nodes.append(_node(symbol, nodes[-1]))
            before = turns
            state, place, edits = "start", len(turns), []
            while (step := nodes[place][state])[1]:
                edits.append(step[1])
                state, place = step[2], place - (step[1] != "I")
            costs.append(nodes[-1]["start"][0])
            audits.append("".join(edits))
        yield pa.RecordBatch.from_arrays([batch["signature"], pa.array(costs, pa.int64()), pa.array(audits, pa.string())], ["signature", "cost", "audit"])


def cheapest_edits(signatures: DataFrame) -> DataFrame:
    """``signature, cost, audit`` for distinct ``signature``.

    The signatures form an automaton whose nodes are their endings, each held
    once however many conversations end so. Ranges of reversed signatures bring
    equal endings into one task.
    """
    backwards = F.reverse("signature")
    ordered = signatures.repartitionByRange(backwards).sortWithinPartitions(backwards)
    return ordered.mapInArrow(_solve, "signature string, cost long, audit string")


MARKED = pa.struct([("signature", pa.string()), *((name, pa.int64()) for name in ("blank", "duplicate", "truncated", "illegal"))])


def _mark(conversations: pa.Array) -> pa.Array:
    """The signature of every conversation and its number of each fault."""
    found = []
    for turns in conversations.to_pylist():
        seen, signature = set(), []
        count = {"blank": 0, "duplicate": 0, "truncated": 0}
        for turn in turns:
            said, known = turn["text"].rstrip(WHITE_SPACE), (turn["role"], turn["text"])
            fault = "blank" if not said else "duplicate" if known in seen else "truncated" if not said.endswith(SENTENCE_ENDS) else None
            seen.add(known)
            initial = turn["role"][:1] if turn["role"][:1] in ("s", "u", "a") else OTHER
            signature.append(MUST_GO if fault in ("blank", "duplicate") else initial.upper() if fault else initial)
            if fault:
                count[fault] += 1
        initials = [turn["role"][:1] for turn in turns]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        found.append({"signature": "".join(signature), **count, "illegal": illegal})
    return pa.array(found, MARKED)


TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))


def _apply(conversations: pa.Array, audits: pa.Array) -> pa.Array:
    """Carry out the edits; which role a turn gets follows from the turns before it."""
    repaired = []
    for turns, edits in zip(conversations.to_pylist(), audits.to_pylist(), strict=True):
        state, rest, kept = "start", iter(turns), []
        for edit in edits:
            turn = {"text": ""} if edit == "I" else next(rest)
            if edit == "D":
                continue
            role = turn["role"] if edit == "K" else next(ROLES[r] for r in GRAMMAR[state] if r in ROLES)
            state = GRAMMAR[state][role[0]]
            kept.append({"role": role, "text": turn["text"]})
        repaired.append(kept)
    return pa.array(repaired, TURNS)


def repair(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The cheapest repair of every conversation, so that its roles read system (optional), user, assistant, user, assistant ...

    ``turns`` has a row per turn. Returns per conversation ``id_col``; ``gaps``,
    the turn numbers missing between the first and the last; how many turns are
    ``blank``, ``duplicate`` (role and text seen earlier in the conversation) or
    ``truncated`` (not ended by ``.``, ``!`` or ``?``), each turn counted under
    the first that holds; ``illegal``, neighbours whose roles may not follow each
    other; ``cost`` and ``audit`` of the cheapest edits, a letter each: K keep, R
    give the other role, D delete, I insert an empty turn (ties: the audit that
    sorts first); and ``turns``, the repaired conversation as ``role, text``.

    Blank and duplicate turns are always deleted. Turns are taken by number,
    nulls first, then by role and text, so equal numbers and repeated rows have a
    fixed order. A null role or text counts as empty. Other columns are not
    read. A conversation is one row in between, as it is in the result.
    """
    said = F.struct(F.col(turn_col).alias("turn"), *(F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((role_col, "role"), (text_col, "text"))))
    missing = F.max(turn_col) - F.min(turn_col) + 1 - F.count_distinct(F.col(turn_col))
    gathered = turns.groupBy(F.col(id_col).alias("id")).agg(
        F.sort_array(F.collect_list(said)).alias("said"), F.coalesce(missing, F.lit(0)).cast("long").alias("gaps")
    )
    mark = F.arrow_udf(_mark, "signature string, blank long, duplicate long, truncated long, illegal long")
    marked = stage(gathered.select("id", "gaps", "said", mark("said").alias("found")).select("id", "gaps", "said", "found.*"), "marked-turns")
    solved = stage(cheapest_edits(marked.select("signature").distinct()), "turn-edits")
    carry_out = F.arrow_udf(_apply, "array<struct<role string, text string>>")
    repaired = marked.join(solved, "signature").withColumn("turns", carry_out("said", "audit"))
    return repaired.select(F.col("id").alias(id_col), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "turns")
