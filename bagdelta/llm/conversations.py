"""Repair of conversations: the cheapest edits that give each one a sound order of roles.

A sound conversation is empty, or a system message at most, then user and assistant in turn, ending
with the assistant. Turns are kept (cost 0), given the other role (2) or deleted (3), and
empty turns are inserted (2). Blank and repeated turns must go; a turn that ends without a full stop costs 1
if it stays. Of equally cheap repairs, the one whose edits come first in the order D, I, K, R is taken.

Turns reach the tasks sorted by conversation and turn. For the four possible ends of a
repaired beginning, a task carries the cheapest way there from turn to turn, and from one batch to the
next, so it never holds a conversation. It notes one byte per turn and end, on disk for very long conversations,
and reads these notes backwards once the conversation is over.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Notes of one conversation that stay in memory, in bytes.
NOTES_BYTES = 4 << 20
# White space: the space, and the characters from tab to carriage return.
BLANKS = " \t\n\x0b\x0c\r"
STOPS = (".", "!", "?")
KEPT, REROLED, INSERTED, DELETED = 0, 2, 2, 3
UNFINISHED = 1

# Ends of a repaired beginning: nothing yet, system, user, assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
AFTER = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
# Edits as letters: K kept, D deleted, U and A given that role, u and a inserted with it.
EDITS = "KDUAua"


def _ways(initial: str, removed: bool, unfinished: bool) -> list[tuple[int, int, int, str, str]]:
    """All edits of one turn: end before, end after, cost, letters for the order of repairs, edits."""
    ways = [(end, end, DELETED, "D", "D") for end in ROLES.keys() | {START, SYSTEM}]
    if removed:
        return ways
    extra = UNFINISHED if unfinished else 0
    if initial == "s":
        ways.append((START, SYSTEM, KEPT + extra, "K", "K"))
    for before in AFTER:
        # An empty turn may come first. Two would only add a pair.
        for end, cost, letters, edits in ((before, 0, "", ""), (AFTER[before], INSERTED, "I", ROLES[AFTER[before]][0])):
            role = AFTER[end]
            if ROLES[role][0] == initial:
                ways.append((before, role, cost + KEPT + extra, letters + "K", edits + "K"))
            else:
                ways.append((before, role, cost + REROLED + extra, letters + "R", edits + ROLES[role][0].upper()))
    return ways


_WAYS = {(i, r, u): _ways(i, r, u) for i in ("s", "u", "a", "") for r in (False, True) for u in (False, True)}
_PAIRS = sorted({edits for ways in _WAYS.values() for *_, edits in ways})
_NUMBER = {edits: i for i, edits in enumerate(_PAIRS)}


class Repair:
    """The cheapest repairs of the turns seen so far, one for each possible end."""

    def __init__(self, notes_bytes: int = NOTES_BYTES) -> None:
        # By end: cost, place in the order of repairs, digest of the repaired turns.
        self.best = {START: (0, 0, hashlib.sha256())}
        self.notes = tempfile.SpooledTemporaryFile(max_size=notes_bytes)
        self.turns = self.gaps = self.blank = self.duplicate = self.truncated = self.illegal = 0
        self.initial: str | None = None
        self.first = self.last = None
        self.distinct = 0

    @staticmethod
    def _write(digest, end: int, line: str) -> None:
        digest.update((line if end == START else "\n" + line).encode())

    def add(self, turn: int | None, role: str, text: str, blank: bool, duplicate: bool, truncated: bool) -> None:
        """Take in the next turn."""
        if turn is not None and turn != self.last:
            self.first, self.last = turn if self.first is None else self.first, turn
            self.distinct += 1
        initial = role[:1]
        self.illegal += self.initial is not None and self.initial + initial not in ("su", "ua", "au")
        self.initial = initial
        self.blank, self.duplicate, self.truncated = self.blank + blank, self.duplicate + duplicate, self.truncated + truncated
        chosen: dict[int, tuple] = {}
        for before, after, cost, letters, edits in _WAYS[initial if initial in ("s", "u", "a") else "", blank or duplicate, truncated]:
            if before in self.best:
                so_far, place, _ = self.best[before]
                way = (so_far + cost, place, letters, before, edits)
                if after not in chosen or way < chosen[after]:
                    chosen[after] = way
        order = sorted(chosen, key=lambda end: chosen[end][1:3])
        note, best = bytearray(4), {}
        for place, after in enumerate(order):
            cost, _, _, before, edits = chosen[after]
            note[after] = before << 6 | _NUMBER[edits]
            digest = self.best[before][2].copy()
            if edits != "D":
                end = before
                if len(edits) == 2:
                    end = AFTER[before]
                    self._write(digest, before, ROLES[end] + ":")
                self._write(digest, end, (role if edits[-1] == "K" else ROLES[after]) + ":" + text)
            best[after] = (cost, place, digest)
        self.best = best
        self.notes.write(note)
        self.turns += 1

    def finish(self) -> dict[str, object]:
        """The cheapest repair of the whole conversation, and its turns' faults."""
        ends = []
        for end, (cost, place, digest) in self.best.items():
            added = []
            while end not in (START, ASSISTANT):
                self._write(digest, end, ROLES[AFTER[end]] + ":")
                end = AFTER[end]
                added.append(ROLES[end][0])
            ends.append((cost + INSERTED * len(added), place, "".join(added), digest))
        cost, place, added, digest = min(ends, key=lambda e: e[:2])
        end = next(e for e, b in self.best.items() if b[1] == place)
        edits, left = [added], self.turns
        while left:
            size = min(left, 1 << 18)
            left -= size
            self.notes.seek(4 * left)
            notes = self.notes.read(4 * size)
            part = []
            for at in range(4 * size - 4, -1, -4):
                note = notes[at + end]
                part.append(_PAIRS[note & 63])
                end = note >> 6
            edits.append("".join(reversed(part)))
        self.notes.close()
        return {
            "gaps": 0 if self.first is None else self.last - self.first + 1 - self.distinct, "blank": self.blank,
            "duplicate": self.duplicate, "truncated": self.truncated, "illegal": self.illegal, "cost": cost,
            "edits": "".join(reversed(edits)), "repaired_sha256": digest.hexdigest(),
        }


_COLUMNS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "edits", "repaired_sha256"]
_FIELDS = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, edits string, repaired_sha256 string"


def _repair_all(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    key, repair = None, None
    done: list[dict[str, object]] = []
    for frame in frames:
        for conversation, turn, *rest in zip(*(frame[c].tolist() for c in frame.columns), strict=True):
            if repair is None or conversation != key:
                if repair is not None:
                    done.append({"conversation": key, **repair.finish()})
                key, repair = conversation, Repair()
            repair.add(None if turn is None else int(turn), *rest)
        if done:
            yield pd.DataFrame(done)
            done = []
    if repair is not None:
        yield pd.DataFrame([{"conversation": key, **repair.finish()}])


def _clean(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text``; NULL roles and texts are one space."""
    return turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])


def _order() -> list[Column]:
    return [F.asc_nulls_first("turn"), F.asc("role"), F.asc("text")]


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The faults and the cheapest repair of every conversation of ``turns`` (``conv_id, turn, role, text``).

    ``conv_id``, then ``gaps`` (turn numbers missing between the first and the last), ``blank``, ``duplicate``
    and ``truncated`` (turns whose first fault is that they hold white space only, repeat an earlier one, or end
    without a full stop), ``illegal`` (neighbours whose roles do not follow each other), ``cost``, ``edits`` (letters of
    :data:`EDITS`, one per turn and inserted turn) and ``repaired_sha256`` (digest of the lines ``role:text``).

    Turns go by number, NULL first, and turns of one number by role and text. NULL roles and texts are
    read as one space, and turns with a NULL ``conv_id`` are one conversation. Turns whose role is none of
    system, user and assistant, by its first letter, stay only with another role. Other columns play no part. An
    empty table gives an empty result.
    """
    ending = F.rtrim(F.col("text"), F.lit(BLANKS))
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))) > 1
    blank = ending == ""
    faulty = _clean(turns).select("*", blank.alias("blank"), (~blank & earlier).alias("duplicate"))
    unfinished = ~F.col("blank") & ~F.col("duplicate") & ~F.right(ending, F.lit(1)).isin(*STOPS)
    # Numbers travel as text: pandas would turn them into floats beside a NULL.
    sorted_turns = (
        faulty.select("*", unfinished.alias("truncated"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", *_order())
        .select(F.col("conv_id").cast("string"), F.col("turn").cast("string"), "role", "text", "blank", "duplicate", "truncated")
    )
    repaired = sorted_turns.mapInPandas(_repair_all, "conversation string, " + _FIELDS)
    return repaired.select(F.col("conversation").cast(turns.schema["conv_id"].dataType).alias("conv_id"), *_COLUMNS)


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The conversations after repair: ``conv_id, place`` (from 1), ``role, text, edit``.

    ``repairs`` is the result of :func:`repair_conversations` for the same ``turns``.
    """
    by_place = Window.partitionBy("conv_id").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    edits = repairs.select("conv_id", F.posexplode(F.regexp_extract_all("edits", F.lit("."), F.lit(0))).alias("at", "edit"))
    inserted = F.col("edit").isin("u", "a")
    edits = edits.select(
        "conv_id", "edit",
        F.when(~inserted, F.count_if(~inserted).over(by_place)).alias("number"),
        F.count_if(F.col("edit") != "D").over(by_place).alias("place"),
    ).where("edit <> 'D'")
    numbered = _clean(turns).select(
        F.col("conv_id").alias("of"), F.row_number().over(Window.partitionBy("conv_id").orderBy(*_order())).alias("own"), "role", "text"
    )
    role = F.when(F.lower("edit") == "u", ROLES[USER]).when(F.lower("edit") == "a", ROLES[ASSISTANT]).otherwise(F.col("role"))
    return edits.join(numbered, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("number") == F.col("own")), "left").select(
        "conv_id", "place", role.alias("role"), F.coalesce("text", F.lit("")).alias("text"), "edit"
    )
