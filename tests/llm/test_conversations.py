"""Conversation repair against a search of all edits, on turns made up for the test."""

import hashlib
import itertools
import random
import re
from collections import defaultdict

from bagdelta.llm import conversations
from bagdelta.llm.conversations import repair_conversations, repaired_turns

WHITE = " \t\n\x0b\x0c\r"
SCHEMA = "conv_id long, turn long, role string, text string, cost string"


def cheapest(rows):
    """Cost, edits and lines of the best repair of ``(role, text, must_go, unfinished)`` rows, by trying all."""
    found = []

    def go(at, cost, audit, lines):
        # No repair is worth more than deleting everything.
        if cost > 3 * len(rows):
            return
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in lines)):
            found.append((cost, audit, "\n".join(f"{r}:{t}" for r, t in lines)))
        if at < len(rows):
            role, text, must_go, unfinished = rows[at]
            go(at + 1, cost + 3, audit + "D", lines)
            if not must_go:
                go(at + 1, cost + unfinished, audit + "K", [*lines, (role, text)])
                for new in ("user", "assistant"):
                    go(at + 1, cost + 2 + unfinished, audit + "R", [*lines, (new, text)])
        if len(lines) < 2 * len(rows) + 2:
            for new in ("user", "assistant"):
                go(at, cost + 2, audit + "I", [*lines, (new, "")])

    go(0, 0, "", [])
    return min(found)


def expected(turns):
    turns = sorted(((t is not None, t or 0, r or " " if r is None else r, x if x is not None else " ") for t, r, x in turns))
    seen, rows, faults = set(), [], [0, 0, 0]
    for _, _, role, text in turns:
        blank, again = not text.strip(WHITE), (role, text) in seen
        cut = not blank and not again and text.rstrip(WHITE)[-1] not in ".!?"
        faults = [faults[0] + blank, faults[1] + (again and not blank), faults[2] + cut]
        rows.append((role, text, blank or again, cut))
        seen.add((role, text))
    numbers = [n for known, n, _, _ in turns if known]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(turns))
    cost, audit, lines = cheapest(rows)
    return (gaps, *faults, illegal, cost, audit, hashlib.sha256(lines.encode()).hexdigest())


def made_up(seed, conversations_n, most):
    rng = random.Random(seed)
    roles, texts = ["user", "assistant", "user", "assistant", "system", "tool", "", None], ["a.", "b?", "c", "d! ", "e\n", "", " \t", None, "é."]
    return [
        (c, rng.choice([None, 0, 1, 2, 3, 5, 9]), rng.choice(roles), rng.choice(texts) if rng.random() < 0.5 else f"text {rng.random()}.", "x")
        for c in range(conversations_n) for _ in range(rng.randint(1, most))
    ]


def audit(edits):
    return edits.translate(str.maketrans("UAua", "RRII"))


def test_repairs_equal_a_search_of_all_edits(spark):
    turns = made_up(1, 250, 4)
    by_conversation = defaultdict(list)
    for c, *turn, _ in turns:
        by_conversation[c].append(turn)
    for r in repair_conversations(spark.createDataFrame(turns, SCHEMA)).collect():
        conv_id, *counts, edits, digest = r
        assert (*counts, audit(edits), digest) == expected(by_conversation.pop(conv_id)), (conv_id, r)
    assert not by_conversation


def test_repaired_turns_have_the_digest(spark):
    turns = spark.createDataFrame([*made_up(2, 60, 12), (None, 1, "user", "Hi.", ""), (None, 2, "user", "Hello.", "")], SCHEMA)
    repairs = repair_conversations(turns)
    lines = defaultdict(list)
    for r in repaired_turns(turns, repairs).collect():
        lines[r["conv_id"]].append((r["place"], f"{r['role']}:{r['text']}"))
    found = repairs.collect()
    assert len(found) == 61
    for r in found:
        text = "\n".join(line for _, line in sorted(lines[r["conv_id"]]))
        assert hashlib.sha256(text.encode()).hexdigest() == r["repaired_sha256"]
        assert [p for p, _ in sorted(lines[r["conv_id"]])] == list(range(1, len(lines[r["conv_id"]]) + 1))


def test_long_conversations_keep_their_notes_on_disk():
    rng, short, long = random.Random(3), conversations.Repair(), conversations.Repair(notes_bytes=100)
    for turn in range(300_000):
        row = turn, rng.choice(["user", "assistant"]), f"{turn}.", False, False, rng.random() < 0.1
        short.add(*row)
        long.add(*row)
    assert long.notes._rolled and not short.notes._rolled
    assert short.finish() == long.finish()


def test_no_turns(spark):
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
