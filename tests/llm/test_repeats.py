"""Repeated passages: against a search over all windows, on texts made up for the test."""

import random

import numpy as np
from helpers import bag

from bagdelta.llm.induced_sort import Context, SuffixQueue, later_windows
from bagdelta.llm.repeats import _pack, _send_contexts, without_repeats

SCHEMA = "doc_id bigint, text string, kept int"


def texts(seed=3):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé ") for _ in range(rng.randint(3, 9)))
    passages = [" ".join(word() for _ in range(40)) for _ in range(4)]
    out = [(i, " ".join(rng.choice([word(), word(), rng.choice(passages)]) for _ in range(12)), 1) for i in range(30)]
    return [*out, (30, None, 1), (31, "", 1), (32, "x" * 5_000, 1), (33, "short", None), (34, out[0][1], 1), (35, "abc" * 400, 1)]


def expected(rows, size=100):
    seen, out = set(), {}
    for doc, text, _ in sorted(rows, key=lambda r: r[0]):
        raw = (text or "").encode()
        gone = np.zeros(len(raw), dtype=bool)
        for at in range(len(raw) - size + 1):
            window = raw[at : at + size]
            gone[at : at + size] |= window in seen
            seen.add(window)
        out[doc] = np.frombuffer(raw, dtype=np.uint8)[~gone].tobytes()
    return out


def test_removes_exactly_the_later_windows(spark):
    rows = texts()
    out = without_repeats(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert {r["doc_id"]: bytes(r["kept"]) for r in out} == expected(rows)
    for r in out:
        assert r["n_bytes"] - len(r["kept"]) == sum(s["end"] - s["start"] for s in r["spans"])


def test_whole_characters_leave_valid_text(spark):
    out = without_repeats(spark.createDataFrame(texts(), SCHEMA).repartition(3), whole_characters=True)
    assert all(bytes(r["kept"]).decode() is not None for r in out.collect())


def test_a_frequent_phrase_with_varying_text_around_it_is_spread(spark):
    rng = random.Random(6)
    fresh = lambda size: "".join(rng.choices("abcdefgh", k=size))
    phrases = [fresh(60), fresh(130)]
    rows = [(i, fresh(150) + phrases[i % 2] + fresh(rng.choice([0, 150])), 1) for i in range(80)]
    rows += [(80 + i, rows[i][1][60:300], 1) for i in range(10)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    assert {r["doc_id"]: bytes(r["kept"]) for r in without_repeats(docs, group=10).collect()} == expected(rows)

    sent = _send_contexts(_pack(docs.select("doc_id", "text")).drop("rest").localCheckpoint(), 4, group=10)
    places = [np.frombuffer(r["places"], dtype="<i8").reshape(-1, 5) for r in sent.where("contexts IS NOT NULL").collect()]
    assert np.unique(np.concatenate(places)[:, 0], return_counts=True)[1].max() <= 10


def test_empty_table(spark):
    assert without_repeats(spark.createDataFrame([], SCHEMA)).count() == 0


def test_queue_on_disk_gives_the_order_of_one_in_memory():
    rng = random.Random(1)
    items = [
        Context(rng.randint(0, 50), bytes(rng.choices(b"ab", k=60)), bytes(rng.choices(b"ab", k=40)), i, 0, i * 1_000)
        for i in range(3_000)
    ]
    orders = []
    for memory in (100_000, 1 << 30):
        queue = SuffixQueue(memory)
        for item in items:
            queue.push(item)
        groups = list(queue.pop_groups(100))
        assert all(a[-1].gram != b[0].gram for a, b in zip(groups, groups[1:], strict=False))
        orders.append([c for g in groups for c in g])
    assert orders[0] == orders[1] == sorted(items)


def test_induced_order_finds_equal_windows():
    rng = random.Random(2)
    contexts = sorted(
        Context(7, b"g" * 3 + bytes(rng.choices(b"ab", k=7)), bytes(rng.choices(b"ab", k=5)), i, 0, 100) for i in range(80)
    )
    rows, offsets = later_windows(contexts, 10)
    found = bag(list(zip(rows.tolist(), offsets.tolist(), strict=True)))
    wanted, seen = [], set()
    for row, c in sorted(enumerate(contexts), key=lambda p: p[1].doc):
        for offset in range(6):
            window = (offset, (c.left[len(c.left) - offset :] + c.right)[:10])
            wanted += [(row, offset)] if window in seen else []
            seen.add(window)
    assert found == bag(wanted)
