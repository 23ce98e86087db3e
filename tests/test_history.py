"""Histories, running sums and split lookups against plain versions."""

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from bagdelta.operators.history import counts_at, late_corrections, version_history
from bagdelta.operators.lookup import add_key_facts
from bagdelta.operators.running import running_sums
from helpers import bag

K = ["id1", "id2"]


def test_every_load_can_be_rebuilt(spark):
    rng = random.Random(5)
    rows = [(s, rng.choice([None, 0, 1, 2]), rng.choice([None, 0])) for s in (1, 2, 4, 7, 8) for _ in range(rng.randint(2, 9))]
    kept = version_history(spark.createDataFrame(rows, "snapshot_no int, id1 int, id2 int"), K)
    for s in (1, 2, 4, 7, 8):
        assert bag(counts_at(kept, s)) == Counter([(*k, n) for k, n in Counter(r[1:] for r in rows if r[0] == s).items()])
    # A run only ends where the next load has another count.
    runs = defaultdict(list)
    for r in kept.collect():
        runs[r["id1"], r["id2"]].append((r["first_snapshot"], r["last_snapshot"], r["nc"], r["is_current"]))
    follows = {1: 2, 2: 4, 4: 7, 7: 8}
    for own in runs.values():
        own.sort()
        assert all(follows.get(a[1]) != b[0] or a[2] != b[2] for a, b in zip(own, own[1:], strict=False))
        assert all(r[3] == (r[1] == 8) for r in own)


def test_no_late_rows_no_corrections(spark):
    rows = [(s, k % 3, None, s * 100 + k) for s in (1, 2, 3, 5) for k in range(s * 2)]
    on_time = spark.createDataFrame(rows, "snapshot_no int, id1 int, id2 int, loaded_at long")
    assert late_corrections(on_time, K).count() == 0
    late = on_time.unionByName(spark.createDataFrame([(2, 9, None, 301)], on_time.schema))
    assert bag(late_corrections(late, K)) == Counter([(2, 9, None, 0, 1)])


def test_running_sums_equal_a_plain_window(spark):
    rng = random.Random(6)
    rows = [(rng.choice([None, 1, 2]), i, rng.randint(0, 5)) for i in range(300)]
    df = spark.createDataFrame(rows, "k int, at int, n long")
    got = running_sums(df, ["k"], F.floor(F.col("at") / 40), ["at"], {"before": "n"})
    assert got.columns == ["k", "at", "n", "before"]
    expected, total = Counter(), Counter()
    for k, at, n in rows:
        expected[k, at, n, total[k] or None if not any(r[0] == k and r[1] < at for r in rows) else total[k]] += 1
        total[k] += n
    assert Counter((k, at, n, b or 0) for k, at, n, b in got.collect()) == Counter((k, at, n, b or 0) for k, at, n, b in expected)


def test_facts_reach_hot_and_rare_keys(spark):
    rows = [(1, i) for i in range(900)] + [(None, i) for i in range(50)] + [(i, i) for i in range(2, 60)]
    facts = [(1, "hot", 900), (None, "none", 50), *[(i, f"f{i}", 1) for i in range(2, 50)]]
    got = add_key_facts(
        spark.createDataFrame(rows, "k int, v int"), spark.createDataFrame(facts, "k int, fact string, n long"), ["k"], "n", share=0.04
    )
    known = {k: f for k, f, _ in facts}
    assert bag(got) == Counter((k, v, known.get(k)) for k, v in rows)
