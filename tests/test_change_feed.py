"""The change feed turns one load into the other, whatever the keys and copies."""

import os
import random
from collections import Counter

from bagdelta.operators.change_feed import apply_changes, record_changes
from bagdelta.plans import feed_jobs
from helpers import bag, data_root

K, V = ["id1", "id2"], ["payload"]
SCHEMA = "id1 int, id2 int, payload string"


def check(old, new, changes):
    """The feed's laws, for rows of ``(id1, id2, payload)``."""
    was = Counter((r["id1"], r["id2"], r["old_payload"]) for r in changes if r["op"] != "insert")
    now = Counter((r["id1"], r["id2"], r["new_payload"]) for r in changes if r["op"] != "delete")
    assert not was - old
    assert old - was + now == new
    # Equal records never change, and a key has inserts or deletes, not both.
    assert was == old - new and now == new - old
    one_sided = {(r["id1"], r["id2"], r["op"]) for r in changes if r["op"] != "update"}
    assert len({k[:2] for k in one_sided}) == len(one_sided)


def test_feed_between_random_loads(spark):
    rng = random.Random(11)
    for _ in range(3):
        load = lambda n: [(rng.choice([None, 0, 1]), rng.choice([None, 0]), rng.choice([None, "", "a", "b", "A "])) for _ in range(n)]
        # Key (5, 5) is hot, and one of its records has many copies.
        old = load(40) + [(5, 5, f"p{i}") for i in range(300)] + [(5, 5, "same")] * 500
        new = load(60) + [(5, 5, f"p{i}") for i in range(200, 700)] + [(5, 5, "same")] * 100
        a, b = (spark.createDataFrame(rows, SCHEMA) for rows in (old, new))
        changes = record_changes(a, b, K, V)
        check(Counter(old), Counter(new), changes.collect())
        assert bag(apply_changes(a, changes, K, V)) == Counter(new)
        assert record_changes(a, a, K, V).count() == 0


def test_feed_of_the_tables(spark):
    folder = os.path.join(data_root(), "odd")
    old, new = (bag(spark.read.parquet(f"{folder}/{t}_data.parquet").select(*K, *V)) for t in ("original", "replacement"))
    check(old, new, feed_jobs.record_change_feed(spark, folder).collect())
