"""Series comparisons against a brute-force model, with gaps and late rows."""

import random
from collections import Counter

from bagdelta.operators import series
from helpers import bag

K = ["id1", "id2"]


def make_series(spark, seed=7):
    rng = random.Random(seed)
    loads = [1, 2, 4, 5]  # load 3 is missing: the predecessor of 4 is 2
    rows = []
    for s in loads:
        for _ in range(rng.randint(3, 15)):
            rows.append((s, rng.choice([None, 0, 1, 2]), rng.choice([None, 0, 1])))
    rng.shuffle(rows)  # arrival order does not matter
    return rows, spark.createDataFrame(rows, "snapshot_no int, id1 int, id2 int")


def model(rows):
    loads = sorted({r[0] for r in rows})
    counts = {s: Counter((r[1], r[2]) for r in rows if r[0] == s) for s in loads}
    new, changed, lost, surplus = [], [], [], []
    for p, s in zip(loads, loads[1:]):
        cur, prev = counts[s], counts[p]
        for k in set(cur) | set(prev):
            if cur[k] > 0 and prev[k] == 0:
                new.append((s, *k))
            if cur[k] > 0 and cur[k] != prev[k]:
                changed.append((s, *k, cur[k]))
            if prev[k] > 0 and cur[k] == 0:
                lost.append((s, *k, prev[k]))
            if cur[k] > prev[k]:
                surplus.append((s, *k, cur[k] - prev[k]))
    history, state = [], []
    for k in {k for c in counts.values() for k in c}:
        present = [s for s in loads if counts[s][k] > 0]
        history.append((*k, min(present), max(present), len(present), max(counts[s][k] for s in loads)))
        held, steps = 0, 0
        for s in loads:
            if counts[s][k] > held:
                steps += 1
                held = counts[s][k]
        state.append((*k, held, steps))
    return new, changed, lost, surplus, history, state


def test_series_comparisons_match_the_model(spark):
    for seed in (7, 8):
        rows, df = make_series(spark, seed)
        new, changed, lost, surplus, history, state = model(rows)
        pairs = series.load_pairs(df, K)
        assert bag(series.new_per_load(pairs, K)) == bag(new)
        assert bag(series.changed_per_load(pairs, K)) == bag(changed)
        assert bag(series.lost_per_load(pairs, K)) == bag(lost)
        assert bag(series.surplus_per_load(pairs, K)) == bag(surplus)
        assert bag(series.key_history(df, K)) == bag(history)
        assert bag(series.replay_max_state(df, K)) == bag(state)


def test_a_single_load_gives_no_comparison(spark):
    df = spark.createDataFrame([(3, 1, 1), (3, None, 1)], "snapshot_no int, id1 int, id2 int")
    assert series.load_pairs(df, K).count() == 0
