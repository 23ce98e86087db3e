"""Seeded random bags over {NULL, 0, 1, 2}: results against a brute-force model.

The model counts keys with ``collections.Counter`` and applies each
definition literally; the two plans of every spelling must agree row for
row, and the comparisons must obey their laws.
"""

import random
from collections import Counter

import pytest

from bagdelta.operators.bags import compare_bags, surplus_rows
from bagdelta.operators.compare import changed_counts, lost_keys, new_keys, surplus_counts
from bagdelta.operators.forms import FORMS, form
from form_model import spelled
from helpers import bag, frame

K = ["id1", "id2"]
VALUES = [None, 0, 1, 2]


def random_bag(rng, n):
    return [(rng.choice(VALUES), rng.choice(VALUES)) for _ in range(n)]


def cases(count=6):
    rng = random.Random(20260105)
    out = []
    for _ in range(count):
        out.append((random_bag(rng, rng.randint(0, 25)), random_bag(rng, rng.randint(1, 30))))
    return out


CASES = cases()


def model(old_rows, new_rows):
    oc, nc = Counter(old_rows), Counter(new_rows)
    new = [k for k in nc if oc[k] == 0]
    changed = [(*k, nc[k]) for k in nc if nc[k] != oc[k]]
    surplus = [(*k, nc[k] - oc[k]) for k in nc if nc[k] > oc[k]]
    lost = [(*k, oc[k]) for k in oc if nc[k] == 0]
    return new, changed, surplus, lost


def merged_model(old_rows, new_rows, keep):
    """Sentinel comparison: merge keys with NULL read as 0, show 0 if any row stores 0."""
    groups = {}
    for side, rows in (("o", old_rows), ("n", new_rows)):
        for k in rows:
            m = tuple(0 if v is None else v for v in k)
            g = groups.setdefault(m, {"o": 0, "n": 0, "stored": [False] * len(k)})
            g[side] += 1
            for i, v in enumerate(k):
                g["stored"][i] |= v is not None
    out = []
    for m, g in groups.items():
        shown = tuple(v if g["stored"][i] else None for i, v in enumerate(m))
        row = keep(g["o"], g["n"])
        if row is not None:
            out.append(shown + row)
    return out


@pytest.mark.parametrize("case", range(len(CASES)))
def test_defaults_match_the_model(spark, case):
    old_rows, new_rows = CASES[case]
    old, new = frame(spark, old_rows), frame(spark, new_rows)
    exp_new, exp_changed, exp_surplus, exp_lost = model(old_rows, new_rows)
    assert bag(new_keys(old, new, K)) == bag(exp_new)
    assert bag(changed_counts(old, new, K)) == bag(exp_changed)
    assert bag(surplus_counts(old, new, K)) == bag(exp_surplus)
    assert bag(lost_keys(old, new, K)) == bag(exp_lost)
    assert bag(new_keys(old, new, K, nulls="sentinel")) == bag(
        merged_model(old_rows, new_rows, lambda o, n: () if n > 0 and o == 0 else None))
    assert bag(changed_counts(old, new, K, nulls="sentinel")) == bag(
        merged_model(old_rows, new_rows, lambda o, n: (n,) if n > 0 and n != o else None))
    assert bag(surplus_counts(old, new, K, nulls="sentinel")) == bag(
        merged_model(old_rows, new_rows, lambda o, n: (n - o,) if n > o else None))


@pytest.mark.parametrize("case", range(len(CASES)))
def test_every_spelling_follows_its_rule(spark, case):
    old_rows, new_rows = CASES[case]
    old, new = frame(spark, old_rows), frame(spark, new_rows)
    for name in FORMS:
        assert bag(form(name, old, new, K)) == Counter(spelled(name, old_rows, new_rows)), name


@pytest.mark.parametrize("case", range(len(CASES)))
def test_laws(spark, case):
    old_rows, new_rows = CASES[case]
    old, new = frame(spark, old_rows), frame(spark, new_rows)
    d1 = {tuple(r) for r in new_keys(old, new, K).collect()}
    d2 = {tuple(r)[:2] for r in changed_counts(old, new, K).collect()}
    d3_rows = surplus_counts(old, new, K).collect()
    d3 = {tuple(r)[:2] for r in d3_rows}
    assert d1 <= d3 <= d2
    extra = surplus_rows(old, new, K, chunk=2)
    assert extra.count() == sum(r["nc"] for r in d3_rows)
    assert bag(extra) == bag(new.exceptAll(old))
    assert bag(form("new_keys_except", old, new, K)) == bag(new_keys(old, new, K))
    assert bag(form("changed_counts_except", old, new, K)) == bag(changed_counts(old, new, K))
    for fn in (new_keys, changed_counts, surplus_counts):
        assert fn(new, new, K).count() == 0
    assert compare_bags(new, new, K).count() == 0
    swapped = {(r["id1"], r["id2"], r["nc"], r["oc"]) for r in compare_bags(new, old, K).collect()}
    assert {tuple(r) for r in compare_bags(old, new, K).collect()} == swapped
