"""The nine worked scenarios: three regimes of data times three comparisons.

Each regime is a small original and replacement load. Every spelling of a
scenario's comparison must return the scenario's expected rows, and the default
comparison must too.
"""

import pytest

from bagdelta.operators.compare import changed_counts, new_keys, surplus_counts
from bagdelta.operators.forms import form
from bagdelta.plans.scenarios import run_scenario
from helpers import bag, frame

N = None
CLEAN = (
    [(1, 1), (1, 1), (2, 1)],
    [(1, 1), (1, 1), (1, 1), (2, 1), (3, 2)],
)
NULLABLE = (
    [(1, 1), (1, 1), (2, 1), (N, N), (1, N)],
    [(1, 1), (1, 1), (1, 1), (2, 1), (3, 2), (N, N), (1, N), (N, 2)],
)
DRIFT = (
    [(1, 1), (1, 1), (2, 1), (N, N), (1, N), (10, 10)],
    [(1, 1), (1, 1), (1, 1), (2, 1), (3, 2), (N, N), (1, N), (N, 2)],
)

NEW_FORMS_CLEAN = [
    "new_keys_left_join", "new_keys_not_exists", "new_keys_not_in", "new_keys_except", "new_keys_lateral",
]
NEW_FORMS_NULLS = [
    "new_keys_left_join_sentinel", "new_keys_not_exists_sentinel", "new_keys_except", "new_keys_lateral_sentinel",
]
CHANGED_CLEAN = [f.replace("new_keys", "changed_counts") for f in NEW_FORMS_CLEAN]
CHANGED_NULLS = [f.replace("new_keys", "changed_counts") for f in NEW_FORMS_NULLS]
SURPLUS_CLEAN = ["surplus_left_join", "surplus_union", "surplus_lateral"]
SURPLUS_NULLS = ["surplus_left_join_sentinel", "surplus_union_sentinel", "surplus_lateral_sentinel"]

SCENARIOS = [
    (1, CLEAN, NEW_FORMS_CLEAN, new_keys, [(3, 2)]),
    (2, NULLABLE, NEW_FORMS_NULLS, new_keys, [(3, 2), (N, 2)]),
    (3, DRIFT, NEW_FORMS_NULLS, new_keys, [(3, 2), (N, 2)]),
    (4, CLEAN, CHANGED_CLEAN, changed_counts, [(1, 1, 3), (3, 2, 1)]),
    (5, NULLABLE, CHANGED_NULLS, changed_counts, [(1, 1, 3), (3, 2, 1), (N, 2, 1)]),
    (6, DRIFT, CHANGED_NULLS, changed_counts, [(1, 1, 3), (3, 2, 1), (N, 2, 1)]),
    (7, CLEAN, SURPLUS_CLEAN, surplus_counts, [(1, 1, 1), (3, 2, 1)]),
    (8, NULLABLE, SURPLUS_NULLS, surplus_counts, [(1, 1, 1), (3, 2, 1), (N, 2, 1)]),
    (9, DRIFT, SURPLUS_NULLS, surplus_counts, [(1, 1, 1), (3, 2, 1), (N, 2, 1)]),
]


@pytest.mark.parametrize("scenario,data,forms,default,expected", SCENARIOS, ids=[f"S{s[0]}" for s in SCENARIOS])
def test_every_spelling_gives_the_expected_rows(spark, scenario, data, forms, default, expected):
    old, new = frame(spark, data[0]), frame(spark, data[1])
    for name in forms:
        got = form(name, old, new, ["id1", "id2"])
        assert bag(got) == bag(expected), name


@pytest.mark.parametrize("scenario,data,forms,default,expected", SCENARIOS, ids=[f"S{s[0]}" for s in SCENARIOS])
def test_default_comparison_gives_the_expected_rows(spark, scenario, data, forms, default, expected):
    old, new = frame(spark, data[0]), frame(spark, data[1])
    assert bag(default(old, new, ["id1", "id2"])) == bag(expected)


@pytest.mark.parametrize("scenario,data,forms,default,expected", SCENARIOS, ids=[f"S{s[0]}" for s in SCENARIOS])
def test_scenario_run_returns_every_spelling_of_its_comparison(spark, scenario, data, forms, default, expected):
    old, new = frame(spark, data[0]), frame(spark, data[1])
    out = run_scenario(spark, old, new, ["id1", "id2"], scenario)
    rows = [tuple(r) for r in out.collect()]
    assert len(rows) == len(forms) * len(expected)
