"""Inputs on which the spellings disagree, pinning every quirk row by row."""

import pytest

from bagdelta.operators.compare import changed_counts, new_keys, surplus_counts
from bagdelta.operators import restyle, summary
from bagdelta.operators.forms import FORMS, form
from helpers import bag, frame

N = None
K = ["id1", "id2"]
DEFAULTS = {"new_keys": new_keys, "changed_counts": changed_counts, "surplus": surplus_counts}

# case: (old rows, new rows, default result per meaning, {form: expected rows})
CASES = {
    "E1 known values in a new pairing": (
        [(1, 1), (2, 2)],
        [(1, 1), (2, 2), (1, 2)],
        {"new_keys": [(1, 2)], "changed_counts": [(1, 2, 1)], "surplus": [(1, 2, 1)]},
        {"new_keys_not_in": [], "changed_counts_not_in": []},
    ),
    "E2 NULL in old": (
        [(N, 1)],
        [(N, 1), (5, 6)],
        {"new_keys": [(5, 6)], "changed_counts": [(5, 6, 1)], "surplus": [(5, 6, 1)]},
        {
            "new_keys_not_in": [],
            "new_keys_left_join": [(N, 1), (5, 6)],
            "new_keys_not_exists": [(N, 1), (5, 6)],
            "new_keys_lateral": [(N, 1), (5, 6)],
            "changed_counts_not_in": [(5, 6, 1)],
            "changed_counts_left_join": [(N, 1, 1), (5, 6, 1)],
            "changed_counts_not_exists": [(N, 1, 1), (5, 6, 1)],
            "changed_counts_lateral": [(N, 1, 1), (5, 6, 1)],
            "surplus_left_join": [(N, 1, 1), (5, 6, 1)],
            "surplus_union": [(N, 1, 1), (5, 6, 1)],
            "surplus_lateral": [(N, 1, 1), (5, 6, 1)],
        },
    ),
    "E3 NULL against 0": (
        [(N, 1)],
        [(0, 1)],
        {"new_keys": [(0, 1)], "changed_counts": [(0, 1, 1)], "surplus": [(0, 1, 1)]},
        {
            "new_keys_not_in": [],
            "new_keys_left_join_sentinel": [],
            "new_keys_not_exists_sentinel": [],
            "new_keys_lateral_sentinel": [],
            "changed_counts_left_join_sentinel": [],
            "changed_counts_not_exists_sentinel": [],
            "changed_counts_lateral_sentinel": [],
            "changed_counts_not_in": [],
            "surplus_left_join_sentinel": [],
            "surplus_union_sentinel": [],
            "surplus_lateral_sentinel": [],
        },
    ),
    "E4 new all-NULL key": (
        [(1, 1)],
        [(1, 1), (N, N)],
        {"new_keys": [(N, N)], "changed_counts": [(N, N, 1)], "surplus": [(N, N, 1)]},
        {
            "new_keys_not_in": [],
            "new_keys_left_join_sentinel": [],
            "new_keys_lateral_sentinel": [],
            "changed_counts_not_in": [],
            "changed_counts_left_join_sentinel": [],
            "changed_counts_lateral_sentinel": [],
        },
    ),
    "E5 count falls": (
        [(1, 1)] * 3,
        [(1, 1)] * 2,
        {"new_keys": [], "changed_counts": [(1, 1, 2)], "surplus": []},
        {},
    ),
    "E6 all-NULL key shrinks": (
        [(N, N)] * 3,
        [(N, N)],
        {"new_keys": [], "changed_counts": [(N, N, 1)], "surplus": []},
        {
            "new_keys_left_join": [(N, N)],
            "new_keys_not_exists": [(N, N)],
            "new_keys_lateral": [(N, N)],
            "new_keys_not_in": [],
            "changed_counts_left_join_sentinel": [],
            "changed_counts_lateral_sentinel": [],
            "surplus_left_join": [(N, N, 1)],
            "surplus_union": [(N, N, 1)],
            "surplus_lateral": [(N, N, 1)],
            "surplus_left_join_sentinel": [(N, N, 1)],
            "surplus_union_sentinel": [(N, N, 1)],
            "surplus_lateral_sentinel": [(N, N, 1)],
        },
    ),
    "E7 all-NULL key grows": (
        [(N, N)],
        [(N, N)] * 3,
        {"new_keys": [], "changed_counts": [(N, N, 3)], "surplus": [(N, N, 2)]},
        {
            "new_keys_left_join": [(N, N)],
            "new_keys_not_exists": [(N, N)],
            "new_keys_lateral": [(N, N)],
            "new_keys_not_in": [],
            "changed_counts_not_in": [(N, N, 3)],
            "surplus_left_join": [(N, N, 3)],
            "surplus_union": [(N, N, 3)],
            "surplus_lateral": [(N, N, 3)],
            "surplus_union_sentinel": [(N, N, 3)],
            "changed_counts_left_join_sentinel": [],
            "changed_counts_lateral_sentinel": [],
        },
    ),
    "E8 partly NULL key grows": (
        [(1, N)],
        [(1, N)] * 3,
        {"new_keys": [], "changed_counts": [(1, N, 3)], "surplus": [(1, N, 2)]},
        {
            "new_keys_left_join": [(1, N)],
            "new_keys_not_exists": [(1, N)],
            "new_keys_lateral": [(1, N)],
            "new_keys_not_in": [],
            "changed_counts_not_in": [(1, N, 3)],
            "surplus_left_join": [(1, N, 3)],
            "surplus_union": [(1, N, 3)],
            "surplus_lateral": [(1, N, 3)],
            "surplus_union_sentinel": [],
        },
    ),
    "E9 sentinel fan-out": (
        [(N, 1), (0, 1)],
        [(0, 1)] * 3,
        {"new_keys": [], "changed_counts": [(0, 1, 3)], "surplus": [(0, 1, 2)]},
        {
            "new_keys_not_in": [],
            "changed_counts_not_in": [(0, 1, 3)],
            "surplus_left_join_sentinel": [(0, 1, 2), (0, 1, 2)],
            "surplus_lateral_sentinel": [(0, 1, 2), (0, 1, 2)],
        },
    ),
    "E10 empty old": (
        [],
        [(1, 1), (N, 2)],
        {"new_keys": [(1, 1), (N, 2)], "changed_counts": [(1, 1, 1), (N, 2, 1)],
         "surplus": [(1, 1, 1), (N, 2, 1)]},
        {},
    ),
}


@pytest.mark.parametrize("case", list(CASES))
def test_edge_case(spark, case):
    old_rows, new_rows, defaults, overrides = CASES[case]
    old, new = frame(spark, old_rows), frame(spark, new_rows)
    for meaning, fn in DEFAULTS.items():
        assert bag(fn(old, new, K)) == bag(defaults[meaning]), (case, meaning)
    for name, (meaning, _, _) in FORMS.items():
        expected = overrides.get(name, defaults[meaning])
        assert bag(form(name, old, new, K)) == bag(expected), (case, name)


def test_policy_matrix_on_text_keys(spark):
    # Made-up text keys: a NULL site, a blank site, a code in another case.
    schema = "acct_code string, site string, seq int"
    old = frame(spark, [("A1", N, 1), ("B2", "", 2), ("C3", "x", N), ("d4", "y", 4)], schema)
    new = frame(
        spark,
        [("A1", N, 1), ("B2", N, 2), ("C3", "x", 0), ("D4", "y", 4), ("D4", "y", 4), ("E5", "z", 5)],
        schema,
    )
    got = bag(summary.policy_matrix(old, new, ["acct_code", "site", "seq"]))
    assert got == bag([
        ("A1", N, 1, True, False, False),
        ("B2", N, 2, True, True, False),
        ("C3", "x", 0, True, True, False),
        ("D4", "y", 4, True, True, True),
        ("E5", "z", 5, True, True, True),
    ])
    # Each policy implies the one before it.
    for r in got:
        assert r[3] and (r[4] or not r[5])


def test_restyled_keys_fold_ascii_and_accented_text(spark):
    # Made-up codes and sites: decomposed (e + U+0301) and composed accents, case, stray spaces, NULLs.
    schema = "acct_code string, site string, seq int"
    old = frame(spark, [
        ("AB-1", "F\u00e9nix", 1),
        ("CD-2", "north", 2),
        ("EF-3", N, 3),
        ("GH-4", "\u00d6stkaj", 4),
        ("ij-5", "Plain", 5),
    ], schema)
    new = frame(spark, [
        ("AB-1", "Fe\u0301nix", 1),
        ("cd-2 ", "NORTH", 2),
        ("ef-3", N, 3),
        ("GH-4", "\u00f6stkaj", 4),
        ("GH-4", "\u00f6stkaj", 4),
        ("IJ-5", " plain", 5),
        ("KL-6", "F\u00e9nix", 6),
        ("AB-1", "Fenix", 1),
    ], schema)
    got = bag(restyle.restyled_keys(old, new, ["acct_code", "site", "seq"]))
    assert got == bag([
        ("AB-1", "Fe\u0301nix", 1, 1),
        ("cd-2 ", "NORTH", 2, 1),
        ("ef-3", N, 3, 1),
        ("GH-4", "\u00f6stkaj", 4, 2),
        ("IJ-5", " plain", 5, 1),
    ])


def test_key_spellings_counts_each_way_a_key_is_written(spark):
    # Made-up codes: one key in three spellings, one in a single spelling, NULL sites.
    schema = "acct_code string, site string, seq int"
    old = frame(spark, [("AB-1", "North", 1), ("AB-1", "North", 1), ("CD-2", N, 2), ("EF-3", "x", 3)], schema)
    new = frame(spark, [("ab-1", "north", 1), ("AB-1 ", "NORTH", 1), ("cd-2", N, 2), ("EF-3", "x", 3)], schema)
    got = bag(restyle.key_spellings(old, new, ["acct_code", "site", "seq"]))
    assert got == bag([
        ("ab-1", "north", 1, 3, 1, 2, 2, 2),
        ("cd-2", N, 2, 2, 1, 1, 1, 1),
    ])


def test_sentinel_comparison_of_seven_keys(spark):
    keys = [f"k{i}" for i in range(7)]
    schema = ", ".join(f"{k} int" for k in keys)
    old = frame(spark, [(1,) * 6 + (N,)], schema)
    new = frame(spark, [(1,) * 6 + (0,), (2,) * 7], schema)
    assert bag(DEFAULTS["new_keys"](old, new, keys, nulls="sentinel")) == bag([(2,) * 7])
