"""Request validation and dispatch."""

import os

from pyspark.sql import functions as F

from bagdelta.operators.forms import FORMS
from bagdelta.sources.tables import read_pair
from helpers import bag, data_root

SCHEMA = "request_id bigint, scenario smallint, nulls_policy string, via string"


def test_forms_agreement_equals_comparing_each_spelling_with_its_default(spark):
    from collections import Counter

    from bagdelta.operators.compare import changed_counts, new_keys, surplus_counts
    from bagdelta.operators.forms import form
    from bagdelta.plans.scenarios import forms_agreement

    old, new = read_pair(spark, os.path.join(data_root(), "odd"), "data")
    keys = ["id1", "id2"]
    defaults = {
        "new_keys": Counter((r[0], r[1], None) for r in new_keys(old, new, keys).collect()),
        "changed_counts": Counter(tuple(r) for r in changed_counts(old, new, keys).collect()),
        "surplus": Counter(tuple(r) for r in surplus_counts(old, new, keys).collect()),
    }
    expected = Counter()
    for name, (meaning, _, _) in FORMS.items():
        rows = form(name, old, new, keys).collect()
        got = Counter((r[0], r[1], r[2] if meaning != "new_keys" else None) for r in rows)
        for value in set(got) | set(defaults[meaning]):
            if got[value] != defaults[meaning][value]:
                expected[(name, *value, got[value], defaults[meaning][value])] += 1
    assert bag(forms_agreement(old, new, keys)) == expected
