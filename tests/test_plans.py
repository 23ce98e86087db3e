"""Plan shape: one exchange for a tally, pruned scans, no Python in the hot path."""

import os
import re

from bagdelta.operators.compare import new_keys, surplus_counts
from bagdelta.operators.forms import FORMS, form
from bagdelta.operators.tally import VariantTally, tally
from bagdelta.sources.tables import read_pair
from helpers import data_root

K = ["id1", "id2"]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def exchanges(text):
    return len(re.findall(r"Exchange hashpartitioning", text))


def _pair(spark):
    return read_pair(spark, os.path.join(data_root(), "sf0.001"), "data")


def test_tally_and_defaults_shuffle_once(spark):
    old, new = _pair(spark)
    for df in (tally(old, new, K), new_keys(old, new, K), surplus_counts(old, new, K), VariantTally(old, new, K).raw()):
        text = plan_text(df)
        assert exchanges(text) == 1, text
        assert "SortMergeJoin" not in text and "BroadcastHashJoin" not in text


def test_scans_read_only_the_key_columns(spark):
    old, new = _pair(spark)
    text = plan_text(surplus_counts(old, new, K))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", text)
    assert len(schemas) == 2 and set(schemas) == {"struct<id1:int,id2:int>"}
    assert "payload" not in text


def test_no_python_and_no_nested_loop_join_in_the_spellings(spark):
    old, new = _pair(spark)
    for name in FORMS:
        text = plan_text(form(name, old, new, K))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, name
        assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text, name
        if not name.endswith("not_in"):
            assert exchanges(text) == 1, name


def test_not_in_counts_each_load_once(spark):
    old, new = _pair(spark)
    for name in ("new_keys_not_in", "changed_counts_not_in"):
        files = form(name, old, new, K).inputFiles()
        assert files and all("not_in_tally" in f for f in files), name
