"""Spelling variants equal those of a comparison of all pairs, on words made up for the test."""

import random
import re
from collections import Counter

import pytest

from bagdelta.llm.spellings import spelling_variants


def one_edit(a, b):
    """Whether one inserted, deleted or replaced letter makes ``b`` of ``a``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted([a, b], key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def model(texts):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    n = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: c for w, c in n.items() if len(w) >= 7 and c >= 2}
    near = {w: [o for o in n if one_edit(w, o)] for w in n}
    form = {w: min(o, key=lambda x: (-n[x], x)) for w, o in near.items() if o}
    form = {w: f for w, f in form.items() if n[f] >= 10 * n[w]}
    rows = set()
    for w in n:
        root = w
        while root in form:
            root = form[root]
        rows.add((w, form.get(w), root, n[w], len(near[w]), n[form[w]] if w in form else None))
    return rows


@pytest.mark.parametrize("tile_letters", [40, 40_000])
def test_variants_equal_all_pairs(spark, tile_letters):
    rng = random.Random(6)
    stems = ["".join(rng.choices("abÀé", k=rng.randint(6, 12))) for _ in range(60)] + ["aaaaaaa", "aaaaaaaa", "abababab", "a" * 300]
    words = []
    for stem in stems:
        for _ in range(8):
            at = rng.randrange(len(stem))
            edited = rng.choice([stem[:at] + stem[at + 1:], stem[:at] + rng.choice("abz") + stem[at:], stem[:at] + "z" + stem[at + 1:]])
            words += [edited] * rng.choice([1, 2, 3, 25])
        words += [stem] * rng.choice([2, 40, 400])
    rng.shuffle(words)
    gaps = [" ", "\n", "1", "-", "Ā", "日", "' ", "_"]
    texts = ["".join(w.title() + rng.choice(gaps) for w in words[i:i + 50])[:-1] for i in range(0, len(words), 50)]
    texts += [None, "", "short", *texts[:1]]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    got = [tuple(r) for r in spelling_variants(docs, tile_letters=tile_letters).collect()]
    assert len(got) == len(set(got))
    assert set(got) == model(texts)


def test_forms_lead_to_a_root(spark):
    words = ["letterss"] * 2 + ["letters"] * 20 + ["lettera"] * 200
    docs = spark.createDataFrame([(" ".join(words),)], "text string")
    rows = {r["word"]: r for r in spelling_variants(docs).collect()}
    assert [(w, rows[w]["form"], rows[w]["root"]) for w in sorted(rows)] == [
        ("lettera", None, "lettera"), ("letters", "lettera", "lettera"), ("letterss", "letters", "lettera"),
    ]
    assert spelling_variants(docs.limit(0)).count() == 0
