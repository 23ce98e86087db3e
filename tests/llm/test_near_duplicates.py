"""Near duplicates of texts and vectors against comparisons of all pairs, on rows made up for the test."""

import random
import re

import numpy as np
import pytest

from bagdelta.llm import vectors
from bagdelta.llm.components import connected_components
from bagdelta.llm.near_texts import near_texts
from bagdelta.llm.vectors import near_vectors


def groups(ids, linked):
    """The smallest id that each id reaches."""
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            least = min(group[a], group[b])
            changed |= group[a] != least or group[b] != least
            group[a] = group[b] = least
    return group


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(10, 30)] + [(5, i) for i in range(40, 60)] + [(7, 7), (None, 3)]
    out = connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    assert {r["node"]: r["component"] for r in out} == {i: 10 for i in range(10, 31)} | {i: 5 for i in [5, *range(40, 60)]}


@pytest.mark.parametrize("percent", [85, 80])
def test_near_texts_match_all_pairs(spark, percent):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(500)]
    base = [[rng.choice(words) for _ in range(120)] for _ in range(4)]
    rows = []
    for i in range(60):
        copy = list(rng.choice(base))
        for _ in range(rng.randint(0, 4)):
            copy[rng.randrange(120)] = "changed" + str(rng.random())
        rows.append((i, " ".join(copy)))
    rows += [(60, None), (61, ""), (62, " \t\n"), (63, "Two words"), (64, "two  WORDS"), (65, rows[0][1])]
    held = {i: shingles(t) for i, t in rows}
    linked = [
        (a, b) for a in held for b in held
        if a < b and held[a] and 100 * len(held[a] & held[b]) >= percent * len(held[a] | held[b])
    ]
    out = near_texts(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4), percent).collect()
    group = groups(held, linked)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in out} == {
        i: (len(held[i]), group[i], group[i] == i) for i in held
    }


def test_near_texts_reached_only_through_other_copies(spark):
    rng = random.Random(9)
    texts = [[f"v{rng.randrange(300)}" for _ in range(150)]]
    for i in range(150):
        copy, at = list(rng.choice(texts)), rng.randrange(140)
        edit = i % 3
        if edit == 0:
            copy[at : at + 2] = [f"new{i}"]
        elif edit == 1:
            del copy[at : at + 6]
        else:
            copy[at:at] = [f"v{rng.randrange(300)}" for _ in range(5)]
        texts.append(copy)
    held = {i: shingles(" ".join(t)) for i, t in enumerate(texts)}
    linked = [(a, b) for a in held for b in held if a < b and 100 * len(held[a] & held[b]) >= 85 * len(held[a] | held[b])]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    out = near_texts(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4)).collect()
    assert {r["doc_id"]: r["component_id"] for r in out} == groups(held, linked)


def test_near_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(5, 16))
    points = [(centres[i % 5] + rng.normal(scale=0.2, size=16)).astype(np.float32).tolist() for i in range(80)]
    points += [points[0], points[0], [0.0] * 16, None, [float("nan")] * 16, [1.0] * 15 + [None], [1.0, 2.0]]
    out = near_vectors(spark.createDataFrame(list(enumerate(points)), "vec_id bigint, embedding array<float>")).collect()
    x = np.array(points[:82])
    x /= np.linalg.norm(x, axis=1)[:, None]
    close = x @ x.T >= 0.95
    group = groups(range(len(points)), [(int(a), int(b)) for a, b in np.argwhere(close) if a < b])
    links = [int(n) - 1 for n in close.sum(axis=1)] + [0] * 5
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in out} == {i: (links[i], group[i]) for i in group}


def test_near_vectors_across_tiles_and_packs(spark, monkeypatch):
    monkeypatch.setattr(vectors, "PACK_BYTES", 1_500)
    monkeypatch.setattr(vectors, "TILE", 7)
    rng = np.random.default_rng(9)
    centres = rng.normal(size=(12, 16))
    points = np.array([centres[i % 12] + rng.normal(scale=0.25, size=16) for i in range(150)])
    out = near_vectors(spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id bigint, embedding array<double>"))
    unit = points / np.linalg.norm(points, axis=1)[:, None]
    close = unit @ unit.T >= 0.95
    group = groups(range(150), [(int(a), int(b)) for a, b in np.argwhere(close) if a < b])
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in out.collect()} == {
        i: (int(close[i].sum()) - 1, group[i]) for i in range(150)
    }


def test_vectors_without_an_id(spark):
    rows = [(None, [1.0, 0.0]), (None, [0.0, 1.0]), (4, [0.0, 1.0]), (7, [-1.0, 0.0]), (None, [-1.0, 0.01]), (None, None)]
    out = near_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")).collect()
    key = lambda row: tuple(-1 if v is None else v for v in row)
    assert sorted((tuple(r) for r in out), key=key) == sorted([
        (None, 0, None, True), (None, 1, 4, False), (4, 1, 4, True), (7, 1, 7, True), (None, 1, 7, False), (None, 0, None, True),
    ], key=key)


def test_empty_tables(spark):
    assert near_texts(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
    assert near_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>")).count() == 0
