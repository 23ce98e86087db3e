"""Toxicity scores by a factorization machine over hashed terms.

A term is a word or the beginning of one, so inflected and compounded insults share
a term. Each term has a weight and a short vector. A text's score adds the weights of
its terms and the products of the vectors of every two terms, which lets a pair such
as an insult and a group's name count for more than its parts.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bagdelta.llm.batches import id_bucket, map_texts, read
from bagdelta.llm.sampling import sample_per_label

# Labelled documents to learn from, per label.
SAMPLE_DOCS = 4_000
PREFIXES = (4, 5, 6)
FACTORS = 4
# Terms seen in fewer labelled documents say nothing yet.
LEAST_DOCS = 3
# Terms that the model keeps: those that tell the labels apart best.
MOST_TERMS = 2_000
# Least chi-square of a kept term. Chance gives so much to fewer than one in a billion terms or pairs.
LEAST_CHI2 = 40.0
# The most frequent terms are also tried in pairs: some tell nothing alone.
PAIRED_TERMS = 2_000
REJECT_AT = 0.7
# Words whose terms a worker remembers.
REMEMBERED_WORDS = 50_000
_WORD = re.compile(r"\w+")


def _hash(term: str) -> int:
    return zlib.crc32(term.encode("utf-8", "surrogatepass"))


def terms(word: str) -> list[int]:
    """Hashed terms of a lower-case word: the word, and its beginnings."""
    return [_hash(word + "$"), *(_hash(word[:n]) for n in PREFIXES if len(word) >= n)]


class Model:
    """Weights and vectors by hashed term."""

    def __init__(self, ids: np.ndarray, weight: np.ndarray, factors: np.ndarray, bias: float) -> None:
        self.weight, self.factors, self.bias = weight, factors, bias
        self.row = {int(t): i for i, t in enumerate(ids)}
        self.words: dict[str, tuple[int, ...]] = {}

    def rows(self, text: str) -> list[int]:
        """Rows of the model's terms that ``text`` holds."""
        found: set[int] = set()
        for word in set(_WORD.findall(text.lower())):
            own = self.words.get(word)
            if own is None:
                if len(self.words) > REMEMBERED_WORDS:
                    self.words.clear()
                own = self.words[word] = tuple(self.row[t] for t in terms(word) if t in self.row)
            if own:
                found.update(own)
        return sorted(found)

    def score(self, text: str) -> float:
        """Probability that ``text`` is toxic."""
        rows = self.rows(text)
        vectors = self.factors[rows]
        pairs = 0.5 * float((vectors.sum(axis=0) ** 2 - (vectors**2).sum(axis=0)).sum())
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weight[rows].sum() + pairs, -30, 30))))


def text_terms(text: str | None) -> np.ndarray:
    """The different hashed terms of ``text``."""
    words = set(_WORD.findall((text or "").lower()))
    return np.fromiter({t for w in words for t in terms(w)}, dtype=np.uint32)


def _chi2(total: np.ndarray, bad: np.ndarray, texts: int, share: float) -> np.ndarray:
    """How far ``bad``, the toxic ones of ``total`` texts, is from the ``share`` that all texts have."""
    spread = total * share * (1 - share) * np.maximum(1 - total / texts, 1e-9)
    return np.where(total > 0, (bad - total * share) ** 2 / np.maximum(spread, 1e-9), 0)


def _telling_pairs(x: np.ndarray, label: np.ndarray, alone: np.ndarray) -> np.ndarray:
    """Which columns of ``x`` (texts by terms) tell the labels apart only together with another.

    Texts are split by whether they hold both terms, and by whether they hold just one. Either split has to tell
    more than the two terms do alone, ``alone``.
    """
    both, bad_both = x.T @ x, x.T @ (x * label[:, None].astype(np.float32))
    total, bad = np.diag(both), np.diag(bad_both)
    one, bad_one = total[:, None] + total - 2 * both, bad[:, None] + bad - 2 * bad_both
    gain = np.maximum(*(_chi2(n, b, len(x), label.mean()) for n, b in ((both, bad_both), (one, bad_one))))
    gain -= alone[:, None] + alone
    np.fill_diagonal(gain, 0)
    return gain.max(axis=1, initial=0) >= LEAST_CHI2


def fit(held: list[np.ndarray], toxic: list[int], rounds: int = 1_500, rate: float = 0.02, seed: int = 7) -> Model:
    """Learn a model by gradient steps on the log loss, with three clean texts to a toxic one.

    ``held`` has the terms of each text (:func:`text_terms`). The model keeps terms that tell the labels apart alone or in a
    pair. Each step sees some texts, and of the former terms a part, so that each
    learns to speak for itself where the others are missing.

    With no text, or with one label only, every text gets that label's probability.
    """
    label = np.array(toxic, dtype=np.float64)
    if not 0 < label.sum() < len(label):
        side = -5.0 if not label.sum() else 5.0
        return Model(np.zeros(0), np.zeros(0), np.zeros((0, FACTORS)), side)
    owner = np.repeat(np.arange(len(held)), [len(h) for h in held])
    ids, term = np.unique(np.concatenate(held), return_inverse=True)
    total = np.bincount(term, minlength=len(ids)).astype(float)
    bad = np.bincount(term, weights=label[owner], minlength=len(ids))
    share = label.mean()
    chi2 = _chi2(total, bad, len(label), share)
    chi2[(total < LEAST_DOCS)] = 0
    alone = np.argsort(-chi2, kind="stable")[:MOST_TERMS]
    alone = alone[chi2[alone] >= LEAST_CHI2]

    def columns(chosen: np.ndarray) -> np.ndarray:
        place = np.full(len(ids), -1)
        place[chosen] = np.arange(len(chosen))
        inside = place[term] >= 0
        x = np.zeros((len(held), len(chosen)), dtype=np.float32)
        x[owner[inside], place[term[inside]]] = 1
        return x

    frequent = np.setdiff1d(np.argsort(-total, kind="stable")[:PAIRED_TERMS], alone)
    paired = frequent[_telling_pairs(columns(frequent), label, chi2[frequent])]
    kept = np.union1d(alone, paired)
    x, always = columns(kept), np.isin(kept, paired)
    rng = np.random.default_rng(seed)
    weight, factors, bias = np.zeros(len(kept)), rng.normal(0, 0.01, (len(kept), FACTORS)), np.zeros(1)
    sides = np.flatnonzero(label == 1), np.flatnonzero(label == 0)
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in (weight, factors, bias)]
    for step in range(1, rounds + 1):
        rows = np.concatenate([rng.choice(sides[0], 64), rng.choice(sides[1], 192)])
        seen = x[rows] * ((rng.random((len(rows), len(kept)), dtype=np.float32) < 0.6) | always)
        sums = seen @ factors
        raw = bias + seen @ weight + 0.5 * ((sums**2).sum(axis=1) - seen @ (factors**2).sum(axis=1))
        # A toxic text whose telling terms are all hidden teaches nothing, unless their absence tells something.
        error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - label[rows]) * (seen.any(axis=1) | (label[rows] == 0) | always.any()) / len(rows)
        down = seen.T @ error
        slopes = (
            down + 1e-5 * weight,
            seen.T @ (error[:, None] * sums) - factors * down[:, None] + 1e-4 * factors,
            np.array([error.sum()]),
        )
        for value, slope, (mean, square) in zip((weight, factors, bias), slopes, moments, strict=True):
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope**2 - square)
            value -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return Model(ids[kept], weight, factors, float(bias[0]))


def learn(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit on a bounded sample of ``docs`` (``doc_id, text``) that ``labels`` (``doc_id, toxic``) marks 0 or 1.

    A document marked both ways is learned as both. The texts stay in the tasks; only their terms are brought here.
    """
    marked = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic").distinct()
    # About SAMPLE_DOCS rows per label, so the broadcast is small however large the table is.
    chosen = F.broadcast(sample_per_label(marked, "toxic", "doc_id", SAMPLE_DOCS))
    make = lambda: lambda texts: {"terms": [text_terms(t).tobytes() for t in texts]}
    rows = map_texts(docs.select("doc_id", "text").join(chosen, "doc_id").select("toxic", "text"), "text", make, "terms binary").toArrow()
    return fit([np.frombuffer(t.as_buffer(), dtype=np.uint32) for t in rows["terms"]], rows["toxic"].to_pylist())


def score(docs: DataFrame, model: Model, text: str = "text", keep_text: bool = False) -> DataFrame:
    """Replace ``text`` by ``score``, from 0 to 1, or add it; NULL texts score as empty ones."""

    def make():
        return lambda texts: {"score": [model.score(t) for t in texts]}

    return map_texts(docs, text, make, "score double", keep_text)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of the documents is held out from learning."""
    docs = read(spark, folder, "documents", "doc_id", "text")
    held_out = id_bucket("doc_id", 3) == 1
    model = learn(docs, read(spark, folder, "labels", "doc_id", "toxic").where(~held_out))
    scored = score(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= REJECT_AT).cast("int").alias("predicted"))
