"""Language identification by cross-parsing entropy.

For each language a suffix automaton holds every substring of some labelled text.
A new text is parsed greedily into the longest phrases found there. The language
whose automaton needs the fewest phrases per letter wins, for it shares the
longest strings with the text.

The automaton is kept as one table of next states per state and letter, so a
worker advances thousands of text segments by one letter with one array lookup.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bagdelta.llm.batches import id_bucket, map_texts, read
from bagdelta.llm.sampling import sample_per_label

# Labelled text that an automaton is built from: documents per language, and characters of each.
SAMPLE_DOCS = 150
SAMPLE_CHARS = 300
# Texts are parsed in segments of so many characters, each from its own start.
SEGMENT = 512
# Letters told apart; rarer ones count as one letter.
LETTERS = 62
UNKNOWN = "und"
_BREAK = np.int32(-(2**31))


def _automaton(text: list[int], letters: int) -> np.ndarray:
    """Next state by state and letter; a set sign bit says that a new phrase began."""
    following: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for letter in text:
        state = len(following)
        following.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at != -1 and letter not in following[at]:
            following[at][letter] = state
            at = link[at]
        if at != -1:
            target = following[at][letter]
            if length[target] == length[at] + 1:
                link[state] = target
            else:
                clone = len(following)
                following.append(dict(following[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                link[target] = link[state] = clone
                while at != -1 and following[at].get(letter) == target:
                    following[at][letter] = clone
                    at = link[at]
        last = state
    root = np.zeros(letters, dtype=np.int32)
    for letter, state in following[0].items():
        root[letter] = state
    table = np.tile(root | _BREAK, (len(following), 1))
    for state, edges in enumerate(following):
        for letter, target in edges.items():
            table[state, letter] = target
    # Letter 0 fills up short segments: it changes no state and begins no phrase.
    table[:, 0] = np.arange(len(following))
    return table


@lru_cache(maxsize=2)
def _tables(samples: tuple[tuple[str, str], ...]) -> tuple[np.ndarray, list[str], list[np.ndarray]]:
    """Letter numbers by code point, the languages, and their automata."""
    seen: dict[str, int] = {}
    for _, text in samples:
        for c in text.lower():
            if c.isalpha():
                seen[c] = seen.get(c, 0) + 1
    known = sorted(seen, key=lambda c: (-seen[c], c))[:LETTERS]
    code = np.ones(0x110000, dtype=np.uint8)  # 1: between words
    code[[i for i in range(0x110000) if chr(i).isalpha()]] = 2  # any rarer letter
    for number, c in enumerate(known):
        code[ord(c)] = number + 3
    tables = []
    for _, text in samples:
        letters = code[np.frombuffer(text.lower().encode("utf-32-le"), dtype=np.uint32)]
        tables.append(_automaton(letters.tolist(), len(known) + 3))
    return code, [lang for lang, _ in samples], tables


def phrases(texts: list[str], samples: tuple[tuple[str, str], ...]) -> tuple[np.ndarray, np.ndarray]:
    """Phrases of each text by language, and its number of letters."""
    code, _, tables = _tables(samples)
    letters = [code[np.frombuffer(t.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)] for t in texts]
    segments = np.array([-(-len(x) // SEGMENT) for x in letters], dtype=np.int64)
    grid = np.zeros((int(segments.sum()), SEGMENT), dtype=np.uint8)
    flat, first = grid.reshape(-1), np.cumsum(segments) - segments
    for x, at in zip(letters, first, strict=True):
        flat[at * SEGMENT : at * SEGMENT + len(x)] = x
    owner = np.repeat(np.arange(len(texts)), segments)
    steps = np.ascontiguousarray(grid.T).astype(np.int32)
    found = np.zeros((len(texts), len(tables)), dtype=np.int64)
    for column, table in enumerate(tables):
        width, step_to = table.shape[1], table.reshape(-1)
        state = np.zeros(len(grid), dtype=np.int32)
        count = np.ones(len(grid), dtype=np.int32)
        for step in steps:
            state *= width
            state += step
            state = step_to[state]
            count += state < 0
            state &= 0x7FFFFFFF
        found[:, column] = np.bincount(owner, weights=count, minlength=len(texts))
    return found, np.array([int((x > 1).sum()) for x in letters])


def learn(labelled: DataFrame, lang: str = "lang", text: str = "text", key: str = "doc_id") -> tuple[tuple[str, str], ...]:
    """Sample text per language, as much for each, from rows with a non-NULL language and text."""
    rows = labelled.where(F.col(lang).isNotNull() & (F.length(text) > 0))
    sample = sample_per_label(rows, lang, key, SAMPLE_DOCS)
    texts: dict[str, list[str]] = {}
    for row in sample.select(key, lang, F.substring(text, 1, SAMPLE_CHARS).alias("t")).orderBy(F.xxhash64(key)).collect():
        texts.setdefault(row[1], []).append(row[2])
    joined = {name: "\n".join(parts) for name, parts in texts.items()}
    size = max(20 * SAMPLE_CHARS, min(map(len, joined.values()), default=0))
    return tuple(sorted((name, text[:size]) for name, text in joined.items()))


def identify(
    docs: DataFrame, samples: tuple[tuple[str, str], ...], text: str = "text", keep_text: bool = False
) -> DataFrame:
    """Replace ``text`` by ``lang_pred`` and ``score``, or add them.

    The score compares the winner with the second: 0.5 where both need as many
    phrases, 1 where there is no second language. NULL texts and texts without a
    letter, and all texts if nothing was learned, are ``und`` with score 0. Ties go
    to the language that is first in the alphabet.
    """
    names = [name for name, _ in samples]

    def make():
        def work(texts: list[str]) -> dict[str, list]:
            if not names:
                return {"lang_pred": [UNKNOWN] * len(texts), "score": [0.0] * len(texts)}
            count, letters = phrases(texts, samples)
            rate = count / np.maximum(letters, 1)[:, None]
            best = rate.argmin(axis=1)
            order = np.sort(rate, axis=1)
            second = order[:, 1] if len(names) > 1 else np.full(len(texts), np.inf)
            score = 1 - order[:, 0] / np.maximum(order[:, 0] + second, 1e-12)
            return {
                "lang_pred": [names[b] if n else UNKNOWN for b, n in zip(best, letters, strict=True)],
                "score": np.where(letters > 0, score, 0.0).tolist(),
            }

        return work

    return map_texts(docs, text, make, "lang_pred string, score double", keep_text)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out from learning."""
    docs = read(spark, folder, "documents", "doc_id", "text", "lang")
    held_out = id_bucket("doc_id", 4) == 2
    samples = learn(docs.where(~held_out))
    return identify(docs.select("doc_id", held_out.alias("held_out"), "text"), samples)
