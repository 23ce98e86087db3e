"""Byte-level BPE: texts to token ids and back, by a local rank file.

Ids are kept as packed little-endian unsigned 32-bit integers, the layout that
training readers map straight into memory.
"""

from __future__ import annotations

import base64
import re
from functools import lru_cache

import numpy as np
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bagdelta.llm.batches import map_texts, read
from bagdelta.llm.files import tokenizer_file

# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Longer texts are encoded in parts of about so many characters.
PART_CHARS = 100_000
# No match of the pattern holds a space after a non-space, so a text may be cut there.
_SAFE_CUT = re.compile(r"(?<=\S)(?= )")

# Long runs of what the pattern takes for white space. Matching one takes the pattern's engine more memory than it has.
_LONG_BLANK = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


@lru_cache(maxsize=2)
def encoding(ranks: bytes, pattern: str = PATTERN) -> tiktoken.Encoding:
    """The tokenizer of a rank file's content."""
    pairs = (line.split() for line in ranks.splitlines() if line.strip())
    merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("local", pat_str=pattern, mergeable_ranks=merges, special_tokens={})


def parts(text: str, size: int = PART_CHARS) -> list[str]:
    """``text`` cut where no token can span the cut; parts have ``size`` characters or a little more."""
    out, start = [], 0
    while len(text) - start > size:
        cut = _SAFE_CUT.search(text, start + size)
        if cut is None:
            break
        out.append(text[start:cut.start()])
        start = cut.start()
    return [*out, text[start:]]


def encode_text(encoder: tiktoken.Encoding, text: str) -> list[int]:
    """Token ids of ``text``; strings that look like special tokens are ordinary text.

    A run of white space is one match of the pattern, but for its last character if more text follows. Long runs are
    passed to the encoder as such matches.
    """
    ids: list[int] = []
    start = 0
    for run in _LONG_BLANK.finditer(text):
        end = run.end() if run.end() == len(text) else run.end() - 1
        ids += [i for part in parts(text[start:run.start()]) for i in encoder.encode_ordinary(part)]
        ids += encoder._encode_single_piece(text[run.start():end])
        start = end
    return ids + [i for part in parts(text[start:]) for i in encoder.encode_ordinary(part)]


def encode_and_decode(docs: DataFrame, ranks: bytes, text: str = "text", pattern: str = PATTERN) -> DataFrame:
    """Replace ``text`` by ``ids`` (packed) and ``decoded`` (the bytes that the ids stand for).

    NULL and empty texts have no ids. Repeated rows are encoded like any other.
    Other columns pass through, but for such as are called ``ids`` or ``decoded``.
    """

    def make():
        encoder = encoding(ranks, pattern)

        def work(texts: list[str]) -> dict[str, list]:
            ids = [encode_text(encoder, t) for t in texts]
            return {
                "ids": [np.array(i, dtype="<u4").tobytes() for i in ids],
                "decoded": [encoder.decode_bytes(i) for i in ids],
            }

        return work

    return map_texts(docs, text, make, "ids binary, decoded binary")


def token_digests(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: number of tokens, digest of its ids and of the decoded bytes."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    coded = encode_and_decode(read(spark, folder, "documents", "doc_id", "text"), ranks)
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
