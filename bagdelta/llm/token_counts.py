"""Token counts of texts, from how often each of their pieces of text occurs.

A byte-pair vocabulary never joins two bytes that none of its entries holds side by
side. Texts are cut at all such places. The parts (pre-tokens, mostly words with the space before them)
are encoded apart from each other, so a text has as many tokens as its parts have together.

Each distinct pre-token is encoded once for the whole corpus. Its number of tokens is then
joined to the pre-tokens of each document. The most frequent ones, a fixed number, travel
with the tasks; only the others are shuffled, so no pre-token is frequent in that join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bagdelta.llm.batches import read, slices
from bagdelta.llm.cuts import strings, text_bytes, word_counts
from bagdelta.llm.files import tokenizer_file
from bagdelta.sources.catalog import stage

# Distinct pre-tokens whose token counts travel with every task, a few megabytes.
FREQUENT = 200_000
LIMIT = 4_096
_SPACE, _MARK = " ", "▁"  # the vocabulary writes a space as this mark
_APART = "\x01"  # a character that no entry of the vocabulary holds


def piece_counts(coder: sentencepiece.SentencePieceProcessor, tokens: list[str]) -> np.ndarray:
    """How many vocabulary entries each of ``tokens`` takes.

    The tokenizer puts a space before what it encodes. ``_APART`` keeps it from joining the token.
    """
    extra = len(coder.encode(_APART))
    ids = coder.encode([_APART + t for t in tokens], num_threads=1)
    return np.fromiter(map(len, ids), dtype=np.int64, count=len(ids)) - extra


def joined_bytes(model: bytes) -> np.ndarray:
    """Whether an entry of the vocabulary holds byte ``a`` before byte ``b``, at ``256 * a + b``.

    Places inside a character count as joined, as a text is never cut there.
    """
    coder = sentencepiece.SentencePieceProcessor(model_proto=model)
    joined = np.zeros((256, 256), dtype=bool)
    joined[:, 0x80:0xC0] = True
    for i in range(coder.get_piece_size()):
        if not (coder.is_control(i) or coder.is_byte(i) or coder.is_unknown(i)):
            piece = np.frombuffer(coder.id_to_piece(i).replace(_MARK, _SPACE).encode(), dtype=np.uint8)
            joined[piece[:-1], piece[1:]] = True
    return joined.ravel()


def pre_tokens(texts: pa.Array, joined: np.ndarray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All pre-tokens of ``texts`` in order, and the number of the text that each belongs to.

    Each text that is not empty gets a space in front, as the tokenizer would put one there.
    """
    texts = pc.replace_substring(texts, _MARK, _SPACE)
    data, bounds = text_bytes(pc.if_else(pc.equal(pc.binary_length(texts), 0), texts, pc.binary_join_element_wise(_SPACE, texts, "")))
    cut = np.ones(len(data) + 1, dtype=bool)
    cut[1:-1] = ~joined[data[:-1].astype(np.uint16) * 256 + data[1:]]
    cut[bounds] = True
    start = np.flatnonzero(cut)
    if not len(data):
        start = start[:1]
    return strings(data, start).dictionary_encode(), np.searchsorted(bounds, start[:-1], side="right") - 1


def _pieces(model: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = sentencepiece.SentencePieceProcessor(model_proto=model)
        for batch in batches:
            size = pa.array(piece_counts(coder, batch.column("word").to_pylist()))
            yield pa.RecordBatch.from_arrays([*batch.columns, size], names=["word", "n", "pieces"])

    return run


def _document_counts(text: str, kept: list[str], joined: np.ndarray, frequent: pa.Table):
    """Per document: its bytes, the tokens of its frequent pre-tokens, and its other pre-tokens with their counts."""
    known, pieces = frequent["word"].combine_chunks(), np.append(frequent["pieces"].to_numpy(), 0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                texts = part.column(text)
                words, owner = pre_tokens(texts, joined)
                index, place = words.indices.to_numpy(), pc.index_in(words.dictionary, known)
                size = pieces[pc.fill_null(place, -1).to_numpy()]
                total = np.bincount(owner, weights=size[index], minlength=len(texts)).astype(np.int64)
                rare = place.is_null().to_numpy(zero_copy_only=False)[index]
                pair, n = np.unique(owner[rare] * len(words.dictionary) + index[rare], return_counts=True)
                of, word = np.divmod(pair, max(len(words.dictionary), 1))
                others = pa.StructArray.from_arrays([words.dictionary.take(pa.array(word)), pa.array(n)], names=["word", "times"])
                at = np.searchsorted(of, np.arange(len(texts) + 1)).astype(np.int32)
                own = [pc.cast(pc.fill_null(pc.binary_length(texts), 0), pa.int64()), pa.array(total), pa.ListArray.from_arrays(pa.array(at), others)]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), *own], names=[*kept, "n_bytes", "n_tokens", "others"])

    return run


def pre_token_pieces(docs: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """Every distinct pre-token of ``docs``: ``word, n`` (its occurrences) and ``pieces`` (its tokens)."""
    joined = joined_bytes(model)
    distinct = word_counts(docs, text, lambda texts: pre_tokens(texts, joined)[0])
    return stage(distinct.mapInArrow(_pieces(model), "word string, n bigint, pieces bigint"), "pre_tokens")


def count_tokens(docs: DataFrame, model: bytes, text: str = "text", frequent: int = FREQUENT) -> DataFrame:
    """Replace ``text`` by ``n_bytes`` (UTF-8) and ``n_tokens``, both 0 for NULL and empty texts.

    Strings that look like special tokens are ordinary text. Repeated rows are counted each.
    An empty table gives an empty result. Other columns pass through, but for such as are called like the new ones.
    """
    pieces = pre_token_pieces(docs, model, text)
    top = pieces.orderBy(F.desc("n"), "word").limit(frequent).select("word", "pieces").toArrow()
    kept = [c for c in docs.columns if c != text and c.lower() not in ("n_bytes", "n_tokens")]
    # Inside, columns have numbers for names, so none can clash with one that is added here.
    names = [f"c{i}" for i in range(len(kept))]
    rows = docs.select(*[F.col(f"`{c}`").alias(n) for c, n in zip(kept, names, strict=True)], F.col(f"`{text}`").alias("text"))
    added = StructType.fromDDL("n_bytes bigint, n_tokens bigint, others array<struct<word: string, times: bigint>>")
    mapped = rows.mapInArrow(
        _document_counts("text", names, joined_bytes(model), top), StructType([*rows.drop("text").schema, *added])
    )
    known = stage(mapped.withColumn("row", F.monotonically_increasing_id()), "known_tokens")
    rest = (
        known.select("row", F.inline("others")).join(pieces.select("word", "pieces"), "word")
        .groupBy("row").agg(F.sum(F.col("times") * F.col("pieces")).alias("rest"))
    )
    n_tokens = (F.col("n_tokens") + F.coalesce("rest", F.lit(0))).alias("n_tokens")
    return known.drop("others").join(rest, "row", "left").select(
        *[F.col(n).alias(c) for c, n in zip(kept, names, strict=True)], "n_bytes", n_tokens
    )


def document_token_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more tokens than a training sequence."""
    counted = count_tokens(read(spark, folder, "documents", "doc_id", "text"), tokenizer_file("piece_bpe_32k.model", tokenizer_dir))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > LIMIT).alias("over_limit"))
