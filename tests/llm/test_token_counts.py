"""Token counts equal those of the tokenizer's own library, on texts made up for the test."""

import random

import pytest
import sentencepiece

from bagdelta.llm.files import tokenizer_file
from bagdelta.llm.token_counts import count_tokens

MODEL = tokenizer_file("piece_bpe_32k.model")
ODD = [
    "", None, " ", "  ", "▁", "a", "word  two\n\tthree", "<s></s><unk><0x0A>", "\x00\x01", "é’s 日本語 👍🏽 ß", "same", "same",
    "word " * 50_000, "x" * 30_000, " " * 30_000, "𐍈" * 100,
]


@pytest.mark.parametrize("frequent", [0, 5, 200_000])
def test_counts_equal_the_library(spark, frequent):
    rng = random.Random(4)
    texts = ODD + ["".join(rng.choices("ab ▁\n\r\t.,'’”é😀日<s>0 1  ;){}\x00", k=rng.randint(1, 60))) for _ in range(500)]
    # The other columns are called like the new ones, and like those used inside.
    docs = spark.createDataFrame([(i, t, 0, "o", 7) for i, t in enumerate(texts)], "doc_id long, text string, N_Tokens int, others string, row int")
    rows = count_tokens(docs, MODEL, frequent=frequent).collect()
    assert list(rows[0].asDict()) == ["doc_id", "others", "row", "n_bytes", "n_tokens"]
    plain = sentencepiece.SentencePieceProcessor(model_proto=MODEL)
    expected = [(i, "o", 7, len((t or "").encode()), len(plain.encode(t or ""))) for i, t in enumerate(texts)]
    assert sorted(tuple(r) for r in rows) == expected


def test_no_documents_and_repeated_ids(spark):
    docs = spark.createDataFrame([(1, "one two"), (1, "one two"), (None, "three")], "doc_id long, text string")
    assert count_tokens(docs.limit(0), MODEL).count() == 0
    assert sorted(r["n_bytes"] for r in count_tokens(docs, MODEL).collect()) == [5, 7, 7]
