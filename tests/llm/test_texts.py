"""Tokens, packing, fingerprints, languages, toxicity and pages, on texts made up for the test."""

import hashlib
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from bagdelta.llm import byte_bpe, edit_fingerprint, language, main_text, packing, toxicity, url_trust
from bagdelta.llm.files import tokenizer_file

ODD = ["", None, "a", "It's  été  \n\t don't <|endoftext|>", "word " * 50_000, "x" * 3_000, "same", "same", "  \n ", "日本語 👍🏽"]
SPACES = ["a" + " " * 20_000 + "b", " " * 20_000, "\n" * 20_000 + " x", " \u3000" * 10_000 + "\x1c y", "a\t" + " " * 15_000 + "\n."]


def frame(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")


def test_byte_bpe_round_trip_equals_the_tokenizer(spark):
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    plain = byte_bpe.encoding(ranks)
    for r in byte_bpe.encode_and_decode(frame(spark, ODD), ranks).collect():
        text = ODD[r["doc_id"]] or ""
        assert bytes(r["decoded"]) == text.encode()
        assert np.frombuffer(r["ids"], dtype="<u4").tolist() == plain.encode_ordinary(text)


def test_byte_bpe_of_long_white_space():
    encoder = byte_bpe.encoding(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    for text in SPACES:
        assert byte_bpe.encode_text(encoder, text) == encoder.encode_ordinary(text)
    ids = byte_bpe.encode_text(encoder, "a" + " " * 3_000_000 + "b")
    assert encoder.decode(ids) == "a" + " " * 3_000_000 + "b"


def test_packing_places_every_token_once(spark):
    rng = random.Random(2)
    texts = [*ODD, *(" ".join(rng.choice(["Ünder", "scores", "it's", "42"]) for _ in range(rng.randint(1, 3_000))) for _ in range(60))]
    plain = Tokenizer.from_str(tokenizer_file("word_bpe_49k.json").decode())
    plain.encode_special_tokens = True
    rows = packing.pack_documents(frame(spark, texts)).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        cut = [ids[at : at + 4_096] for at in range(0, len(ids), 4_096)]
        own = sorted(by_doc[i], key=lambda r: r["piece"])
        assert [(r["start"], r["length"], r["ids_crc32"]) for r in own] == [
            (4_096 * n, len(part), zlib.crc32(part.tobytes())) for n, part in enumerate(cut)
        ]
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 4_096
    assert len(by_sequence) <= -(-sum(r["length"] for r in rows) // 4_096) + 1


def test_packing_gets_documents_in_small_batches(spark, monkeypatch):
    setting, sizes, stage = "spark.sql.execution.arrow.maxRecordsPerBatch", {}, packing.stage

    def observed(df, purpose):
        rows = spark.range(0, 3_000, 1, 1).mapInArrow(lambda batches: (pa.record_batch({"n": [b.num_rows]}) for b in batches), "n long")
        sizes[purpose] = max(r["n"] for r in rows.collect())
        return stage(df, purpose)

    monkeypatch.setattr(packing, "stage", observed)
    before = spark.conf.get(setting)
    packing.pack_documents(spark.createDataFrame([(1, "a few words"), (2, None)], "doc_id long, text string"))
    assert sizes["packing_pieces"] == 1_000 and sizes["packing_blocks"] == 3_000
    assert spark.conf.get(setting) == before


def test_crossover_keeps_every_piece_once():
    rng = random.Random(5)
    length = [rng.randint(1, 4_096) for _ in range(400)]
    best = packing.evolve(length, [], 1)
    child = packing.crossover(best, packing.evolve(length, [], 2), length, rng)
    assert sorted(p for b in child for p in b) == list(range(400))
    assert all(sum(length[p] for p in b) <= 4_096 for b in child)


def test_fingerprints_follow_edits_and_order(spark):
    rng = random.Random(3)
    text = " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(600))
    half = len(text) // 2
    marks = {k: edit_fingerprint.fingerprint(v) for k, v in {
        "text": text, "edited": text[:2_000] + "?" + text[2_000:], "half": text[:half] + text[::-1][half:], "other": text[::-1],
    }.items()}
    like = lambda other: edit_fingerprint.likeness(marks["text"], marks[other])
    assert like("text") == 1 and like("edited") > 0.8 > like("half") > like("other")
    out = {r["doc_id"]: r for r in edit_fingerprint.compare_with_next(frame(spark, ODD)).collect()}
    assert len(out) == len(ODD) and out[6]["near_next"] == 1.0 and out[6]["fingerprint"] == out[7]["fingerprint"]


def test_every_text_is_compared_with_the_next(spark):
    rng = random.Random(11)
    texts = ["".join(rng.choices("abcé 😀", k=rng.choice([0, 1, 7, 8, 300]))) for _ in range(200)]
    rows = [(3 * i - 50, t or None) for i, t in enumerate(texts)] + [(None, "no id"), (10, "a"), (10, "b")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5)
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    wanted = []
    for (doc_id, text), (_, other) in zip(ordered, ordered[1:] + ordered[:1], strict=True):
        text, other = text or "", other or ""
        changed = text[: len(text) - len(text) // 2] + other[: len(text) // 2]
        marks = [edit_fingerprint.fingerprint(t) for t in (text, changed, other)]
        wanted.append((
            doc_id, len(text), hashlib.sha256(changed.encode()).hexdigest(), marks[0], marks[1],
            edit_fingerprint.likeness(marks[0], marks[1]), edit_fingerprint.likeness(marks[0], marks[2]),
        ))
    assert sorted(map(tuple, edit_fingerprint.compare_with_next(docs).collect()), key=str) == sorted(wanted, key=str)
    one = edit_fingerprint.compare_with_next(docs.where("doc_id = 1")).collect()
    assert len(one) == 1 and one[0]["near_next"] == 1.0
    assert edit_fingerprint.compare_with_next(docs.where("false")).count() == 0


def test_fingerprints_do_not_depend_on_the_text_length():
    rng = random.Random(5)
    text = "".join(rng.choices("abcdefgh ", k=1_030))
    mark = edit_fingerprint.fingerprint(text)
    # The numbers of k-mers lie on both sides of a power of two.
    for size in (1_029, 1_031, 1_020):
        other = (text + "?")[:size]
        assert edit_fingerprint.likeness(mark, edit_fingerprint.fingerprint(other)) > 0.8, size


def test_languages_of_held_out_texts(spark):
    rng = random.Random(8)
    letters = {"aa": "abcde", "bb": "abxyz"}
    text = lambda lang: " ".join("".join(rng.choices(letters[lang], k=5)) for _ in range(60))
    rows = [(i, text(lang), lang) for i, lang in enumerate(["aa", "bb"] * 40)]
    samples = language.learn(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    fresh = [text("aa"), text("bb"), None, "12 ... !", ""]
    out = {r["doc_id"]: r for r in language.identify(frame(spark, fresh), samples).collect()}
    assert [out[i]["lang_pred"] for i in range(5)] == ["aa", "bb", "und", "und", "und"]
    assert all(0 <= r["score"] <= 1 for r in out.values())


def test_toxicity_learns_terms_and_their_beginnings():
    rng = random.Random(9)
    plain = [f"word{i}" for i in range(200)]
    # "grumblo" stands in for an insult.
    make = lambda bad: " ".join([*rng.choices(plain, k=40), *(["grumblo" + rng.choice(["", "s", "ing"])] if bad else [])])
    labels = [i % 4 == 0 for i in range(400)]
    model = toxicity.fit([toxicity.text_terms(make(bad)) for bad in labels], [int(bad) for bad in labels])
    assert model.score(make(True) + " grumbloer") >= 0.7 > model.score(make(False))
    assert 0 <= model.score("") < 0.7
    assert toxicity.fit([], []).score("anything") < 0.7


def test_toxicity_learns_terms_that_only_tell_together():
    rng = random.Random(4)
    plain = [f"word{i}" for i in range(100)]
    # "zorb" and "quib" are made up. A text is toxic if it holds both or neither.
    make = lambda a, b: " ".join(rng.choices(plain, k=30) + ["zorb"] * a + ["quib"] * b)
    sides = [(i % 2, i // 2 % 2) for i in range(1_200)]
    model = toxicity.fit([toxicity.text_terms(make(*s)) for s in sides], [int(a == b) for a, b in sides])
    for a, b in [(0, 0), (0, 1), (1, 0), (1, 1)] * 20:
        assert (model.score(make(a, b)) >= toxicity.REJECT_AT) == (a == b)


PAGE = (
    '<!DOCTYPE html><title>T</title><script>var t="</p>";</script><nav><a href="/x">menu</a></nav><div class="ad">buy</div>'
    "<article><h1>Head {0}</h1><p>One &amp; <b>two</b>\n three {0} and some more words here.<p>Last  part of the text {0}.</article>"
    "<footer>&copy; foot {0}</footer>"
)


def test_main_text_of_pages():
    model = main_text.fit([PAGE.format(i) for i in range(40)])
    wanted = "Head 77 One & two three 77 and some more words here. Last part of the text 77."
    assert main_text.main_texts([PAGE.format(77), ""], model) == [wanted, ""]


@pytest.mark.parametrize("markup", [
    '<svg class="i"/>', "<svg-icon>", "<button-group>", "<button>", "<select name=a>", "<svg>", "<button>gone</button>",
    "<svg><svg/><svg><text>gone</text></svg><text>gone</text></svg>", "<SELECT><option>gone</SELECT>", "<script>gone</script>",
])
def test_skipped_elements_leave_the_text_after_them(markup):
    page = f"<p>One {markup}two</p><p>three</p><button>gone</button><select>gone</select><svg>gone</svg><p>four</p>"
    assert "".join(text for _, _, text in main_text.parse(page)[1]) == "One twothreefour"


@pytest.mark.parametrize("url,host,path,rule", [
    ("http://A.Example.COM/en/1?q=/de/", "a.example.com", "/en/1", "example.com/en/"),
    ("https://x.www.example.com/en/", "x.www.example.com", "/en/", "www.example.com/en/"),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/"),
    ("http://a.net/es/#top", "a.net", "/es/", "net/es/"), ("http://a.net?x", "a.net", "", None),
    ("no host", "", "", None), (None, "", "", None),
])
def test_urls_and_rules(spark, url, host, path, rule):
    row = url_trust.judge(spark.createDataFrame([(1, url, None)], "page_id bigint, url string, html string")).first()
    assert (row["host"], row["path"], row["rule"]) == (host, path, rule)


def test_distrust_goes_back_along_links(spark):
    pages = [(1, "http://bad.net/es/1", ""), (2, "http://friend.org/", '<a href="http://bad.net/es/1">x</a>'), (3, "http://other.org/", "")]
    out = {r["page_id"]: r for r in url_trust.judge(spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()}
    assert [out[i]["verdict"] for i in (1, 2, 3)] == ["block", "block", "allow"]


def test_tokenizer_folder_is_a_parameter():
    assert tokenizer_file("byte_bpe_50k.tiktoken", os.environ["TOKENIZER_DIR"])
