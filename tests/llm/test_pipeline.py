"""The corpus pipeline keeps its contract on odd documents, made up for the test."""

import corpus_pipeline


def test_stages_on_odd_documents(spark, tmp_path):
    text = " ".join(f"word{i} and" for i in range(60))
    rows = [
        (1, text, "en", "a", 5, 1.0), (2, text, None, None, None, None), (3, None, "en", "a", 0, 2.0),
        (4, "An ordinary text of its own.", "en", "b", 28, 3.0), (None, "A text without a number.", "en", "b", 24, None),
    ]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint, score double"
    docs = spark.createDataFrame(rows, schema)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(4, 0)], "doc_id bigint, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "score"], name
    assert {r["doc_id"] for r in docs.collect()} == {1, 4, None}
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 3


def test_near_duplicates_from_four_fifths_on(spark):
    words = [f"word{i}" for i in range(104)]
    # Of 100 shingles each, the first two share 90 (82% of all) and the first and last 85 (74%).
    texts = [words, [*words[:94], *(f"new{i}" for i in range(10))], [*words[:89], *(f"other{i}" for i in range(15))]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    assert {r["doc_id"] for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()} == {0, 2}


def test_without_known_languages_texts_with_letters_stay(spark):
    docs = spark.createDataFrame([(1, "Ein Text.", None), (2, "12 !", None), (3, None, None)], "doc_id bigint, text string, lang string")
    assert [r["doc_id"] for r in corpus_pipeline.keep_languages(spark, docs, "").collect()] == [1]
