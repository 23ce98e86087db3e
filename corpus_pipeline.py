"""A training corpus from raw documents: filter, deduplicate, pack.

Every stage takes the documents that the one before kept and works on all of them. All
stages but the last return the columns of the documents that they were given. Outputs are
written as Parquet and read again, so a lost executor never costs an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bagdelta.llm import language, near_texts, packing, repeats, toxicity
from bagdelta.llm.batches import read
from bagdelta.sources.catalog import stage

# Documents that share this percentage of their word shingles are near duplicates.
NEAR_PERCENT = 80


def _packed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text``, and all columns but the text in ``row``, so that none can clash with a new one."""
    return docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("row"))


def _unpacked(docs: DataFrame, columns: list[str]) -> DataFrame:
    return docs.select(*[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score below the rejection threshold; NULL texts score as empty ones."""
    model = toxicity.learn(docs, read(spark, folder, "labels", "doc_id", "toxic"))
    scored = toxicity.score(_packed(docs), model, keep_text=True)
    return _unpacked(scored.where(F.col("score") < toxicity.REJECT_AT), docs.columns)


def keep_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the labelled ones have; those without a letter go, NULL texts too.

    If no document has a language, none can be told, and all with a letter stay.
    """
    samples = language.learn(docs)
    if not samples:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    told = language.identify(_packed(docs), samples, keep_text=True)
    return _unpacked(told.where(F.col("lang_pred") != language.UNKNOWN), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id.

    Rows that share an id are one document: they stay or go together.
    """
    copies = near_texts.near_texts(docs, NEAR_PERCENT).where("NOT kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that an earlier one has too; ``n_chars`` follows the text.

    Documents of which nothing is left stay, with an empty text.
    """
    rest = F.struct(*[c for c in docs.columns if c != "text"]).alias("row")
    cut = repeats.without_repeats(docs.select("doc_id", "text", rest), whole_characters=True)
    text = F.col("kept").cast("string")
    own = {"text": text, "n_chars": F.length(text).cast("long")}
    return cut.select(*[own[c].alias(c) if c in own else F.col("row")[c].alias(c) for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' pieces and their places in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeats", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, function in STAGES:
        docs = stage(function(spark, docs, folder), f"corpus_{name}")
    return docs
