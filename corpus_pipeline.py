"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes a session, the documents that
the step before kept, and the folder of tables, and returns a DataFrame; all but
the last return documents with the same columns. ``run`` applies them to the
table ``documents`` and writes every step's result to the shared folder, so that
a lost executor costs no more than the step it worked on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodian.llm import language, leaks, lines, packing, simhash
from custodian.llm.queries import documents, tokenizer
from custodian.llm.text import quoted
from custodian.session import fresh_dir

LEAST_SHARE = 0.3
"""A text in which no language has this share of the letters is rejected. Texts in two or three languages stay."""


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters and texts of no prevailing language.

    Languages are learned from the labelled documents. Null and empty texts go;
    repeated rows are judged alike.
    """
    return language.keep_identified(docs, language.learn(docs), LEAST_SHARE)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete lines that stood in an earlier document, and documents that have no line left.

    ``n_chars``, if there, follows the new text. Texts that were null or empty before stay.
    """
    kept = lines.drop_repeated_lines(docs, emptied=False)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Shingles have four words, and fingerprints may differ in four bits. Null and
    empty texts are alike. Rows without ``doc_id`` stay, and so do all rows that
    repeat a kept one.
    """
    found = simhash.near_duplicates(docs, shingle_words=4, max_bits=4)
    return docs.join(found.filter("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(*map(quoted, docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item, or a whole shorter item.

    Rows without ``doc_id`` stay, and so do null and empty texts.
    """
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = leaks.find_leaks(docs, items).filter(F.size("matches") > 0)
    return docs.join(found.select("doc_id"), "doc_id", "left_anti").select(*map(quoted, docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens; one row per piece."""
    return packing.pack(docs, tokenizer("byte_bpe_50k.json"))


STAGES = [
    ("language", identify_language),
    ("lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the whole table ``documents``; returns the packed pieces."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        path = fresh_dir(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
