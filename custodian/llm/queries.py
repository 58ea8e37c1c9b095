"""The corpus operators over a folder of tables: ``documents`` and, where needed, ``benchmark``.

Every function takes a session and the folder, works on whole tables and
returns one digest row per result, as its docstring says. Tokenizer files are
taken from the folder that the environment variable ``TOKENIZER_DIR`` names,
if none is given.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custodian.llm import (language, leaks, licenses, lines, manifest, packing, repeats, scoring, secretscan, simhash,
                           sketches, tokencodes, whitening)
from custodian.llm.encoder import tokenizer_spec
from custodian.session import fresh_dir


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def tokenizer(name: str, folder: str | None = None) -> str:
    return tokenizer_spec(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))


def held_out(share: int = 5) -> Column:
    """One in ``share`` documents, by the checksum of their id, from which nothing is learned."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % share == 0, F.lit(False))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Spans of 50 words or more that stand in several places, with the first of these places."""
    return repeats.repeated_passages(documents(spark, sf_dir))


def token_codes(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token code files; per document, what the files hold of it."""
    path = fresh_dir(spark, "token-codes")
    tokencodes.write_token_codes(documents(spark, sf_dir), path, tokenizer("word_bpe_49k.json", tokenizer_dir))
    return tokencodes.read_token_codes(spark, path)


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from the labels of those that are not held out."""
    docs = documents(spark, sf_dir)
    model = language.learn(docs.filter(~held_out()))
    return (language.identify(docs, model, ["doc_id"])
            .select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "spans"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, words inside benchmark passages and a digest of the items they come from."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = leaks.leak_summary(leaks.find_leaks(documents(spark, sf_dir), items))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated", "matches")


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest document that near-duplicate links reach."""
    found = simhash.near_duplicates(documents(spark, sf_dir))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without the lines that stood before."""
    return lines.drop_repeated_lines(documents(spark, sf_dir), count="deleted_lines")


def fingerprint_sensitivity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, and how alike they are."""
    return sketches.edit_sensitivity(documents(spark, sf_dir))


def packed_sequences(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens, one row per piece."""
    return packing.pack(documents(spark, sf_dir), tokenizer("byte_bpe_50k.json", tokenizer_dir))


def secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, counts of the base kinds of secrets, a digest of their spans, and all spans."""
    found = secretscan.find_secrets(documents(spark, sf_dir))
    base = F.filter("spans", lambda s: s.kind.isin([r.kind for r in secretscan.BASE_RULES]))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long")
    return found.select("doc_id", *[count(r.kind).alias(f"n_{r.kind}") for r in secretscan.BASE_RULES],
                        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def license_mentions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, places of the base phrases and the labels of all licences found."""
    found = licenses.find_licenses(documents(spark, sf_dir)).withColumn("base", F.filter("spans", lambda s: s.base))
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s.label))), ",")
    return found.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min(F.col("base.first_word")).alias("first_word"), F.array_max(F.col("base.first_word")).alias("last_word"),
        labels(F.col("base")).alias("base_labels"), labels(F.col("spans")).alias("labels"), "score")


def manifest_proofs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Proof of every document in the dataset's manifest, and whether it convicts the altered ones.

    To show that proofs find changes, a seventh of the documents claim one
    character more than they have (by the checksum of their id).
    """
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    altered = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0, F.lit(False))
    claimed = [F.when(altered, F.col(c) + 1).otherwise(F.col(c)) if c == "n_chars" else F.col(c) for c in fields]
    docs = documents(spark, sf_dir).select("doc_id", "lang", manifest.digest([F.col(c) for c in fields]).alias("leaf"),
                                           F.when(altered, manifest.digest(claimed)).alias("claimed"))
    found = manifest.prove(docs, "leaf", "lang", "doc_id", ["claimed"]).withColumn(
        "folded_root", manifest.fold(F.coalesce("claimed", "leaf"), F.col("path")))
    return found.select("doc_id", "leaf", "subroot", "root", manifest.path_digest(F.col("path")).alias("proof_sha256"),
                        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All embeddings on the 16 directions of most variance, each scaled to variance one."""
    return whitening.whiten(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), "embedding", "vec_id")


def text_scores(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Log probability of every document, under a word model and an attention model of nine tenths of them."""
    return scoring.score(documents(spark, sf_dir), held_out(10), tokenizer("word_bpe_49k.json", tokenizer_dir))
