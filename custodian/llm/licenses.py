"""Licences named or quoted in texts, found by diagonal voting.

Templates are short phrases that name a licence and opening passages of licence
texts. All pairs of consecutive words of every document are hashed and joined
to the templates' positions. A hit votes for a diagonal: the document's word
position less the template's. Hits of one quotation share a diagonal; where
words were added or left out, they go on at a neighbouring one, so neighbouring
diagonals are merged. A span is verified by the share of the template's pairs
that voted for it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custodian.llm.text import ALNUM, FOLD, buffers, find_words, slices

GRAM = 2
END = 0
"""In place of a hash: the document's end, which every document has once."""


@dataclass(frozen=True)
class Template:
    """``share`` of the pairs must vote; diagonals up to ``slack`` words apart are one place."""

    label: str
    text: str
    base: bool = False
    share: float = 1.0
    slack: int = 0


PHRASES = tuple(Template(label, text, True) for text, label in (
    ("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl")))
MORE = tuple(Template(label, text) for text, label in (
    ("bsd license", "bsd"), ("mozilla public license", "mpl"), ("eclipse public license", "epl"),
    ("creative commons", "cc"), ("cc by", "cc"), ("isc license", "isc"))) + tuple(
    Template(label, text, share=0.6, slack=3) for label, text in (
        ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software "
                "and associated documentation files"),
        ("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
                "provided that the following conditions are met"),
        ("apache", "you may not use this file except in compliance with the license"),
        ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license"),
    ))


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every pair of consecutive words, and one row for the end of each document."""
    row = TaskContext.get().partitionId() << 40
    for rows, data, offsets in slices(batches):
        words = find_words(FOLD[data], offsets, ALNUM)
        first, hashes = words.windows(GRAM)
        text = np.searchsorted(words.bounds, first, side="right") - 1
        every = np.arange(rows.num_rows)
        text, at = np.concatenate([text, every]), np.concatenate([first - words.bounds[text], words.counts])
        yield pa.RecordBatch.from_arrays(
            [pa.array(row + text), rows.column("doc_id").take(pa.array(text)), pa.array(at),
             pa.array(np.concatenate([hashes.view(np.int64), np.full(len(every), END)]))],
            names=["row", "doc_id", "at", "pair"])
        row += rows.num_rows


def template_pairs(templates: tuple[Template, ...]) -> list[tuple]:
    """Hash, template number and place of every pair of the templates."""
    data, offsets = buffers(pa.array([t.text for t in templates]))
    words = find_words(FOLD[data], offsets, ALNUM)
    first, hashes = words.windows(GRAM)
    text = np.searchsorted(words.bounds, first, side="right") - 1
    return list(zip(hashes.view(np.int64).tolist(), text.tolist(), (first - words.bounds[text]).tolist()))


def find_licenses(docs: DataFrame, templates: tuple[Template, ...] = PHRASES + MORE) -> DataFrame:
    """Licences in every document.

    Words are runs of digits, letters and characters beyond ASCII, with A-Z
    lower-cased. One row per document: ``doc_id``, ``n_words``, ``spans`` (first
    word, number of words, label, whether the template is a base phrase, share
    of the template found) and ``score``, the largest share, 0 without spans.

    A null or empty text has no words. Repeated rows, and rows without an id,
    each give a row. Other columns are not used.
    """
    spark = docs.sparkSession
    pairs = template_pairs(templates)
    known = spark.createDataFrame([(END, None, None), *pairs], "pair long, template int, place long")
    size = {i: sum(1 for p in pairs if p[1] == i) for i in range(len(templates))}
    rules = spark.createDataFrame(
        [(i, t.label, t.base, t.slack, size[i], -(-int(1000 * t.share) * size[i] // 1000)) for i, t in enumerate(templates)],
        "template int, label string, base boolean, slack int, pairs int, needed int")
    # Both small tables hold the templates given, never rows of the corpus.
    hits = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(_pairs, "row long, doc_id long, at long, pair long")
            .join(F.broadcast(known), "pair").repartition("row"))
    votes = (hits.groupBy("row", "doc_id", "template", (F.col("at") - F.col("place")).alias("diagonal"))
             .agg(F.count(F.lit(1)).alias("votes"), F.min("at").alias("first"), F.max("at").alias("last"))
             .join(F.broadcast(rules), "template", "left"))
    along = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(along) > F.col("slack")
    places = (votes.withColumn("opens", F.coalesce(apart, F.lit(True)).cast("int"))
              .withColumn("place", F.sum("opens").over(along))
              .groupBy("row", "doc_id", "template", "label", "base", "pairs", "needed", "place")
              .agg(F.sum("votes").alias("votes"), F.min("first").alias("first"), F.max("last").alias("last")))
    share = F.least(F.lit(1.0), F.col("votes") / F.col("pairs"))
    span = F.when(F.col("votes") >= F.col("needed"), F.struct(
        F.col("first").alias("first_word"), (F.col("last") - F.col("first") + GRAM).alias("n_words"), "label", "base",
        share.alias("share")))
    return (places.groupBy("row", "doc_id")
            .agg(F.max(F.when(F.col("template").isNull(), F.col("last"))).alias("n_words"),
                 F.array_sort(F.collect_list(span)).alias("spans"))
            .select("doc_id", "n_words", "spans",
                    F.coalesce(F.array_max(F.col("spans.share")), F.lit(0.0)).alias("score")))
