"""Runs of lines that stood in the corpus before, deleted by winnowing over line hashes.

1. Every line is hashed. In each window of ``window`` lines the smallest hash
   is selected, so two equal runs of that length are sure to select the same
   line of both. Only selected positions are written, with the hashes of the
   lines around them. A long line is worth deleting alone and is always
   selected, and so is a short one that stands in many documents, as headers,
   footers and notices do whatever their neighbours are. Other short lines
   repeat by chance.
2. Positions with the same hash are joined; a hash that stands in a single place
   has no match.
3. Matches are extended both ways: as long as the lines before and after equal
   those of an earlier position, they belong to the repeat. Adjoining
   repeats make up the longest run. The first place keeps its lines, later ones
   lose them.

Only DataFrame functions are used. Line hashes are grouped with partial
aggregation, so a line that a third of all documents share is one row per task,
and joins by hash meet one first place per hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custodian.llm.text import quoted
from custodian.session import fresh_dir


BLOCK = 1000
"""Lines of a text that are worked on at once; results do not depend on it."""


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def selected(hashes: Column, window: int) -> Column:
    """Positions of the leftmost smallest hash in every ``window`` consecutive ones."""
    def least(first: Column) -> Column:
        held = F.slice(hashes, first + 1, window)
        return (first + F.array_position(held, F.array_min(held)) - 1).cast("int")

    return F.when(F.size(hashes) >= window, F.array_distinct(
        F.transform(F.sequence(F.lit(0), F.size(hashes) - window), least))).otherwise(F.array().cast("array<int>"))


def _positions(texts: DataFrame, window: int, long_line: int) -> DataFrame:
    """One row per selected line: ``at``, ``print`` (its hash) and the hashes of the lines ``before`` and ``after``.

    Lines that may count without their neighbours have rows of their own, whose
    ``long`` is true, or false if the line has to stand in many documents.
    Texts are cut into blocks of lines that overlap by a window, so that rows
    stay small however long a text is.
    """
    def block(start: Column) -> Column:
        origin = F.greatest(start - (window - 1), F.lit(0))
        part = lambda c: F.slice(c, origin + 1, start - origin + BLOCK + window - 1).alias(c)
        return F.struct(origin.alias("origin"), (start - origin).alias("skip"), part("hashes"), part("long"))

    def entry(i: Column, long: Column) -> Column:
        return F.struct((F.col("origin") + i).alias("at"), F.get("hashes", i).alias("print"),
                        F.slice("hashes", F.greatest(i - window + 2, F.lit(1)), F.least(i, F.lit(window - 1))).alias("before"),
                        F.slice("hashes", i + 2, window - 1).alias("after"), long.alias("long"))

    own = lambda i: (i >= F.col("skip")) & (i < F.col("skip") + BLOCK)
    alone = F.filter(F.sequence(F.lit(0), F.size("hashes") - 1), lambda i: own(i) & F.get("long", i).isNotNull())
    return (texts.select("doc_id", F.xxhash64("text").alias("version"), _lines(F.col("text")).alias("lines"))
            .select("doc_id", "version", F.transform("lines", lambda x: F.xxhash64(x)).alias("hashes"),
                    F.transform("lines", lambda x: F.when(F.length(x) >= long_line, True).when(x.rlike(r"\p{L}"), False))
                    .alias("long"))
            .select("doc_id", "version", F.explode(F.transform(
                F.sequence(F.lit(0), F.size("hashes") - 1, F.lit(BLOCK)), block)).alias("block"))
            .select("doc_id", "version", "block.*")
            .select("doc_id", "version", F.explode(F.concat(
                F.transform(F.filter(selected(F.col("hashes"), window), own), lambda i: entry(i, F.lit(None).cast("boolean"))),
                F.transform(alone, lambda i: entry(i, F.get("long", i))))).alias("line"))
            .select("doc_id", "version", "line.*"))


def repeated_runs(docs: DataFrame, window: int = 2, long_line: int = 40, many: int = 50, share: float = 0.001) -> DataFrame:
    """Lines to delete: ``doc_id``, ``version`` (hash of the text) and ``runs`` of (first, end) line numbers."""
    spark = docs.sparkSession
    path = fresh_dir(spark, "lines")
    _positions(docs.filter("doc_id is not null and text != ''"), window, long_line).write.parquet(path)
    positions = spark.read.parquet(path)
    winnowed, long, short = (positions.filter(c) for c in ("long is null", "long", "not long"))

    repeated = lambda rows: rows.join(rows.groupBy("print").agg(F.count(F.lit(1)).alias("places"))
                                      .filter("places > 1").select("print"), "print")
    # Distinct places are counted first, so that a line in every document is one row per task here, too.
    least = max(many, share * positions.select("doc_id", "version").distinct().count())
    common = (short.groupBy("print").agg(F.count_distinct("doc_id", "version").alias("documents"))
              .filter(F.col("documents") >= least).select("print"))

    # A joined position is extended over some lines before it, and after it for the rest of the window.
    after = window - 1 - F.col("back")
    extended = (repeated(winnowed).withColumn("back", F.explode(F.sequence(F.lit(0), F.lit(window - 1))))
                .filter((F.size("before") >= F.col("back")) & (F.size("after") >= after))
                .select("doc_id", "version", (F.col("at") - F.col("back")).alias("first"), F.lit(window).alias("size"), "back",
                        F.xxhash64("print", F.slice("before", F.size("before") - F.col("back") + 1, F.col("back")),
                                   F.slice("after", F.lit(1), after)).alias("run")))
    matched = extended.unionByName(repeated(long).unionByName(short.join(common, "print")).select(
        "doc_id", "version", F.col("at").alias("first"), F.lit(1).alias("size"), F.lit(0).alias("back"), F.col("print").alias("run")))
    here = F.struct("doc_id", "version", "first")
    earliest = matched.groupBy("size", "back", "run").agg(F.min(here).alias("earliest"))
    later = (matched.join(earliest, ["size", "back", "run"]).filter(here > F.col("earliest"))
             .select("doc_id", "version", "first", (F.col("first") + F.col("size")).alias("end")))

    own = Window.partitionBy("doc_id", "version").orderBy("first", "end")
    reach = F.max("end").over(own.rowsBetween(Window.unboundedPreceding, -1))
    return (later.withColumn("opens", F.coalesce(F.col("first") > reach, F.lit(True)).cast("int"))
            .withColumn("run", F.sum("opens").over(own))
            .groupBy("doc_id", "version", "run").agg(F.min("first").alias("first"), F.max("end").alias("end"))
            .groupBy("doc_id", "version").agg(F.array_sort(F.collect_list(F.struct("first", "end"))).alias("runs")))


def drop_repeated_lines(docs: DataFrame, window: int = 2, long_line: int = 40, emptied: bool = True,
                        count: str | None = None, many: int = 50,
                        share: float = 0.001) -> DataFrame:
    """All rows and columns of ``docs``, with repeated lines deleted from ``text``.

    A line goes if it is part of ``window`` consecutive lines that stood before,
    or if it stood before and has at least ``long_line`` characters or stands in
    at least ``many`` documents and this ``share`` of all. Before means in a document of smaller
    ``doc_id``, or further up in the same one. Blank lines and others without a
    letter, such as rules and brackets, give a text its form and do not go alone
    if they are short. ``count`` names a further column for the number of
    deleted lines. A text whose lines all go becomes empty, or its row goes if
    ``emptied`` is false.

    Null and empty texts stay as they are, and so do rows without ``doc_id``,
    which are not compared. Repeated rows are the same place and keep their
    lines alike; different texts under one id count as different documents.
    Texts of millions of lines are worked on in blocks of lines.
    """
    runs = repeated_runs(docs, window, long_line, many, share)
    column = lambda name: F.col("row").getField(name)
    start = lambda i: F.when(i == 0, 0).otherwise(F.get(F.col("runs.end"), i - 1))
    stop = lambda i: F.coalesce(F.get(F.col("runs.first"), i), F.size("lines"))
    kept = F.flatten(F.transform(F.sequence(F.lit(0), F.size("runs")),
                                 lambda i: F.slice("lines", start(i) + 1, stop(i) - start(i))))
    gone = F.aggregate("runs", F.lit(0), lambda n, r: n + r.end - r.first)
    # Own names can't clash with columns of the documents in here.
    rows = docs.select(F.struct(*[F.col(quoted(c)) for c in docs.columns]).alias("row"))
    found = rows.join(runs, (column("doc_id") == runs.doc_id) & (F.xxhash64(column("text")) == runs.version), "left")
    # A column of its own, so that a text is split once and not for every run.
    found = found.select("row", "runs", F.when(F.col("runs").isNotNull(), _lines(column("text"))).alias("lines"))
    if not emptied:
        found = found.filter(F.col("runs").isNull() | (gone < F.size("lines")))
    text = F.when(F.col("runs").isNull(), column("text")).otherwise(F.array_join(kept, "\n"))
    return found.select(*[(text if c == "text" else column(c)).alias(c) for c in docs.columns],
                        *([F.coalesce(gone, F.lit(0)).alias(count)] if count else []))
