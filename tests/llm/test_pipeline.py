"""Every stage of the pipeline keeps what it should, whatever else a table holds."""

import os

import pytest

import corpus_pipeline
from test_copies import prose

SCHEMA = "`a.b` string, doc_id long, text string, lang string, source string, n_chars long, _id int, row string, runs int"
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([("b1", prose(90, 30))], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def build(spark, texts):
    """Documents with further columns, some of whose names are special or used inside the stages."""
    return spark.createDataFrame([("x", i, t, "en", "s", len(t or ""), 7, "r", 1) for i, t in texts], SCHEMA).repartition(3)


def stay(spark, folder, name, texts):
    docs = build(spark, texts)
    kept = STAGES[name](spark, docs, folder)
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert all((r["a.b"], r["_id"], r["row"], r["runs"]) == ("x", 7, "r", 1) for r in rows)
    return sorted(((r.doc_id, r.text) for r in rows), key=str)


CLEAN = [(i, prose(i, 80)) for i in range(20, 26)]
LONG = (50, "\n".join(f"{i} {prose(i, 8)}" for i in range(3000)))


@pytest.mark.parametrize("name,rest", [("language", []), ("lines", [(1, None), (2, "")]),
                                       ("near duplicates", [(1, None)]), ("benchmark", [(1, None), (2, "")])])
def test_stages_keep_clean_documents_and_columns(spark, folder, name, rest):
    assert stay(spark, folder, name, [(1, None), (2, ""), *CLEAN, LONG]) == sorted([*rest, *CLEAN, LONG], key=str)
    assert stay(spark, folder, name, []) == []


def test_stages_drop_what_they_are_for(spark, folder):
    copy = (60, CLEAN[0][1])
    assert stay(spark, folder, "near duplicates", [*CLEAN, copy]) == CLEAN
    assert stay(spark, folder, "lines", [*CLEAN, copy]) == CLEAN
    leaked = (61, prose(70, 40) + " " + prose(90, 30))
    assert stay(spark, folder, "benchmark", [*CLEAN, leaked]) == CLEAN
    assert stay(spark, folder, "language", [*CLEAN, (62, "12 !? 34")]) == CLEAN


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")
def test_packing_holds_every_document(spark, folder):
    pieces = STAGES["packing"](spark, build(spark, [(1, None), *CLEAN, LONG]), folder).collect()
    assert {p.doc_id for p in pieces} == {1, 50, *(i for i, _ in CLEAN)}
