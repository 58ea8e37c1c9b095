import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))

SCHEMA = "doc_id long, text string, lang string, source string"


@pytest.fixture(scope="session")
def table(spark):
    """Documents from texts, numbered from 0, or from (doc_id, text) pairs."""
    def build(rows):
        pairs = [r if isinstance(r, tuple) else (i, r) for i, r in enumerate(rows)]
        return spark.createDataFrame([(i, t, "en", "s") for i, t in pairs], SCHEMA).repartition(3)
    return build


@pytest.fixture(scope="session")
def small(spark, data_root):
    """The smallest documents table: texts by id, and the table itself."""
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    return {r.doc_id: r.text for r in docs.collect()}, docs


@pytest.fixture(scope="session")
def tokenizer_spec():
    from custodian.llm.encoder import tokenizer_spec
    return lambda name: tokenizer_spec(os.path.join(os.environ["TOKENIZER_DIR"], name))
