"""The made-up documents as tables, with columns that clash with internal names."""

from __future__ import annotations

import pytest
from made_documents import rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _key string, kept int, order string"


@pytest.fixture(scope="session")
def docs(spark):
    made = [(d, t, None, "s", len(t) if t else None, "k", 1, "o") for d, t in rows()]
    return spark.createDataFrame(made, SCHEMA).repartition(3).persist()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
