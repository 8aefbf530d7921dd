"""Small made-up documents with odd rows, shared by the tests of the text operators."""

import pytest
from prose import prose

SCHEMA = "doc_id long, text string, source string, code string, key long, size string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls, empty, very short and long texts, copies, equal rows, and columns whose names the operators use."""
    texts = [None, "", " \t\n", "One", "one two three", prose(1, 80), prose(1, 80), prose(1, 80).upper(), prose(2, 30_000),
             "Ünïcode ÀB " + prose(3, 60), "the " * 300, prose(4, 70), None]
    rows = [(i, t, ("a", "b", None)[i % 3], "x", 7, None) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (11, prose(4, 70), None, None, None, None)], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
