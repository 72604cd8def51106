import os

import pytest

# Python workers of the session import the library by name.
ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def documents(spark):
    """A documents table from (doc_id, text, source) rows, with extra columns of clashing names."""
    def make(rows):
        table = spark.createDataFrame([(i, t, "en", s, len(t or "")) for i, t, s in rows], DOCUMENTS)
        return table.selectExpr("*", "'x' AS size", "1 AS row", "'y' AS score", "2 AS text_key")
    return make
