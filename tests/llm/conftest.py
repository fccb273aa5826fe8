import os
import uuid

import pytest

# Python workers of a test session find the library where pytest found it.
os.environ["PYTHONPATH"] = os.pathsep.join([os.getcwd(), os.environ.get("PYTHONPATH", "")])


@pytest.fixture
def docs(spark):
    """Build a document table from (doc_id, text) with the columns that corpora carry."""

    def build(rows, source="a", lang="en"):
        full = [(i, t, lang, source, len(t or ""), uuid.uuid4().hex[:4]) for i, t in rows]
        # Extra columns take names that the operators use themselves.
        return spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long, row string")

    return build
