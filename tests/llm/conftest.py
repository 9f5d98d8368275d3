"""Small document tables with odd rows, made up for the tests."""

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a table shaped like ``documents`` from texts; ids count from 0."""

    def build(texts, langs=None):
        rows = [(i, t, (langs or ["en"] * len(texts))[i], "made-up", None if t is None else len(t)) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, SCHEMA)

    return build
