import pytest

SCHEMA = "doc_id long, text string, lang string, anchor string, windows int"


@pytest.fixture(scope="session")
def frame(spark):
    """Documents from ``(doc_id, text)`` pairs; further columns carry names the operators use inside."""

    def build(rows, lang=None):
        return spark.createDataFrame([(i, t, lang, "a", 7) for i, t in rows], SCHEMA)

    return build
