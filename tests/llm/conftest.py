import pytest


@pytest.fixture
def documents(spark):
    """Build a documents table from ``(doc_id, text)`` or ``(doc_id, text, lang, source)`` tuples."""

    def make(rows):
        full = [(r + (None, None))[:4] for r in rows]
        return spark.createDataFrame([(i, t, lang, source, None if t is None else len(t)) for i, t, lang,
                                      source in full],
                                     "doc_id bigint, text string, lang string, source string, n_chars bigint")

    return make
