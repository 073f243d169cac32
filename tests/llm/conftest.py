import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, component string, key string"


@pytest.fixture
def documents(spark):
    """Builds documents from made-up rows ``(doc_id, text)``, with a source, and columns whose names operators use inside."""

    def build(rows, lang="en"):
        full = [(i, text, lang, None if i is None else f"s{i % 3}", len(text or ""), "c", "k") for i, text in rows]
        return spark.createDataFrame(full, DOCUMENT)

    return build
