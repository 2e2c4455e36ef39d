import pytest

SCHEMA = ("doc_id long, text string, lang string, source string, key string, print int, text_hash int,"
          " covered int, taken int, `row` int, component int")


@pytest.fixture
def documents(spark):
    """Builds a documents table from (doc_id, text) rows, with extra columns whose names clash."""
    def build(rows):
        return spark.createDataFrame([(k, t, "en", f"s{(k or 0) % 3}" if k != 7 else None, "x", 1, 2, 3, 4, 5, 6)
                                      for k, t in rows], SCHEMA)
    return build


@pytest.fixture
def odd_rows():
    """Null ids and texts, empty, blank and very long texts, and repeated rows."""
    return [(1, None), (2, ""), (3, " \n\t "), (4, "word " * 60_000), (5, "same text here"), (5, "same text here"),
            (5, "another text under a repeated id"), (None, "no id"), (None, None), (6, "Ünïcode  ﷽ 😀"), (7, "...")]
