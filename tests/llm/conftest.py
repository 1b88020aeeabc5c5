import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, row int, version string, lines int, part int, times int, size string"


def documents(spark, rows):
    """Documents of (doc_id, text, source), with further columns whose names the operators use themselves."""
    return spark.createDataFrame(
        [(i, t, "en", s, None if t is None else len(t), 7, "v", 1, 2, 3, "s") for i, t, s in rows], SCHEMA)


@pytest.fixture(scope="session")
def odd_rows():
    """Made-up texts: null, empty, blank, short, long, equal, nearly equal, and ids that are null or repeat."""
    prose = " ".join(f"The word{k} of item{k % 17} and thing{k % 13}." for k in range(60))
    return [
        (5, prose, "b"), (3, prose, "a"), (3, prose, "a"), (9, prose.replace("word7 ", "other "), None),
        (1, None, "a"), (2, "", None), (4, " \n\t ", "b"), (6, "One.", "b"), (7, "ÉTÉ déjà vu 😀 naïve", "ü"),
        (None, "A text without an id.", "a"), (8, "first line\nsecond line\nthird line\nfourth line", "b"),
        (10, "intro\nfirst line\nsecond line\nthird line\nfourth line\nend", "b"),
        (11, " ".join(f"long{k * k}" for k in range(30_000)), "b"), (12, "same same same same same same same", "a"),
    ]


@pytest.fixture(scope="session")
def odd_documents(spark, odd_rows):
    return documents(spark, odd_rows).cache()


@pytest.fixture(scope="session")
def no_documents(spark):
    return documents(spark, [])
