import pytest


@pytest.fixture()
def documents(spark):
    """Makes a documents table of given (doc_id, text) rows, with a further column whose name clashes."""

    def make(*rows):
        return spark.createDataFrame([(i, text, "made up", None) for i, text in rows], "doc_id long, text string, source string, fp string")

    return make
