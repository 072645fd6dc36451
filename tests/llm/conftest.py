import pytest

#: Made-up documents with odd rows: nulls, an empty text, ties, and a row that is there twice.
ROWS = [
    (1, "The code is under the MIT License. Apache License, Version 2.0", "en", "a"),
    (2, "", "en", "a"),
    (3, None, None, None),
    (4, "one two three four five six seven eight nine ten eleven twelve", "en", "b"),
    (5, "one two three four five six seven eight nine ten eleven twelve", "en", "b"),
    (6, "l1 x\nl2 x\nl3 x\nl4 x", "de", "b"),
    (7, "other\nl1 x\nl2 x\nl3 x\nend", "de", None),
    (7, "other\nl1 x\nl2 x\nl3 x\nend", "de", None),
    (8, " ### $$$ \n\t\n", "de", "a"),
    (None, "no id at all", "de", "a"),
    (9, "word " * 9000 + "last", "en", "a"),
]
#: Columns with names that the operators use in their results.
SCHEMA = "doc_id long, text string, lang string, source string"


@pytest.fixture
def odd_docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).selectExpr(
        "*", "'x' AS kept", "1 AS size", "2 AS id", "'y' AS row", "3 AS target")


@pytest.fixture
def no_docs(odd_docs):
    return odd_docs.limit(0)
