import os

import pytest

LONG = "Wort für Wort über alles hinaus " * 4000


@pytest.fixture
def odd_documents(spark):
    """Made-up rows: nulls, empty and very long texts, repeated rows and
    columns whose names the operators might use themselves."""
    rows = [(1, "one two three four five", "en"), (1, "one two three four five", "en"), (None, "no id here", None),
            (2, None, "en"), (3, "", None), (4, " \t\n", "de"), (5, LONG, "de"), (6, LONG, "de"), (7, "12 ~ %%", "en"),
            (8, "\0 \x85   é", None)]
    return spark.createDataFrame([(i, t, lang, "x", 1, "y") for i, t, lang in rows],
                                 "doc_id long, text string, lang string, id string, version int, runs string")


@pytest.fixture
def documents(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")


@pytest.fixture
def tokenizer_folder():
    return os.environ["TOKENIZER_DIR"]
