import os

import pytest


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from texts, with columns that bear the names of results."""
    def make(texts, first_id=0):
        rows = [(i + first_id, t, "en", "x", 1, "z", 7, "y") for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                                           "ids string, component_id int, part string")
    return make


@pytest.fixture(scope="session")
def vocabulary():
    def read(name):
        with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
            return f.read()
    return read


@pytest.fixture(scope="session")
def odd_texts():
    """Made up for the tests: null, empty, blank, repeated, spaced, unusual and very long texts."""
    return [None, "", " ", "\n", "a", "a", "a b", " two  spaces   here \n \n end ", "don't stop, 123 4567!", "x▁y ▁",
            "日本語 \U0001f600 café", "<|endoftext|> <s>", "tab\t \tnew\x85line \x1c", "abcdefgh" * 500, "the end of the line. " * 3000]
