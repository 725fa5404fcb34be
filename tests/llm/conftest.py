"""Small documents that the tests build, with odd rows."""

import os

import pytest

#: Made up for the tests: nulls, empty and very long texts, repeats and unusual characters.
ODD_TEXTS = [
    None, "", "   \n\t ", "one", "one two", "a b c d e f g", "A b C d e F g", "x" * 3000, "word " * 900, "it's I'll ''s 're\n\n  two",
    "<|endoftext|> in a text", "日本語 テキスト 한국어 é é 🙂", "line one is here\nline one is here\nother # * $ | <x>", " no　break\u0085",
]


@pytest.fixture()
def odd_docs(spark):
    rows = [(i, text, "en" if i % 3 else None, f"src{i % 2}", i) for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, word long")


@pytest.fixture()
def no_docs(odd_docs):
    return odd_docs.filter("false")


@pytest.fixture()
def vocabulary():
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)
