import os

import pytest

WORDS = ["the", "a", "of", "Rain", "rain", "falls", "été", "x" * 40, "日本", "!!"]


@pytest.fixture()
def make_docs(spark):
    """Documents made up for a test: ``rows`` of id and text, with columns whose names operators use inside."""
    def make(rows):
        return spark.createDataFrame([(i, t, "s", "e") for i, t in rows], "doc_id long, text string, place string, slots string")
    return make


@pytest.fixture(scope="session")
def tokenizer_dir():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names the folder of tokenizer files")
    return folder


@pytest.fixture()
def odd_texts():
    """Made-up texts with odd white space, control characters, marks, empty and missing ones, and long runs."""
    import random
    draw = random.Random(4)
    parts = ["a", "B", " ", "  ", "\n", "\t", "'s", "é", "日", "1", "!", "<|endoftext|>", "\x1c", "\x85", "　", "the", "\r\n", "\0", "\x0b", "Σ"]
    return [None, "", " ", "a" * 5000, " \n" * 300] + ["".join(draw.choices(parts, k=draw.randint(0, 30))) for _ in range(400)]
