import os

import pytest


@pytest.fixture(scope="session")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="session")
def documents(spark):
    """A few documents made up for these tests: copies, odd white space, nulls, a long text."""
    base = " ".join(f"word{i}" for i in range(60))
    rows = [(1, base, "a"), (2, base.replace("word30", "other"), "a"), (3, base.upper(), "b"),
            (4, "", "b"), (5, None, None), (6, "  \t\n", "b"), (7, "one two", "c"),
            (8, "One\ttwo", "c"), (9, " ".join(f"x{i}" for i in range(30_000)) + " " + base, "a"),
            (10, "it's <|endoftext|> 12é !!", "c"), (None, "no id here at all", "a"), (7, "one two", "c")]
    # Columns whose names the operators also use inside.
    return spark.createDataFrame(
        [(*r, 0, "x", 1) for r in rows],
        "doc_id long, text string, source string, size int, node string, matches int")


@pytest.fixture(scope="session")
def nothing(documents):
    return documents.where("false")
