"""Small tables of invented texts, made up for these tests, with missing, empty, long and repeated ones."""

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, row string, score double, n_words bigint"


def invented(seed: int, words: int) -> str:
    """A text of made-up words in lines of different lengths."""
    pick = random.Random(seed)
    out = []
    for i in range(words):
        out.append("".join(pick.choice(["ba", "re", "mo", "ti", "lu", "né", "sho", "K"]) for _ in range(pick.randint(1, 4))))
        out.append("\n" if i % 23 == 22 else " ")
    return "".join(out[:-1])


def texts() -> list:
    base = invented(1, 300)
    passage = invented(2, 70)
    words = base.split(" ")
    edits = [" ".join([*words[:at], "changed", *words[at + 1 :]]) for at in (20, 90, 170)]
    plain = [invented(seed, 80) for seed in range(10, 30)]
    return [
        base, base, *edits, None, "", " ", "\n\n", "one", "two words", "▁ mark▁   x  y", "tab\tand\r\nreturn\n\nend ",
        "x" * 70_000, "a b " * 5000, f"{plain[0]} {passage} {plain[1]}", f"{plain[2]}\n{passage}", *plain,
        "Licensed under CC BY-NC 4.0. All Rights Reserved", "GNU General Public License, version 3, cc-by, don't <|endoftext|> <s>",
    ]


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    return [(7 * i - 20, text, "xx", "other", 0.5, None) for i, text in enumerate(texts())]


@pytest.fixture(scope="session")
def documents(spark, rows):
    """The texts with columns whose names the operators use themselves."""
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def odd_documents(spark, rows):
    """Also a row without an id, twice, and one id with two texts."""
    more = [(None, rows[0][1], None, None, None, None)] * 2 + [(1, "one text", None, None, None, None), (1, rows[0][1], None, None, None, None)]
    return spark.createDataFrame(rows + more, SCHEMA)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
