"""Small made-up corpora shared by the tests of the text operators."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, line string, h1 long, size int"


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Invented rows: nulls, empty and long texts, repeated rows, shared passages, near copies, clashing names."""
    rng = random.Random(5)
    words = ["The", "of", "été", "größe", "Ocean", "river", "x", "ÄÖ", "12", "mañana", "日本語", "tree.", "STONE", "q-r"]
    shared = " ".join(rng.choice(words) for _ in range(70))
    texts: list[str | None] = [None, "", " ", "\n\n", "one", "one", "a b c", "　 ", shared, shared]
    line = "  All Rights Reserved by the Author \t"
    for i in range(60):
        body = " ".join(rng.choice(words) for _ in range(rng.randint(1, 120)))
        if i % 4 == 0:
            body = f"{body}\n{line if i % 8 else line.upper()}\n{body[:30]}"
        if i % 5 == 0:
            body = f"{body} {shared} {body}"
        texts.append(body)
    texts.append(" ".join(rng.choice(words) for _ in range(30_000)))
    texts.append(texts[-1].replace("STONE", "stone") + " end")
    texts.append("word " * 500)
    rows = [
        (i * 3, text, None if i % 7 == 0 else "en", None if i % 9 == 0 else f"s{i % 4}", None, "clash", 1, 2)
        for i, text in enumerate(texts)
    ]
    return rows


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def broken_docs(spark, odd_rows):
    """The same rows with repeated rows and missing ids."""
    rows = odd_rows + odd_rows[5:12] + [(None, "no id at all", None, None, None, None, None, None)] * 2
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
