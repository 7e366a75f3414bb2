"""Small tables of documents with odd rows, made up for the tests."""

from __future__ import annotations

import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int, lines: int = 1) -> str:
    """Made-up text of random words."""
    draw = random.Random(seed)
    text = ["".join(draw.choice("abdeiklmnorstu") for _ in range(draw.randint(2, 8))) for _ in range(words)]
    step = max(1, words // lines)
    return "\n".join(" ".join(text[i : i + step]) for i in range(0, words, step))


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    plain = [prose(i, 60 + i, 1 + i % 7) for i in range(30)]
    words = plain[3].split(" ")
    near = [" ".join([*words[:k], "changed", *words[k + 1 :]]) for k in (5, 20)]
    passage = prose(99, 80, 8)
    shared = [prose(200 + i, 30, 3) + "\n" + passage + "\n" + prose(300 + i, 30, 3) for i in range(3)]
    odd = [None, "", " \n\t ", "word", "Word", "a b a b a b a b", "\n\na\n\n", "é ü 日本 😀", plain[0], plain[0], prose(7, 9000, 40)]
    return [*plain, *near, *shared, *odd]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts as documents, with nulls in every other column."""
    rows = [(i, t, None if i % 9 == 8 else "en", None if i % 5 == 4 else "web", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture(scope="session")
def clashing(docs):
    """The same with columns named like those that operators make, one null id
    and one repeated row."""
    from pyspark.sql import functions as F

    names = ("shard", "slot", "row", "id", "key", "hash", "leaks", "failures", "n_words", "score", "lang_pred", "token_ids", "removed_lines", "label")
    more = docs.where("doc_id = 1").unionByName(docs.where("doc_id = 2").withColumn("doc_id", F.lit(None).cast("long")))
    return docs.unionByName(more).withColumns({n: F.lit("taken") for n in names})
