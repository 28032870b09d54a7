"""Small made-up tables for the corpus operators, with odd rows."""

from __future__ import annotations

import random

SYLLABLES = "ba de fi go ku la me ni po ru sa te vi xo zu".split()


def sentence(seed, words=40) -> str:
    """Invented words, the same for the same seed."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES, k=draw.randint(1, 3))) for _ in range(words))


def documents(spark, texts, first=0):
    """(doc_id, text) rows with the other columns of a corpus and names that operators use inside."""
    rows = [(first + i, t, "en", "made-up", len(t or ""), "x", 7, "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                                       "row string, score int, node string")


def odd_texts() -> list[str | None]:
    return [None, "", " \n\t ", "one", sentence(1), sentence(1), sentence(2, 30_000), "É é ß 中文  x\r\n", "a" * 50_000]
