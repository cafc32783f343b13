"""Made-up documents for the tests, with the odd rows that real tables hold."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, key string, label int, length string, n string"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice(["an", "do", "ri", "mu", "te", "sol"]) for _ in range(rng.randint(1, 4))) for _ in range(n))


def documents(spark, extra: list[str] = ()):
    """Random texts, repeats, near copies, odd white space, a null id and null, empty, blank and long texts."""
    rng = random.Random(5)
    texts = [sentence(rng, rng.randint(1, 60)) + "\n" + sentence(rng, 30) for _ in range(25)]
    texts += [texts[0], texts[1] + " more", texts[2].upper(), None, "", "   ", " a  b \n\n c  d ", "x" * 3000]
    texts += ["Größe<|endoftext|>çà 字 ▁ it's 12,5!", sentence(rng, 3000), *extra]
    rows = [(i, t, "other", 1, "text", "n") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, texts[3], None, None, None, None), rows[4]], SCHEMA).repartition(3)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)
