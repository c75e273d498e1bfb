"""Small made-up tables for the tests."""

import random

WORDS = "river stone lantern garden window copper travel morning paper bridge candle forest winter signal harbor".split()


def sentence(seed: int, n: int) -> str:
    """``n`` made-up words that differ between seeds."""
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(n))


def documents(spark, texts, sources=None, extra=""):
    """A documents table from texts, ids counting from 0; ``extra`` names
    one more column."""
    rows = [(i, t, "en", sources[i] if sources else "a", len(t or ""), i) for i, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, spare int"
    df = spark.createDataFrame(rows, schema)
    return df.withColumnRenamed("spare", extra) if extra else df.drop("spare")
