"""Small made-up texts for the corpus tests."""

import random

SYLLABLES = "ka lo mi ren tu sa vel dor pin gra est ul".split()


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words))


def odd_texts() -> list[str | None]:
    """Null, empty, blank, very long, repeated and non-ASCII texts."""
    rng = random.Random(5)
    long = sentence(rng, 30_000)
    return [None, "", " \n\t", "a", "...", long, long, "1" * 50_000, "x" * 50_000, "ÄÖ ñandú 日本語 🙂", "a  b \n c",
            "same text here", "same text here", "\0 nul", "<|endoftext|> as text"]


def documents(spark, texts: list[str | None], clash: bool = True):
    """Rows (doc_id, text) with further columns named like ones the operators use inside."""
    rows = [(k, text, "a", 1.0, 7) for k, text in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, score double, row long")
    return frame if clash else frame.select("doc_id", "text")
