"""Small invented documents and pages for the corpus tests."""

import random


def sentence(seed: int, n: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(n))


#: Nulls, an empty text, blanks only, one word, a very long text, a repeated row, a copy, and a null id.
ODD = [
    (1, sentence(1)),
    (2, None),
    (3, ""),
    (4, " \n\t "),
    (5, "word"),
    (6, sentence(6, 60_000)),
    (7, sentence(7)),
    (7, sentence(7)),
    (8, sentence(1)),
    (None, sentence(9)),
    (10, "x" * 5_000),
]


def documents(spark, rows=ODD, parts=3):
    """A table of (doc_id, text) with further columns, some of which have names that the operators use too."""
    wide = [(i, t, "en", "site", k) for k, (i, t) in enumerate(rows)]
    return spark.createDataFrame(wide, "doc_id bigint, text string, lang string, source string, score int").repartition(parts)
