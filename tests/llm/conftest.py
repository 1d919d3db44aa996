import os

import pytest

#: Texts made up for the tests: blanks of all kinds, special strings, repeats, accents, no words.
ODD_TEXTS = [None, "", " ", "\n\n", "one", "a b c d", "a  b\tc\n\nd", "don't stop 's", "x <|endoftext|> y", "naïve café Straße.",
             "日本 語\n한국어", "é ́", "The The The The The The The The The The The The", "42 3.5 ½ ١٢", "a\xa0b\x1cc", "A" * 5000]


def prose(seed: int, n: int) -> str:
    """Made-up prose of ``n`` words, with a line break now and then."""
    import random

    r = random.Random(seed)
    words = ["".join(r.choice("abcdefgh") for _ in range(r.randint(1, 7))) for _ in range(n)]
    return " ".join(w + r.choice(["", "", "", ",", ".\n"]) for w in words).replace("\n ", "\n")


@pytest.fixture(scope="session")
def corpus(spark):
    """Odd texts, prose, copies and near copies, with columns whose names the operators use inside."""
    base = [prose(i, 30 + 17 * i) for i in range(40)]
    near = [t.replace(" ", " q ", 1) for t in base[20:30]]
    texts = ODD_TEXTS + base + base[:5] + [t.replace(" ", "  ") for t in base[5:8]] + near + [base[0] + " " + base[30]]
    rows = [(i, t, [None, "s1", "s2", "s3"][i % 4], "en" if i % 3 else None, 1, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, size int, id string").repartition(3)


@pytest.fixture(scope="session")
def texts(corpus):
    return {r.doc_id: r.text or "" for r in corpus.collect()}


@pytest.fixture(scope="session")
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]
