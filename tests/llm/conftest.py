import random

import pytest

# Texts here are made up for the tests.
SYLLABLES = "ka lo mi ten ra su vel do ni par eth on qui bas".split()


@pytest.fixture
def words():
    """Makes ``n`` invented words, the same for equal seeds."""
    def make(n, seed=0):
        pick = random.Random(seed)
        return " ".join("".join(pick.choices(SYLLABLES, k=pick.randint(1, 3))) for _ in range(n))
    return make


@pytest.fixture
def documents(spark, words):
    """Odd documents: null, empty, blank, repeated and long texts, and columns that operators use themselves."""
    texts = [None, "", " \n ", "é", words(40, 1), words(40, 1), words(3000, 2), "日本語 \x00\x1e mixed\ttext", "a  b", words(5, 3)]
    rows = [(i, t, "en", "x", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, start string, key long").repartition(3)


@pytest.fixture
def nothing(documents):
    return documents.where("false")
