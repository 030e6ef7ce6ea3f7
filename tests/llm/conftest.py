import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, part string, key string"


def _rows():
    """Made-up documents: copies, near copies, shared passages, repeats, odd white space, nulls."""
    draw = random.Random(4)
    word = lambda: "".join(draw.choice("abcdeéß") for _ in range(draw.randint(1, 6)))
    prose = lambda n: [word() for _ in range(n)]
    shared, texts = prose(60), []
    for i in range(60):
        words = prose(draw.randint(0, 120))
        if i % 4 == 0:
            words[5:5] = shared[:draw.randint(15, 60)]
        texts.append(draw.choice([" ", " ", "\n", " \t "]).join(words))
    texts += [texts[3], texts[3].upper(), texts[8] + " end", "", " \n ", "a", "so " * 300, "same line\nsame line\nsame line", "x" * 5000, None, None]
    draw.shuffle(texts)
    return [(3 * i, t, "xx", ["b", "a", None][i % 3], None if t is None else len(t), "p", "k") for i, t in enumerate(texts)]


@pytest.fixture(scope="session")
def rows():
    return _rows()


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def odd_docs(spark, rows):
    """The documents with repeated rows and rows of null id."""
    return spark.createDataFrame(rows + rows[:5] + [(None, *r[1:]) for r in rows[:3]], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
