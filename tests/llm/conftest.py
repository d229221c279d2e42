import pytest

PROSE = "the quick brown fox jumps over the lazy dog while seven wizards brew quiet potions, near an old stone bridge."
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, cell long, `_text` string, part int"


def rows(texts):
    """Documents with ids from 0 and columns whose names an operator may use itself."""
    return [(i, t, "en", "s", None if t is None else len(t), i, "x", 1) for i, t in enumerate(texts)]


@pytest.fixture(scope="session")
def make(spark):
    return lambda texts: spark.createDataFrame(rows(texts), SCHEMA)


@pytest.fixture(scope="session")
def odd(spark):
    """NULLs in every column, empty and blank texts, a long one and repeated rows."""
    odd = [*rows([PROSE, None, "", " \n\t", "a", PROSE + "\n" + PROSE, "Ünï çödé 漢字 😀 " * 9, "word " * 30_000]), (None,) * 8, (None, PROSE, *[None] * 6)]
    return spark.createDataFrame(odd + odd[:2], SCHEMA)
