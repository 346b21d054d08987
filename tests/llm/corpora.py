"""Small corpora that the tests make up, with odd rows among them."""

from __future__ import annotations

import random

import duckdb

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(rng: random.Random, words: int, letters: str = "abcdefgh") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(words))


def edited(rng: random.Random, text: str, changes: int) -> str:
    """The text with some words replaced."""
    words = text.split(" ")
    for at in rng.sample(range(len(words)), changes):
        words[at] = "zz" + str(rng.randrange(1000))
    return " ".join(words)


def rows(texts):
    return [(i, t, "en", "made-up", None if t is None else len(t)) for i, t in enumerate(texts)]


# Null, empty, blank, without letters, non-ASCII white space, and a repeated text.
ODD_TEXTS = [None, "", " \n\t", "12 34", "a b  c", "One two.", "One two.", "É", "x" * 5000]


def assert_matches_sql(found, sql: str, documents) -> None:
    """Compare a DataFrame with reference SQL over the rows of ``documents``."""
    connection = duckdb.connect()
    connection.register("documents", documents.toArrow())
    connection.register("found", found.toArrow())
    columns = ", ".join(connection.sql(sql).columns)
    for a, b in ((f"FROM ({sql})", "FROM found"), ("FROM found", f"FROM ({sql})")):
        assert connection.execute(f"SELECT {columns} {a} EXCEPT ALL SELECT {columns} {b} LIMIT 3").fetchall() == []
