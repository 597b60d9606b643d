"""Small corpora for the tests. All texts here are synthetic."""

from __future__ import annotations

import random
import re
import string

from tests.builders import make_df

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "\n\n",
    "one",
    "Two WORDS",
    "ÉTÉ été İstanbul ß 𝄞𝄞 市場 no break\x85here\x00nul",
    "echo " * 70,
]


def documents(spark, rows):
    """Build a documents DataFrame from (id, text) pairs or plain texts, which are numbered from 0."""
    pairs = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return make_df(spark, pairs, "doc_id long, text string")


def make_edge_case_rows(texts):
    """Return rows for the edge-case and given texts, then a duplicate row, a duplicate id and two rows with null ids."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, *texts], start=-3))
    return [
        *rows,
        rows[-1],
        (rows[-2][0], rows[-3][1]),
        (None, rows[-4][1]),
        (None, None),
    ]


def random_text(rng: random.Random, n_words: int, vocabulary: int = 5000) -> str:
    """Generate a text of random, synthetic lower-case words."""
    word_ids = (rng.randrange(vocabulary) for _ in range(n_words))
    return " ".join(
        "".join("bakodelimu"[int(digit)] for digit in str(word_id))
        for word_id in word_ids
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def assert_same_rows(actual, expected):
    """Assert that collected rows equal the expected tuples, ignoring order."""
    assert sorted(map(tuple, actual), key=repr) == sorted(
        map(tuple, expected), key=repr
    )


def expand_spans(spans):
    return [position for start, end in spans for position in range(start, end)]
