"""Small corpora with odd rows. All texts, addresses and numbers here are made up."""

from __future__ import annotations

import pytest

from made_up import sentences

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words string, shard string, hit_spans int, bands int, row int"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls in every column, empty and long texts, copies, repeated rows and columns named like results."""
    base = sentences(1, 8)
    rows = [
        (1, base), (2, base), (3, base.replace("w", "w", 1) + " tail"), (4, None), (5, ""), (6, "  \n\t "),
        (7, sentences(2, 8)), (7, sentences(2, 8)), (None, sentences(3, 8)), (9, "one"), (10, "été à Noël 东京。"),
        (11, sentences(4, 4000)), (12, sentences(5, 3) + " " + base), (13, "!!! ???"), (14, "A a A a " * 40),
    ]
    return spark.createDataFrame(
        [(i, t, "en" if (i or 0) % 2 else None, None if i == 2 else "s", None if i == 3 else 5, "x", None, 1, None, 2)
         for i, t in rows], SCHEMA)
