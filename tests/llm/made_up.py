"""Made-up texts, and a plain splitter into words."""

from __future__ import annotations

import re

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


PARTS = ["land", "er", "stone", "ing", "wood", "field", "al", "water", "ton", "house"]


def sentences(seed: int, n: int) -> str:
    """Prose of n sentences that differs from that of any other seed."""
    def word(x: int) -> str:
        return "".join(PARTS[int(d)] for d in str(x % 9973))

    return " ".join(" ".join(word(seed * 7919 + i * 104729 + k * k * 31) for k in range(9)) + "." for i in range(n))
