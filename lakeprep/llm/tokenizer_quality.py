"""Quality rules: what a public vocabulary makes of a text, and how much of it repeats.

Junk tokenises unlike prose: into few characters per token, into single bytes, or into
the same tokens over and over. Each rule has a band per script, because scripts differ
in how well a vocabulary covers them.
"""

from __future__ import annotations

import numpy as np
import pyspark.sql.functions as F
from pyspark.sql import DataFrame

from lakeprep.llm.byte_bpe import ByteBpe
from lakeprep.llm.texts import AS_IS, SPACED_WORDS, Texts, Words, byte_table, map_texts, mix, span_hashes

#: Script: least and most characters per token, largest share of single non-ASCII bytes among
#: the tokens, least token entropy in bits as a share of what a text of that many tokens (of
#: FULL_ENTROPY_TOKENS at most, since entropy hardly grows beyond) can have.
BANDS = {
    "latin": (1.7, 8.0, 0.20, 0.40),
    "greek": (0.8, 6.0, 0.50, 0.25),
    "cyrillic": (0.9, 7.0, 0.40, 0.25),
    "hebrew_arabic": (0.7, 6.0, 0.60, 0.25),
    "indic_thai": (0.3, 5.0, 0.90, 0.20),
    "cjk": (0.3, 4.0, 0.90, 0.20),
    "other": (0.2, 8.0, 1.00, 0.20),
}
FULL_ENTROPY_TOKENS = 1000
SCRIPTS = list(BANDS)
_SYMBOLS = byte_table(b"#*$%&|<>")
#: UTF-8 lead byte to script; bytes that begin no letter have none.
_SCRIPT_OF = np.full(256, len(SCRIPTS), np.uint8)
for _script, _bytes in {"latin": [*range(65, 91), *range(97, 123), *range(0xC3, 0xCE)], "greek": [0xCE, 0xCF],
                        "cyrillic": range(0xD0, 0xD5), "hebrew_arabic": range(0xD6, 0xDE), "indic_thai": [0xE0],
                        "cjk": range(0xE3, 0xEE), "other": [0xD5, 0xDE, 0xDF, 0xE1, 0xF0]}.items():
    _SCRIPT_OF[list(_bytes)] = SCRIPTS.index(_script)

_RESULT = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    script string, n_tokens long, byte_share double, entropy double"""


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    upto = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
    return upto[offsets[1:]] - upto[offsets[:-1]]


def _repeated_lines(texts: Texts) -> np.ndarray:
    """Per text, its lines with a word that equal an earlier line."""
    breaks = np.flatnonzero(texts.data == 10)
    starts = np.unique(np.concatenate((texts.offsets[:-1], breaks + 1)))
    starts = starts[starts < len(texts.data)]
    ends = np.minimum(np.append(starts[1:], len(texts.data)), len(texts.data))
    ends -= (texts.data[ends - 1] == 10) if len(ends) else 0
    inside = np.concatenate(([0], np.cumsum(SPACED_WORDS[texts.data])))
    has_word = inside[ends] > inside[starts]
    starts, ends = starts[has_word], ends[has_word]
    text = np.searchsorted(texts.offsets, starts, "right") - 1
    key = mix(span_hashes(texts.data, starts, ends) + text.astype(np.uint64))
    first = np.unique(key, return_index=True)[1]
    return np.bincount(text, minlength=len(texts)) - np.bincount(text[first], minlength=len(texts))


def _repeated_words(words: Words, n_texts: int, window: int = 8) -> np.ndarray:
    """Per text, the words inside windows that it holds twice or more."""
    keys, at = words.ngrams(window)
    inverse, count = np.unique(mix(keys + words.text[at].astype(np.uint64)), return_inverse=True, return_counts=True)[1:]
    at = at[count[inverse] > 1]
    inside = np.bincount(at, minlength=len(words) + 1) - np.bincount(at + window, minlength=len(words) + 1)[:len(words) + 1]
    return np.bincount(words.text[np.cumsum(inside)[:-1] > 0], minlength=n_texts)


def measure_texts(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``docs`` with counts of words and repeats and with its tokens' statistics.

    ``n_tokens``, ``byte_share`` (tokens that are a single non-ASCII byte) and
    ``entropy`` (bits) come from encoding each word after a space. A null or text
    without words has zeros and script "other".
    """
    bpe = ByteBpe(ranks)

    def measure(batch):
        texts = Texts(batch.column("text"))
        words, n = Words(texts, SPACED_WORDS, AS_IS), len(texts)
        # Each distinct word of the slice is encoded once.
        first, word = np.unique(words.hashes, return_index=True, return_inverse=True)[1:]
        spelled = [texts.data[a:b].tobytes().decode() for a, b in zip(words.starts[first], words.ends[first])]
        codes = [bpe.encoding.encode_to_numpy(" " + w) for w in spelled]
        length = np.array([len(c) for c in codes], np.int64)
        ids = np.concatenate([np.empty(0, np.uint32), *codes]).astype(np.int64)
        lone = np.array([len(b) == 1 and b[0] > 127 for b in map(bpe.encoding.decode_single_token_bytes,
                                                                np.unique(ids).tolist())], bool)
        is_byte = np.zeros(int(ids.max(initial=0)) + 1, bool)
        is_byte[np.unique(ids)] = lone
        start, count = (np.cumsum(length) - length)[word], length[word]
        token = ids[np.arange(count.sum()) + np.repeat(start - np.cumsum(count) + count, count)]
        text = np.repeat(words.text, count)
        n_tokens = np.bincount(text, minlength=n)
        pair = np.sort(text << 32 | token)
        new = np.flatnonzero(np.concatenate(([True], pair[1:] != pair[:-1]))[:len(pair)])
        times = np.diff(np.append(new, len(pair)))
        some = np.maximum(n_tokens, 1)
        entropy = np.log2(some) - np.bincount(pair[new] >> 32, times * np.log2(times), n) / some
        script = _SCRIPT_OF[texts.data]
        letters = np.stack([_per_text(script == s, texts.offsets) for s in range(len(SCRIPTS))])
        letters[-1] += 1 - np.minimum(letters.max(axis=0), 1)
        return {
            "n_words": words.per_text(),
            "word_chars": _per_text(SPACED_WORDS[texts.data] & (texts.data & 0xC0 != 0x80), texts.offsets),
            "n_symbols": _per_text(_SYMBOLS[texts.data], texts.offsets),
            "n_dup_lines": _repeated_lines(texts),
            "n_repeat_words": _repeated_words(words, n),
            "script": [SCRIPTS[s] for s in letters.argmax(axis=0)],
            "n_tokens": n_tokens,
            "byte_share": np.bincount(text, is_byte[token], n) / some,
            "entropy": np.maximum(entropy, 0),
        }

    return map_texts(docs, measure, _RESULT)


def judge_texts(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``measure_texts`` with ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 20 words, or over 30 % of the words in repeated windows.
    ``kept``: not ``base_failed``, and every token statistic inside its script's band.
    """
    band = F.create_map(*[x for s, b in BANDS.items() for x in (F.lit(s), F.array(*map(F.lit, b)))])[F.col("script")]
    chars = F.col("word_chars") / F.greatest("n_tokens", F.lit(1))
    possible = F.log2(F.least(F.greatest("n_tokens", F.lit(2)), F.lit(FULL_ENTROPY_TOKENS)))
    good = chars.between(band[0], band[1]) & (F.col("byte_share") <= band[2]) & (F.col("entropy") >= band[3] * possible)
    failed = (F.col("n_words") < 20) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 30)
    return measure_texts(docs, ranks).withColumn("base_failed", failed).withColumn("kept", ~failed & good)
