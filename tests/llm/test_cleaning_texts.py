"""Operators that look at one document at a time, against plain Python versions."""

from __future__ import annotations

import base64
import os
import re

import numpy as np
import pytest
import tiktoken

import pyspark.sql.functions as F
from made_up import words_of

from lakeprep.llm import byte_bpe, decontaminate, fm_index, language_id, ngram_join, personal_data, sentence_spans, \
    tokenizer_quality

def _hits(text, items, window=10):
    words, hit, found = words_of(text), set(), set()
    for item, t in items:
        w = words_of(t)
        for s in range(max(1, len(w) - window + 1) if w else 0):
            part = w[s:s + window]
            for i in range(len(words) - len(part) + 1):
                if words[i:i + len(part)] == part:
                    hit.update(range(i, i + len(part)))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("block_bytes", [16 << 20, 60])
def test_benchmark_words(spark, odd_docs, monkeypatch, block_bytes):
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block_bytes)
    text = odd_docs.filter("doc_id = 1").first()["text"]
    items = [(1, " ".join(text.split()[5:25])), (20, "ONE"), (3, None), (4, ""), (5, "a A a"), (6, " ".join(text.split()[12:30])),
             (6, "Noël 东京")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = decontaminate.mark_benchmark_words(odd_docs, bench).select("doc_id", "n_words", "n_hit", "hit_items", "text").collect()
    assert len(got) == odd_docs.count()
    for r in got:
        assert (r["n_words"], r["n_hit"], r["hit_items"]) == _hits(r["text"], items), r["doc_id"]
    cut = decontaminate.cut_benchmark_words(odd_docs, bench)
    assert cut.columns == odd_docs.columns
    assert {r["doc_id"] for r in odd_docs.collect()} - {r["doc_id"] for r in cut.collect()} == {9, 14}
    assert decontaminate.mark_benchmark_words(odd_docs, bench.limit(0)).agg(F.sum("n_hit")).first()[0] == 0
    assert decontaminate.mark_benchmark_words(odd_docs.limit(0), bench).count() == 0


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(0)
    symbols = rng.integers(0, 4, 500)
    symbols[[0, -1]] = 0
    index = fm_index.FmIndex(symbols)
    for length in (1, 2, 5):
        phrases = rng.integers(1, 5, (60, length))
        low, high = index.search(phrases, np.full(60, length))
        for p, a, b in zip(phrases, low, high):
            want = [i for i in range(500 - length + 1) if (symbols[i:i + length] == p).all()]
            assert sorted(index.locate(np.arange(a, b)).tolist()) == want


def _ranks():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return byte_bpe.rank_file("byte_bpe_multi_50k.tiktoken")


def test_tokens_round_trip(odd_docs):
    ranks = _ranks()
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.PATTERN, special_tokens={}, mergeable_ranks={
        base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())})
    for r in byte_bpe.decode_tokens(byte_bpe.encode_texts(odd_docs, ranks), ranks).collect():
        assert np.frombuffer(r["token_ids"], "<u4").tolist() == plain.encode_ordinary(r["text"] or "")
        assert r["decoded"].decode() == (r["text"] or "")


@pytest.mark.parametrize("text", [
    "it's  one\n\n two " * 30, "a" * 300, " " * 300, "\t\tx  y's" * 40, "x" * 50 + " " * 70 + "y" * 90 + "\n" * 40, "日本語、テキスト。" * 30])
def test_stitched_chunks_encode_alike(text):
    bpe = byte_bpe.ByteBpe(_ranks())
    pieces = byte_bpe.pieces_of(text, 40, 12)
    assert "".join(pieces) == text
    assert [i for p in pieces for i in bpe.encoding.encode_ordinary(p)] == bpe.encoding.encode_ordinary(text)


def test_quality_counts(odd_docs):
    docs = odd_docs.unionByName(odd_docs.limit(1).withColumn("text", F.lit("a b\n\na b\n#$ c\na b \n a b\n\n")))
    for r in tokenizer_quality.judge_texts(docs, _ranks()).collect():
        text = r["text"] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        repeated = {i + k for i, w in enumerate(windows) if len(words) < 2000 and windows.count(w) > 1 for k in range(8)}
        lines = [x for x in text.split("\n") if x.strip(" \t\r\x0b\x0c")]
        assert r["n_words"] == len(words) and r["word_chars"] == sum(map(len, words))
        assert r["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text)) and r["n_dup_lines"] == len(lines) - len(set(lines))
        assert r["n_repeat_words"] == len(repeated)
        assert r["base_failed"] == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (r["kept"] and r["base_failed"])


def test_personal_data_spans():
    find = personal_data.Finder().spans
    # Made-up addresses and numbers.
    text = "Ü a.b+c@x.example.com, 10.0.0.1 999.1.1.1, 4111 1111 1111 1111, 4111111111111112, +1 (555) 010-0199 token = \"abcdef012345\""
    assert [(k, text[a:b]) for k, a, b in find(text)] == [
        ("email", "a.b+c@x.example.com"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (555) 010-0199"), ("secret", "abcdef012345")]
    assert find("") == [] and find("@ a@b @x.y + +1 5") == []
    assert find("a@b.c@d.e") == [("email", 0, 5)]
    assert find("1.2.3.4.5.6.7.8") == [("ip", 0, 7), ("ip", 8, 15)]
    assert find("1.1.1." + "0" * 5000) == [("ip", 0, 5006)] and find("1.1.1." + "9" * 5000 + " 1" * 9999)[:1] == []


def _base_spans(text):
    """The four basic kinds by regular expressions, as they are defined."""
    def digits(s):
        return [int(c) for c in s if c.isdigit()]

    def luhn(d):
        return sum(x if k % 2 == 0 else sum(divmod(2 * x, 10)) for k, x in enumerate(d[::-1])) % 10 == 0

    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 12 <= len(digits(s)) <= 19 and luhn(digits(s))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15)]
    found = [(m.start(), k, name, m.end()) for k, (name, pattern, holds) in enumerate(kinds)
             for m in re.finditer(pattern, text) if holds(m[0])]
    return [(name, a, b) for a, _, name, b in sorted(found)]


def test_basic_spans_equal_their_patterns():
    rng, finder = np.random.default_rng(3), personal_data.Finder()
    pieces = list("ab@.-+ ()%:/") + ["0", "1", "25", "255", "4111 1111 1111 1111", "1.2.3.4", "+1 555 010 0199", "x@y.z", "é", "\n", "token="]
    for _ in range(4000):
        text = "".join(pieces[k] for k in rng.integers(0, len(pieces), rng.integers(1, 25)))
        assert [s for s in finder.spans(text) if s[0] in ("email", "ip", "card", "phone")] == _base_spans(text), text


def test_web_addresses_with_personal_data():
    # Made-up addresses and log-in data.
    personal = ["ftp://ann:pw-1@files.example", "https://host.example/a_(b)?id=3&user=ann", "HTTP://host.example/~ann/",
                "postgres://ann:x@localhost:5432/db", "https://host.example/users/ann"]
    text = f"Ü see ({personal[0]}), <{personal[1]}>; 1{personal[2]} or \"{personal[3]}\". {personal[4]}。"
    spans = personal_data.Finder().spans(text)
    assert [text[a:b] for k, a, b in spans if k == "url"] == personal
    assert personal_data.mask(text, spans) == "Ü see (<URL>), <<URL>>; 1<URL> or \"<URL>\". <URL>。"
    assert personal_data.Finder().spans("https://host.example/page?id=a#top :// x:// ://ann@host http://@host") == []
    nested = "http://a.example/?to=http://ann:pw@b.example/"
    assert personal_data.Finder().spans(nested)[0] == ("url", 0, len(nested))


def test_masking_keeps_rows_and_columns(odd_docs):
    docs = odd_docs.withColumn("text", F.when(F.col("doc_id") == 9, "mail me@host.example.org now").otherwise(F.col("text")))
    got = personal_data.mask_personal_data(docs)
    assert got.columns == docs.columns and got.count() == docs.count()
    assert got.filter("doc_id = 9").first()["text"] == "mail <EMAIL> now"
    assert got.filter("doc_id = 4").first()["text"] is None


def test_stages_keep_columns_with_any_name(spark):
    text = " ".join(f"word{k}" for k in range(30))
    names = ["_id", "n_words", "kept", "hit_spans", "doc", "shingles", "_text_key", "run", "text_key"]
    docs = spark.createDataFrame([(1, text, *names), (2, text, *names), (3, text[:60], *names)],
                                 "doc_id long, text string, " + ", ".join(f"{c} string" for c in names))
    bench = spark.createDataFrame([(1, " ".join(text.split()[3:14]))], "item_id long, text string")
    for got in (decontaminate.cut_benchmark_words(docs, bench), personal_data.mask_personal_data(docs),
                ngram_join.drop_near_duplicates(docs), sentence_spans.cut_repeated_sentences(docs)):
        assert got.columns[:len(docs.columns)] == docs.columns
        assert all(r[c] == c for r in got.collect() for c in names)


def test_languages_held_out(spark):
    # Made-up words in the manner of two languages.
    parts = {"xx": ["tion", "the", "ing", "oun"], "yy": ["sch", "ßen", "ung", "ver"]}
    rows = [(i, " ".join(parts[x][(i * 7 + k * k) % 4] + parts[x][(i + k) % 4] for k in range(30)), x)
            for i in range(200) for x in parts]
    docs = spark.createDataFrame([*rows, (-1, None, "xx"), (-2, "12 34 💡", None), (-3, "", "yy")], "doc_id long, text string, lang string")
    filters = language_id.learn_languages(docs.filter("doc_id % 2 = 0"))
    got = language_id.predict_languages(docs, filters).collect()
    assert all(r["lang_pred"] == r["lang"] and 0 <= r["score"] <= 1 for r in got if r["doc_id"] >= 0)
    assert {r["lang_pred"] for r in got if r["doc_id"] < 0} == {"und"}
    none = language_id.learn_languages(docs.limit(0))
    assert {r["lang_pred"] for r in language_id.predict_languages(docs, none).collect()} == {"und"}
