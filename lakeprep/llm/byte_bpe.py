"""Byte-level BPE with a public rank file: whole texts to token ids and back.

A long text is pre-tokenised in overlapping chunks, each on its own. Two neighbouring
chunks are stitched at the first place in their overlap where both start a pre-token;
from there on they agree. The pieces between the stitches are then encoded.
"""

from __future__ import annotations

import base64
import os

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame

from lakeprep.llm.texts import map_texts

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK, OVERLAP = 1 << 16, 1 << 10


def rank_file(name: str, folder: str | None = None) -> bytes:
    """The contents of a rank file, read where the job is started and sent to its tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


class ByteBpe:
    """A rank file's encoder, which each Python process builds when it first needs it."""

    def __init__(self, ranks: bytes):
        self.ranks, self._encoding = ranks, None

    def __reduce__(self):
        return ByteBpe, (self.ranks,)

    @property
    def encoding(self) -> tiktoken.Encoding:
        if self._encoding is None:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, self.ranks.splitlines())}
            self._encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        return self._encoding

    def encode(self, text: str) -> np.ndarray:
        pieces = [self.encoding.encode_to_numpy(p) for p in pieces_of(text)]
        return pieces[0] if len(pieces) == 1 else np.concatenate([np.empty(0, np.uint32), *pieces])


def _starts(text: str, a: int, b: int) -> list[int]:
    """Where pre-tokens start if text[a:b] stood alone."""
    return [a + m.start() for m in regex.finditer(PATTERN, text[a:b])]


def pieces_of(text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> list[str]:
    """Parts of a text that can be encoded one by one: each starts a pre-token and follows no white space."""
    if len(text) <= chunk + overlap:
        return [text]
    begins = range(0, len(text), chunk)
    chunks = [_starts(text, a, a + chunk + overlap) for a in begins]
    cuts, known = [0], chunks[0]
    for a, own in zip(begins[1:], chunks[1:]):
        both = set(own)
        cut = next((p for p in known if p >= a and p in both and not text[p - 1].isspace()), None)
        if cut is None:  # a pre-token longer than the overlap: go on from where the chunk before is sure
            known = _starts(text, cuts[-1], a + chunk + overlap)
        else:
            cuts.append(cut)
            known = [p for p in own if p >= cut]
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]


def encode_texts(docs: DataFrame, ranks: bytes, decode: bool = False) -> DataFrame:
    """``docs`` with ``token_ids``: the ids of ``text`` as little-endian unsigned 32-bit integers.

    With ``decode``, the same pass also adds ``decoded``, the bytes that the ids stand for.
    Special tokens are not recognised; their strings are ordinary text. A null or empty
    text has no ids, and an empty table gives no rows.
    """
    bpe = ByteBpe(ranks)

    def encode(batch):
        ids = [bpe.encode(t or "") for t in batch.column("text").to_pylist()]
        out = {"token_ids": pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary())}
        if decode:
            out["decoded"] = pa.array([bpe.encoding.decode_bytes(x.tolist()) for x in ids], pa.binary())
        return out

    return map_texts(docs, encode, "token_ids binary, decoded binary" if decode else "token_ids binary")


def decode_tokens(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``docs`` with ``decoded``: the bytes that its ``token_ids`` stand for, joined. Null ids give none."""
    bpe = ByteBpe(ranks)

    def decode(batch):
        ids = [np.frombuffer(x or b"", "<u4").tolist() for x in batch.column("token_ids").to_pylist()]
        return {"decoded": pa.array([bpe.encoding.decode_bytes(x) for x in ids], pa.binary())}

    return map_texts(docs, decode, "decoded binary", text="token_ids")
