"""Byte-level BPE encoding and decoding with reuse of chunks that documents share.

A rolling hash over the bytes cuts each text at places that depend on its content alone, so a
passage that occurs in several documents yields the same chunks in each. A chunk is encoded the
first time a Python worker meets it and taken from memory afterwards. Where two chunks meet, the
text from the last word boundary before the cut to the first one after it is encoded again; the
region grows over whole chunks until it has a word boundary on both sides, where no token can
reach across, so the joined tokens are exactly those of the undivided text.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np
import pyarrow as pa
import tiktoken
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ferry.llm.arrow import add_columns

#: How the byte-level pre-tokenizer splits a text into words.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A character that is surely no white space, then a space: words never reach across.
BOUNDARY = re.compile(rb"(?<=[!-~])(?= )|(?<=[\xc3][\x80-\xbf])(?= )")
HASH_WINDOW_DOUBLINGS = 5
CUT_BITS = 9
LEAST_CHUNK = 128
CACHE_BYTES = 96 << 20


def byte_letters() -> dict[str, int]:
    """The printable stand-in that vocabulary files use for each byte, and the byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def load_encoding(tokenizer_json: str) -> tiktoken.Encoding:
    """The encoding that a byte-level BPE ``tokenizer.json`` (given as text) describes."""
    spec = json.loads(tokenizer_json)
    added = {t["content"]: t["id"] for t in spec["added_tokens"]}
    if any(re.search(r"\s", t["content"]) or t["rstrip"] for t in spec["added_tokens"]):
        raise ValueError("added tokens that take in white space are not supported")
    letters = byte_letters()
    ranks = {bytes(letters[c] for c in word): i for word, i in spec["model"]["vocab"].items() if word not in added}
    return tiktoken.Encoding("byte-level", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=added)


class ChunkEncoder:
    """Encodes texts chunk by chunk, remembering chunks in bounded memory."""

    def __init__(self, encoding: tiktoken.Encoding, cache_bytes: int = CACHE_BYTES):
        self.encoding = encoding
        self.special = encoding.special_tokens_set
        self.kind = np.min_scalar_type(encoding.max_token_value)
        self.gear = np.random.default_rng(7).integers(0, 1 << 32, 256, dtype=np.uint32)
        self.half = cache_bytes // 2
        self.new, self.old, self.held = {}, {}, 0

    def tokens(self, data: bytes) -> np.ndarray:
        text = data.decode("utf-8", "replace")
        return np.array(self.encoding.encode(text, allowed_special=self.special, disallowed_special=()), self.kind)

    def cuts(self, data: bytes) -> list[int]:
        """Ends of the chunks: where the hash of the last 32 bytes has its low bits zero."""
        raw = np.frombuffer(data, np.uint8)
        h = self.gear[raw]
        for i in range(HASH_WINDOW_DOUBLINGS):
            n = 1 << i
            if len(h) > n:
                h[n:] += h[:-n] << np.uint32(n)
        places = np.flatnonzero((h >> np.uint32(32 - CUT_BITS)) == 0) + 1
        places = places[places < len(raw)]
        places = places[(raw[places] & 0xC0) != 0x80]  # never within a character
        ends, last = [], 0
        for p in places.tolist():
            if p - last >= LEAST_CHUNK:
                ends.append(p)
                last = p
        return [*ends, len(data)]

    def chunk(self, data: bytes) -> tuple[bytes, np.ndarray | None, bytes]:
        """Text before the first word boundary, tokens up to the last one, and text after it."""
        key = xxhash.xxh3_128_digest(data)
        found = self.new.get(key) or self.old.get(key)
        if found is None:
            first = BOUNDARY.search(data)
            if first is None:
                return data, None, b""
            a = first.start()
            b = data.rfind(b" ")
            while b > a and not BOUNDARY.match(data, b):
                b = data.rfind(b" ", 0, b)
            found = (data[:a], self.tokens(data[a:b]), data[b:])
            if self.held > self.half:
                self.old, self.new, self.held = self.new, {}, 0
            self.new[key] = found
            self.held += 400 + found[1].nbytes + a + len(data) - b
        return found

    def encode(self, text: str) -> np.ndarray:
        data = text.encode("utf-8", "replace")
        parts, open_text, start = [], [], 0
        for end in self.cuts(data) if len(data) > LEAST_CHUNK else [len(data)]:
            head, inner, tail = self.chunk(data[start:end])
            start = end
            open_text.append(head)
            if inner is not None:
                parts += [self.tokens(b"".join(open_text)), inner]
                open_text = [tail]
        parts.append(self.tokens(b"".join(open_text)))
        return np.concatenate(parts)


_encoders: dict[str, ChunkEncoder] = {}


def worker_encoder(tokenizer_json: str) -> ChunkEncoder:
    """The encoder of this Python worker, kept with its chunks for the tasks that follow."""
    key = xxhash.xxh3_128_hexdigest(tokenizer_json)
    if key not in _encoders:
        _encoders[key] = ChunkEncoder(load_encoding(tokenizer_json))
    return _encoders[key]


def read_tokenizer(path: str | None = None) -> str:
    """Text of a tokenizer file; by default ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def encode(df: DataFrame, tokenizer_json: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Every row of ``df`` with the token ids of its text.

    A null text counts as an empty one, which has no tokens. The tokenizer's special tokens are
    recognised in texts. Rows are independent, so repeated rows and ids are kept as they are.
    """
    shared = df.sparkSession.sparkContext.broadcast(tokenizer_json)

    def start():
        encoder = worker_encoder(shared.value)

        def step(batch):
            rows = [encoder.encode(t or "") for t in batch.column(text).to_pylist()]
            ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
            flat = np.concatenate(rows).astype(np.int32) if rows else np.array([], np.int32)
            return [pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))]

        return step

    return add_columns(df, start, [T.StructField(ids, T.ArrayType(T.IntegerType()))])


def decode(df: DataFrame, tokenizer_json: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Every row of ``df`` with the text that its token ids stand for; null ids give an empty text."""
    shared = df.sparkSession.sparkContext.broadcast(tokenizer_json)

    def start():
        encoding = worker_encoder(shared.value).encoding

        def step(batch):
            rows = batch.column(ids).to_pylist()
            return [pa.array([encoding.decode(r or [], errors="replace") for r in rows], pa.string())]

        return step

    return add_columns(df, start, [T.StructField(text, T.StringType())])
