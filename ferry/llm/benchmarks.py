"""Finding benchmark items in documents by SimHash over windows of the items' size.

A passage can only resemble an item if they share a shingle, so only the surroundings of shared
shingles are looked at. There, every window with as many words as the item gets a fingerprint.
Fingerprints are cut into blocks, and an index holds each item under all values within one bit of
each of its blocks; a window within RADIUS bits of an item has a block with one differing bit at
most, so the index finds all of those. The similarity of the shingles then decides. It depends on
the two texts alone, not on what else the benchmark holds.
"""

from __future__ import annotations

import string
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from ferry.llm.arrow import add_columns, named

WIDTH = 5
BLOCKS = 10
RADIUS = 2 * BLOCKS - 1
WINDOWS = 1024
#: Bytes of items that one pass over the documents compares, at most.
ITEM_BYTES = 8 << 20
PLAIN = bytes.maketrans((string.punctuation + string.ascii_uppercase).encode(),
                        (" " * len(string.punctuation) + string.ascii_lowercase).encode())


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(PLAIN).split()


def shingles(words: list[bytes]) -> list[bytes]:
    return [b" ".join(words[i:i + WIDTH]) for i in range(len(words) - WIDTH + 1)]


class Items:
    """Benchmark items with the indexes that find passages like them."""

    def __init__(self, items: list[tuple[object, str]], similarity: float):
        self.similarity = similarity
        same = defaultdict(list)
        for key, text in items:
            same[tuple(words_of(text))].append(key)
        #: The items of each distinct text, and the first of them.
        self.copies = [keys for words, keys in same.items() if len(words) >= WIDTH]
        self.keys = [keys[0] for keys in self.copies]
        split = [list(words) for words in same if len(words) >= WIDTH]
        self.sizes = np.array([len(words) for words in split])
        self.bags = [Counter(shingles(words)) for words in split]
        self.words = {w for words in split for w in words}
        self.holders = defaultdict(list)
        for i, bag in enumerate(self.bags):
            for s in bag:
                self.holders[s].append(i)
        self.prints = np.array([self.fingerprints(shingles(words), [0], len(words))[0] for words in split], np.uint64)
        edges = [64 * i // BLOCKS for i in range(BLOCKS + 1)]
        self.blocks = [(np.uint64(a), np.uint64((1 << (b - a)) - 1)) for a, b in zip(edges, edges[1:])]
        self.index = [defaultdict(set) for _ in self.blocks]
        for i, value in enumerate(self.prints):
            for table, (shift, mask) in zip(self.index, self.blocks):
                own = int(value >> shift & mask)
                for near in (own, *(own ^ 1 << bit for bit in range(int(mask).bit_length()))):
                    table[near].add(i)

    def fingerprints(self, every: list[bytes], starts: list[int], size: int) -> np.ndarray:
        """Of the windows of ``size`` words from ``starts`` on, in a text with these shingles."""
        first, count = starts[0], size - WIDTH + 1
        part = every[first:starts[-1] + count]
        hashes = np.array([xxhash.xxh64_intdigest(s) for s in part], "<u8").view(np.uint8).reshape(-1, 8)
        votes = np.unpackbits(hashes, axis=1, bitorder="little") * 2.0 - 1
        sums = np.concatenate([np.zeros((1, 64)), np.cumsum(votes, axis=0)])
        at = np.array(starts) - first
        return np.packbits(sums[at + count] - sums[at] > 0, axis=1, bitorder="little").view("<u8")[:, 0]

    def alike(self, a: Counter, b: Counter) -> float:
        """Jaccard similarity of two bags of shingles."""
        both = sum(min(n, b[s]) for s, n in a.items() if s in b)
        return both / (a.total() + b.total() - both)

    def shared(self, words: list[bytes]) -> dict[int, set[int]]:
        """Starts of windows that share a shingle with an item of their size, by that size.

        A text with fewer words than the item is one window.
        """
        known = np.fromiter(map(self.words.__contains__, words), bool, len(words))
        for step in (1, 2, 1):
            known = known[:-step] & known[step:]
        starts = defaultdict(set)
        for i in np.flatnonzero(known).tolist():
            for item in self.holders.get(b" ".join(words[i:i + WIDTH]), ()):
                size = int(self.sizes[item])
                starts[size].update(range(max(0, i + WIDTH - size), min(i, max(0, len(words) - size)) + 1))
        return starts

    def search(self, text: str | None) -> list[dict]:
        """The items found in a text, each with its most similar window."""
        words = words_of(text)
        if len(words) < WIDTH:
            return []
        best = {}
        found = self.shared(words)
        every = shingles(words) if found else []
        for size, starts in found.items():
            ordered, length = sorted(starts), min(size, len(words))
            cuts = [i for i in range(1, len(ordered)) if ordered[i] - ordered[i - 1] > size or i % WINDOWS == 0]
            for a, b in zip([0, *cuts], [*cuts, len(ordered)]):
                group = ordered[a:b]
                for start, value in zip(group, self.fingerprints(every, group, length)):
                    near = set().union(*(t.get(int(value >> s & m), ()) for t, (s, m) in zip(self.index, self.blocks)))
                    near = [i for i in near if self.sizes[i] == size and int(value ^ self.prints[i]).bit_count() <= RADIUS]
                    bag = Counter(every[start:start + length - WIDTH + 1]) if near else None
                    for i in near:
                        alike = self.alike(bag, self.bags[i])
                        if alike >= self.similarity and alike > best.get(i, (0,))[0]:
                            best[i] = alike, start, length
        return [{"item_id": key, "similarity": s, "start": a, "words": n} for i, (s, a, n) in sorted(best.items()) for key in self.copies[i]]


def find_items(df: DataFrame, items: DataFrame, similarity: float = 0.8, text: str = "text") -> DataFrame:
    """Every row of ``df`` with ``leaks``: the benchmark items that its text holds.

    ``items`` has ``item_id`` and ``text``. Case of A-Z and ASCII punctuation do not count. Each leak has the item,
    the similarity of five-word shingles, and the first word and length of the best
    window. Items of fewer than five words are too short to tell and are ignored, as are null
    ones; null texts hold nothing. Items are sent to the executors in parts of ITEM_BYTES, with one
    step over the rows for each part.
    """
    items = items.select("item_id", "text").filter("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // ITEM_BYTES + 1
    leak = T.StructType([T.StructField("item_id", items.schema["item_id"].dataType), T.StructField("similarity", T.DoubleType()),
                         T.StructField("start", T.LongType()), T.StructField("words", T.LongType())])
    columns = [f"leaks_{i}_" for i in range(parts)]
    for i, column in enumerate(columns):
        own = items.filter(F.pmod(F.xxhash64("text"), F.lit(parts)) == i).orderBy("item_id", "text").collect()
        shared = df.sparkSession.sparkContext.broadcast([tuple(r) for r in own])
        df = add_columns(df, searcher(shared, similarity, text, leak), [T.StructField(column, T.ArrayType(leak))])
    return df.withColumn("leaks", F.concat(*map(named, columns))).drop(*columns)


def searcher(shared, similarity: float, text: str, leak: T.StructType):
    """What each task runs: build the indexes of the shared items, then search every text."""
    kind = to_arrow_type(T.ArrayType(leak))

    def start():
        known = Items(shared.value, similarity)
        return lambda batch: [pa.array([known.search(t) for t in batch.column(text).to_pylist()], kind)]

    return start
