"""Removing long strings that an earlier document already holds, by suffix sorting in shards.

Each string of ``length`` bytes has a signature: the smallest hash among the short grams in it. Equal
strings have equal signatures wherever they stand, and neighbouring strings mostly share theirs,
so a text falls into short stretches of one signature each.

1. Signatures are counted in slices of their range, which gives a bit map of fixed size with the
   signatures that occur more than once.
2. Stretches whose signature is marked there are sent to the shard of that signature. A wrong mark
   only adds work.
3. Each shard sorts the suffixes of its distinct stretches. Where neighbours share ``length`` bytes,
   all documents but the first one lose theirs. Copies of a stretch are only places, kept on disk.
4. The places to remove are gathered by document and cut from its text.
"""

from __future__ import annotations

import itertools
import tempfile
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.llm.arrow import add_columns, carry, named, prepare, restore, without
from ferry.llm.suffixes import QUEUE_BYTES, descending_suffixes

GRAM_DOUBLINGS = 4
GRAM = 1 << GRAM_DOUBLINGS
BLOCK = 1 << 18
#: Strings of a stretch at most, so that long runs of one signature stay apart.
STRETCH = 4096
SLICES = 256
SEEN_BITS = 26
MARK_BITS = 20
#: Stretches sent to a shard: how many, where they stand, and their texts, both compressed.
PIECE = "shard int, n int, places binary, text binary"


def pack(data: bytes) -> bytes:
    return pa.compress(data, "zstd", asbytes=True)


def unpack(data: bytes, size: int) -> bytes:
    return pa.decompress(data, size, "zstd", asbytes=True)


def string_signatures(data: np.ndarray, length: int) -> np.ndarray:
    """The signature of the string of ``length`` bytes at each place where one starts."""
    with np.errstate(over="ignore"):
        hashes = np.random.default_rng(11).integers(0, 1 << 63, 256, dtype=np.uint64)[data]
        factor = np.uint64(0x9E3779B97F4A7C15)
        for i in range(GRAM_DOUBLINGS):
            n = 1 << i
            hashes = hashes[:-n] * factor + hashes[n:]
            factor *= factor
        hashes ^= hashes >> np.uint64(32)
        hashes *= np.uint64(0xD6E8FEB86659FD93)
        width, covered = length - GRAM + 1, 1
        while covered < width:
            step = min(covered, width - covered)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            covered += step
    return hashes


def stretches(data: np.ndarray, ends: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Blocks of (text number, start, strings, signature): the stretches of one signature.

    ``data`` holds texts one after another and ``ends`` where each one ends.
    """
    starts = np.concatenate([[0], ends[:-1]])
    for a in range(0, len(data) - length + 1, BLOCK):
        part = data[a:a + BLOCK + length - 1]
        signature = string_signatures(part, length)
        near = slice(np.searchsorted(ends, a, "right"), np.searchsorted(starts, a + len(signature)))
        edges = np.concatenate([starts[near], ends[near] - length + 1]) - a
        edges = edges[(edges > 0) & (edges < len(signature))]
        breaks = np.unique(np.concatenate([
            np.arange(0, len(signature), STRETCH), edges, np.flatnonzero(signature[1:] != signature[:-1]) + 1]))
        counts = np.diff(breaks, append=len(signature))
        text = np.searchsorted(ends, breaks + a, "right")
        whole = ends[text] - (breaks + a) >= length
        with np.errstate(over="ignore"):
            mixed = signature[breaks] * np.uint64(0xC2B2AE3D27D4EB4F)
        mixed ^= mixed >> np.uint64(29)
        yield text[whole], breaks[whole] + a, counts[whole], mixed[whole] * np.uint64(0x165667B19E3779F9)


def batch_texts(batch: pa.RecordBatch, text: str) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The texts of a batch as bytes, all of them joined, and where each one ends."""
    texts = [(t or "").encode("utf-8", "replace") for t in batch.column(text).to_pylist()]
    return texts, np.frombuffer(b"".join(texts), np.uint8), np.cumsum([len(t) for t in texts], dtype=np.int64)


def repeated_signatures(docs: DataFrame, text: str, length: int) -> np.ndarray:
    """Bit map, as bytes, of the signatures that occur more than once among all texts."""
    def collect(batches):
        for batch in batches:
            _, data, ends = batch_texts(batch, text)
            found = [s for *_, s in stretches(data, ends, length)]
            values, times = np.unique(np.concatenate(found) >> np.uint64(64 - 8 - SEEN_BITS), return_counts=True) \
                if found else (np.array([], np.uint64), np.array([], int))
            slices, seen = [], []
            for part in (values, values[times > 1]):
                edges = np.searchsorted(part, np.arange(SLICES + 1, dtype=np.uint64) << np.uint64(SEEN_BITS))
                low = (part & np.uint64((1 << SEEN_BITS) - 1)).astype(np.uint32)
                for i in np.flatnonzero(np.diff(edges)).tolist():
                    slices.append(i)
                    seen.append(low[edges[i]:edges[i + 1]].tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(slices, pa.int32()), pa.array(seen, pa.binary())], names=["slice", "seen"])

    def mark(batches):
        current, seen, marks = None, np.zeros(1 << SEEN_BITS, bool), None
        for batch in batches:
            for number, values in zip(batch.column("slice").to_pylist(), batch.column("seen").to_pylist()):
                if number != current:
                    if current is not None:
                        yield marked(current, marks)
                        seen[:] = False
                    current, marks = number, np.zeros(1 << MARK_BITS, bool)
                at = np.frombuffer(values, np.uint32)
                marks[at[seen[at]] >> (SEEN_BITS - MARK_BITS)] = True
                seen[at] = True
        if current is not None:
            yield marked(current, marks)

    def marked(number, marks):
        return pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([np.packbits(marks).tobytes()])], names=["slice", "marks"])

    sent = docs.select(text).mapInArrow(collect, "slice int, seen binary")
    counted = sent.repartition("slice").sortWithinPartitions("slice").mapInArrow(mark, "slice int, marks binary")
    whole = np.zeros((SLICES, (1 << MARK_BITS) // 8), np.uint8)
    for row in counted.toLocalIterator():
        whole[row["slice"]] = np.frombuffer(row["marks"], np.uint8)
    return whole.reshape(-1)


def cut_pieces(docs: DataFrame, key: str, text: str, length: int, shards: int) -> DataFrame:
    """The stretches with a repeated signature, packed by shard."""
    shared = docs.sparkSession.sparkContext.broadcast(repeated_signatures(docs, text, length))

    def cut(batches):
        marks = shared.value
        for batch in batches:
            texts, data, ends = batch_texts(batch, text)
            whole = data.tobytes()
            ids = batch.column(key).to_numpy(zero_copy_only=False).astype(np.int64)
            sums = batch.column("checksum").to_numpy().astype(np.int64)
            begins = ends - np.array([len(t) for t in texts], np.int64)
            found = []
            for number, start, count, signature in stretches(data, ends, length):
                at = signature >> np.uint64(64 - 8 - MARK_BITS)
                hit = marks[at >> np.uint64(3)] >> (np.uint8(7) - (at & np.uint64(7)).astype(np.uint8)) & 1 == 1
                shard = (signature[hit] & np.uint64(0xFFFFFFFF)) % np.uint64(shards)
                found.append((shard.astype(np.int64), number[hit], start[hit], count[hit]))
            shard, number, start, count = map(np.concatenate, zip(*found)) if found else [np.array([], np.int64)] * 4
            order = np.argsort(shard, kind="stable")
            edges = np.flatnonzero(np.diff(shard[order], prepend=-1, append=-1)).tolist() if len(order) else []
            rows = []
            for a, b in zip(edges, edges[1:]):
                own = order[a:b]
                places = zip(start[own].tolist(), (start[own] + count[own] + length - 1).tolist())
                meta = np.stack([ids[number[own]], sums[number[own]], start[own] - begins[number[own]], count[own]])
                rows.append((int(shard[own[0]]), b - a, pack(meta.tobytes()),
                             pack(b"".join([whole[x:y] for x, y in places]))))
            kinds = [pa.int32(), pa.int32(), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)],
                                             names=["shard", "n", "places", "text"])

    known = docs.filter(named(key).isNotNull()).select(key, text, F.crc32(F.coalesce(named(text), F.lit(""))).alias("checksum"))
    return known.mapInArrow(cut, PIECE)


class Places:
    """Where the stretches of a shard stand: (document, checksum, start, strings, number of the text) by blocks.

    Beyond ``memory`` bytes the blocks lie on disk.
    """

    def __init__(self, memory: int):
        self.file, self.waiting, self.held = tempfile.SpooledTemporaryFile(memory), [], 0

    def put(self, places: np.ndarray) -> None:
        self.waiting.append(places)
        self.held += places.shape[1]
        if self.held >= BLOCK:
            self.flush()

    def flush(self) -> None:
        if self.held:
            block = np.concatenate(self.waiting, axis=1)
            self.file.write(np.int64(block.shape[1]).tobytes() + block.tobytes())
            self.waiting, self.held = [], 0

    def blocks(self) -> Iterator[np.ndarray]:
        self.flush()
        self.file.seek(0)
        while size := self.file.read(8):
            n = int(np.frombuffer(size, np.int64)[0])
            yield np.frombuffer(self.file.read(40 * n), np.int64).reshape(5, n)


def earliest_documents(known: dict[bytes, int], first: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Segments (text number, start, strings, smallest document with these strings) of the texts in ``known``."""
    sizes = np.array([len(p) for p in known])
    padded = np.frombuffer(b"".join(known) + bytes(length), np.uint8)
    begins = np.cumsum(sizes) - sizes
    own = np.repeat(np.arange(len(known), dtype=np.int32), sizes)
    valid = np.arange(len(own)) - begins[own] <= sizes[own] - length
    strings = np.ndarray((len(own),), f"S{length}", padded, 0, (1,))
    earliest = np.full(len(own), np.iinfo(np.int64).max)
    left = np.array([], np.int64)
    for block in descending_suffixes(padded, length):
        block = np.concatenate([left, block[valid[block]]])
        if not len(block):
            continue
        values = strings[block]
        heads = np.concatenate([[0], np.flatnonzero(values[1:] != values[:-1]) + 1])
        smallest = np.minimum.reduceat(first[own[block]], heads)
        smallest = np.minimum(smallest, earliest[block[0]]) if len(heads) == 1 else smallest
        earliest[block] = np.repeat(smallest, np.diff(heads, append=len(block)))
        left = block[heads[-1]:]  # equal strings may follow in the next block

    at = np.flatnonzero(valid)
    heads = np.flatnonzero((np.diff(own[at], prepend=-1) != 0) | (np.diff(earliest[at], prepend=-1) != 0))
    begin = at[heads]
    return own[begin], begin - begins[own[begin]], np.diff(heads, append=len(at)), earliest[begin]


def removable(rows: Iterable[dict], length: int, memory: int = QUEUE_BYTES) -> Iterator[list[np.ndarray]]:
    """Blocks of (document, checksum, start, strings): the runs in one shard that an earlier document holds.

    Equal stretches are kept and sorted once, and the places of their copies overflow to disk. So memory
    follows the number of different stretches, however often a passage is repeated.
    """
    known: dict[bytes, int] = {}
    copies = Places(memory)
    for r in rows:
        places = np.frombuffer(unpack(r["places"], 32 * r["n"]), np.int64).reshape(4, -1)
        ends = np.cumsum(places[3] + length - 1).tolist()
        text = unpack(r["text"], ends[-1])
        number = [known.setdefault(text[a:b], len(known)) for a, b in zip([0, *ends], ends)]
        copies.put(np.vstack([places, np.array(number, np.int64)]))
    first = np.full(len(known), np.iinfo(np.int64).max)
    for docs, _, _, _, number in copies.blocks():
        np.minimum.at(first, number, docs)

    owner, offset, strings, earliest = earliest_documents(known, first, length)
    edges = np.searchsorted(owner, np.arange(len(known) + 1))
    for docs, sums, starts, _, number in copies.blocks():
        n = edges[number + 1] - edges[number]
        which = np.repeat(np.arange(len(number)), n)
        segment = np.arange(len(which)) + np.repeat(edges[number] - np.cumsum(n) + n, n)
        gone = earliest[segment] < docs[which]
        which, segment = which[gone], segment[gone]
        if len(which):
            heads = np.flatnonzero((np.diff(which, prepend=-1) != 0) | (np.diff(segment, prepend=-2) != 1))
            at = which[heads]
            yield [docs[at], sums[at], starts[at] + offset[segment[heads]], np.add.reduceat(strings[segment], heads)]


def removable_runs(pieces: DataFrame, length: int) -> DataFrame:
    """(doc, checksum, start, strings): the runs of strings to remove, shard by shard."""
    def search(batches):
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, shard in itertools.groupby(rows, lambda row: row["shard"]):
            for block in removable(shard, length):
                yield pa.RecordBatch.from_arrays(list(map(pa.array, block)), names=names)

    names = ["doc", "checksum", "start", "strings"]
    placed = pieces.repartition("shard").sortWithinPartitions("shard")
    return placed.mapInArrow(search, "doc long, checksum long, start long, strings long")


def remove_repeats(df: DataFrame, length: int = 50, key: str = "doc_id", text: str = "text",
                   as_text: bool = False) -> DataFrame:
    """Every row of ``df`` with the ``kept`` bytes of its text and the removed ``spans``.

    A byte of the UTF-8 text goes if a string of ``length`` bytes that covers it also starts in a document
    with a smaller ``key``, an integer; strings are judged on the texts as given. ``spans`` are the ``start``
    and ``end`` of each removed run in bytes. Null texts count as empty ones. Rows with a null key
    stay whole and do not count as earlier documents. With ``as_text``, ``kept`` is a string instead, without
    characters that were cut in part. Rows that repeat a key are one document, so
    they lose nothing to each other. Columns called ``kept`` and ``spans`` are replaced.
    """
    prepare(df)
    own = without(df, ["kept", "spans"])
    df = carry(own, [key, text])
    shards = 8 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = removable_runs(cut_pieces(df, key, text, length, shards), length)
    places = runs.groupBy("doc", "checksum").agg(F.array_sort(F.collect_list(F.struct("start", "strings"))).alias("places_"))
    checksum = F.crc32(F.coalesce(named(text), F.lit("")))
    marked = df.join(places, (named(key) == F.col("doc")) & (checksum == F.col("checksum")), "left").drop("doc", "checksum")

    def start():
        def step(batch):
            kept, spans = [], []
            for t, places in zip(batch.column(text).to_pylist(), batch.column("places_").to_pylist()):
                data, merged = (t or "").encode("utf-8", "replace"), []
                for place in places or ():
                    a, b = place["start"], place["start"] + place["strings"] + length - 1
                    if merged and a <= merged[-1]["end"]:
                        merged[-1]["end"] = max(b, merged[-1]["end"])
                    else:
                        merged.append({"start": a, "end": b})
                edges = [0, *(x for s in merged for x in (s["start"], s["end"])), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
                spans.append(merged)
            if as_text:
                kept = [k.decode("utf-8", "ignore") for k in kept]
            return [pa.array(kept, pa.string() if as_text else pa.binary()), pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))]
        return step

    schema = T.StructType.fromDDL(f"kept {'string' if as_text else 'binary'}, spans array<struct<start: bigint, end: bigint>>")
    return restore(add_columns(marked, start, schema.fields), own.columns, [key, text], schema.names)
