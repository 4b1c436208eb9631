"""Phrases whose words belong together, found by best-first branch and bound.

A phrase scores ``1000 * a * n / (l * r)``: its own count ``a`` against those of its two parts ``l`` and ``r``
at the weakest cut, among ``n`` words. Longer phrases grow from shorter ones. No phrase is more
frequent than a part of it, so one that begins or ends with a word seen ``f`` times scores ``1000 * n / f`` at
most. That bound orders the search:

1. Words are counted. The rarest frequent ones promise the highest scores.
2. Phrases that begin or end with one of those are counted: pairs first, then longer ones made of
   frequent pairs.
3. The last score that would be returned, ties included, rules out every word whose bound lies below
   it. The phrases of the words that are left are counted in the same way, which settles the result.

Tasks learn which words and pairs are frequent from tables of limited size, indexed by hash. Two
entries that share a place only make tasks count phrases that are dropped later.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ferry.llm.arrow import named, prepare, stored
from ferry.llm.words import byte_table, split_words

LONGEST = 5
#: Words are separated by spaces and tabs, pieces by punctuation marks and line ends.
SEPARATORS = byte_table(b" \t", b".,;:!?\n\x0b\x0c\r")
#: Words looked at together, so that memory does not grow with the length of a text.
BLOCK = 1 << 20
#: Words that the first search opens, as a multiple of the phrases asked for.
FIRST_WORDS = 4
#: Level of a language whose words are all open.
ALL = 64
#: Bits of a table's index at least and at most, and those within one slice of it.
FEWEST_BITS, MOST_BITS, SLICE_BITS = 16, 26, 14
#: Languages up to which their levels are sent to all tasks.
MOST_LANGUAGES = 100_000
#: Kinds of words: too rare for any phrase, frequent, with phrases to be counted now, or counted before.
RARE, CLOSED, OPEN, DONE = range(4)
NEIGHBOURS = ("left_low", "left_high", "right_low", "right_high")
COUNTED = "lang string, phrase string, n long, " + ", ".join(f"{c} long" for c in NEIGHBOURS)
MIX = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(lang: str, words: list[bytes]) -> np.ndarray:
    """A 64-bit hash, never 0, of each word of a language."""
    prefix = f"{lang} ".encode()
    return np.array([xxhash.xxh64_intdigest(prefix + w) | 1 for w in words], np.uint64)


def pair_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hashes of word pairs from those of their words."""
    with np.errstate(over="ignore"):
        mixed = (first ^ (first >> np.uint64(29))) * MIX + second
        mixed ^= mixed >> np.uint64(32)
        return mixed * MIX


def by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, pa.Array, np.ndarray]]:
    """For each batch and language: the row's other columns, its words and their pieces."""
    for batch in batches:
        langs = batch.column("lang").dictionary_encode()
        codes = langs.indices.to_numpy(zero_copy_only=False)
        for code, lang in enumerate(langs.dictionary.to_pylist()):
            rows = pa.array(np.flatnonzero(codes == code))
            texts = batch.column("text").take(rows).cast(pa.binary()).to_pylist()
            first = {name: batch.column(name)[rows[0].as_py()].as_py() for name in batch.schema.names if name != "text"}
            yield first | {"lang": lang}, *split_words(texts, SEPARATORS)


def count_words(docs: DataFrame) -> DataFrame:
    """(lang, phrase, n): how often each word of a language occurs."""
    def count(batches):
        for row, words, _ in by_language(batches):
            counts = words.value_counts()
            found = counts.field("values").cast(pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([pa.array([row["lang"]] * len(counts), pa.string()), found, counts.field("counts")],
                                             names=["lang", "phrase", "n"])

    return docs.mapInArrow(count, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def hash_table(phrases: DataFrame) -> np.ndarray:
    """The smallest ``level`` at each place of a table in which ``phrases`` of one or two words are looked up.

    Places without an entry hold 0. The table has 16 places for each entry, within fixed limits.
    """
    width = min(MOST_BITS, max(FEWEST_BITS, (16 * phrases.count()).bit_length()))

    def place(batches):
        for batch in batches:
            for lang in pc.unique(batch.column("lang")).to_pylist():
                own = batch.filter(pc.equal(batch.column("lang"), lang))
                parts = [p.encode().split(b" ") for p in own.column("phrase").to_pylist()]
                hashes = [word_hashes(lang, [p[i] for p in parts]) for i in range(len(parts[0]))]
                at = ((hashes[0] if len(hashes) == 1 else pair_hashes(*hashes)) >> np.uint64(64 - width)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(at >> SLICE_BITS), pa.array(at & (1 << SLICE_BITS) - 1), own.column("level")],
                                                 names=["slice", "place", "level"])

    def fill(rows: pa.Table) -> pa.Table:
        values = np.full(1 << SLICE_BITS, 255, np.uint8)
        np.minimum.at(values, rows["place"].to_numpy(), rows["level"].to_numpy().astype(np.uint8))
        values[values == 255] = 0
        return pa.table({"slice": rows["slice"][:1], "levels": pa.array([values.tobytes()], pa.binary())})

    placed = phrases.select("lang", "phrase", "level").mapInArrow(place, "slice long, place long, level int")
    whole = np.zeros(1 << width, np.uint8)
    for row in placed.groupBy("slice").applyInArrow(fill, "slice long, levels binary").toLocalIterator():
        start = row["slice"] << SLICE_BITS
        whole[start:start + (1 << SLICE_BITS)] = np.frombuffer(row["levels"], np.uint8)
    return whole


def look_up(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return table[(hashes >> np.uint64(65 - len(table).bit_length())).astype(np.int64)]


def grouped(code: np.ndarray, extremes: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """First place and number of each value of ``code``, with least and greatest of each extreme."""
    order = np.argsort(code, kind="stable")
    heads = np.flatnonzero(np.diff(code[order], prepend=-1))
    sizes = np.diff(heads, append=len(order))
    bounds = [f.reduceat(e[order], heads) for e in extremes for f in (np.minimum, np.maximum)]
    return order[heads], sizes, bounds


def phrases_in(words: pa.Array, pieces: np.ndarray, hashes: np.ndarray, codes: np.ndarray, kinds: np.ndarray,
               pairs: np.ndarray | None, lengths: range) -> Iterator[list[pa.Array]]:
    """The wanted phrases of the given lengths, with their counts and neighbours, block by block.

    Each word has a 64-bit hash, a code of its own and a kind: RARE, CLOSED, OPEN or DONE. A phrase is wanted if its
    first or last word is OPEN and neither is DONE. Words of longer phrases form frequent ``pairs``, as far as known.
    """
    for start in range(0, len(words), BLOCK):
        near = slice(max(start - 1, 0), start + BLOCK + LONGEST)
        piece, code, kind, word = pieces[near], codes[near].astype(np.int64), kinds[near], hashes[near]
        same = piece[1:] == piece[:-1]
        follows = np.append(np.where(same, word[1:], 0), 0).view(np.int64)
        precedes = np.append(0, np.where(same, word[:-1], 0)).view(np.int64)
        linked = same & (kind[1:] > RARE) & (kind[:-1] > RARE)
        if pairs is not None:
            counted = np.flatnonzero(linked & (np.maximum(kind[1:], kind[:-1]) > CLOSED))
            linked[counted] = look_up(pairs, pair_hashes(word[counted], word[counted + 1])) > 0
        at = np.arange(start, min(start + BLOCK, len(words))) - near.start
        number, width = code[at], int(code.max()) + 1
        for length in range(2, lengths.stop):
            whole = at + length - 1 < len(piece)
            at, number = at[whole], number[whole]
            whole = linked[at + length - 2]
            at = at[whole]
            last = at + length - 1
            number = number[whole] * width + code[last]
            wanted = np.flatnonzero(np.maximum(kind[at], kind[last]) == OPEN) if length in lengths else []
            if len(wanted):
                own = at[wanted]
                first, counts, bounds = grouped(number[wanted], [precedes[own], follows[last[wanted]]])
                spelled = [words.take(pa.array(near.start + own[first] + i)) for i in range(length)]
                phrase = pc.binary_join_element_wise(*spelled, pa.scalar(b" ", pa.large_binary()))
                yield [phrase.cast(pa.large_string()).cast(pa.string()), pa.array(counts, pa.int64()), *map(pa.array, bounds)]
            if length + 1 < lengths.stop:  # small numbers again, to put the next word beside them
                number = np.unique(number, return_inverse=True)[1]


def count_phrases(docs: DataFrame, lengths: range, levels: np.ndarray, pairs: np.ndarray | None, least: int) -> DataFrame:
    """Phrases of ``lengths`` words that occur ``least`` times, with the lowest and highest hash of their neighbours.

    In each document, words of a level above ``done`` and up to ``upto`` are open; phrases at whose ends stand
    words of lower levels were counted before. A neighbour is 0 where a piece begins or ends.
    """
    shared = docs.sparkSession.sparkContext.broadcast((levels, pairs))

    def count(batches):
        levels, pairs = shared.value
        for row, words, pieces in by_language(batches):
            if not len(words):
                continue
            spelled = words.dictionary_encode()
            codes = spelled.indices.to_numpy()
            hashes = word_hashes(row["lang"], spelled.dictionary.to_pylist())
            level = look_up(levels, hashes)
            kinds = np.select([level == 0, level <= row["done"], level <= row["upto"]], [RARE, DONE, OPEN], CLOSED)
            for columns in phrases_in(words, pieces, hashes[codes], codes, kinds[codes], pairs, lengths):
                yield pa.RecordBatch.from_arrays([pa.array([row["lang"]] * len(columns[0]), pa.string()), *columns],
                                                 names=["lang", "phrase", "n", *NEIGHBOURS])

    widest = [(F.min if c.endswith("low") else F.max)(c).alias(c) for c in NEIGHBOURS]
    found = docs.mapInArrow(count, COUNTED).groupBy("lang", "phrase").agg(F.sum("n").alias("n"), *widest)
    return found.filter(F.col("n") >= least)


def highest_scoring(counts: DataFrame, totals: DataFrame, limit: int) -> DataFrame:
    """The first phrases of each language by score, count and spelling, with their ``rank``.

    ``counts`` holds words and phrases. Left out are phrases of which a part was not counted, and those that always
    stand in the same longer phrase.
    """
    words = F.split("phrase", " ")
    size = F.size("words")
    always = lambda side: (F.col(f"{side}_low") == F.col(f"{side}_high")) & (F.col(f"{side}_low") != 0)
    kept = counts.withColumn("words", words).filter((size > 1) & ((size == LONGEST) | ~(always("left") | always("right"))))
    cuts = kept.select("lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", size.alias("size"), "k", F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("first"),
                       F.array_join(F.slice("words", F.col("k") + 1, size), " ").alias("rest"))
    for part, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(name)), ["lang", part])
    exact = {c: f"CAST({c} AS DECIMAL(19, 0))" for c in ("a * 1000", "n", "l", "r")}
    score = F.expr("({a * 1000} * {n}) DIV ({l} * {r})".format_map(exact))
    cut = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.join(totals.select("lang", F.col("total").alias("n")), "lang").groupBy("lang", "phrase", "a", "n", "size")
    scored = scored.agg(cut, F.count(F.lit(1)).alias("cuts")).filter("cuts = size - 1")
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return scored.withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= limit).select(
        "lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def bits(number: Column) -> Column:
    """Binary digits of a whole number."""
    return F.length(F.bin(number))


def collocations(docs: DataFrame, limit: int = 2000, least: int = 100, text: str = "text", lang: str = "lang") -> DataFrame:
    """Each language's ``limit`` highest-scoring phrases of 2 to 5 words that occur ``least`` times.

    Returns ``lang``, ``rank``, ``phrase``, its count ``a``, the counts ``l`` and ``r`` of its parts at the weakest cut, the
    language's words ``n`` and the ``score``, rounded down. Equal scores are ordered by count, then by spelling.
    Phrases that only occur inside one longer phrase of up to 5 words are left out. A-Z count as a-z. Null texts
    hold no words, a null language is ``und``, repeated rows count as often as they come, and other columns are
    ignored. A language whose phrases are too rare has no rows.
    """
    docs = docs.select(F.coalesce(named(lang), F.lit("und")).alias("lang"), named(text).alias("text"))
    prepare(docs)
    words = stored(count_words(docs), "words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    frequent = words.filter(F.col("n") >= least).withColumn("level", bits(F.floor(F.col("n") / least)))
    levels = hash_table(frequent)

    so_far = F.sum("words").over(Window.partitionBy("lang").orderBy("level"))
    opened = frequent.groupBy("lang", "level").agg(F.count(F.lit(1)).alias("words")).withColumn("so_far", so_far)
    enough = F.min(F.when(F.col("so_far") >= FIRST_WORDS * limit, F.col("level")))
    searched = stored(opened.groupBy("lang").agg(F.lit(0).alias("done"), F.coalesce(enough, F.lit(ALL)).alias("upto")), "levels")
    counts, pairs = frequent.select("lang", "phrase", "n"), None
    while True:
        few = searched.count() <= MOST_LANGUAGES
        open_docs = docs.join(F.broadcast(searched) if few else searched, "lang")
        new = stored(count_phrases(open_docs, range(2, 3), levels, None, least), "pairs")
        pairs = new if pairs is None else pairs.unionByName(new)
        longer = count_phrases(open_docs, range(3, LONGEST + 1), levels, hash_table(pairs.withColumn("level", F.lit(1))), least)
        for found in (new, stored(longer, "phrases")):
            counts = counts.unionByName(found, allowMissingColumns=True)
        best = stored(highest_scoring(counts, totals, limit), "best")
        # Words of a level above this one cannot reach the last score of a full list.
        last = best.filter(F.col("rank") == limit).select("lang", bits(F.expr(f"n * 1000 DIV (score * {least})")).alias("needed"))
        searched = searched.join(last, "lang", "left").select(
            "lang", F.col("upto").alias("done"), F.coalesce("needed", F.lit(ALL)).alias("upto")).filter("upto > done")
        searched = stored(searched, "levels")
        if searched.isEmpty():
            return best
