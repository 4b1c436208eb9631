"""Toxicity scores from a weighted lexicon matched with an Aho-Corasick automaton.

Texts are folded first: lower case, look-alike letters of other scripts and digits in place of
letters as the Latin letters they imitate, punctuation as spaces. The lexicon holds whole words
and word beginnings with the log-odds of meeting them in toxic rather than clean texts. A term
inside an exception phrase does not count. A logistic function of the summed weights, for the
text and by its length, gives the score.
"""

from __future__ import annotations

import string
from bisect import bisect_right
from collections import Counter
from dataclasses import dataclass, field
from itertools import accumulate
from math import exp, log, log1p

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.llm.arrow import add_columns, prepare

#: Cyrillic and Greek letters that look like Latin ones, and those Latin letters.
LOOK_ALIKES = str.maketrans("аеорсухіјѕԁһкмтвαοερτυνικ", "aeopcyxijsdhkmtbaoeptuvik")
#: Digits and signs written for letters, and those letters; i, l and 1 all count as i.
SUBSTITUTES = str.maketrans("0134578@$l", "oieastbasi")
SPACES = str.maketrans(dict.fromkeys((string.punctuation + string.whitespace).translate({64: None, 36: None}), " "))
FOLD = SPACES | LOOK_ALIKES | SUBSTITUTES
#: Harmless phrases that hold words of abuse.
EXCEPTIONS = ("trash can", "trash bin", "trash collection", "clown fish", "clown nose", "circus clown", "pond scum")
STEM_LENGTHS = range(4, 9)
#: Labelled texts of each class from which the lexicon is learned, at most.
TRAINING_TEXTS = 4000
LEXICON_TERMS = 5000
#: A term must occur in so many toxic texts, and in one of so many, and have this weight at least.
LEAST_TEXTS = 5
TERM_SHARE = 50
LEAST_WEIGHT = 3.0


def fold(text: str) -> str:
    """The text as the lexicon is written: one space at each end, words apart by spaces."""
    return f" {text.lower().translate(FOLD)} "


def terms(text: str) -> set[str]:
    """The distinct words of a text and their beginnings, as lexicon terms."""
    words = set(fold(text).split())
    return {f" {w} " for w in words} | {f" {w[:n]}" for w in words for n in STEM_LENGTHS if len(w) >= n}


@dataclass
class Lexicon:
    """Weights by term, exception phrases, and the logistic function over the text's sums."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    slope: tuple[float, float, float] = (-4.0, 0.5, 0.5)
    automaton: ahocorasick.Automaton = field(default=None, repr=False)

    def __post_init__(self):
        self.automaton = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            self.automaton.add_word(term, (len(term), weight))
        for phrase in self.exceptions:
            self.automaton.add_word(fold(phrase), (len(phrase) + 2, 0.0))
        if len(self.automaton):
            self.automaton.make_automaton()

    def sums(self, text: str) -> tuple[float, float]:
        """Log of the summed weights, and of that sum per hundred characters."""
        folded = fold(text)
        best, spared = {}, []
        for end, (length, weight) in self.automaton.iter(folded) if len(self.automaton) else ():
            start = end - length + 1
            if weight:
                best[start] = max(weight, best.get(start, 0.0))
            else:
                spared.append((start, end))
        spared.sort()
        starts, ends = [a for a, _ in spared], list(accumulate((b for _, b in spared), max, initial=-1))
        total = sum(w for at, w in best.items() if ends[bisect_right(starts, at)] <= at)
        return log1p(total), log1p(100 * total / (len(folded) + 20))

    def score(self, text: str) -> float:
        a, b, c = self.slope
        total, dense = self.sums(text)
        return 1 / (1 + exp(-max(-30.0, min(30.0, a + b * total + c * dense))))


def term_counts(rows: DataFrame) -> DataFrame:
    """(term, toxic, clean): in how many texts of either label each term occurs."""
    prepare(rows)

    def count(batches):
        for batch in batches:
            seen = {0: Counter(), 1: Counter()}
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
                seen[label].update(terms(text or ""))
            every = list(seen[0] | seen[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(every, pa.string()), *(pa.array([seen[k][t] for t in every], pa.int64()) for k in (1, 0))],
                names=["term", "toxic", "clean"])

    counted = rows.select("text", "label").mapInArrow(count, "term string, toxic long, clean long")
    return counted.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def logistic(x: np.ndarray, y: np.ndarray, steps: int = 60) -> tuple[float, ...]:
    """Weights of a logistic regression with intercept, by Newton's method."""
    x = np.column_stack([np.ones(len(x)), x])
    share = 1 / len(x)
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (share * (y - p)) - 1e-4 * w
        bend = (x * (share * p * (1 - p))[:, None]).T @ x + 1e-4 * np.eye(len(w))
        w += np.linalg.solve(bend, slope)
    return tuple(w.tolist())


def fit(texts: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "toxic") -> Lexicon:
    """Learn a lexicon from labelled texts.

    ``texts`` has the columns ``key`` and ``text``, ``labels`` has ``key`` and ``label`` (0 or 1; other
    values and null keys are ignored). Up to TRAINING_TEXTS texts of each label are used, chosen by
    a hash of their key, so what reaches the driver has a fixed bound. Without texts of both
    labels the lexicon is empty, and every text scores below one half.
    """
    rows = labels.select(key, F.col(label).cast("int").alias("label")).filter(F.col(key).isNotNull())
    chosen = [rows.filter(F.col("label") == k).orderBy(F.xxhash64(key), key).limit(TRAINING_TEXTS) for k in (0, 1)]
    ids = chosen[0].unionByName(chosen[1]).dropDuplicates([key])
    rows = texts.select(key, "text").join(F.broadcast(ids), key).select("text", "label").distinct().checkpoint()
    clean, toxic = (rows.filter(F.col("label") == k).count() for k in (0, 1))
    if not clean or not toxic:
        return Lexicon({})
    weight = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    found = term_counts(rows).filter(F.col("toxic") >= max(LEAST_TEXTS, toxic // TERM_SHARE)).withColumn("weight", weight)
    found = found.filter(F.col("weight") >= min(LEAST_WEIGHT, log(clean + 1) - 1.5))
    top = found.orderBy(F.desc(F.col("weight") * F.col("toxic")), "term").limit(LEXICON_TERMS).collect()
    lexicon = Lexicon({r.term: r.weight for r in top})
    measured = rows.select("label", "text").mapInArrow(measure(lexicon), "label int, total double, dense double").toPandas()
    lexicon.slope = logistic(measured[["total", "dense"]].to_numpy(), measured["label"].to_numpy())
    return lexicon


def measure(lexicon: Lexicon):
    """A function over batches that gives the label and the sums of each text."""
    weights = lexicon.weights

    def run(batches):
        own = Lexicon(weights)
        for batch in batches:
            sums = [own.sums(t or "") for t in batch.column("text").to_pylist()]
            columns = [batch.column("label"), *(pa.array([s[i] for s in sums], pa.float64()) for i in (0, 1))]
            yield pa.RecordBatch.from_arrays(columns, names=["label", "total", "dense"])

    return run


def score(df: DataFrame, lexicon: Lexicon, text: str = "text", name: str = "toxicity") -> DataFrame:
    """Every row of ``df`` with a score from 0 to 1; from one half on a text counts as toxic.

    Null texts score as empty ones. Rows are independent of each other.
    """
    weights, exceptions, slope = lexicon.weights, lexicon.exceptions, lexicon.slope

    def start():
        own = Lexicon(weights, exceptions, slope)
        return lambda batch: [pa.array([own.score(t or "") for t in batch.column(text).to_pylist()], pa.float64())]

    return add_columns(df, start, [T.StructField(name, T.DoubleType())])
