"""Quality rules: fixed limits on counts, then a calibrated classifier on hashed word and character n-grams.

The classifier is a logistic regression on how often hashed n-grams occur. It learns from labelled documents, a
held-out part of which maps its scores to probabilities, and scores all documents in Arrow batches. Counts and
hashes are computed with numpy over the bytes of many texts at once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dupewise.llm.encoding import forget
from dupewise.llm.frames import text_slices

_SYMBOLS = b"#*$%&|<>"
_SEED = np.random.default_rng(7)
_BYTE = _SEED.integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BLANK = np.zeros(256, bool)
_BLANK[[32, *range(9, 14)]] = True
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(_SYMBOLS)] = True
_LEADS = (np.arange(256) & 0xC0) != 0x80  # bytes that start a code point


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between neighbouring bounds."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]


class Texts:
    """The words of many texts: ``hashes`` of all words in order, and ``bounds`` of each text among them."""

    def __init__(self, texts: list[str]):
        parts = [t.encode("utf-8", "surrogatepass") for t in texts]
        self.data = np.frombuffer(b" ".join([*parts, b""]), np.uint8)
        self.at = np.concatenate([[0], np.cumsum([len(p) + 1 for p in parts], dtype=np.int64)])
        self.inner = ~_BLANK[self.data]
        starts = self.inner & np.concatenate([[True], ~self.inner[:-1]])[:len(self.inner)]
        begins = np.flatnonzero(starts)
        self.bounds = np.searchsorted(begins, self.at)
        if not len(begins):
            self.hashes = np.zeros(0, np.uint64)
            return
        index = np.arange(len(self.data))
        place = index - np.maximum.accumulate(np.where(starts, index, 0))
        place[~self.inner] = 0
        power = np.cumprod(np.full(int(place.max()) + 1, _STEP | np.uint64(1)), dtype=np.uint64)
        self.hashes = _mixed(np.add.reduceat(np.where(self.inner, _BYTE[self.data] * power[place], np.uint64(0)), begins))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` words within a text, and the first word of each."""
        n = np.maximum(np.diff(self.bounds) - size + 1, 0)
        first = np.arange(n.sum()) + np.repeat(self.bounds[:-1] - np.concatenate([[0], np.cumsum(n)[:-1]]), n)
        h = np.zeros(len(first), np.uint64)
        for k in range(size):
            h = _mixed(h * _STEP + self.hashes[first + k])
        return h, first

    def repeated_words(self, size: int = 5) -> np.ndarray:
        """Per text, the words that lie in a run of ``size`` words found at least twice in it."""
        h, first = self.windows(size)
        if not len(first):
            return np.zeros(len(self.at) - 1, np.int64)
        text = np.searchsorted(self.bounds, first, side="right") - 1
        h = _mixed(h + text.astype(np.uint64) * _STEP)
        order = np.argsort(h)
        same = h[order[1:]] == h[order[:-1]]
        twice = first[order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]]
        cover = np.zeros(len(self.hashes) + 1, np.int64)
        np.add.at(cover, twice, 1)
        np.add.at(cover, twice + size, -1)
        return _sums(np.cumsum(cover[:-1]) > 0, self.bounds)

    def features(self, bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Bucket numbers of words, word pairs and runs of four bytes, each with the texts' bounds among them."""
        shift = np.uint64(64 - bits)
        pairs, first = self.windows(2)
        d = self.data.astype(np.uint32)
        runs = np.zeros(0, np.uint32) if len(d) < 4 else (
            (d[:-3] | d[1:-2] << np.uint32(8) | d[2:-1] << np.uint32(16) | d[3:] << np.uint32(24)) * np.uint32(0x9E3779B1) >> np.uint32(32 - bits))
        ends = np.minimum(np.maximum(self.at[1:] - 3, self.at[:-1]), len(runs))
        within = np.stack([np.minimum(self.at[:-1], len(runs)), ends], 1)
        words = np.stack([self.bounds[:-1], self.bounds[1:]], 1)
        two = np.searchsorted(first, words)
        salted = lambda h, salt: (_mixed(h + np.uint64(salt)) >> shift).astype(np.int64)
        return [(salted(self.hashes, 1), words), (salted(pairs, 2), two), (runs.astype(np.int64), within)]


def _repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(" \t\n\r\x0b\x0c")]
    return len(lines) - len(set(lines))


@dataclass
class QualityModel:
    """A logistic regression on n-gram frequencies, and the line that maps its scores to log odds."""

    bits: int
    weights: np.ndarray = field(repr=False)  # one row for each kind of n-gram
    bias: float = 0.0
    slope: float = 1.0
    offset: float = 0.0

    def score(self, texts: Texts) -> np.ndarray:
        """Uncalibrated log odds of good quality."""
        total = np.full(len(texts.at) - 1, self.bias)
        for weights, (buckets, ends) in zip(self.weights, texts.features(self.bits)):
            sums = np.concatenate([[0.0], np.cumsum(weights[buckets], dtype=np.float64)])
            total += (sums[ends[:, 1]] - sums[ends[:, 0]]) / np.maximum(ends[:, 1] - ends[:, 0], 1)
        return total

    def probability(self, texts: Texts) -> np.ndarray:
        """Calibrated probability of good quality."""
        return _logistic(self.slope * self.score(texts) + self.offset)


def _logistic(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


def fit(texts: list[str], good: np.ndarray, bits: int = 16, rounds: int = 120, rate: float = 1.0,
        penalty: float = 1e-6) -> QualityModel:
    """Train on four fifths of the texts and calibrate on the rest, which are every fifth."""
    model = QualityModel(bits, np.zeros((3, 1 << bits), np.float32))
    good = np.asarray(good, float)
    if len(texts) < 10 or good.min() == good.max():
        share = (good.sum() + 1) / (len(good) + 2)
        model.bias = float(np.log(share / (1 - share)))
        return model
    held = np.arange(len(texts)) % 5 == 4
    parts = []  # (bucket, text, frequency) of some texts at a time, so that a step needs little more memory than they
    numbers = np.flatnonzero(~held)
    done = 0
    for _, part in text_slices(pa.array([texts[i] for i in numbers]), 500_000):
        for kind, (buckets, ends) in enumerate(Texts(part).features(bits)):
            n = ends[:, 1] - ends[:, 0]
            at = np.arange(n.sum()) + np.repeat(ends[:, 0] - np.concatenate([[0], np.cumsum(n)[:-1]]), n)
            key, count = np.unique(np.repeat(np.arange(len(part)), n) << (bits + 2) | kind << bits | buckets[at], return_counts=True)
            row = key >> (bits + 2)
            parts.append(((key & (1 << (bits + 2)) - 1).astype(np.int32), (row + done).astype(np.int32), (count / n[row]).astype(np.float32)))
        done += len(part)
    y, weights, size = good[~held], np.zeros(4 << bits), 4 << bits
    past, past_bias = np.full(size, 1e-8), 1e-8
    for _ in range(rounds):
        z, slope = np.zeros(len(y)), np.zeros(size)
        for column, row, value in parts:
            np.add.at(z, row, value * weights[column])
        error = (_logistic(z + model.bias) - y) / len(y)
        for column, row, value in parts:
            np.add.at(slope, column, value * error[row])
        slope += penalty * weights
        past += slope * slope
        past_bias += error.sum() ** 2
        weights -= rate * slope / np.sqrt(past)
        model.bias -= rate * error.sum() / np.sqrt(past_bias)
    model.weights = weights.reshape(4, -1)[:3].astype(np.float32)
    aside = pa.array([texts[i] for i in np.flatnonzero(held)])
    score = np.concatenate([model.score(Texts(part)) for _, part in text_slices(aside)])
    _calibrate(model, score, good[held])
    return model


def _calibrate(model: QualityModel, score: np.ndarray, good: np.ndarray) -> None:
    """Fit slope and offset by Newton's method to targets that are pulled in a little from 0 and 1."""
    y = np.where(good > 0, (good.sum() + 1) / (good.sum() + 2), 1 / (len(good) - good.sum() + 2))
    x, line = np.stack([score, np.ones_like(score)], 1), np.array([1.0, 0.0])
    for _ in range(50):
        p = _logistic(x @ line)
        curve = x.T @ (x * (p * (1 - p))[:, None]) + 1e-4 * np.eye(2)
        line = line - np.clip(np.linalg.solve(curve, x.T @ (p - y) + 1e-4 * (line - [1, 0])), -1, 1)
    model.slope, model.offset = map(float, line)


def train(docs: DataFrame, labels: DataFrame, most_rows: int = 4_000, doc_id: str = "doc_id", text: str = "text",
          quality: str = "quality") -> QualityModel:
    """Fit the classifier to at most ``most_rows`` labelled documents, picked by a hash of their id.

    Rows without a label or text are left out. With too few labels or only one kind of them, every text gets
    the share of good labels as its probability.
    """
    known = labels.select(F.col(doc_id).alias("_id"), F.col(quality).cast("int").alias("_good")).dropna().distinct()
    picked = known.orderBy(F.xxhash64("_id"), "_id", "_good").limit(most_rows)
    # An id that many rows repeat gives one text, so that no more than the picked rows are gathered.
    rows = (docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text")).dropna().join(picked, "_id")
            .groupBy("_id", "_good").agg(F.min("_text").alias("_text")).collect())
    rows.sort(key=lambda r: (hash(r["_id"]) * 2654435761 % 2**32, r["_id"], r["_text"]))
    return fit([r["_text"] for r in rows], np.array([r["_good"] for r in rows], float))


_FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def assess(text: str | Column, model: QualityModel) -> Column:
    """A struct of the counts ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` and ``good``, the
    calibrated probability. A null text counts as empty."""
    kind = pa.struct([*((f, pa.int64()) for f in _FIELDS), ("good", pa.float64())])

    @F.arrow_udf("struct<" + ", ".join(f"{f}: long" for f in _FIELDS) + ", good: double>")
    def measured(column: pa.Array) -> pa.Array:
        forget()
        parts = []
        for _, bodies in text_slices(column):
            t = Texts(bodies)
            parts.append([np.diff(t.bounds), _sums(t.inner & _LEADS[t.data], t.at), _sums(_SYMBOL[t.data], t.at),
                          np.array([_repeated_lines(x) for x in bodies]), t.repeated_words(), model.probability(t)])
        if not parts:
            return pa.array([], kind)
        return pa.StructArray.from_arrays([pa.array(np.concatenate(c), f.type) for c, f in zip(zip(*parts), kind)], fields=list(kind))

    return measured(text)


def judge(docs: DataFrame, model: QualityModel, least_words: int = 10, most_repeated: int = 20, least_good: float = 0.5,
          text: str = "text") -> DataFrame:
    """Add the counts, ``base_failed``, ``good`` and ``kept`` to the documents.

    A document fails the base rules with fewer than ``least_words`` words, or when more than ``most_repeated``
    percent of them lie in repeated runs of five words. It is kept if it passes them and its probability of
    good quality is at least ``least_good``. A null text counts as empty; columns that have the name of an added one, in
    any case, are replaced.
    """
    added = {*_FIELDS, "good", "base_failed", "kept"}
    own = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in added]
    found = docs.select(*own, assess(text, model).alias("_found"))
    return (found.select(*own, "_found.*").withColumn("base_failed", _fails(F.col, least_words, most_repeated))
            .withColumn("kept", ~F.col("base_failed") & (F.col("good") >= least_good)))


def _fails(count: Callable[[str], Column], least_words: int, most_repeated: int) -> Column:
    return (count("n_words") < least_words) | (100 * count("n_repeat_words") > most_repeated * count("n_words"))


def keep_good(docs: DataFrame, model: QualityModel, least_words: int = 10, most_repeated: int = 20, least_good: float = 0.5,
              text: str = "text") -> DataFrame:
    """The documents that ``judge`` keeps, with their own columns only, whatever these are called."""
    found = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"), assess(text, model).alias("found"))
    failed = _fails(lambda name: F.col(f"found.{name}"), least_words, most_repeated)
    return found.where(~failed & (F.col("found.good") >= least_good)).select("document.*")
