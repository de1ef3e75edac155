"""Toxicity scores from a support vector machine on a subsequence string kernel.

The kernel compares short passages by the four-letter subsequences they share, each
pair of neighbouring letters with at most one character skipped between them; a
skipped character lowers the weight. ``lo-ser`` and ``looser`` so still resemble
``loser``. Nyström landmarks, words of the training texts, turn the kernel into a few
hundred features. As the machine is linear in those, it folds into one weight per
subsequence, and scoring a passage is a sum of table look-ups.

One plain insult makes a text toxic, but milder words, which sound texts also hold now and
then, do so only by their number. A text is therefore judged by its worst passages
together with how many of its passages reach each of a few levels.
"""

import re
import unicodedata
import zlib
from collections.abc import Callable, Iterator
from functools import cache
from itertools import product
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .common import documents, stored

LETTERS = 28  # 0 any other character, 1 to 26 letters, 27 white space
SPACE = 27
SKIPS = list(product((0, 1), repeat=3))
DECAY = 0.5
LANDMARKS = 384
# The model learns from at most this many documents of each label, chosen by the hash of their id.
TRAINING_DOCS = 2500
# Passages that one document can add: with typical words if it is toxic, drawn at random if not.
TOXIC_PASSAGES, CLEAN_PASSAGES = 8, 8
PASSAGE_CHARS = 9
# The worst passage of each stretch of this many characters counts for the text.
STRETCH_CHARS = 12
# Which of them count by themselves, from the worst on, and the levels that all are counted against,
# as shares of a middling toxic passage.
RANKS = (0, 1, 3)
LEVELS = (0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8)
MINING_ROUNDS = 3
THRESHOLD = 0.7
# Characters scored at once.
TEXT_BLOCK = 1 << 18


class ToxicityModel(NamedTuple):
    """Weight of each subsequence, levels to count passages against, and the logistic curve over a text's evidence."""
    weights: np.ndarray
    levels: np.ndarray
    curve: np.ndarray


@cache
def _letter_table() -> np.ndarray:
    """Letter number of each code point of the basic plane: accents dropped, other alphabets hashed."""
    table = np.zeros(0x10000, dtype=np.int32)
    for code in range(0x10000):
        base = unicodedata.normalize("NFKD", chr(code).lower())[:1]
        if base and "a" <= base <= "z":
            table[code] = ord(base) - 96
        elif base.isalpha():
            table[code] = 1 + ord(base) % 26
        elif chr(code).isspace():
            table[code] = SPACE
    return table


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)


def _letters(codes: np.ndarray) -> np.ndarray:
    return _letter_table()[np.minimum(codes, 0xFFFF)]


def _subsequences(letters: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
    """For each way to skip: the number of the subsequence from each position on, and its weight."""
    padded = np.concatenate([letters, np.zeros(8, dtype=np.int32)])
    n = len(letters)
    pairs = [padded[:n + 5] * LETTERS + padded[1 + skip:n + 6 + skip] for skip in (0, 1)]
    # A pair with a non-letter must match nothing: its number becomes 0, which no landmark has.
    pairs = [np.where((padded[:n + 5] > 0) & (padded[1 + skip:n + 6 + skip] > 0), pair, 0)
             for skip, pair in enumerate(pairs)]
    for first, middle, last in SKIPS:
        at = 2 + first + middle
        yield pairs[first][:n] * LETTERS**2 + pairs[last][at:at + n], DECAY ** (first + middle + last)


def _landmarks(spread: pd.DataFrame, toxic: int, clean: int) -> tuple[list[str], set[str]]:
    """Words most typical of toxic texts and as many common ones of clean texts; also the former alone.

    ``spread`` has (word, bad, good): in how many toxic and clean texts each word occurs.
    """
    ratio = toxic / max(1, clean)
    often = spread[spread["bad"] > 2]
    often = often.assign(surplus=(often["bad"] - ratio * often["good"]) / (often["bad"] + ratio * often["good"] + 1) ** 0.5)
    often = often.sort_values(["surplus", "word"], ascending=[False, True])[:LANDMARKS // 2]
    typical = often[often["bad"] > 5 * ratio * often["good"]]["word"].tolist()
    common = spread[~spread["word"].isin(typical)].sort_values(["good", "word"], ascending=[False, True])["word"].tolist()
    return typical + common[:LANDMARKS - len(typical)], set(typical)


def _support_vectors(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Linear machine with squared hinge loss, by Newton steps on the rows inside the margin."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        inside = y * (x @ w) < 1
        square, sums = ridge * np.eye(len(w)), np.zeros(len(w))
        for rows in np.array_split(np.flatnonzero(inside), inside.sum() // 4096 + 1):
            a, c = x[rows].astype(np.float64), weight[rows]
            square += (a * c[:, None]).T @ a
            sums += a.T @ (c * y[rows])
        new = np.linalg.solve(square, sums)
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Weight of each column and a constant, for the logarithm of the odds that ``y`` is 1."""
    middle, width = x.mean(axis=0), x.std(axis=0) + 1e-9
    a = np.column_stack([(x - middle) / width, np.ones(len(x))])
    w = np.zeros(a.shape[1])
    for _ in range(60):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        square = (a * (p * (1 - p) + 1e-6)[:, None]).T @ a + ridge * np.eye(len(w))
        w += np.clip(np.linalg.solve(square, a.T @ (y - p) - ridge * w), -2, 2)
    return np.append(w[:-1] / width, w[-1] - (w[:-1] * middle / width).sum())


def _features(passages: list[str], lookup: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Landmark features of each passage and a constant; subsequences start in its first PASSAGE_CHARS characters."""
    width = PASSAGE_CHARS + 7
    letters = _letters(_codes("".join(p[:width].ljust(width, "\0") for p in passages)))
    rows = np.repeat(np.arange(len(passages)), width)
    inside = np.tile(np.arange(width) < PASSAGE_CHARS, len(passages))
    x = np.zeros((len(passages), basis.shape[1] + 1), dtype=np.float32)
    x[:, -1] = 1
    for numbers, weight in _subsequences(letters):
        at = lookup[numbers]
        hits = np.flatnonzero((at >= 0) & inside)
        for part in np.array_split(hits, len(hits) // 10_000 + 1):
            if len(part):
                owner, first = np.unique(rows[part], return_index=True)
                x[owner, :-1] += weight * np.add.reduceat(basis[at[part]], first, axis=0)
    return x


def _kernel_basis(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(lookup, basis): the row of each subsequence, and its part in each Nyström feature of the landmarks."""
    column: dict[int, int] = {}
    entries = []
    for j, word in enumerate(words):
        for numbers, weight in _subsequences(_letters(_codes(f" {word} "))):
            entries += [(column.setdefault(int(u), len(column)), j, weight)
                        for u in numbers if u % LETTERS**2 and u >= LETTERS**2]
    shared = np.zeros((len(column), len(words)))
    for u, j, weight in entries:
        shared[u, j] += weight
    shared /= np.sqrt((shared**2).sum(axis=0))
    values, vectors = np.linalg.eigh(shared.T @ shared)
    lookup = np.full(LETTERS**4, -1)
    lookup[list(column)] = np.arange(len(column))
    return lookup, shared @ (vectors[:, values > 1e-6] / np.sqrt(values[values > 1e-6]))


def _passages(sample: DataFrame, pick: Callable[[list[str]], list[list[str]]]) -> list[str]:
    """The short passages that ``pick`` takes from each text of a sample, sorted."""

    @F.pandas_udf("array<string>")
    def picked(texts: pd.Series) -> pd.Series:
        return pd.Series(pick(texts.tolist()), dtype=object)

    return sorted(r[0] for r in sample.select(F.explode(picked("text"))).collect())


def _typical_passages(typical: set[str]) -> Callable[[list[str]], list[list[str]]]:
    """Passages that start with a typical word, spread evenly over each text."""
    words = r"\b(?:" + "|".join(map(re.escape, sorted(typical))) + r")\b"

    def pick(texts: list[str]) -> list[list[str]]:
        found = []
        for text in texts:
            starts = [m.start() for m in re.finditer(words, text, re.IGNORECASE)]
            starts = starts[::-(-len(starts) // TOXIC_PASSAGES) or 1]
            found.append([f" {text} "[at:at + PASSAGE_CHARS + 8] for at in starts])
        return found

    return pick


def _random_passages(texts: list[str]) -> list[list[str]]:
    return [[text[at:at + PASSAGE_CHARS + 7] for at in np.random.default_rng(zlib.crc32(text.encode())).integers(
        len(text), size=CLEAN_PASSAGES)] if text else [] for text in texts]


def train(sample: DataFrame) -> ToxicityModel:
    """Fit on labelled texts: ``sample`` has (text, toxic) and no nulls, and is read several times.

    Toxic passages are those of toxic texts that start with one of their typical words.
    Clean ones are drawn from all over the clean texts, joined round by round by the passage
    of each clean text that looks worst so far. Only these passages, word counts and a few
    numbers a text reach Spark's driver. With only one label present, or no typical word,
    every score is close to 0.
    """
    bad, good = sample.where("toxic = 1"), sample.where("toxic = 0")
    words = F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(?<!\p{L})\p{L}{4,24}(?!\p{L})"), 0)))
    counts = sample.select("toxic", words.alias("word")).groupBy("word").agg(
        F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    # Words typical of toxic texts, and the most common ones of clean texts, are among these.
    spread = counts.where("bad > 2").unionByName(counts.orderBy(F.desc("good"), "word").limit(2 * LANDMARKS)).distinct().toPandas()
    landmarks, typical = _landmarks(spread, bad.count(), good.count())
    if not typical or good.isEmpty():
        return ToxicityModel(np.zeros(LETTERS**4, dtype=np.float32), np.ones(len(LEVELS)),
                             np.append(np.zeros(len(RANKS) + len(LEVELS)), -100.0))
    lookup, basis = _kernel_basis(landmarks)
    x_bad = _features(_passages(bad, _typical_passages(typical)), lookup, basis)
    x_good = _features(_passages(good, _random_passages), lookup, basis)
    weights = np.zeros(LETTERS**4, dtype=np.float32)
    for _ in range(MINING_ROUNDS):
        x = np.concatenate([x_bad, x_good])
        y = np.repeat([1.0, -1.0], [len(x_bad), len(x_good)])
        machine = _support_vectors(x, y, np.where(y > 0, len(y) / len(x_bad), len(y) / len(x_good)) / 2)
        weights[lookup >= 0] = (basis @ machine[:-1])[lookup[lookup >= 0]]
        shared = sample.sparkSession.sparkContext.broadcast(weights)
        worst = _passages(good, lambda texts: worst_passages(texts, shared.value))
        x_good = np.concatenate([x_good, _features(worst, lookup, basis)])
    levels = np.array(LEVELS) * max(1e-6, np.median(x_bad[:, :-1] @ machine[:-1]))
    rows = sample.select("toxic", _evidence_column(sample, weights, levels)("text").alias("evidence")).collect()
    rows.sort()
    return ToxicityModel(weights, levels, _logistic(np.array([r["evidence"] for r in rows]), np.array([r["toxic"] for r in rows])))


def passage_sums(texts: list[str], weights: np.ndarray) -> Iterator[np.ndarray]:
    """For each text: the sum of subsequence weights in the passage from every character on.

    Texts are read with a space at either end, and positions count from the first one.
    """
    tables = {d: weights * np.float32(DECAY**d) for d in range(4)}
    steps = [tables[sum(skips)] for skips in SKIPS]
    gap = "\0" * (PASSAGE_CHARS + 7)
    held: list[str] = []
    size = 0
    for at, text in enumerate(texts):
        held.append(text)
        size += len(text) + len(gap)
        if size >= TEXT_BLOCK or at == len(texts) - 1:
            # The gap after each text keeps subsequences and passages from reaching into the next.
            letters = _letters(_codes("".join(f" {t} {gap}" for t in held)))
            evidence = np.zeros(len(letters) + 1)
            for (numbers, _), table in zip(_subsequences(letters), steps):
                evidence[1:] += table[numbers]
            total = np.cumsum(evidence)
            sums = total[PASSAGE_CHARS:] - total[:-PASSAGE_CHARS]
            first = 0
            for t in held:
                yield sums[first:first + len(t) + 1]
                first += len(t) + 2 + len(gap)
            held, size = [], 0


def worst_passages(texts: list[str], weights: np.ndarray) -> list[list[str]]:
    """The passage with the largest sum of each text that isn't empty."""
    return [[f" {text} "[at:at + PASSAGE_CHARS + 7]] if text else []
            for text, at in zip(texts, (int(np.argmax(s)) for s in passage_sums(texts, weights)))]


def text_evidence(texts: list[str], weights: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Per text: the sums of its worst passages, and how densely its passages reach each level."""
    found = np.zeros((len(texts), len(RANKS) + len(levels)))
    for row, text, sums in zip(found, texts, passage_sums(texts, weights)):
        worst = np.pad(sums, (0, -len(sums) % STRETCH_CHARS), constant_values=0).reshape(-1, STRETCH_CHARS).max(axis=1)
        ranked = np.sort(worst)[::-1]
        row[:len(RANKS)] = [max(0, ranked[r]) if r < len(ranked) else 0 for r in RANKS]
        # Some characters more than the text has, so that one passage doesn't fill a short text.
        row[len(RANKS):] = np.log1p(1000 * (worst[:, None] > levels).sum(axis=0) / (len(text) + 200))
    return found


def _evidence_column(df: DataFrame, weights: np.ndarray, levels: np.ndarray) -> Callable:
    shared = df.sparkSession.sparkContext.broadcast((weights, levels))

    @F.pandas_udf("array<double>")
    def evidence(texts: pd.Series) -> pd.Series:
        return pd.Series(list(text_evidence([t or "" for t in texts], *shared.value)), dtype=object)

    return evidence


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Add ``toxicity`` (0 to 1, higher means likelier toxic) to every row, from its whole text.

    A null text counts as empty. The model is broadcast; its size is fixed by the alphabet.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights, levels, curve = shared.value
        for texts in batches:
            odds = text_evidence([t or "" for t in texts], weights, levels) @ curve[:-1] + curve[-1]
            yield pd.Series(1 / (1 + np.exp(-np.clip(odds, -500, 500))))

    return docs.withColumn("toxicity", score(text_col))


def training_sample(docs: DataFrame, labels: DataFrame, per_label: int = TRAINING_DOCS) -> DataFrame:
    """(text, toxic) of at most ``per_label`` documents of each label, the first by the hash of their id; stored."""
    chosen = [labels.where(F.col("toxic") == value).select("doc_id", F.col("toxic").cast("int").alias("toxic")).distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label) for value in (0, 1)]
    rows = docs.where("text is not null").select("doc_id", "text")
    return stored(rows.join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id").select("text", "toxic"), "training_texts")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of two thirds of them.

    Documents are held out from training where crc32 of the id leaves 1 when divided by 3.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = documents(spark, tables_dir).select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(~held_out)
    scored = score_toxicity(docs, train(training_sample(docs, labels)))
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"))
