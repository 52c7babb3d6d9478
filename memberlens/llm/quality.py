"""Quality rules for documents: exact counts first, then a calibrated linear classifier.

The classifier is a logistic regression on hashed word and character n-grams, trained on
documents with a quality label.  Its scores are calibrated on labelled documents that it
didn't see, so that the fixed thresholds mean a chance of good quality.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.llm.batches import WORD, documents, map_batches, mix, word_hashes

#: At most so many labelled documents are used, chosen by a hash of their ids; two in
#: three train the model, the others calibrate it.
TRAINING_DOCUMENTS = 2500
#: Hashed features; word features fill the lower half, character features the upper.
BUCKETS = 1 << 14
#: Fixed thresholds.
MIN_WORDS, MAX_REPEATED_PERCENT, WINDOW, MIN_CHANCE = 20, 30, 8, 0.5

_SYMBOLS = "#*$%&|<>"
_COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def repeated_words(words: list[str], window: int = WINDOW) -> int:
    """How many words lie in a run of ``window`` words that is found twice or more."""
    if len(words) <= window:
        return 0
    names = dict(zip(words, range(len(words))))
    ranks = np.fromiter(map(names.__getitem__, words), dtype=np.int64, count=len(words))
    width = 1
    while width < window:  # ranks of runs of 2, 4, 8, ... words, from ranks of their halves
        step = min(width, window - width)
        pairs = ranks[:len(ranks) - step] * len(words) + ranks[step:]
        _, ranks = np.unique(pairs, return_inverse=True)
        width += step
    found = np.flatnonzero(np.bincount(ranks)[ranks] > 1)
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, found, 1)
    np.add.at(change, found + window, -1)
    return int((np.cumsum(change) > 0).sum())


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words; null has no words."""
    words = WORD.findall(text) if text else []
    if not words:
        return 0, 0, sum(map((text or "").count, _SYMBOLS)), 0, 0
    lines = [line for line in text.split("\n") if line and WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(map(text.count, _SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


def _buckets(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed word unigrams and bigrams, and hashed character trigrams and 5-grams."""
    half = np.uint64(BUCKETS // 2 - 1)
    words = word_hashes(text, lower=False)
    pairs = mix(words[:-1] + np.uint64(3) * words[1:])
    code = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8).astype(np.uint32)
    three = code[:-2] | code[1:-1] << 8 | code[2:] << 16 if len(code) > 2 else code[:0]
    five = three[:-2] * np.uint32(0x9E3779B1) ^ three[2:] * np.uint32(0x85EBCA6B)
    grams = np.concatenate((three * np.uint32(0xC2B2AE35), five)) >> np.uint32(19)
    return (np.concatenate((words, pairs)) & half).astype(np.int64), grams.astype(np.int64) + BUCKETS // 2


def _features(text: str) -> np.ndarray:
    """Square roots of the shares of each bucket among the word and character features."""
    parts = [np.bincount(found, minlength=BUCKETS) / max(1, len(found)) for found in _buckets(text)]
    return np.sqrt(parts[0] + parts[1])


def _fit(x: np.ndarray, y: np.ndarray, ridge: float, steps: int = 200) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression with classes weighted alike."""
    weight = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y <= 0).sum()))
    w, b = np.zeros(x.shape[1], dtype=x.dtype), 0.0
    weight, y = weight.astype(x.dtype), y.astype(x.dtype)
    speed, speed_b = np.zeros_like(w), 0.0
    rate = 4.0 / (1 + (x * x).sum(1).max())
    for _ in range(steps):  # gradient steps with momentum
        error = weight * (1 / (1 + np.exp(-np.clip(x @ w + b, -30, 30))) - y)
        speed = 0.9 * speed - rate * (error @ x + ridge * w)
        speed_b = 0.9 * speed_b - rate * error.sum()
        w, b = w + speed, b + speed_b
    return w, b


def fit_quality_model(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> np.ndarray | None:
    """Weights of the classifier, then its bias; none if the labels don't hold both classes.

    ``labels`` has doc_id and quality (1 good, 0 bad); rows with a null and all but one
    row of a document are left out.  At most ``limit`` documents are used, chosen by a
    hash of doc_id; their whole texts go to one task, which returns the weights alone.
    """
    chosen = (labels.where("quality is not null and doc_id is not null").groupBy("doc_id")
              .agg(F.min("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    sample = (docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
              .groupBy("doc_id").agg(F.min("quality").alias("quality"), F.min("text").alias("text"))
              .select("quality", "text").orderBy(F.xxhash64("text")).coalesce(1))

    def rows(columns: list[list]) -> Iterator[tuple]:
        y = np.array(columns[0], dtype=float)
        if len(set(columns[0])) > 1:
            x = np.array([_features(text).astype(np.float32) for text in columns[1]])
            held = np.arange(len(y)) % 3 == 2
            if len(set(y[held])) < 2:
                held[:] = True
            train = ~held if not held.all() else held
            w, b = _fit(x[train], y[train], 1e-5)
            raw = x[held] @ w + b
            (slope,), shift = _fit(raw[:, None] / np.abs(raw).max(), y[held], 1e-4, 500)
            slope /= np.abs(raw).max()
            yield ([*(w * slope).tolist(), float(b * slope + shift)],)

    found = map_batches(sample, rows, "weights array<double>", size=None).collect()
    return np.array(found[0].weights) if found else None


def judge(text: str | None, weights: np.ndarray | None) -> tuple:
    """The counts of a text, whether they fail it, whether it is kept, and its chance."""
    counts = text_counts(text)
    failed = counts[0] < MIN_WORDS or 100 * counts[4] > MAX_REPEATED_PERCENT * counts[0]
    chance = None
    if weights is not None:
        raw = _features(text or "") @ weights[:-1] + weights[-1]
        chance = float(1 / (1 + np.exp(-np.clip(raw, -30, 30))))
    return *counts, failed, not failed and (chance is None or chance >= MIN_CHANCE), chance


def score_quality(docs: DataFrame, weights: np.ndarray | None) -> DataFrame:
    """The counts, base_failed, chance and kept of every row of ``docs`` (doc_id, text).

    A null or empty text has no words and fails.  Without a model, what passes the counts
    is kept and its chance is null.
    """
    model = docs.sparkSession.sparkContext.broadcast(weights)

    def rows(columns: list[list]) -> Iterator[tuple]:
        return ((name, *judge(text, model.value)) for name, text in zip(*columns, strict=True))

    return map_batches(docs.select("doc_id", "text"), rows,
                       f"doc_id long, {_COUNTS}, base_failed boolean, kept boolean, chance double")


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The rows of ``docs`` that pass the quality rules, with all their columns.

    The classifier learns from the labels table of ``folder``.
    """
    model = spark.sparkContext.broadcast(
        fit_quality_model(docs, spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")))
    place = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                texts = part.column(place).to_pylist()
                yield part.filter(pa.array([judge(text, model.value)[-2] for text in texts]))

    return docs.mapInArrow(keep, docs.schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality counts and verdict of every document."""
    docs = documents(spark, folder)
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    return score_quality(docs, fit_quality_model(docs, labels))
