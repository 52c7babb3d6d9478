"""Drawing the documents that look most like a set of target texts.

Every run of up to ``ngram`` words falls into one of a fixed number of buckets by its
CRC.  A bucket's gain compares how often the target texts and the documents fall into
it; a document's weight is the mean gain over its runs of words.  Adding noise of a
Gumbel distribution to the weights and taking the highest sums draws documents
without replacement, each with a chance that grows with its likeness to the targets.

Texts are scanned with separators collapsed to single spaces, by a pattern whose matches
may overlap: look-arounds keep both ends at word boundaries, so every match is a run of
words as it goes into the CRC.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator
from operator import methodcaller

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from memberlens.llm.batches import documents, map_batches
from memberlens.session import work_dir

#: Draws are repeatable: the noise of a document depends on this and its id only.
SEED = 2024

_SEPARATORS = bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
_CAPITALS = bytes(range(0x41, 0x5B))
#: A-Z become a-z, separators become spaces; digits and all bytes beyond ASCII stay.
_WORDS = bytes(b + 32 if b in _CAPITALS else 32 if b in _SEPARATORS else b for b in range(256))


def run_pattern(words: int) -> regex.Pattern:
    """Matches each run of so many words in a text with single spaces."""
    return regex.compile(rb"(?<![^ ])[^ ]+(?: [^ ]+){%d}(?![^ ])" % (words - 1))


class BucketScanner:
    """The buckets of all runs of 1 to ``ngram`` words of a text."""

    def __init__(self, ngram: int, buckets: int):
        self.patterns = [run_pattern(words) for words in range(1, ngram + 1)]
        self.buckets, self.kind = buckets, np.min_scalar_type(buckets - 1).newbyteorder("<")

    def scan(self, text: str | None) -> tuple[int, np.ndarray]:
        """The number of words, and the bucket of each run; null has none."""
        data = b" ".join((text or "").encode().translate(_WORDS).split())
        spans = (span for pattern in self.patterns
                 for span in map(methodcaller("group"), pattern.finditer(data, overlapped=True)))
        found = np.fromiter(map(zlib.crc32, spans), dtype=np.uint32) % self.buckets
        return data.count(b" ") + 1 if data else 0, found.astype(self.kind)


def bucket_rows(texts: DataFrame, scanner: BucketScanner) -> DataFrame:
    """The buckets of each text: doc_id, n_words and buckets, as bytes in the scanner's type."""
    def rows(columns: list[list]) -> Iterator[tuple]:
        for doc_id, text in zip(*columns, strict=True):
            words, found = scanner.scan(text)
            yield doc_id, words, found.tobytes()

    return map_batches(texts.select("doc_id", "text"), rows, "doc_id long, n_words long, buckets binary")


def bucket_totals(rows: DataFrame, scanner: BucketScanner) -> np.ndarray:
    """How many runs of words fall into each bucket, over all ``rows``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(scanner.buckets, dtype=np.int64)
        for batch in batches:
            for data in batch.column(0):
                total += np.bincount(np.frombuffer(data.as_buffer(), dtype=scanner.kind), minlength=scanner.buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    # One number for each bucket reaches the driver, however many texts there are.
    sums = rows.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    found, total = sums.toArrow(), np.zeros(scanner.buckets, dtype=np.int64)
    total[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return total


def bucket_gains(target: np.ndarray, source: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much likelier a bucket is among the target texts,
    rounded down; every bucket counts once more than it was seen."""
    all_target, all_source = float(target.sum() + len(target)), float(source.sum() + len(source))
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_source / ((s + 1.0) * all_target)))
                     for t, s in zip(target.tolist(), source.tolist(), strict=True)], dtype=np.int64)


def noise(doc_id: int | None, seed: int) -> int:
    """A thousand times a Gumbel variable, rounded down, from a digest of the id."""
    chance = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((chance + 0.5) / 4294967296)))


def resample(docs: DataFrame, targets: DataFrame, percent: int = 10, ngram: int = 2, buckets: int = 10_000,
             min_words: int = 20, seed: int = SEED) -> DataFrame:
    """Draw ``percent`` percent of the documents by their likeness to ``targets``.

    ``docs`` has doc_id and text, ``targets`` text; other columns are not looked at.  Returns
    a row for each document: doc_id, n_features (its runs of words, repeats counted), weight,
    score and rank, which is null for documents not drawn.  Only documents of at least
    ``min_words`` words can be drawn; the share is taken of their number and rounded down.
    Equal scores go by the smaller id, and rows that share an id are ranked in any order.
    Texts that are null or have no words get weight 0.  Without targets, all
    buckets count as seen once there.  An empty table gives an empty one.
    """
    spark = docs.sparkSession
    scanner = BucketScanner(ngram, buckets)
    path = work_dir(spark, "word-buckets")
    bucket_rows(docs, scanner).write.parquet(path)
    found = spark.read.parquet(path)
    target_rows = bucket_rows(targets.select(F.lit(None).cast("long").alias("doc_id"), "text"), scanner)
    gains = bucket_gains(bucket_totals(target_rows, scanner), bucket_totals(found, scanner))

    def score(columns: list[list]) -> Iterator[tuple]:
        for doc_id, words, data in zip(*columns, strict=True):
            used = np.frombuffer(data, dtype=scanner.kind)
            weight = int(gains[used].sum()) // len(used) if len(used) else 0
            yield doc_id, len(used), weight, weight + noise(doc_id, seed), words >= min_words

    scored_path = work_dir(spark, "importance-scores")
    map_batches(found, score, "doc_id long, n_features long, weight long, score long, eligible boolean") \
        .write.parquet(scored_path)
    return _ranked(spark.read.parquet(scored_path), percent)


def _ranked(scored: DataFrame, percent: int) -> DataFrame:
    """Add the rank of the highest scores; no task sorts more than the documents of one score.

    Scores are whole numbers within a few ten thousands, and the noise spreads even documents of
    one weight so that no score has more than one in 2,000 of them.
    """
    eligible = scored.where("eligible")
    counts = eligible.groupBy(F.col("score").alias("at")).agg(F.count("*").alias("n"))
    above = F.coalesce(F.sum("n").over(Window.orderBy(F.desc("at")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = counts.select("at", above.alias("above"), F.sum("n").over(Window.partitionBy()).alias("total"))
    drawn = F.expr(f"{int(percent)} * total div 100")
    starts = starts.where(F.col("above") < drawn).select("at", "above", drawn.alias("drawn"))
    place = F.row_number().over(Window.partitionBy("score", "eligible").orderBy(F.asc_nulls_last("doc_id")))
    joined = scored.join(F.broadcast(starts), (F.col("score") == F.col("at")) & F.col("eligible"), "left")
    high = joined.where("at is not null").withColumn("rank", F.col("above") + place)
    high = high.withColumn("rank", F.when(F.col("rank") <= F.col("drawn"), F.col("rank")))
    low = joined.where("at is null").withColumn("rank", F.lit(None).cast("long"))
    return high.unionByName(low).select("doc_id", "n_features", "weight", "score", "rank")


def document_importance(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of all documents of a folder, drawn by their likeness to its benchmark texts word by word."""
    targets = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    return resample(documents(spark, folder), targets, ngram=1)
