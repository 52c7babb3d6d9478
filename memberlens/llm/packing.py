"""Best-fit packing of tokenized documents into sequences of a fixed length.

How documents are put together depends only on their lengths, so the plan is made from
the histogram of lengths, which has no more entries than a sequence has places.  For the
longest piece left, the gap behind it is filled by one, two or three lengths that add up
to it exactly, as often as all of them are still available; where no such combination is
left, the longest piece that fits goes in and the rest of the gap is tried again.  Pieces
of equal length are interchangeable: each gets a number among its equals, and the plan
says for every range of numbers which sequence and offset they take.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from memberlens.llm.batches import documents, map_batches
from memberlens.llm.encoder import TextEncoder, read_text, tokenizer_file
from memberlens.session import work_dir

_PIECE = "part int, doc_id long, piece int, start long, length long, ids_crc32 long, number long"


def _exact_fill(counts: np.ndarray, gap: int) -> tuple[int, ...] | None:
    """One, two or three available lengths that add up to ``gap``, longest first."""
    if counts[gap]:
        return (gap,)
    have = counts > 0

    def pair(total: int, used: int) -> tuple[int, int] | None:
        """Two lengths adding up to ``total``, none above ``used``."""
        high = np.arange(min(total - 1, used), (total - 1) // 2, -1)
        good = have[high] & have[total - high] & ((2 * high != total) | (counts[high] > 1))
        return (int(high[k := int(good.argmax())]), int(total - high[k])) if good.any() else None

    if found := pair(gap, gap):
        return found
    for first in np.flatnonzero(have[:gap])[::-1].tolist():
        if 3 * first < gap:
            break
        counts[first] -= 1  # taken while its pair is looked for
        have[first] = counts[first] > 0
        found = pair(gap - first, first)
        counts[first] += 1
        have[first] = True
        if found:
            return (first, *found)
    return None


def _uses(lengths: tuple[int, ...], counts: np.ndarray) -> int:
    """How many times the lengths can be taken together."""
    return min(int(counts[length]) // times for length, times in Counter(lengths).items())


def packing_plan(histogram: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of lengths and how many sequences are filled with each.

    Every piece of the histogram is used exactly once.  Each combination uses up at least
    one length or one filling, so the plan stays small whatever the number of pieces.
    """
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in histogram.items():
        counts[length] = n
    plan: list[tuple[tuple[int, ...], int]] = []
    longest = capacity
    while True:
        while longest and not counts[longest]:
            longest -= 1
        if not longest:
            return plan
        taken = [longest]
        counts[longest] -= 1
        gap = capacity - longest
        while gap:
            if exact := _exact_fill(counts, gap):
                taken += exact
                for length in exact:
                    counts[length] -= 1
                break
            fitting = np.flatnonzero(counts[:gap])
            if not len(fitting):
                break
            taken.append(int(fitting[-1]))
            counts[taken[-1]] -= 1
            gap -= taken[-1]
        lengths = tuple(taken)
        more = _uses(lengths, counts)
        for length in lengths:
            counts[length] -= more
        plan.append((lengths, more + 1))


def _slots(plan: list[tuple[tuple[int, ...], int]]) -> dict[str, np.ndarray]:
    """For each run of piece numbers of a length, its first sequence and offset.

    A run of one combination gives a length that occurs k times in it k runs in turn.
    """
    given: Counter[int] = Counter()
    rows, sequence = [], 0
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            rows.append((length, given[length], sequence, offset))
            given[length] += times
            offset += length
        sequence += times
    table = np.array(sorted(rows), dtype=np.int64).reshape(-1, 4)
    return dict(zip(("length", "number", "sequence", "offset"), table.T, strict=True))


def token_pieces(docs: DataFrame, definition: str, end_id: int, capacity: int) -> DataFrame:
    """Lengths and checksums of all pieces of ``docs`` (doc_id, text), numbered per task.

    A document is its ids and ``end_id``; only one above ``capacity`` is cut, into full
    pieces and a last shorter one.  ``number`` counts the pieces of equal length in a task.
    """
    end = np.array([end_id], dtype="<u4").tobytes()
    types = [pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
    names = [part.split()[0] for part in _PIECE.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = TextEncoder.of(definition), TaskContext.get().partitionId()
        number: Counter[int] = Counter()
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                some = batch.slice(first, 256)
                rows = []
                for name, data in zip(some[0].to_pylist(), encoder.ids(some[1].to_pylist()), strict=True):
                    data += end
                    for k, at in enumerate(range(0, len(data), 4 * capacity)):
                        ids = data[at:at + 4 * capacity]
                        length = len(ids) // 4
                        rows.append((part, name, k, at // 4, length, zlib.crc32(ids), number[length]))
                        number[length] += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, type=kind) for x, kind in zip(zip(*rows), types, strict=True)], names=names)

    return docs.select("doc_id", "text").mapInArrow(run, _PIECE)


def pack_documents(docs: DataFrame, definition: str, end_id: int = 1, capacity: int = 4096) -> DataFrame:
    """Place every document of ``docs`` (doc_id, text) in sequences of ``capacity`` tokens.

    Returns per piece doc_id, piece, start, length, ids_crc32, sequence_id and offset;
    the pieces of a sequence follow one another without gaps from offset 0.  Null texts
    are empty and give one piece with the end id; repeated documents are packed as often
    as they occur; a null doc_id stays null; an empty table gives no rows.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "packing")
    token_pieces(docs, definition, end_id, capacity).write.parquet(path)
    pieces = spark.read.parquet(path)

    groups = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    histogram = {row.length: row.n for row in groups.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = spark.sparkContext.broadcast(_slots(packing_plan(histogram, capacity)))
    earlier = Window.partitionBy("length").orderBy("part")
    before = groups.select("part", "length", (F.sum("n").over(earlier) - F.col("n")).alias("before"))

    def rows(columns: list[list]) -> Iterator[tuple]:
        *given, length, number = columns
        length, number, table = np.array(length), np.array(number), slots.value
        low = np.searchsorted(table["length"], length)
        # Runs of a length lie together in order of number, so one search over both works.
        span = int(max(number.max(), table["number"].max())) + 1
        at = np.searchsorted(table["length"] * span + table["number"], length * span + number, side="right") - 1
        assert (at >= low).all()
        sequence = table["sequence"][at] + number - table["number"][at]
        return zip(*given, length.tolist(), sequence.tolist(), table["offset"][at].tolist(), strict=True)

    numbered = (pieces.join(before, ["part", "length"])
                .select("doc_id", "piece", "start", "ids_crc32", "length", (F.col("before") + F.col("number")).alias("number")))
    return (map_batches(numbered, rows, "doc_id long, piece int, start long, ids_crc32 long, length long, "
                        "sequence_id long, offset long", size=10_000)
            .select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"))


def packed_sequences(docs: DataFrame, definition: str, end_id: int = 1, capacity: int = 4096) -> DataFrame:
    """The packed training sequences themselves: sequence_id and its token ids in order.

    Needs document ids that are not null and do not repeat.
    """
    end = [end_id]

    def rows(columns: list[list]) -> Iterator[tuple]:
        names, texts, starts, lengths, sequences, offsets = columns
        encoded = TextEncoder.of(definition).ids(texts)
        for start, length, sequence, offset, data in zip(starts, lengths, sequences, offsets, encoded, strict=True):
            ids = np.frombuffer(data, dtype="<u4").tolist() + end
            yield sequence, offset, ids[start:start + length]

    places = pack_documents(docs, definition, end_id, capacity)
    filled = docs.select("doc_id", "text").join(places, "doc_id").select(
        "doc_id", "text", "start", "length", "sequence_id", "offset")
    parts = map_batches(filled, rows, "sequence_id long, offset long, ids array<long>")
    return parts.groupBy("sequence_id").agg(
        F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("offset", "ids"))), lambda x: x.ids)).alias("ids"))


def packed_documents(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Where each piece of all documents lies when packed into sequences of 4096 tokens."""
    definition = read_text(tokenizer_file("word_bpe_49k.json", tokenizer_folder))
    return pack_documents(documents(spark, folder), definition)
