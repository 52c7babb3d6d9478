"""Token ids of a corpus stored as directly addressable codes.

Each id is split into chunks of eight bits.  The lowest chunks of all ids of a segment
lie in the first level; a bitmap says which ids go on in the next level, and a directory
of running counts turns a position in one level into the position in the next.  So any
token is read with one lookup per chunk, without decoding its neighbours.

A store is a Parquet folder with one row per segment: its place in the corpus, the
documents in it (ids and lengths) and the levels.  Segments are in ascending order of
document id (nulls first) and hold whole documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from memberlens.llm.batches import documents, map_batches
from memberlens.llm.encoder import TextEncoder, read_text, tokenizer_file
from memberlens.session import work_dir

#: The directory has the count of set bits before each block of so many bytes.
RANK_BYTES = 64
#: A segment is closed once it holds this many tokens.
SEGMENT_TOKENS = 1 << 20

_BITS = np.array([bin(x).count("1") for x in range(256)], dtype=np.uint32)


class DirectCodes:
    """A sequence of ids below 2**32 as chunk levels, continuation bitmaps and counts."""

    def __init__(self, chunks: list[bytes], more: list[bytes], ranks: list[bytes]):
        self.chunks = [np.frombuffer(x, dtype=np.uint8) for x in chunks]
        self.more = [np.frombuffer(x, dtype=np.uint8) for x in more]
        self.ranks = [np.frombuffer(x, dtype="<u4") for x in ranks]

    @staticmethod
    def levels(ids: np.ndarray) -> tuple[list[bytes], list[bytes], list[bytes]]:
        """Chunks, continuation bitmaps and rank directories of ``ids``, level by level."""
        chunks, more, ranks = [], [], []
        left = ids.astype(np.uint32)
        while len(left) or not chunks:
            chunks.append((left & 255).astype(np.uint8).tobytes())
            left = left >> 8
            goes_on = left > 0
            bitmap = np.packbits(goes_on, bitorder="little")
            counts = np.add.reduceat(_BITS[bitmap], np.arange(0, len(bitmap), RANK_BYTES)) \
                if len(bitmap) else np.zeros(0, dtype=np.uint32)
            more.append(bitmap.tobytes())
            ranks.append((np.cumsum(counts) - counts).astype("<u4").tobytes())
            left = left[goes_on]
        return chunks, more, ranks

    def __len__(self) -> int:
        return len(self.chunks[0])

    def __getitem__(self, i: int) -> int:
        """The id at position ``i``: one chunk and one count per level, nothing decoded."""
        if not 0 <= i < len(self):
            raise IndexError(i)
        value = shift = 0
        for chunk, more, ranks in zip(self.chunks, self.more, self.ranks, strict=True):
            value |= int(chunk[i]) << shift
            byte, bit = divmod(i, 8)
            if not more[byte] >> bit & 1:
                return value
            block = byte // RANK_BYTES
            before = int(_BITS[more[block * RANK_BYTES:byte]].sum())
            i = int(ranks[block]) + before + int(_BITS[more[byte] & ((1 << bit) - 1)])
            shift += 8
        return value

    def all(self) -> np.ndarray:
        """Every id, in order."""
        value = self.chunks[-1].astype(np.uint32)
        for chunk, more in zip(self.chunks[-2::-1], self.more[-2::-1], strict=True):
            higher = np.zeros(len(chunk), dtype=np.uint32)
            higher[np.unpackbits(more, count=len(chunk), bitorder="little").astype(bool)] = value
            value = higher << 8 | chunk
        return value


_SEGMENT = ("part int, start_in_part long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
            "chunks array<binary>, more array<binary>, ranks array<binary>")
_FIELDS = pa.schema([("part", pa.int32()), ("start_in_part", pa.int64()), ("n_tokens", pa.int64()),
                     ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())),
                     ("chunks", pa.list_(pa.binary())), ("more", pa.list_(pa.binary())),
                     ("ranks", pa.list_(pa.binary()))])


def write_store(docs: DataFrame, path: str, definition: str, end_id: int) -> None:
    """Encode every text of ``docs`` (doc_id, text) and write the store at ``path``.

    ``definition`` is the text of a ``tokenizers`` file.  A null text is an empty one;
    ``end_id`` follows each document.  Repeated document ids stay separate documents.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, first = TextEncoder.of(definition), TaskContext.get().partitionId(), 0
        ids: list[bytes] = []
        names: list[int] = []
        sizes: list[int] = []

        def close() -> pa.RecordBatch:
            levels = DirectCodes.levels(np.frombuffer(b"".join(ids), dtype="<u4"))
            row = [part, first, sum(sizes), names, sizes, *levels]
            return pa.RecordBatch.from_arrays(
                [pa.array([value], type=field.type) for value, field in zip(row, _FIELDS, strict=True)],
                schema=_FIELDS)

        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                some = batch.slice(start, 256)
                for name, data in zip(some[0].to_pylist(), encoder.ids(some[1].to_pylist()), strict=True):
                    ids.append(data + end)
                    names.append(name)
                    sizes.append(len(data) // 4 + 1)
                if sum(sizes) >= SEGMENT_TOKENS:
                    yield close()
                    first += sum(sizes)
                    ids, names, sizes = [], [], []
        if names:
            yield close()

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(run, _SEGMENT).write.parquet(path))


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """The segments of a store with ``start``, the number of ids in all segments before.

    A segment knows the ids before it in its part; the totals of earlier parts come from
    a table with one row per part, which has no more rows than the writing job had tasks.
    """
    segments = spark.read.parquet(path)
    parts = segments.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    return (segments.join(F.broadcast(before), "part")
            .withColumn("start", F.col("before") + F.col("start_in_part")).drop("before"))


def stored_documents(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: doc_id, start, n_tokens and the crc32 of its ids."""

    def rows(columns: list[list]) -> Iterator[tuple]:
        for start, names, sizes, chunks, more, ranks in zip(*columns, strict=True):
            data = DirectCodes(chunks, more, ranks).all().astype("<u4").tobytes()
            at = 0
            for name, size in zip(names, sizes, strict=True):
                yield name, start + at, size, zlib.crc32(data[4 * at:4 * (at + size)])
                at += size

    segments = read_segments(spark, path).select("start", "doc_ids", "doc_tokens", "chunks", "more", "ranks")
    return map_batches(segments, rows, "doc_id long, start long, n_tokens long, ids_crc32 long", size=1)


def document_token_ids(spark: SparkSession, folder: str, tokenizer_folder: str | None = None,
                       end_id: int = 2) -> DataFrame:
    """Store the ids of all documents as directly addressable codes and read them back.

    Returns per document doc_id, start (ids of all documents before it in ascending
    order of doc_id), n_tokens (with the end id) and ids_crc32.  A null text is empty
    and gives the end id alone; an empty table gives no rows.
    """
    path = work_dir(spark, "token-store")
    write_store(documents(spark, folder), path,
                read_text(tokenizer_file("byte_bpe_50k.json", tokenizer_folder)), end_id)
    return stored_documents(spark, path)
