"""Helpers shared by the jobs that work on Arrow batches inside tasks."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

#: A word is a run of characters other than the ASCII white space characters.
WORD = re.compile(r"[^\x20\x09-\x0D]+")

_ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
_BYTES_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_ODD = 0x9E3779B97F4A7C15
_INVERSE = pow(_ODD, -1, 1 << 64)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table of a folder of tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def map_batches(df: DataFrame, rows: Callable[[list[list]], Iterable[tuple]],
                schema: str, size: int | None = 512) -> DataFrame:
    """Apply ``rows`` to the columns of ``df``, ``size`` rows at a time.

    ``rows`` takes one list per column and returns tuples in the order of ``schema``.
    Slices keep the Python objects of long texts few at a time.  Without a size, ``rows``
    gets all rows of a task at once; that is for tables of a known small size.
    """
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if size is None:
            batches = pa.Table.from_batches(some).combine_chunks().to_batches() if (some := list(batches)) else []
        for batch in batches:
            step = size or max(1, batch.num_rows)
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                found = list(rows([column.to_pylist() for column in part.columns]))
                if found:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(column, type=kind) for column, kind
                         in zip(zip(*found), types, strict=True)], names=names)

    types = _arrow_types(schema)
    return df.mapInArrow(run, schema)


_TYPES = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "float": pa.float32(),
          "boolean": pa.bool_(), "string": pa.string(), "binary": pa.binary()}


def _arrow_types(schema: str) -> list[pa.DataType]:
    types = []
    for part in schema.split(", "):
        kind = part.split()[1]
        inner = re.fullmatch(r"array<(\w+)>", kind)
        types.append(pa.list_(_TYPES[inner[1]]) if inner else _TYPES[kind])
    return types


def ascii_lower(text: str) -> str:
    """``text`` with A-Z lower-cased and everything else as it is."""
    return text.translate(_ASCII_LOWER)


def mix(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of 64-bit values."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Powers:
    """Powers of an odd multiplier and of its inverse, grown on demand per process."""

    up = np.ones(1, dtype=np.uint64)
    down = np.ones(1, dtype=np.uint64)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = 1 << n.bit_length()
            for name, base in (("up", _ODD), ("down", _INVERSE)):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                setattr(cls, name, np.cumprod(steps, dtype=np.uint64))
        return cls.up, cls.down


def word_hashes(text: str, lower: bool = True) -> np.ndarray:
    """A 64-bit hash of every word of ``text``, in order.

    Prefix sums of a polynomial over the bytes give each word's hash without a Python
    loop; equal words have equal hashes in every process.
    """
    data = text.encode("utf-8", "surrogatepass")
    if lower:
        data = data.translate(_BYTES_LOWER)
    code = np.frombuffer(data, dtype=np.uint8)
    inside = np.concatenate(([False], ~_SPACE[code], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edges[::2], edges[1::2]
    if not len(start):
        return np.zeros(0, dtype=np.uint64)
    up, down = Powers.of(len(code) + 1)
    total = np.zeros(len(code) + 1, dtype=np.uint64)
    np.cumsum((code.astype(np.uint64) + np.uint64(1)) * up[:len(code)], out=total[1:])
    return mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64))


def map_groups(df: DataFrame, keys: int, rows: Callable[[list[list]], Iterable[tuple]], schema: str) -> DataFrame:
    """Apply ``rows`` to each group of rows that agree in the first ``keys`` columns.

    ``rows`` gets one list per remaining column.  Tasks read their groups one after
    another from sorted rows, so a task holds one group at a time.
    """
    names, types = [part.split()[0] for part in schema.split(", ")], _arrow_types(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        found: list[tuple] = []

        def close() -> None:
            if held:
                table = pa.Table.from_batches(held)
                found.extend(rows([column.to_pylist() for column in table.columns[keys:]]))
                held.clear()

        last = None
        for batch in batches:
            key = list(zip(*(batch.column(k).to_pylist() for k in range(keys)), strict=True))
            cuts = [k for k in range(1, len(key)) if key[k] != key[k - 1]]
            for start, end in zip([0, *cuts], [*cuts, len(key)]):
                if end > start:
                    if key[start] != last:
                        close()
                        last = key[start]
                    held.append(batch.slice(start, end - start))
            if len(found) >= 5000:
                yield pa.RecordBatch.from_arrays([pa.array(x, type=t) for x, t in zip(zip(*found), types, strict=True)], names=names)
                found.clear()
        close()
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(x, type=t) for x, t in zip(zip(*found), types, strict=True)], names=names)

    return df.repartition(*df.columns[:keys]).sortWithinPartitions(*df.columns[:keys]).mapInArrow(run, schema)
