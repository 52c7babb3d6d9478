"""Exact duplicates by content sort.

Texts count as equal when they are the same after deleting all ASCII white space.  Sampled
splitters deal the rows to tasks in the order of their content, each task sorts its share
on disk if need be, and equal texts then lie side by side, where each is compared in full
with the one before it.  The best row of a group comes first in that order, so the others
are dropped in one pass.

The order goes on after the text with its length and document id, so a text with very many
copies is cut over as many tasks as its rows need.  Splitters hold the beginning and the
digest of a text only, which keeps the sample small however long the texts are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.llm.batches import documents
from memberlens.session import work_dir

#: Characters of a text that its splitter holds in front of the digest.
HEAD = 32

_RUNS = pa.schema([("doc_id", pa.int64()), ("text_sha256", pa.string()), ("keep_id", pa.int64()),
                   ("group_size", pa.int64()), ("first", pa.bool_()), ("part", pa.int32()),
                   ("edge_body", pa.string())])


def group_equal_texts(docs: DataFrame) -> DataFrame:
    """Groups of equal texts: doc_id, keep_id, group_size, kept and text_sha256, a row for each row.

    ``docs`` has doc_id and text; other columns are not looked at.  The row with the most
    characters in its original text stays, then the one with the smallest id; one without
    an id comes last.  Null counts as an empty text, and all empty texts are equal.  Of rows that
    share an id and a text, one is kept.  An empty table gives an empty one.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    body = F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")
    rows = docs.select("doc_id", F.length(text).alias("size"), body.alias("body"),
                       F.substring(body, 1, HEAD).alias("head"), F.sha2(body, 256).alias("sha"))
    order = [F.asc("head"), F.asc("sha"), F.desc("size"), F.asc_nulls_last("doc_id")]
    path = work_dir(spark, "equal-texts")
    (rows.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "sha", "body")
     .mapInArrow(_find_runs, "doc_id long, text_sha256 string, keep_id long, group_size long, "
                 "first boolean, part int, edge_body string").write.parquet(path))
    runs = spark.read.parquet(path)
    # A text that goes on in the next task is the last of one and the first of another.
    across = (runs.where("edge_body is not null").groupBy("edge_body", F.col("text_sha256").alias("sha"))
              .agg(F.sum("group_size").alias("whole_size"), F.min("part").alias("first_part"),
                   F.min_by("keep_id", "part").alias("whole_keep_id"), F.count("*").alias("parts"))
              .where("parts > 1").drop("edge_body", "parts"))
    # Fewer rows than there are tasks, whatever the number of documents.
    joined = runs.join(F.broadcast(across), F.col("text_sha256") == F.col("sha"), "left")
    spans = F.col("sha").isNotNull()
    return joined.select(
        "doc_id", F.when(spans, F.col("whole_keep_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("whole_size", "group_size").alias("group_size"),
        (F.col("first") & (~spans | (F.col("part") == F.col("first_part")))).alias("kept"), "text_sha256")


def keep_one_of_equal_texts(docs: DataFrame) -> DataFrame:
    """``docs`` with all its columns, without the rows whose text another row keeps.

    Rows that share an id are one document: they stay or go together.
    """
    stays = (group_equal_texts(docs).groupBy("doc_id").agg(F.max("kept").alias("stays"))
             .where("stays").select(F.col("doc_id").alias("kept_id")))
    return docs.join(stays, docs["doc_id"].eqNullSafe(stays["kept_id"]), "left_semi")


def document_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts among all documents of a folder of tables."""
    return group_equal_texts(documents(spark, folder))


def _find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of equal neighbours in the sorted rows (doc_id, sha, body) of one task.

    Of the run that is still open, its text and the ids and digests of its rows are held.
    """
    part, body, held, closed = TaskContext.get().partitionId(), None, [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        ids, texts = batch.select([0, 1]), batch.column(2)
        new = np.ones(batch.num_rows, dtype=bool)
        new[1:] = pc.not_equal(texts[1:], texts[:-1]).to_numpy(zero_copy_only=False)
        new[0] = not held or texts[0] != body
        starts = np.flatnonzero(new)
        if not len(starts):
            held.append(ids)
            continue
        if held:
            held.append(ids.slice(0, starts[0]))
            yield _rows(pa.Table.from_batches(held), starts[:1] * 0, part, None if closed else body)
            closed += 1
        last = int(starts[-1])
        if last > starts[0]:
            yield _rows(pa.Table.from_batches([ids.slice(starts[0], last - starts[0])]), starts[:-1] - starts[0],
                        part, None if closed else texts[int(starts[0])])
            closed += len(starts) - 1
        held, body = [ids.slice(last)], texts[last]
    if held:
        yield _rows(pa.Table.from_batches(held), np.zeros(1, dtype=np.int64), part, body)


def _rows(ids: pa.Table, starts: np.ndarray, part: int, edge: pa.StringScalar | None) -> pa.RecordBatch:
    """The result rows of whole runs, which begin at ``starts``; ``edge`` is the first one's text
    if the run may go on in another task."""
    n = ids.num_rows
    sizes = np.diff(np.append(starts, n))
    first = np.zeros(n, dtype=bool)
    first[starts] = True
    doc_ids = ids.column(0).combine_chunks()
    columns = [doc_ids, ids.column(1).combine_chunks().cast(pa.string()), doc_ids.take(pa.array(np.repeat(starts, sizes))),
               np.repeat(sizes, sizes), first, np.full(n, part, dtype=np.int32),
               pa.array([edge.as_py() if edge is not None else None] + [None] * (n - 1), pa.string())]
    return pa.RecordBatch.from_arrays([pa.array(column, type=field.type) if isinstance(column, np.ndarray) else column
                                       for column, field in zip(columns, _RUNS, strict=True)], schema=_RUNS)
