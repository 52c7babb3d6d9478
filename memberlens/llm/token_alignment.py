"""Which tokens of two tokenizers stand for the same stretches of text.

Both tokenizers cut the same bytes.  Places where a token of each ends divide a text into
groups; within a group, two tokens are linked when their bytes overlap.  How often a pair
is linked over the whole corpus tells which tokens correspond, for example to carry
embeddings over from one vocabulary to another.

Most groups hold one token of each side with the same bytes.  An array from the first
vocabulary to the second names that counterpart, so such links are counted in a vector
as long as the vocabulary; only links of irregular groups are counted pair by pair.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.llm.batches import documents, map_batches
from memberlens.llm.encoder import tokenizer_file
from memberlens.llm.prefix_bpe import SPLIT
from memberlens.session import checkpoint_root, work_dir

#: Pairs that tasks look up by themselves, the most frequent ones; all others are joined.
FREQUENT_PAIRS = 200_000


def byte_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable characters of Latin-1 stand for themselves, the other bytes for the
    characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + k): b for k, b in enumerate(others)}


class TokenAligner:
    """Aligns the tokens of a byte-level BPE file (A) and a sentencepiece model (B)."""

    _made: dict[int, TokenAligner] = {}

    def __init__(self, byte_definition: str, piece_model: bytes):
        self.byte_definition, self.piece_model = byte_definition, piece_model

    def __reduce__(self) -> tuple:
        return TokenAligner.of, (self.byte_definition, self.piece_model)

    @classmethod
    def of(cls, byte_definition: str, piece_model: bytes) -> TokenAligner:
        """The process's aligner for these files."""
        key = hash((byte_definition, piece_model))
        if key not in cls._made:
            cls._made[key] = cls(byte_definition, piece_model)
        return cls._made[key]

    @cached_property
    def a_bytes(self) -> list[bytes]:
        definition, byte = json.loads(self.byte_definition), byte_characters()
        added = {token["id"] for token in definition["added_tokens"]}
        vocabulary = definition["model"]["vocab"]
        found = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            if i not in added:
                found[i] = bytes(byte[character] for character in token)
        return found

    @cached_property
    def b_bytes(self) -> list[bytes]:
        pieces = map(self.pieces.id_to_piece, range(self.pieces.get_piece_size()))
        return [bytes.fromhex(code[1]) if (code := re.fullmatch("<0x([0-9A-F]{2})>", piece))
                else piece.replace("▁", " ").encode() for piece in pieces]

    @cached_property
    def pieces(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.piece_model)

    @cached_property
    def merges(self) -> tiktoken.Encoding:
        # The ids of this kind of file follow the order of the merges, so they are the ranks.
        ranks = {token: i for i, token in enumerate(self.a_bytes) if token}
        return tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def counterpart(self) -> np.ndarray:
        """For each A id, the first B id with the same bytes, or -1."""
        first = {token: i for i, token in reversed([*enumerate(self.b_bytes)]) if token}
        return np.array([first.get(token, -1) for token in self.a_bytes], dtype=np.int64)

    @cached_property
    def lengths(self) -> tuple[np.ndarray, np.ndarray]:
        return tuple(np.array([len(token) for token in side], dtype=np.int64) for side in (self.a_bytes, self.b_bytes))

    @cached_property
    def written(self) -> list[str]:
        """Ids with what may follow them: A with , and |, then B with , and ;."""
        return [f"{i}{mark}" for side, marks in ((self.a_bytes, ",|"), (self.b_bytes, ",;"))
                for mark in marks for i in range(len(side))]

    def tokens(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """The A ids of a space and the text, and the B ids of the text.

        Both are empty if the text is, or if either side's tokens do not give its bytes back.
        """
        none = np.zeros(0, dtype=np.int64)
        if not text:
            return none, none
        a, b, data = self.merges.encode_ordinary(" " + text), self.pieces.encode(text), b" " + text.encode()
        if b"".join(map(self.b_bytes.__getitem__, b)) != data or b"".join(map(self.a_bytes.__getitem__, a)) != data:
            return none, none
        return np.array(a, dtype=np.int64), np.array(b, dtype=np.int64)

    def links(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each link, the positions of its tokens in ``a`` and ``b``, and whether its group ends there.

        Tokens that overlap do so in one stretch between two neighbouring ends.
        """
        a_ends, b_ends = np.cumsum(self.lengths[0][a]), np.cumsum(self.lengths[1][b])
        at = np.zeros((2, int(a_ends[-1]) + 1 if len(a) else 1), dtype=bool)
        at[0, a_ends] = at[1, b_ends] = True
        a_end, b_end = at[:, np.flatnonzero(at[0] | at[1])]
        return np.cumsum(a_end) - a_end, np.cumsum(b_end) - b_end, a_end & b_end

    def groups_text(self, a: np.ndarray, b: np.ndarray, closes: np.ndarray, at_a: np.ndarray, at_b: np.ndarray) -> str:
        """The groups as ``a1,a2|b1;a3|b2,b3``."""
        last_a, last_b = at_a[closes], at_b[closes]  # the tokens that end the groups
        a_group = np.searchsorted(last_a, np.arange(len(a)))
        b_group = np.searchsorted(last_b, np.arange(len(b)))
        before_a = np.concatenate(([0], last_b + 1))[a_group]
        after_b = (last_a + 1)[b_group]
        order = np.empty(len(a) + len(b), dtype=np.int64)
        sizes = len(self.a_bytes), len(self.b_bytes)
        a_code, b_code = a.copy(), b + 2 * sizes[0]
        a_code[last_a] += sizes[0]
        b_code[last_b] += sizes[1]
        order[np.arange(len(a)) + before_a] = a_code
        order[np.arange(len(b)) + after_b] = b_code
        return "".join(map(self.written.__getitem__, order.tolist()))[:-1]

    def align(self, text: str | None) -> tuple:
        """Numbers of A tokens, B tokens and groups, the digest of the groups, the A ids of regular
        links, and the different pairs of all other links with how often each occurs."""
        a, b = self.tokens(text)
        if not len(a):
            return 0, 0, 0, "", b"", b"", b""
        at_a, at_b, closes = self.links(a, b)
        pair_a, pair_b = a[at_a], b[at_b]
        opens = np.concatenate(([True], closes[:-1]))
        regular = opens & closes & (self.counterpart[pair_a] == pair_b)
        pairs, times = np.unique((pair_a * len(self.b_bytes) + pair_b)[~regular], return_counts=True)
        digest = hashlib.sha256(self.groups_text(a, b, closes, at_a, at_b).encode()).hexdigest()
        return (len(a), len(b), int(closes.sum()), digest, pair_a[regular].astype("<u4").tobytes(),
                pairs.astype("<i8").tobytes(), times.astype("<i4").tobytes())


def aligned(docs: DataFrame, aligner: TokenAligner) -> DataFrame:
    """The alignment of each text, stored and read back: row, doc_id and the fields of ``align``."""
    spark, path = docs.sparkSession, work_dir(docs.sparkSession, "token-alignment")

    def rows(columns: list[list]) -> Iterator[tuple]:
        for doc_id, text in zip(*columns, strict=True):
            yield doc_id, *aligner.align(text)

    map_batches(docs.select("doc_id", "text"), rows,
                "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, "
                "regular binary, pairs binary, times binary") \
        .withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path)


def pair_counts(alignments: DataFrame, aligner: TokenAligner) -> DataFrame:
    """How often each pair of tokens is linked: pair (A id times the size of B, plus B id), b, n and
    whether no other pair of the same B id has more links (top)."""
    size, counterpart = len(aligner.b_bytes), aligner.counterpart

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = np.zeros(len(counterpart), dtype=np.int64)
        for batch in batches:
            regular, pairs, times = (np.frombuffer(b"".join(column.to_pylist()), dtype=kind)
                                     for column, kind in zip(batch.columns, ("<u4", "<i8", "<i4"), strict=True))
            vector += np.bincount(regular, minlength=len(vector))
            found, place = np.unique(pairs, return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found), pa.array(np.bincount(place, times, len(found)).astype(np.int64))], names=["pair", "n"])
        used = np.flatnonzero(vector)
        yield pa.RecordBatch.from_arrays([pa.array(used * size + counterpart[used]), pa.array(vector[used])],
                                         names=["pair", "n"])

    checkpoint_root(alignments.sparkSession)
    counts = (alignments.select("regular", "pairs", "times").mapInArrow(count, "pair long, n long")
              .groupBy("pair").agg(F.sum("n").alias("n")).withColumn("b", F.col("pair") % size).checkpoint())
    most = counts.groupBy("b").agg(F.max("n").alias("most"))
    return counts.join(most, "b").select("pair", "b", "n", (F.col("n") == F.col("most")).alias("top"))


def frequent_pairs(counts: DataFrame, limit: int) -> int:
    """The smallest number of links, a power of two, that at most ``limit`` pairs reach."""
    sizes = counts.groupBy(F.floor(F.log2("n")).cast("int").alias("power")).count().collect()
    total, least = 0, 62
    for power, n in sorted(map(tuple, sizes), reverse=True):
        total += n
        if total > limit:
            break
        least = power
    return 1 << least


def linked_tokens(docs: DataFrame, aligner: TokenAligner) -> DataFrame:
    """The table of linked tokens over all texts: a, b, links and whether it is the B token's best."""
    size = len(aligner.b_bytes)
    return pair_counts(aligned(docs, aligner), aligner).select(
        F.expr(f"pair div {size}").alias("a"), "b", F.col("n").alias("links"), F.col("top").alias("best"))


def align_documents(docs: DataFrame, aligner: TokenAligner, frequent: int = FREQUENT_PAIRS) -> DataFrame:
    """How well the tokens of each text correspond, a row for each row of ``docs``.

    ``docs`` has doc_id and text; other columns are not looked at.  Returns doc_id, the numbers of
    tokens (n_a, n_b), groups and links, n_best (links to the A token that the B token has most
    links with over all texts; ties count), count_sum (the corpus-wide number of links of each
    link's pair, summed) and groups_sha256.  Texts that are null, empty or not given back by
    either tokenizer get zeros and an empty digest.  An empty table gives an empty one.
    """
    alignments = aligned(docs, aligner)
    counts = pair_counts(alignments, aligner)
    least = frequent_pairs(counts, frequent)
    # At most ``frequent`` pairs, and one number for each token of A, reach the driver and the tasks.
    common = counts.where(F.col("n") >= least).select("pair", "n", "top").toArrow().sort_by("pair")
    known, n, top = (common[name].to_numpy() for name in ("pair", "n", "top"))
    size, counterpart = len(aligner.b_bytes), aligner.counterpart

    def look_up(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if not len(known):
            return np.zeros((3, len(pairs)), dtype=np.int64)
        place = np.minimum(np.searchsorted(known, pairs), len(known) - 1)
        hit = known[place] == pairs
        return hit, n[place] * hit, top[place] & hit

    def rows(columns: list[list]) -> Iterator[tuple]:
        for row, *data in zip(*columns, strict=True):
            regular, pairs, times = (np.frombuffer(d, dtype=kind) for d, kind in zip(data, ("<u4", "<i8", "<i4"), strict=True))
            ids, seen = np.unique(regular, return_counts=True)
            pairs, times = np.append(pairs, ids * size + counterpart[ids]), np.append(times, seen).astype(np.int64)
            hit, found, best = look_up(pairs)
            rest = np.flatnonzero(hit == 0)
            yield row, int(times @ found), int(times @ best), pairs[rest], times[rest]

    sums = map_batches(alignments.select("row", "regular", "pairs", "times"), rows,
                       "row long, count_sum long, n_best long, pairs array<long>, times array<long>")
    path = work_dir(docs.sparkSession, "token-links")
    sums.write.parquet(path)
    sums = docs.sparkSession.read.parquet(path)
    rare = (sums.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link"))
            .join(counts.where(F.col("n") < least), F.col("link.pairs") == F.col("pair"))
            .select("row", (F.col("link.times") * F.col("n")).alias("count_sum"),
                    F.when(F.col("top"), F.col("link.times")).otherwise(0).alias("n_best")))
    totals = (sums.select("row", "count_sum", "n_best").unionByName(rare)
              .groupBy("row").agg(F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best")))
    return (alignments.drop("regular", "pairs", "times").join(totals, "row")
            .select("doc_id", "n_a", "n_b", "n_groups",
                    F.when(F.col("n_a") > 0, F.col("n_a") + F.col("n_b") - F.col("n_groups")).otherwise(0).alias("n_links"),
                    "n_best", "count_sum", "groups_sha256"))


def read_aligner(folder: str | None = None) -> TokenAligner:
    """The aligner of two public tokenizers; ``folder`` defaults to TOKENIZER_DIR."""
    with open(tokenizer_file("byte_bpe_50k.json", folder), encoding="utf-8") as a, \
            open(tokenizer_file("piece_bpe_32k.model", folder), "rb") as b:
        return TokenAligner.of(a.read(), b.read())


def document_token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How well the tokens of two public tokenizers correspond in each document of a folder."""
    return align_documents(documents(spark, folder), read_aligner())
