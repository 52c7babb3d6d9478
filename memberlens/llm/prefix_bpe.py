"""Byte-pair encoding by dynamic programming over prefixes.

The encoding of a byte string ends in exactly one token, and cutting that token off
leaves the encoding of the shorter prefix.  So it is enough to keep, for every prefix,
its last token: a token may follow the last token of the prefix before it if and only if
the merges, carried out in their order, would leave the border between the two alone.
The table can be extended byte by byte with exact results, and after an edit it is filled
anew only until it agrees with the old one again.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from memberlens.llm.batches import documents, map_batches
from memberlens.llm.encoder import KEPT_WORDS, PIECE, read_text, tokenizer_file

#: Where the tokenizer splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_NEVER = 1 << 62
#: Stands for the last token of the empty prefix.
START = -1
#: Bytes at the start of a piece whose table is kept, and how many such starts are.
HEAD, KEPT_HEADS = 6, 100_000


def load_ranks(text: str) -> dict[bytes, int]:
    """Token ranks from a rank file: a base64 token and its rank on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, text.splitlines())}


class PrefixEncoding:
    """Encodes byte strings by the ranks of a vocabulary; ids are ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self.halves: dict[int, tuple[int, int] | None] = {}
        self.borders: dict[tuple[int, int], bool] = {}
        self.heads: dict[bytes, tuple[int, ...]] = {}

    def _merged(self, data: bytes, down_to: int) -> list[bytes]:
        """The parts of ``data`` after merging lowest ranks first until ``down_to`` are left."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > down_to:
            best = min(((self.ranks.get(parts[i] + parts[i + 1], _NEVER), i) for i in range(len(parts) - 1)))
            if best[0] == _NEVER:
                break
            i = best[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _parts_of(self, token: int) -> tuple[int, int] | None:
        """The two tokens merged last to make a token; none for a single byte.

        A token that merging never makes gets itself as both parts; it ends no prefix.
        """
        if token not in self.halves:
            data = self.tokens[token]
            parts = self._merged(data, 2) if len(data) > 1 else []
            whole = len(parts) == 2 and self._merged(data, 1) == [data]
            self.halves[token] = None if len(data) == 1 else \
                (self.ranks[parts[0]], self.ranks[parts[1]]) if whole else (token, token)
        return self.halves[token]

    def _made(self, token: int) -> int:
        """When a token comes to be: bytes are there from the start."""
        return token if self._parts_of(token) else -1

    def reachable(self, token: int) -> bool:
        return self._parts_of(token) != (token, token)

    def may_follow(self, left: int, right: int) -> bool:
        """Whether merging ``left`` + ``right`` leaves the border between them alone.

        Goes back in time along both sides of the border.  Two parts that touched there
        would have merged if their merge came before the one that took either away; of
        equal merges, the one further left comes first.  ``left`` is START at the start of
        a string, where any token may stand that merging can make.
        """
        key = (left, right)
        left_gone = right_gone = _NEVER
        good = self.reachable(right)
        while good and left != START:
            rank = self.ranks.get(self.tokens[left] + self.tokens[right], _NEVER)
            if rank < _NEVER and rank < left_gone and rank <= right_gone:
                good = False
                break
            made_left, made_right = self._made(left), self._made(right)
            if made_left < 0 and made_right < 0:
                break
            if made_left > made_right:
                left_gone, left = left, self._parts_of(left)[1]
            else:
                right_gone, right = right, self._parts_of(right)[0]
        if len(self.borders) > 2_000_000:
            self.borders.clear()
        self.borders[key] = good
        return good

    def extend(self, data: bytes, last: list[int], upto: int) -> None:
        """Append to ``last`` the last token of each further prefix of ``data`` up to ``upto``."""
        token_at, borders, longest = self.ranks.get, self.borders, self.longest
        for end in range(len(last), upto + 1):
            # Only one token can stand here, and most are short.
            for start in range(end - 1, end - longest - 1 if end > longest else -1, -1):
                token = token_at(data[start:end])
                if token is None:
                    continue
                key = (last[start], token)
                good = borders.get(key)
                if self.may_follow(*key) if good is None else good:
                    last.append(token)
                    break
            else:
                raise ValueError("the vocabulary lacks a single byte")

    def piece_ids(self, data: bytes) -> list[int]:
        """The ids of one piece of the split pattern; a piece that is a token is that token."""
        whole = self.ranks.get(data)
        if whole is not None:
            return [whole]
        # Many pieces begin alike, and what follows doesn't change the table of the start.
        head = data[:HEAD]
        table = PrefixTable(self)
        if (last := self.heads.get(head)) is None:
            table.append(head)
            if len(self.heads) >= KEPT_HEADS:
                self.heads.clear()
            self.heads[head] = tuple(table.last)
        else:
            table.data, table.last = head, list(last)
        table.append(data[HEAD:])
        return table.ids()


class PrefixTable:
    """A byte string and the last token of each of its prefixes."""

    def __init__(self, encoding: PrefixEncoding, data: bytes = b""):
        self.encoding, self.data, self.last = encoding, b"", [START]
        self.append(data)

    def append(self, more: bytes) -> None:
        """Extend the string; entries that are there stay right."""
        self.data += more
        self.encoding.extend(self.data, self.last, len(self.data))

    def replace(self, start: int, end: int, new: bytes) -> int:
        """Put ``new`` in place of ``data[start:end]``; returns how many entries were redone.

        Entries further on depend only on as many before them as the longest token has
        bytes; once so many in a row come out as before, the old ones hold for the rest.
        """
        old, rest = self.last[end + 1:], len(self.data) - end
        self.data = self.data[:start] + new + self.data[end:]
        last = self.last = self.last[:start + 1]
        same = 0
        for at in range(start + 1, len(self.data) + 1):
            self.encoding.extend(self.data, last, at)
            k = at - (len(self.data) - rest) - 1
            same = same + 1 if k >= 0 and old[k] == last[-1] else 0
            if same >= self.encoding.longest:
                last += old[k + 1:]
                return at - start
        return len(self.data) - start

    def ids(self) -> list[int]:
        """The encoding, read off from the end."""
        found, at = [], len(self.data)
        while at:
            found.append(self.last[at])
            at -= len(self.encoding.tokens[found[-1]])
        return found[::-1]


class PrefixTextEncoder:
    """Encodes whole texts: split, then each distinct piece by its prefixes."""

    _made: dict[int, PrefixTextEncoder] = {}

    def __init__(self, rank_file: str):
        import regex

        self.encoding = PrefixEncoding(load_ranks(rank_file))
        self.split = regex.compile(SPLIT)
        self.seen: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    @classmethod
    def of(cls, rank_file: str) -> PrefixTextEncoder:
        """The process's encoder for this rank file."""
        key = hash(rank_file)
        if key not in cls._made:
            cls._made[key] = cls(rank_file)
        return cls._made[key]

    def _piece_ids(self, piece: str) -> bytes:
        if (ids := self.pieces.get(piece)) is None:
            ids = np.array(self.encoding.piece_ids(piece.encode("utf-8")), dtype="<u4").tobytes()
            self.pieces[piece] = ids
        return ids

    def ids(self, text: str | None) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers; null counts as empty."""
        runs = PIECE.findall(text) if text else []
        seen = self.seen
        if len(seen) + len(self.pieces) > KEPT_WORDS:
            seen.clear()
            self.pieces.clear()
        for run in set(runs).difference(seen):
            seen[run] = b"".join(map(self._piece_ids, self.split.findall(run)))
        return b"".join(map(seen.__getitem__, runs))

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.encoding.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


def encode_texts(docs: DataFrame, rank_file: str) -> DataFrame:
    """doc_id and ids (binary, little-endian unsigned 32-bit) of every text of ``docs``.

    One row per row of ``docs`` (doc_id, text); a null text gives no ids.
    """
    def rows(columns: list[list]) -> Iterator[tuple]:
        encoder = PrefixTextEncoder.of(rank_file)
        return ((name, encoder.ids(text)) for name, text in zip(*columns, strict=True))

    return map_batches(docs.select("doc_id", "text"), rows, "doc_id long, ids binary", size=64)


def decode_ids(encoded: DataFrame, rank_file: str) -> DataFrame:
    """doc_id, n_tokens, and SHA-256 digests of the ids and of the bytes decoded from them."""
    def rows(columns: list[list]) -> Iterator[tuple]:
        encoder = PrefixTextEncoder.of(rank_file)
        for name, ids in zip(*columns, strict=True):
            yield name, len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(encoder.decode(ids)).hexdigest()

    return map_batches(encoded.select("doc_id", "ids"), rows,
                       "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string", size=64)


def encoded_documents(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Encode every document and decode the ids again: digests of both per document."""
    rank_file = read_text(tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_folder))
    return decode_ids(encode_texts(documents(spark, folder), rank_file), rank_file)
