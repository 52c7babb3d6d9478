"""Token stores, packing and prefix encoding against the tokenizer libraries themselves."""

from __future__ import annotations

import functools
import hashlib
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from memberlens.llm import packing, prefix_bpe, token_store
from memberlens.llm.batches import word_hashes
from memberlens.llm.encoder import TextEncoder, read_text, tokenizer_file
from tests.llm.rows import ODD_TEXTS, folder, prose, table

TEXTS = ODD_TEXTS + [prose(k, 5 * k) for k in range(40)] + [prose(7, 9000), "z" * 3000]


@functools.cache
def library(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def library_ids(name: str, text: str | None) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_give_the_librarys_ids(name):
    encoder = TextEncoder(read_text(tokenizer_file(name)))
    for text, ids in zip(TEXTS, encoder.ids(TEXTS), strict=True):
        assert np.frombuffer(ids, dtype="<u4").tolist() == library_ids(name, text), text


def test_direct_codes_give_any_id():
    dice = random.Random(1)
    for n in (0, 1, 7, 600, 5000):
        ids = np.array([dice.choice([0, 255, 256, 50_000, 65_536, 2**32 - 1, dice.randrange(300)])
                        for _ in range(n)], dtype=np.uint32)
        codes = token_store.DirectCodes(*token_store.DirectCodes.levels(ids))
        assert codes.all().tolist() == ids.tolist()
        assert [codes[i] for i in range(len(codes))] == ids.tolist()


def test_token_store_keeps_order_starts_and_ids(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(token_store, "SEGMENT_TOKENS", 500)
    ids = random.Random(5).sample(range(1000), len(TEXTS))
    source = folder(table(spark, TEXTS, ids), scratch_dir)
    found = {row.doc_id: row for row in token_store.document_token_ids(spark, source).collect()}
    start = 0
    for doc_id, text in sorted(zip(ids, TEXTS, strict=True), key=lambda x: x[0]):
        data = np.array(library_ids("byte_bpe_50k.json", text) + [2], dtype="<u4").tobytes()
        row = found[doc_id]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(data) // 4, zlib.crc32(data))
        start += len(data) // 4
    assert len(found) == len(TEXTS)


def test_packing_plan_uses_every_piece_and_fills_gaps():
    dice = random.Random(2)
    for capacity in (1, 10, 64):
        histogram = {length: dice.randrange(1, 50) for length in range(1, capacity + 1) if dice.random() < 0.7} or {1: 1}
        plan = packing.packing_plan(histogram, capacity)
        used = defaultdict(int)
        for lengths, times in plan:
            assert sum(lengths) <= capacity
            for length in lengths:
                used[length] += times
        assert used == histogram
        total = sum(length * n for length, n in histogram.items())
        large = sum(n for length, n in histogram.items() if 2 * length > capacity)
        assert sum(times for _, times in plan) <= max(-(-total // capacity), large) * 1.1 + 1


def test_three_lengths_fill_a_gap_when_the_first_pair_is_short_of_pieces():
    counts = np.bincount([4, 2, 3, 3], minlength=11)
    assert packing._exact_fill(counts, 10) == (4, 3, 3)
    assert counts.tolist() == np.bincount([4, 2, 3, 3], minlength=11).tolist()


def test_packed_documents_lie_gapless(spark, scratch_dir):
    rows = packing.packed_documents(spark, folder(table(spark, TEXTS), scratch_dir)).collect()
    places = defaultdict(list)
    pieces = defaultdict(list)
    for row in rows:
        places[row.sequence_id].append((row.offset, row.length))
        pieces[row.doc_id].append((row.piece, row.start, row.length, row.ids_crc32))
    for place in places.values():
        end = 0
        for offset, length in sorted(place):
            assert offset == end
            end += length
        assert end <= 4096
    for doc_id, text in enumerate(TEXTS):
        ids = np.array(library_ids("word_bpe_49k.json", text) + [1], dtype="<u4")
        expected = [(k, at, len(part := ids[at:at + 4096]), zlib.crc32(part.tobytes()))
                    for k, at in enumerate(range(0, len(ids), 4096))]
        assert sorted(pieces[doc_id]) == expected


def test_packed_sequences_hold_the_documents(spark):
    texts = TEXTS[:30]
    docs = table(spark, texts)
    found = packing.packed_sequences(docs, read_text(tokenizer_file("word_bpe_49k.json")), capacity=64).collect()
    expected = sorted(i for text in texts for i in [*library_ids("word_bpe_49k.json", text), 1])
    assert sorted(i for row in found for i in row.ids) == expected
    assert all(len(row.ids) <= 64 for row in found)


@pytest.fixture(scope="module")
def ranks():
    return prefix_bpe.load_ranks(read_text(tokenizer_file("byte_bpe_50k.tiktoken")))


@pytest.fixture(scope="module")
def merges(ranks):
    return tiktoken.Encoding("own", pat_str=prefix_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})


def test_prefix_encoding_equals_the_library(ranks, merges):
    encoder = prefix_bpe.PrefixTextEncoder(read_text(tokenizer_file("byte_bpe_50k.tiktoken")))
    dice = random.Random(3)
    noise = ["".join(dice.choices("aabehnst ', 1.é̈日\t\n", k=200)) for _ in range(200)]
    for text in TEXTS + noise:
        ids = encoder.ids(text)
        assert np.frombuffer(ids, dtype="<u4").tolist() == merges.encode_ordinary(text or ""), text
        assert encoder.decode(ids) == (text or "").encode()


def test_pieces_that_begin_alike_share_their_start(ranks):
    encoding, filled = prefix_bpe.PrefixEncoding(ranks), []
    extend = encoding.extend
    encoding.extend = lambda data, last, upto: filled.append(upto + 1 - len(last)) or extend(data, last, upto)
    first, second = b" qzxvkwjq", b" qzxvkpqfzz"
    encoding.piece_ids(first)
    filled.clear()
    ids = encoding.piece_ids(second)
    assert sum(filled) == len(second) - prefix_bpe.HEAD and ids == prefix_bpe.PrefixTable(encoding, second).ids()


def test_prefix_table_appends_and_edits(ranks, merges):
    encoding = prefix_bpe.PrefixEncoding(ranks)
    dice = random.Random(4)
    for _ in range(60):
        data = "".join(dice.choices("abcdehinorst", k=400)).encode()
        grown = prefix_bpe.PrefixTable(encoding, data[:150])
        grown.append(data[150:])
        assert grown.ids() == prefix_bpe.PrefixTable(encoding, data).ids() == encoding.piece_ids(data)
        start = dice.randrange(300)
        end, new = start + dice.randrange(30), "".join(dice.choices("the ing", k=dice.randrange(12))).encode()
        redone = grown.replace(start, end, new)
        whole = prefix_bpe.PrefixTable(encoding, data[:start] + new + data[end:])
        assert (grown.data, grown.last) == (whole.data, whole.last)
        assert redone <= len(whole.data) - start


def test_encoded_documents(spark, scratch_dir, merges):
    found = prefix_bpe.encoded_documents(spark, folder(table(spark, TEXTS), scratch_dir)).collect()
    assert len(found) == len(TEXTS)
    for row in found:
        text = TEXTS[row.doc_id] or ""
        ids = np.array(merges.encode_ordinary(text), dtype="<u4").tobytes()
        assert row.n_tokens == len(ids) // 4
        assert row.ids_sha256 == hashlib.sha256(ids).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_empty_and_repeated_rows(spark, scratch_dir):
    empty = folder(table(spark, []), f"{scratch_dir}/empty")
    for job in (token_store.document_token_ids, packing.packed_documents, prefix_bpe.encoded_documents):
        assert job(spark, empty).collect() == []
    same = folder(table(spark, ["a b", "a b", None, "c"], [1, 1, None, 2]), f"{scratch_dir}/same")
    for job in (token_store.document_token_ids, packing.packed_documents, prefix_bpe.encoded_documents):
        assert sorted(row.doc_id or 0 for row in job(spark, same).collect()) == [0, 1, 1, 2]


def test_word_hashes_tell_words_apart():
    text = "One  two\tone\ntwo three É é one"
    words = ["one", "two", "one", "two", "three", "É", "é", "one"]
    found = word_hashes(text).tolist()
    assert len(found) == len(words)
    assert all((a == b) == (x == y) for a, x in zip(found, words) for b, y in zip(found, words))
    assert word_hashes("").tolist() == word_hashes(" \n").tolist() == []
