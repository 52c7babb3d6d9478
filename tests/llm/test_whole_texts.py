"""Exact duplicates, importance resampling and token alignment against plain Python versions."""

from __future__ import annotations

import bisect
import functools
import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from memberlens.llm import exact_duplicates, importance_sampling, token_alignment
from memberlens.plans.common import reference_sql
from tests.llm.rows import ODD_TEXTS, prose, table

#: Names that the operators use for columns of their own.
CLASHING = ["sha", "body", "size", "head", "part", "row", "rank", "score", "pair", "n", "kept", "kept_id", "buckets"]


def with_clashes(docs):
    return docs.select("*", *[F.lit("extra").alias(name) for name in CLASHING])


def copies() -> list[str | None]:
    dice, texts = random.Random(1), list(ODD_TEXTS)
    for seed in range(20):
        base = prose(seed, 30)
        for _ in range(dice.choice([1, 2, 3, 40])):
            texts.append(base.replace(" ", dice.choice([" ", "  ", "\n", "\t\r"])) + dice.choice(["", " ", "\n"]))
    return texts + [prose(5, 40_000), prose(5, 40_000) + " "]


def test_equal_texts_keep_the_longest_then_the_first(spark):
    texts = copies()
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]+", "", text or "")].append((-len(text or ""), doc_id))
    expected = sorted((doc_id, min(group)[1], len(group), min(group)[1] == doc_id, hashlib.sha256(body.encode()).hexdigest())
                      for body, group in groups.items() for _, doc_id in group)
    docs = with_clashes(table(spark, texts)).repartition(7)
    assert sorted(map(tuple, exact_duplicates.group_equal_texts(docs).collect())) == expected
    kept = exact_duplicates.keep_one_of_equal_texts(docs)
    assert kept.columns == docs.columns
    assert sorted(row.doc_id for row in kept.collect()) == [row[0] for row in expected if row[3]]


def test_copies_that_fill_several_tasks_are_one_group(spark):
    docs = table(spark, ["a b"] * 900 + ["a  b"] + ["0", "z"])
    found = exact_duplicates.group_equal_texts(docs).collect()
    assert {(row.keep_id, row.group_size) for row in found if row.doc_id <= 900} == {(900, 901)}
    assert sorted(row.doc_id for row in found if row.kept) == [900, 901, 902]


def test_equal_texts_with_repeated_and_missing_ids(spark):
    found = exact_duplicates.group_equal_texts(table(spark, ["a", "a", "a", None, ""], [1, 1, None, None, None])).collect()
    assert Counter((row.keep_id, row.group_size, row.kept) for row in found) == {
        (1, 3, True): 1, (1, 3, False): 2, (None, 2, True): 1, (None, 2, False): 1}
    assert exact_duplicates.group_equal_texts(table(spark, [])).collect() == []


def test_equal_texts_match_reference_sql(spark, small_dir):
    con = duckdb.connect()
    con.execute(f"create view documents as from '{small_dir}/documents.parquet'")
    expected = con.execute(reference_sql("exact_duplicates", "memberlens.llm")).fetchall()
    found = exact_duplicates.document_exact_duplicates(spark, small_dir).collect()
    assert sorted(map(tuple, found)) == sorted(expected)


def word_runs(text: str | None, ngram: int) -> list[str]:
    lower = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
    words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return [" ".join(words[k:k + n]) for n in range(1, ngram + 1) for k in range(len(words) - n + 1)]


@pytest.mark.parametrize(("ngram", "buckets", "percent"), [(1, 10_000, 10), (3, 50, 35)])
def test_resampling_equals_the_formula(spark, ngram, buckets, percent):
    texts = ODD_TEXTS + [prose(k, 3 * k) for k in range(60)] + [prose(3, 30_000), "ÉÀ " * 30, "a-b_c" * 30]
    targets = [prose(4, 200), None, "", "Lo, mer lo MER"]
    runs = [[zlib.crc32(run.encode()) % buckets for run in word_runs(text, ngram)] for text in texts]
    seen = Counter(bucket for found in runs for bucket in found)
    wanted = Counter(zlib.crc32(run.encode()) % buckets for text in targets for run in word_runs(text, ngram))
    n_seen, n_wanted = sum(seen.values()), sum(wanted.values())
    gains = [math.floor(1000 * math.log((wanted[b] + 1) * (n_seen + buckets) / ((seen[b] + 1) * (n_wanted + buckets))))
             for b in range(buckets)]
    expected = {}
    for doc_id, found in enumerate(runs):
        weight = sum(gains[b] for b in found) // len(found) if found else 0
        chance = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((chance + 0.5) / 4294967296)))
        expected[doc_id] = [len(found), weight, score, None]
    long_enough = [k for k, text in enumerate(texts) if len(word_runs(text, 1)) >= 20]
    long_enough.sort(key=lambda k: (-expected[k][2], k))
    for rank, doc_id in enumerate(long_enough[:percent * len(long_enough) // 100], 1):
        expected[doc_id][3] = rank
    found = importance_sampling.resample(with_clashes(table(spark, texts)), table(spark, targets), percent, ngram, buckets).collect()
    assert {row.doc_id: [*row][1:] for row in found} == expected
    assert len(found) == len(texts)


def test_resampling_prefers_texts_like_the_targets(spark):
    near, far = "an ber co dil en", "to ru vi sel pa"
    docs = table(spark, [prose(k, 60, near if k % 2 else far) for k in range(400)])
    drawn = importance_sampling.resample(docs, table(spark, [prose(1000, 400, near)]), percent=25).where("rank is not null").collect()
    assert sorted(row["rank"] for row in drawn) == [*range(1, 101)]
    assert sum(row.doc_id % 2 for row in drawn) >= 65  # 50 without weights, give or take 5


def test_resampling_of_equal_rows_and_empty_tables(spark):
    rows = table(spark, [prose(1, 30)] * 10, [5] * 6 + [None] * 4)
    found = importance_sampling.resample(rows, table(spark, []), percent=50).collect()
    assert sorted(row["rank"] for row in found if row["rank"]) == [1, 2, 3, 4, 5]
    assert importance_sampling.resample(table(spark, []), table(spark, ["a"])).collect() == []


@functools.cache
def byte_tokenizer() -> Tokenizer:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return tokenizer


def plain_alignment(aligner, text: str | None):
    """Tokens with their bytes' places, found one by one; None where there are no tokens."""
    if not text:
        return None
    byte, found = token_alignment.byte_characters(), byte_tokenizer().encode(" " + text, add_special_tokens=False)
    pieces = aligner.pieces.encode(text)
    sides = [(found.ids, [bytes(byte[c] for c in token) for token in found.tokens]), (pieces, [aligner.b_bytes[i] for i in pieces])]
    places = []
    for ids, tokens in sides:
        if b"".join(tokens) != (" " + text).encode():
            return None
        end, side = 0, []
        for i, token in zip(ids, tokens, strict=True):
            side.append((i, end, end := end + len(token)))
        places.append(side)
    return places


@pytest.mark.parametrize("frequent", [token_alignment.FREQUENT_PAIRS, 20, 0])
def test_alignment_equals_plain_version(spark, frequent):
    texts = ODD_TEXTS + ["▁", "a ▁b", "<0x41> <s>", "=-=-=--====", "z" * 2000, "  two  spaces "] + [prose(k, 8 * k) for k in range(20)]
    texts += ["the quick brown fox isn't here, 12345 times: Ελλάδα"] * 3 + [prose(1, 5000)]
    aligner = token_alignment.read_aligner()
    links, groups = {}, {}
    for doc_id, text in enumerate(texts):
        places = plain_alignment(aligner, text)
        if places:
            links[doc_id] = overlapping(*places)
            ends = sorted({end for *_, end in places[0]} & {end for *_, end in places[1]})
            members = [([], []) for _ in ends]
            for side in (0, 1):
                for i, _, end in places[side]:
                    members[bisect.bisect_left(ends, end)][side].append(str(i))
            groups[doc_id] = ";".join("|".join(map(",".join, sides)) for sides in members)
    counts = Counter(link for found in links.values() for link in found)
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    found = token_alignment.align_documents(with_clashes(table(spark, texts)), aligner, frequent).collect()
    assert len(found) == len(texts)
    for row in found:
        if row.doc_id not in links:
            assert tuple(row)[1:] == (0, 0, 0, 0, 0, 0, "")
            continue
        some = links[row.doc_id]
        assert (row.n_links, row.count_sum, row.n_best) == (
            len(some), sum(counts[link] for link in some), sum(counts[link] == best[link[1]] for link in some))
        assert row.groups_sha256 == hashlib.sha256(groups[row.doc_id].encode()).hexdigest()
        assert row.n_groups == groups[row.doc_id].count("|")


def overlapping(a: list[tuple], b: list[tuple]) -> list[tuple]:
    """Pairs of tokens whose bytes overlap."""
    found, first = [], 0
    for i, start, end in a:
        while b[first][2] <= start:
            first += 1
        k = first
        while k < len(b) and b[k][1] < end:
            found.append((i, b[k][0]))
            k += 1
    return found


def test_linked_tokens_and_empty_table(spark):
    aligner = token_alignment.read_aligner()
    found = token_alignment.linked_tokens(table(spark, ["the house", "the house"], [1, 1]), aligner).collect()
    named = {(aligner.a_bytes[row.a], aligner.b_bytes[row.b]): (row.links, row.best) for row in found}
    assert named == {(b" the", b" the"): (2, True), (b" house", b" house"): (2, True)}
    assert token_alignment.align_documents(table(spark, []), aligner).collect() == []
