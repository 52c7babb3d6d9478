"""Jobs on documents and embeddings against brute force, known counts and held-out rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from memberlens.llm import (embedding_duplicates, language, near_duplicates, privacy, quality)
from memberlens.llm.components import connected_components
from tests.llm.rows import ODD_TEXTS, folder, prose, table

SPACE = re.compile(r"[^\x20\x09-\x0D]+")


def smallest_reachable(n: int, links: set[tuple[int, int]]) -> list[int]:
    low = list(range(n))
    for _ in range(n):
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    return low


def test_connected_components(spark):
    dice = random.Random(1)
    links = {(k, k + 1) for k in range(40)} | {(50, k) for k in range(51, 90)} | {(dice.randrange(90, 200), dice.randrange(90, 200)) for _ in range(60)}
    rows = [*links, (3, 3), (None, 4)]
    found = {row.id: row.component for row in connected_components(spark.createDataFrame(rows, "a long, b long")).collect()}
    low = smallest_reachable(200, links)
    assert found == {k: low[k] for pair in links if pair[0] != pair[1] for k in pair}
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_links_to_the_smallest_id_take_one_round(spark, monkeypatch):
    links = spark.createDataFrame([(k, k // 10 * 10) for k in range(100)], "a long, b long")
    cuts, checkpoint = [], type(links).checkpoint
    monkeypatch.setattr(type(links), "checkpoint", lambda df: cuts.append(1) or checkpoint(df))
    found = dict(map(tuple, connected_components(links).collect()))
    assert found == {k: k // 10 * 10 for k in range(100)} and len(cuts) == 2


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "NODE_DOCUMENTS", 8)  # so that nodes branch and are cut into blocks
    dice, texts = random.Random(2), list(ODD_TEXTS)
    for seed in range(25):
        base = prose(seed, 120).split()
        for _ in range(dice.choice([1, 2, 3, 25])):
            copy = list(base)
            for _ in range(dice.choice([0, 0, 1, 2, 4, 6])):
                copy[dice.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy).upper() if dice.random() < 0.2 else " ".join(copy))
    sets = []
    for text in texts:
        words = SPACE.findall((text or "").lower())
        sets.append({tuple(words[k:k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set()))
    links = {(a, b) for a in range(len(sets)) for b in range(a) if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])}
    low = smallest_reachable(len(texts), links)
    found = near_duplicates.group_near_duplicates(table(spark, texts)).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found) == [
        (k, len(some), low[k], low[k] == k) for k, some in enumerate(sets)]


def template_family(n: int) -> list[str]:
    """Texts with 70% of their shingles in common, and each two neighbours 77%."""
    template = " ".join(f"t{k}" for k in range(80))
    return [" ".join([template, *(f"pair{k // 2}x{j}" for j in range(4)), *(f"own{k}x{j}" for j in range(12))]) for k in range(n)]


def test_template_family_larger_than_several_nodes(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "NODE_DOCUMENTS", 8)
    found = near_duplicates.group_near_duplicates(table(spark, template_family(200))).collect()
    assert {row.doc_id: row.component_id for row in found} == {k: k // 2 * 2 for k in range(200)}


def test_rare_shingles_link_all_that_is_apart(spark, scratch_dir):
    texts = spark.createDataFrame(list(enumerate(template_family(40))), "id long, text string")
    links = near_duplicates.link_by_rare_shingles(texts, None, f"{scratch_dir}/apart").collect()
    assert {tuple(link) for link in links} == {(k, k + 1) for k in range(0, 40, 2)}
    groups = spark.createDataFrame([(k, k // 2 * 2) for k in range(2, 40)], "id long, component long")
    links = near_duplicates.link_by_rare_shingles(texts, groups, f"{scratch_dir}/known").collect()
    assert {tuple(link) for link in links} == {(0, 1)}


def test_similar_sets_of_any_sizes_share_a_rare_shingle(spark):
    dice = random.Random(9)
    bases = [prose(k, 60).split() for k in range(30)]
    texts = [" ".join(base[dice.randrange(12):60 - dice.randrange(12)]) for base in bases for _ in range(4)]
    rows = near_duplicates.rare_shingles(spark.createDataFrame(list(enumerate(texts)), "id long, text string")).collect()
    keys = [{row.key: row.place for row in rows if row.id == k} for k in range(len(texts))]
    sets = [set(near_duplicates.shingle_set(text).tolist()) for text in texts]
    near = [(a, b) for a in range(len(sets)) for b in range(a) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    assert len(near) > 30 and len({abs(len(sets[a]) - len(sets[b])) for a, b in near}) > 3
    for a, b in near:
        assert any(175 * min(len(sets[a]) - keys[a][key], len(sets[b]) - keys[b][key]) >= 75 * (len(sets[a]) + len(sets[b]))
                   for key in keys[a].keys() & keys[b].keys())


def test_embedding_groups_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_duplicates, "BLOCK", 40)
    dice = np.random.default_rng(3)
    vectors = [list(map(float, centre + dice.normal(size=8) * spread)) for centre in dice.normal(size=(30, 8)) for spread in (0, 0, .05, .1, .2, .3)]
    odd = [None, [], [0.0] * 8, [None, *[1.0] * 7], [math.nan] * 8, [math.inf] * 8, [1.0, 2.0], [2.0, 4.0]]
    rows = [(k, vector, k % 2) for k, vector in enumerate(vectors)]
    rows += [(k, vector, 0) for k, vector in enumerate(odd, len(rows))] + [(len(rows) + len(odd), vectors[0], None)]
    unit = [embedding_duplicates.unit_vector(vector) if label is not None else None for _, vector, label in rows]
    links = {(a, b) for a in range(len(rows)) for b in range(a) if unit[a] is not None and unit[b] is not None
             and len(unit[a]) == len(unit[b]) and rows[a][2] == rows[b][2] and unit[a] @ unit[b] >= 0.98}
    low, n = smallest_reachable(len(rows), links), Counter(k for pair in links for k in pair)
    found = embedding_duplicates.group_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert links and sorted(map(tuple, found.collect())) == [(k, n[k], low[k], low[k] == k) for k in range(len(rows))]


def edited(line: str, edits: int, dice: random.Random) -> str:
    """``line`` with letters changed, added and dropped at so many places."""
    letters = list(line)
    for _ in range(edits):
        at = dice.randrange(len(letters))
        letters[at:at + 1] = dice.choice([["x"], ["y"], ["z", letters[at]], []])
    return "".join(letters)


def test_text_counts():
    words = [f"w{k}" for k in range(20)]
    assert quality.text_counts(None) == quality.text_counts("") == quality.text_counts(" \n") == (0, 0, 0, 0, 0)
    text = " ".join(words[:10] + words[:10]) + "\n#*x\n\n#*x\n"
    assert quality.text_counts(text) == (22, 46, 4, 1, 20)
    dice = random.Random(4)
    for _ in range(100):
        some = dice.choices("abc", k=dice.randrange(60))
        runs = Counter(tuple(some[k:k + 8]) for k in range(len(some) - 7))
        inside = {k + j for k in range(len(some) - 7) if runs[tuple(some[k:k + 8])] > 1 for j in range(8)}
        assert quality.repeated_words(some) == len(inside)


def test_quality_model_learns_the_labels(spark, scratch_dir):
    good, bad = [prose(k, 60) for k in range(60)], [prose(k, 60).replace(" ", "### ") for k in range(60)]
    docs = table(spark, good + bad + ODD_TEXTS)
    labels = spark.createDataFrame([(k, int(k < 60), 0) for k in range(120) if k % 2] + [(None, 1, 0), (1, None, 0)], "doc_id long, quality int, toxic int")
    rows = quality.document_quality(spark, folder(docs, scratch_dir, labels=labels)).collect()
    kept = {row.doc_id for row in rows if row.kept}
    assert len(rows) == 120 + len(ODD_TEXTS) and len(kept & set(range(60))) >= 58 and not kept - set(range(60))
    stage = quality.keep_good_documents(spark, docs, scratch_dir)
    assert {row.doc_id for row in stage.collect()} == kept and stage.columns == docs.columns


def test_languages_of_held_out_texts(spark, scratch_dir):
    sounds = {"xx": "an ber co dil en for", "yy": "ül ça ñu ßo éa zi", "zz": "ква ло ми ру та"}
    texts = [(lang, prose(k, 30, some)) for lang, some in sounds.items() for k in range(60)]
    docs = table(spark, [text for _, text in texts] + ODD_TEXTS, langs=[lang for lang, _ in texts] + [None] * len(ODD_TEXTS))
    found = {row.doc_id: row for row in language.document_languages(spark, folder(docs, scratch_dir)).collect()}
    for k, (lang, _) in enumerate(texts):
        assert found[k].held_out == (zlib.crc32(str(k).encode()) % 4 == 2)
        assert found[k].lang_pred == lang and 0 <= found[k].score <= 1
    for k, text in enumerate(ODD_TEXTS, len(texts)):
        assert (found[k].lang_pred == "und") == (not any(map(str.isalpha, text or "")))


def test_personal_data_by_rule():
    # Addresses and numbers are made up for the test.
    text = "a.b@mail.example.org x 10.0.0.255 and 1.2.3.999, card 4111 1111 1111 1111 or 4111 1111 1111 1112; +1 (555) 010-9999 a@b"
    found, failed = privacy.spans_by_rule(text)
    assert [(privacy.KINDS[kind], text[start:end]) for start, kind, end in found] == [
        ("email", "a.b@mail.example.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    assert [text[start:end] for start, _, end in failed] == ["4111 1111 1111 1112"]
    assert privacy.spans_by_rule("a" * 200_000 + "1" * 200_000) == ([], [])


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the plain patterns, each kind searched from left to right."""
    def digits(part: str) -> str:
        return re.sub("[^0-9]", "", part)

    def luhn(number: str) -> bool:
        return sum(int(d) if k % 2 == 0 else sum(map(int, str(2 * int(d)))) for k, d in enumerate(reversed(number))) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda part: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda part: all(int(x) <= 255 for x in part.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda part: 12 <= len(digits(part)) <= 19 and luhn(digits(part))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda part: 9 <= len(digits(part)) <= 15),
    }
    found = [(m.start(), list(rules).index(kind), kind, m.end()) for kind, (pattern, right) in rules.items()
             for m in re.finditer(pattern, text) if right(m[0])]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_base_spans_equal_the_plain_patterns(spark):
    dice = random.Random(8)
    # Made-up addresses and numbers, cut up and joined at random.
    parts = ["ab", "x.y", "@", "mail.example.org", ".", "10", "255", "256", "0", "4111 1111 1111 1111", "4111-1111", " ", "-", "+1", "(555)", "é", "\n", "00"]
    texts = ["".join(dice.choices(parts, k=dice.randrange(1, 25))) for _ in range(1500)] + ODD_TEXTS
    for row in privacy.find_personal_data(table(spark, texts)).collect():
        spans = plain_spans(texts[row.doc_id] or "")
        written = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert row.base_sha256 == hashlib.sha256(written.encode()).hexdigest(), texts[row.doc_id]
        counts = Counter(kind for kind, *_ in spans)
        assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == tuple(counts[kind] for kind in ("email", "ip", "card", "phone"))


def test_personal_data_is_masked(spark):
    # Made-up credentials and addresses.
    texts = [f'{prose(k, 20)} token = "{k:02}{"a1b2c3d4" * 4}ef" mail me{k}@example.org now' for k in range(30)] + ODD_TEXTS
    masked = {row.doc_id: row.text for row in privacy.mask_personal_data(table(spark, texts)).collect()}
    assert all(masked[k] == f'{prose(k, 20)} token = "<secret>" mail <email> now' for k in range(30))
    assert [masked[k] for k in range(30, len(texts))] == ODD_TEXTS
