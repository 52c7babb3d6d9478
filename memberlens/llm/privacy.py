"""Personal data in documents: spans found by rules and by a classifier without labels.

Strict rules find e-mail addresses, IP addresses, card numbers and phone numbers; these
spans always count.  Looser patterns give more candidates, on which several labelers
vote: the rule itself, a checksum, words that usually stand before such data, the
characters around it and the variety of its own.  Expectation-maximisation over the
counts of vote combinations estimates how reliable each labeler is, and a classifier
trained on the result decides about every candidate.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.llm.batches import documents, map_batches

#: Kinds of personal data in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "secret")

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DIGIT = re.compile(r"[0-9]")
# A match can only begin where digits begin; the lookbehind saves trying the others.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LOOSE_PHONE = re.compile(r"(?<![0-9A-Za-z+-])\(?[0-9]{2,4}\)?[ .-][0-9]{3}[ .-][0-9]{3,4}(?![0-9A-Za-z])")
_LOOSE_SECRET = re.compile(r"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{16,}")

# Words that usually stand before data of a kind.
_BEFORE = {
    "email": {"mail", "email", "e-mail", "contact"},
    "ip": {"ip", "host", "server", "address"},
    "card": {"card", "visa", "mastercard", "credit"},
    "phone": {"phone", "tel", "telephone", "call", "mobile", "fax"},
    "secret": {"token", "secret", "password", "passwd", "key", "apikey", "api_key", "auth"},
}
# Words before numbers and codes that are not personal.
_PUBLIC = {"version", "license", "isbn", "issn", "doi", "commit", "sha1", "md5", "page", "no"}

NO_VOTE, YES, NO = 0, 1, 2
LABELERS = ("rule", "checksum", "gazetteer", "context", "variety")


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(x), 10)) for x in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, leftmost first; each sign is tried once with all that stands before it."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (found := _DOMAIN.match(text, at + 1)):
            end = found.end()
            yield start, end
        at = text.find("@", max(end, at + 1))


def _digits(part: str) -> str:
    return "".join(c for c in part if "0" <= c <= "9")


def spans_by_rule(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """Spans (start, place of the kind in KINDS, end) that pass the rules, and card-like ones that fail."""
    found = [(start, 0, end) for start, end in _emails(text)]
    failed = []
    if _DIGIT.search(text):
        found += [(m.start(), 1, m.end()) for m in _IP.finditer(text)
                  if all(len(x.lstrip("0")) < 4 and int(x.lstrip("0") or 0) < 256 for x in m[0].split("."))]
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 12 and 12 <= len(digits := _digits(m[0])) <= 19:
                (found if _luhn(digits) else failed).append((m.start(), 2, m.end()))
        if "+" in text:
            found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(found), failed


def _votes(text: str, start: int, kind: int, end: int, strict: bool) -> int:
    """The labelers' votes on a span, as digits of a number to base three."""
    part = text[start:end]
    digits = _digits(part)
    before = text[max(0, start - 24):start]
    words = re.findall(r"[a-z0-9_-]+", before.lower())
    word = words[-1] if words else ""
    checksum = NO_VOTE
    if KINDS[kind] == "card":
        checksum = YES if _luhn(digits) else NO
    elif KINDS[kind] == "secret" and re.fullmatch(r"(?:[0-9a-fA-F]{8})+", part):
        checksum = YES
    gazetteer = YES if word in _BEFORE[KINDS[kind]] else NO if word in _PUBLIC else NO_VOTE
    tail = before.rstrip(" \"'")[-1:]
    context = YES if tail and tail in "=:" else NO if text[end:end + 1].isalnum() or before[-1:].isalnum() else NO_VOTE
    variety = YES if len(set(part)) >= 8 or len(set(digits)) >= 4 else NO
    code = 0
    rule = YES if strict else NO if KINDS[kind] == "card" else NO_VOTE
    for vote in (rule, checksum, gazetteer, context, variety):
        code = 3 * code + vote
    return code


def candidates(text: str | None) -> list[tuple[int, int, int, bool, int]]:
    """Every candidate: start, kind, end, whether the rules found it, and the votes on it."""
    if not text:
        return []
    strict, loose = spans_by_rule(text)
    if not _DIGIT.search(text):
        return [(*span, True, _votes(text, *span, True)) for span in strict]
    loose += [(m.start(), 3, m.end()) for m in _LOOSE_PHONE.finditer(text)]
    loose += [(m.start(), 4, m.end()) for m in _LOOSE_SECRET.finditer(text)
              if _DIGIT.search(m[0]) and re.search("[A-Za-z]", m[0])]
    taken, kept, k = strict, [], 0
    for span in sorted(loose):  # those that overlap nothing found by rule or taken before
        while k < len(taken) and taken[k][2] <= span[0]:
            k += 1
        if (k == len(taken) or taken[k][0] >= span[2]) and (not kept or kept[-1][2] <= span[0]):
            kept.append(span)
    return sorted([(*span, True, _votes(text, *span, True)) for span in strict]
                  + [(*span, False, _votes(text, *span, False)) for span in kept])


def estimate_reliability(votes: np.ndarray, kinds: np.ndarray, n: np.ndarray, rounds: int = 100) -> np.ndarray:
    """The chance that a combination of votes is on personal data, by expectation-maximisation.

    ``votes`` has a row per combination and a column per labeler.  A labeler's votes are
    taken as independent of the others' given the truth; each kind has its own share.
    """
    chance = (0.5 + (votes == YES).sum(1)) / (1.0 + (votes != NO_VOTE).sum(1))
    for _ in range(rounds):
        share = np.zeros(len(KINDS))
        for kind in set(kinds.tolist()):
            own = kinds == kind
            share[kind] = (1 + (n * chance)[own].sum()) / (2 + n[own].sum())
        odds = np.log(share[kinds] / (1 - share[kinds]))
        for column in votes.T:
            for vote in (NO_VOTE, YES, NO):
                own = column == vote
                yes = (0.5 + (n * chance)[own].sum()) / (1.5 + (n * chance).sum())
                no = (0.5 + (n * (1 - chance))[own].sum()) / (1.5 + (n * (1 - chance)).sum())
                odds[own] += np.log(yes / no)
        chance = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return chance


def _traits(kinds: np.ndarray, votes: np.ndarray) -> np.ndarray:
    """One column per kind, and one per labeler and vote."""
    return np.hstack([kinds[:, None] == np.arange(len(KINDS))] + [votes == vote for vote in (NO_VOTE, YES, NO)]).astype(float)


def fit_span_classifier(docs: DataFrame) -> set[tuple[int, int]]:
    """The combinations (kind, votes) that the trained classifier takes as personal data.

    Spark counts the combinations over all texts of ``docs``; there are at most 3**5 for
    each kind, so estimating and training work on a small table.
    """
    def rows(columns: list[list]) -> Iterator[tuple]:
        return ((kind, code) for text in columns[0] for _, kind, _, _, code in candidates(text))

    counts = map_batches(docs.select("text"), rows, "kind int, votes int").groupBy("kind", "votes").count().collect()
    if not counts:
        return set()
    kinds = np.array([row.kind for row in counts])
    n = np.array([row["count"] for row in counts], dtype=float)
    powers = 3 ** np.arange(len(LABELERS))[::-1]
    votes = np.array([row.votes for row in counts])[:, None] // powers % 3
    target, x = estimate_reliability(votes, kinds, n), _traits(kinds, votes)
    weights, share = np.zeros(x.shape[1]), n / n.sum()
    for _ in range(3000):  # logistic regression on the estimated chances
        weights -= 0.5 * (x.T @ (share * (1 / (1 + np.exp(-(x @ weights))) - target)) + 1e-4 * weights)
    every = np.array(list(product(range(3), repeat=len(LABELERS))))
    return {(kind, int(code)) for kind in range(len(KINDS)) for code, raw in
            zip(every @ powers, _traits(np.full(len(every), kind), every) @ weights, strict=True) if raw > 0}


def personal_spans(text: str | None, accepted: set[tuple[int, int]]) -> list[tuple[int, int, int, bool]]:
    """Start, kind, end and whether by rule, of the spans that count, in order."""
    return [(start, kind, end, strict) for start, kind, end, strict, code in candidates(text)
            if strict or (kind, code) in accepted]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in every row of ``docs`` (doc_id, text); a null text has none.

    Counts and ``base_sha256`` cover the spans found by rule; ``spans`` lists all, each as
    kind:start:end in code points, the end exclusive.
    """
    accepted = docs.sparkSession.sparkContext.broadcast(fit_span_classifier(docs))

    def rows(columns: list[list]) -> Iterator[tuple]:
        for name, text in zip(*columns, strict=True):
            spans = personal_spans(text, accepted.value)
            base = ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end, strict in spans if strict)
            counts = [sum(strict and kind == k for _, kind, _, strict in spans) for k in range(4)]
            yield (name, *counts, hashlib.sha256(base.encode()).hexdigest(),
                   ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end, _ in spans))

    return map_batches(docs.select("doc_id", "text"), rows, "doc_id long, n_email long, n_ip long, n_card long, "
                       "n_phone long, base_sha256 string, spans string")


def mask(text: str | None, accepted: set[tuple[int, int]]) -> str | None:
    """The text with each span of personal data replaced by its kind in angle brackets."""
    parts, at = [], 0
    for start, kind, end, _ in personal_spans(text, accepted):
        if start >= at:
            parts += [text[at:start], f"<{KINDS[kind]}>"]
        at = max(at, end)
    return "".join(parts) + text[at:] if parts else text


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` masked; all rows and columns stay."""
    accepted = docs.sparkSession.sparkContext.broadcast(fit_span_classifier(docs))
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                texts = [mask(text, accepted.value) for text in part.column(place).to_pylist()]
                yield part.set_column(place, batch.schema.field(place), pa.array(texts, type=batch.schema.field(place).type))

    masked = docs.mapInArrow(run, docs.schema)
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return find_personal_data(documents(spark, folder))
