"""Language identification with one character language model per language.

Each model is an interpolated Kneser-Ney model of the letters within words: the highest
order uses counts, the lower ones the number of different letters seen before.  A text
gets the language whose model needs the fewest bits per letter.  How far the best
language must lead, and how many bits are still plausible, is calibrated on documents
that the models didn't see.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.llm.batches import documents, map_batches, mix

#: About so many labelled documents of each language are learned from, chosen by a hash.
DOCUMENTS_PER_LANGUAGE = 2000
#: Letters per n-gram, the discount, and the letters that an unseen one is drawn from.
ORDER, DISCOUNT, ALPHABET = 5, 0.75, 2000
#: Share of good texts of a language that the limit on its bits lets pass.
PASSING = 0.995
KEPT_WORDS = 500_000
UNKNOWN = "und"


def letter_words(token: str) -> list[str]:
    """The runs of letters in a token, lower-cased."""
    if token.isalpha():
        return [token.lower()]
    return "".join(c if c.isalpha() else " " for c in token.lower()).split()


def _grams(words: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
    """Hashes of the last 0, 1, ... ORDER letters at each position, and the words' starts.

    A word begins with marks that aren't predicted and closes with one that is.
    """
    pad = ORDER - 1
    text = "".join("\x02" * pad + word + "\x03" for word in words)
    code = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
    at = np.flatnonzero(code != 2)
    hashes = [np.zeros(len(at), dtype=np.uint64)]
    for k in range(ORDER):
        hashes.append(mix(hashes[-1] * np.uint64(31) + code[at - k] + np.uint64(1)))
    sizes = np.array([len(word) + 1 for word in words])
    return hashes, np.cumsum(sizes) - sizes


def _contexts(words: list[str]) -> list[np.ndarray]:
    """Hashes of the 0, 1, ... ORDER - 1 letters before each position."""
    pad = ORDER - 1
    text = "".join("\x02" * pad + word + "\x03" for word in words)
    code = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
    at = np.flatnonzero(code != 2)
    hashes = [np.zeros(len(at), dtype=np.uint64)]
    for k in range(1, ORDER):
        hashes.append(mix(hashes[-1] * np.uint64(31) + code[at - k] + np.uint64(1)))
    return hashes


def _lookup(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: float) -> np.ndarray:
    """Rows of ``values`` by sorted ``keys``; ``missing`` where a key isn't there."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where((keys[at] == wanted)[:, None], values[at], missing)


@dataclass
class LanguageModels:
    """Per order, sorted hashes with one column of values per language."""

    languages: list[str]
    shares: list[tuple[np.ndarray, np.ndarray]]    # n-gram: discounted share in its context
    backoff: list[tuple[np.ndarray, np.ndarray]]   # context: mass left to the next lower order
    temperature: float = 1.0
    limits: np.ndarray | None = None               # bits per letter that are still plausible

    @staticmethod
    def fit(counts: dict[str, Counter[str]]) -> LanguageModels:
        """Models from the word counts of each language."""
        languages = sorted(counts)
        tables: list[list[dict]] = [[], []]
        found: list[list[list]] = [[[] for _ in range(ORDER)] for _ in range(2)]
        for column, language in enumerate(languages):
            words = list(counts[language])
            grams, starts = _grams(words)
            contexts = _contexts(words)
            sizes = np.diff(np.append(starts, len(grams[0])))
            weight = np.repeat([counts[language][word] for word in words], sizes)
            for order in range(ORDER, 0, -1):
                if order == ORDER:
                    gram, first, owner = np.unique(grams[order], return_index=True, return_inverse=True)
                    number = np.bincount(owner, weights=weight)
                else:  # in how many different longer n-grams each one stands
                    _, longer = np.unique(grams[order + 1], return_index=True)
                    gram, at, owner = np.unique(grams[order][longer], return_index=True, return_inverse=True)
                    first, number = longer[at], np.bincount(owner).astype(float)
                context, inverse = np.unique(contexts[order - 1][first], return_inverse=True)
                total = np.bincount(inverse, weights=number)
                kinds = np.bincount(inverse)
                found[0][order - 1].append((column, gram, (number - DISCOUNT) / total[inverse]))
                found[1][order - 1].append((column, context, DISCOUNT * kinds / total))
        for kind, missing in ((0, 0.0), (1, 1.0)):
            for parts in found[kind]:
                keys = np.unique(np.concatenate([key for _, key, _ in parts]))
                values = np.full((len(keys), len(languages)), missing)
                for column, key, value in parts:
                    values[np.searchsorted(keys, key), column] = value
                tables[kind].append((keys, values))
        return LanguageModels(languages, *tables)

    def word_bits(self, words: list[str]) -> np.ndarray:
        """Bits that each language needs for each word, a row per word."""
        grams, starts = _grams(words)
        contexts = _contexts(words)
        chance = np.full((len(grams[0]), len(self.languages)), 1 / ALPHABET)
        for order in range(1, ORDER + 1):
            chance = _lookup(*self.shares[order - 1], grams[order], 0.0) \
                + _lookup(*self.backoff[order - 1], contexts[order - 1], 1.0) * chance
        return np.add.reduceat(-np.log2(chance), starts, axis=0)


class TextScorer:
    """Sums the bits of the words of texts; a token's bits are computed once per process."""

    def __init__(self, models: LanguageModels):
        self.models = models
        self._clear()

    def _clear(self) -> None:
        self.rows: dict[str, int] = {}
        self.bits = np.zeros((0, len(self.models.languages) + 1))

    def text_bits(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Per text the bits by language, and the letters and word ends that they are for."""
        tokens = [text.split() if text else [] for text in texts]
        if len(self.rows) > KEPT_WORDS:
            self._clear()
        new = list(set().union(*tokens).difference(self.rows))
        if new:
            words = [letter_words(token) for token in new]
            flat = [word for some in words for word in some]
            bits = np.zeros((len(new), len(self.models.languages) + 1))
            owner = np.repeat(np.arange(len(new)), [len(some) for some in words])
            if flat:
                sizes = np.array([[len(word) + 1] for word in flat])
                np.add.at(bits, owner, np.hstack((self.models.word_bits(flat), sizes)))
            self.rows.update(zip(new, range(len(self.bits), len(self.bits) + len(new))))
            self.bits = np.vstack((self.bits, bits))
        sums = np.array([self.bits[np.fromiter(map(self.rows.__getitem__, some), np.int64, len(some))].sum(0)
                         for some in tokens])
        return sums[:, :-1], sums[:, -1]

    def predict(self, texts: list[str | None]) -> Iterator[tuple[str, float, bool, float | None]]:
        """Language, chance, whether it is accepted, and bits per letter of each text."""
        models = self.models
        if not models.languages:
            yield from ((UNKNOWN, 0.0, False, None) for _ in texts)
            return
        bits, sizes = self.text_bits(texts)
        best = bits.argmin(1)
        lead = (bits - bits.min(1, keepdims=True)) / models.temperature
        chance = 1 / np.exp2(-np.minimum(lead, 1000)).sum(1)
        for k, size in enumerate(sizes.tolist()):
            if not size:
                yield UNKNOWN, 0.0, False, None
            else:
                each = float(bits[k, best[k]] / size)
                limit = models.limits[best[k]] if models.limits is not None else np.inf
                yield models.languages[best[k]], float(chance[k]), bool(each <= limit), each


def _calibrate(models: LanguageModels, texts: list[str], languages: list[str]) -> None:
    """Set the temperature that makes chances right, and each language's limit on bits."""
    bits, sizes = TextScorer(models).text_bits(texts)
    truth = np.array([models.languages.index(language) for language in languages])
    good = sizes > 0
    bits, sizes, truth = bits[good], sizes[good], truth[good]
    models.limits = np.full(len(models.languages), np.inf)
    if not len(truth):
        return
    lead = bits - bits.min(1, keepdims=True)

    def loss(temperature: float) -> float:
        shares = np.exp2(-lead / temperature)
        return float(-np.log2(shares[np.arange(len(truth)), truth] / shares.sum(1) + 1e-12).mean())

    models.temperature = min((2.0 ** k for k in range(10)), key=loss)
    each = bits[np.arange(len(truth)), truth] / sizes
    for column in range(len(models.languages)):
        if (own := each[truth == column]).size:
            models.limits[column] = np.quantile(own, PASSING)


def fit_language_models(docs: DataFrame, per_language: int = DOCUMENTS_PER_LANGUAGE) -> LanguageModels:
    """Models from ``docs`` (doc_id, text, lang), rows without text or lang left out.

    About ``per_language`` whole documents of each language are used, chosen by a hash of
    doc_id and text; one in ten of them calibrates.  Word counts are summed by Spark.
    """
    known = docs.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    sizes = known.groupBy("lang").agg(F.count("*").alias("n"))
    place = F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(1_000_003))
    sample = (known.join(F.broadcast(sizes), "lang").where(place * F.col("n") < F.lit(1_000_003 * per_language))
              .withColumn("held", F.pmod(F.xxhash64(F.length("text"), "doc_id"), F.lit(10)) == 0))

    def rows(columns: list[list]) -> Iterator[tuple]:
        counts: Counter[tuple[str, str]] = Counter()
        for language, text in zip(*columns, strict=True):
            for token, n in Counter(text.split()).items():
                for word in letter_words(token):
                    counts[language, word] += n
        return ((*key, n) for key, n in counts.items())

    words = map_batches(sample.where("not held").select("lang", "text"), rows, "lang string, word string, n long")
    counts: dict[str, Counter[str]] = {}
    for row in words.groupBy("lang", "word").agg(F.sum("n").alias("n")).toLocalIterator():
        counts.setdefault(row.lang, Counter())[row.word] = row.n
    if not counts:
        return LanguageModels([], [], [])
    models = LanguageModels.fit(counts)
    held = sample.where("held").select("lang", "text").where(F.col("lang").isin(models.languages)).collect()
    _calibrate(models, [row.text for row in held], [row.lang for row in held])
    return models


def identify(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """doc_id, lang_pred, score, accepted and bits_per_letter of every row of ``docs``.

    Texts that are null or have no letter get ``und`` and a score of 0.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(models)
    scorers: dict[int, TextScorer] = {}

    def rows(columns: list[list]) -> Iterator[tuple]:
        if not scorers:
            scorers[0] = TextScorer(shared.value)
        return ((name, *found) for name, found in zip(columns[0], scorers[0].predict(columns[1]), strict=True))

    return map_batches(docs.select("doc_id", "text"), rows, "doc_id long, lang_pred string, score double, "
                       "accepted boolean, bits_per_letter double", size=256)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three in four of them.

    ``held_out`` tells the documents that weren't learned from: those whose crc32 of
    doc_id is 2 modulo 4, and those without an id.
    """
    docs = documents(spark, folder)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(True))
    found = identify(docs, fit_language_models(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted", "bits_per_letter")
