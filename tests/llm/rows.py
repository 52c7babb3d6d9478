"""Small document tables for the tests; all texts are made up."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

#: Texts that are easily got wrong.
ODD_TEXTS = [None, "", " ", "\n\n", "a", "x\x00y", "I'm we'LL 'tis'", "a\xa0  b", "  \n\n x ", "é ̈a",
             "日本 語 テスト", "tab\tand\x1cmore\x85end  ", "!!! ### $$$", "<|endoftext|> </w>", "👩‍👩‍👧 12345 ½"]


def prose(seed: int, words: int, syllables: str = "an ber co dil en for gat hen in ka lo mer") -> str:
    """Invented prose of so many words."""
    dice, parts = random.Random(seed), syllables.split()
    made = ["".join(dice.choices(parts, k=dice.randint(1, 3))) for _ in range(words)]
    return " ".join(word + "." if dice.random() < 0.1 else word for word in made)


def table(spark: SparkSession, texts: list[str | None], ids: list[int | None] | None = None,
          langs: list[str | None] | None = None) -> DataFrame:
    ids = list(range(len(texts))) if ids is None else ids
    langs = ["en"] * len(texts) if langs is None else langs
    return spark.createDataFrame(
        [(i, t, lang, "s", len(t or "")) for i, t, lang in zip(ids, texts, langs, strict=True)], SCHEMA)


def folder(df: DataFrame, path: str, **more: DataFrame) -> str:
    """Write ``df`` as the documents table of a folder, and other tables by name."""
    for name, rows in {"documents": df, **more}.items():
        rows.write.parquet(f"{path}/{name}.parquet")
    return path
