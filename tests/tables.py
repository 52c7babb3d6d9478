"""Writing small hand-made tables in the shop's layout for edge-case tests."""

from __future__ import annotations

import os

from memberlens.sources.schemas import SCHEMAS


def write_tables(spark, folder: str, rows: dict[str, list[tuple]]) -> str:
    """Write every shop table under ``folder``; tables not given are written empty."""
    for name, schema in SCHEMAS.items():
        data = rows.get(name, [])
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder
