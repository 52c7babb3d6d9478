"""Schema-checked reads of the shop's tables.

A table lives at ``<root>/<name>.parquet`` (one file, or a folder of files, possibly
partitioned by ``shard=yymmdd``).  Reads compare the stored schema with the expected one
before any row is read, so a missing column or a changed type fails the job instead of
giving wrong rows; the expected schema is then applied so that partition columns keep
their text type and only the columns a plan uses are read.  Spark takes the schema of a
folder from one of its files; ``check_every_file`` holds for loads that need all of them.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from memberlens.sources.fs import child_dirs
from memberlens.sources.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table does not match the schema the reports expect."""


def _same_type(found: DataType, expected: DataType) -> bool:
    if isinstance(found, StructType) and isinstance(expected, StructType):
        found_fields = {f.name: f.dataType for f in found.fields}
        return all(f.name in found_fields and _same_type(found_fields[f.name], f.dataType)
                   for f in expected.fields)
    if hasattr(found, "elementType") and hasattr(expected, "elementType"):
        return _same_type(found.elementType, expected.elementType)
    return found.simpleString() == expected.simpleString()


def check_schema(found: StructType, expected: StructType, name: str) -> None:
    """Raise ``SchemaMismatch`` when a column is missing or has another type."""
    found_fields = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in expected.fields:
        if field.name not in found_fields:
            problems.append(f"missing column {field.name}")
        elif not _same_type(found_fields[field.name], field.dataType):
            problems.append(f"column {field.name} is {found_fields[field.name].simpleString()}, "
                            f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))


def _folder_columns(spark: SparkSession, path: str) -> set[str]:
    """Columns that lie in folder names below ``path``, such as ``shard=190612``."""
    names = set()
    while found := [name for name in child_dirs(spark, path) if "=" in name]:
        names.add(found[0].partition("=")[0])
        path = f"{path}/{found[0]}"
    return names


def _columns_in_files(spark: SparkSession, path: str, name: str) -> StructType:
    """The columns of table ``name`` that its files must hold: all but those of folder names."""
    in_names = _folder_columns(spark, path)
    return StructType([field for field in SCHEMAS[name].fields if field.name not in in_names])


def read_table(spark: SparkSession, path: str, name: str, check: bool = True) -> DataFrame:
    """Read one table with its expected schema, checking the stored schema first.

    Columns of folder names hold text, whatever type Spark would infer.
    """
    if check:
        stored = spark.read.option("recursiveFileLookup", "true").parquet(path).schema
        if not set(SCHEMAS[name].names) <= set(stored.names):
            check_schema(stored, _columns_in_files(spark, path, name), name)
        else:
            check_schema(stored, SCHEMAS[name], name)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


#: Files whose schema was found right, with their sizes and times.
_right_files: set[tuple] = set()


def check_every_file(rows: DataFrame, path: str, name: str) -> None:
    """Raise ``SchemaMismatch`` when any file that ``rows`` of table ``name`` come from differs.

    Only the footers of files with such rows are read, a few at a time, and each file once.
    """
    spark = rows.sparkSession
    found = rows.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct().collect()
    new = [(name, *file) for file in found if (name, *file) not in _right_files]
    if not new:
        return
    expected = _columns_in_files(spark, path, name)

    def check(file: tuple) -> None:
        check_schema(spark.read.parquet(unquote(file[1])).schema, expected, f"{name}, file {unquote(file[1])}")
        _right_files.add(file)

    with ThreadPoolExecutor(8) as pool:
        list(pool.map(check, new))


class ShopTables:
    """The shop's tables under one root folder.

    ``paths`` overrides the location of single tables.  DataFrames are created lazily
    and reused, so a report touching a table twice plans one scan definition.
    """

    def __init__(self, spark: SparkSession, root: str, paths: dict[str, str] | None = None,
                 check: bool = True):
        self.spark = spark
        self.root = root.rstrip("/")
        self.paths = dict(paths or {})
        self.check = check
        self._cache: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return self.paths.get(name, f"{self.root}/{name}.parquet")

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.path(name), name, self.check)
        return self._cache[name]

    def replaced(self, **tables: DataFrame) -> ShopTables:
        """The same tables with those named taken from DataFrames."""
        other = ShopTables(self.spark, self.root, self.paths, self.check)
        other._cache = self._cache | tables
        return other

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)

    def shards(self, name: str, from_shard: str | None = None,
               to_shard: str | None = None) -> DataFrame:
        """Rows of a sharded table whose shard text lies in [from_shard, to_shard].

        Shards compare as text, as exported.  The predicate is a plain comparison on
        the shard column, so it becomes a partition filter on a ``shard=`` layout and a
        Parquet row-group filter on a single file.
        """
        df = self.table(name)
        if from_shard is not None:
            df = df.where(F.col("shard") >= F.lit(from_shard))
        if to_shard is not None:
            df = df.where(F.col("shard") <= F.lit(to_shard))
        return df

    def latest_snapshot_day(self) -> date:
        """The newest day of the membership snapshot: the default reporting day."""
        if "_latest_day" not in self.__dict__:
            value = self.table("member_snapshot").agg(F.max("date")).first()[0]
            if value is None:
                raise ValueError("member_snapshot is empty; pass as_of explicitly")
            self.__dict__["_latest_day"] = value
        return self.__dict__["_latest_day"]


def as_tables(spark: SparkSession, source) -> ShopTables:
    """Accept a ``ShopTables`` or a root folder."""
    if isinstance(source, ShopTables):
        return source
    return ShopTables(spark, str(source))
