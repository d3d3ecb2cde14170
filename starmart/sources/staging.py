"""Raw CSV landing and staged-table access.

Raw files are UTF-8 CSV with a header row.  Fields are quoted with double quotes and quotes are
doubled; an unquoted empty field is NULL and a quoted empty field is ``''``.  Quoted fields may hold
line breaks.  Columns bind by position to a fixed all-text schema; nothing is inferred or trimmed,
and a row with the wrong number of fields fails the read.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.schemas import STAGING_TABLES, staging_schema

# Never occurs in the data: Spark maps this text to NULL, so an unquoted empty field (which the
# CSV parser reports as this value) becomes NULL while a quoted "" stays the empty string.
NULL_SENTINEL = "\u0001"

CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_SENTINEL,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
    "enforceSchema": "true",
}

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def has_quoted_line_breaks(spark: SparkSession, path: str) -> bool:
    """Whether a record of the CSV file (or folder) may go on in the next line of text.

    Quotes are doubled inside quoted fields, so a line with an odd number of them opens or closes a
    field that holds a line break.
    """
    quotes = F.length("value") - F.length(F.replace(F.col("value"), F.lit('"'), F.lit("")))
    return not spark.read.text(path).filter(quotes % 2 == 1).isEmpty()


def read_raw_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one raw CSV file (or folder of files) of ``table`` with its fixed text schema.

    Spark reads a file of plain lines in many tasks, but one with quoted line breaks only as a
    whole; large tables of that kind should come in several part files.
    """
    reader = spark.read.schema(staging_schema(table)).options(**CSV_READ_OPTIONS)
    return reader.option("multiLine", has_quoted_line_breaks(spark, path)).csv(path)


def write_raw_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame in the raw CSV dialect (NULL unquoted-empty, '' quoted, text unchanged)."""
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def staging_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_staged(spark: SparkSession, folder: str, tables: Iterable[str] | None = None) -> dict[str, DataFrame]:
    """Staged tables stored as ``<folder>/<table>.parquet``, all columns text."""
    names = list(tables) if tables is not None else STAGING_TABLES
    return {t: spark.read.parquet(staging_path(folder, t)) for t in names}


class Staging(Mapping[str, DataFrame]):
    """The nine staged tables by name, read lazily from one folder."""

    def __init__(self, spark: SparkSession, tables: Mapping[str, DataFrame]):
        self.spark = spark
        self._tables = dict(tables)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Staging:
        return cls(spark, read_staged(spark, folder))

    def __getitem__(self, name: str) -> DataFrame:
        return self._tables[name]

    def __iter__(self):
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)

    def replace(self, **tables: DataFrame) -> Staging:
        merged = dict(self._tables)
        merged.update(tables)
        return Staging(self.spark, merged)
