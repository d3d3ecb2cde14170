"""Row filters and typed projections over raw text."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from starmart.functions.text import is_present, strict_cast


def keep_keyed(df: DataFrame, key: str) -> DataFrame:
    """Rows whose key is neither NULL nor ''; a key of spaces is kept.  Pushed to the scan."""
    return df.filter(is_present(key))


def require(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows where every named column is neither NULL nor ''.  Pushed to the scan."""
    return df.filter(reduce(lambda a, b: a & b, [is_present(c) for c in columns]))


def typed(df: DataFrame, spec: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Select ``{output: (source, spark_type)}``: each source text with '' turned into NULL, then
    cast strictly (a malformed value fails under ANSI mode).  Nothing is trimmed."""
    return df.select(*[strict_cast(src, t).alias(out) for out, (src, t) in spec.items()])
