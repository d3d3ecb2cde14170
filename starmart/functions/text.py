"""Column expressions over raw text: blanks, strict casts, type checks and normalisation.

Raw values arrive as text.  NULL (an unquoted empty CSV field) and ``''`` (a quoted empty field)
are different values; most rules treat both as *blank*.  Everything here is a built-in Spark
expression, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _c(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: ColumnOrName) -> Column:
    """True when the value is NULL or the empty string."""
    c = _c(c)
    return c.isNull() | (c == F.lit(""))


def is_present(c: ColumnOrName) -> Column:
    """True when the value is neither NULL nor ''.

    Written as ``c != ''`` so that the predicate reaches the Parquet scan as a pushed filter
    (``IsNotNull`` and ``Not(EqualTo)``); a NULL compares to NULL and is dropped by a filter.
    """
    return _c(c) != F.lit("")


def blank_to_null(c: ColumnOrName) -> Column:
    """``NULLIF(c, '')``: the empty string becomes NULL; nothing is trimmed."""
    c = _c(c)
    return F.when(c != F.lit(""), c)


def strict_cast(c: ColumnOrName, spark_type: str) -> Column:
    """Blank to NULL, then cast.  Under ANSI mode a malformed value fails the job."""
    return blank_to_null(c).cast(spark_type)


def lenient_cast(c: ColumnOrName, spark_type: str) -> Column:
    """Blank to NULL, then ``try_cast``: a malformed value becomes NULL."""
    return blank_to_null(c).try_cast(spark_type)


_INT_RANGES = {"smallint": (-32768, 32767), "int": (-2147483648, 2147483647)}


def fits_integer(c: ColumnOrName, spark_type: str) -> Column:
    """Plain integer text (optional sign, digits only) within the range of ``spark_type``.

    ``'1.0'``, ``' 1'`` and ``'1e3'`` do not fit.  NULL for NULL input.
    """
    c = _c(c)
    lo, hi = _INT_RANGES[spark_type]
    as_num = c.try_cast("decimal(38,0)")
    return c.rlike(r"^[+-]?[0-9]+$") & as_num.between(lo, hi)


def fits_money(c: ColumnOrName, precision: int = 10, scale: int = 2) -> Column:
    """A number whose value rounded to ``scale`` decimals fits ``decimal(precision, scale)``."""
    as_num = _c(c).try_cast("decimal(38,10)")
    return F.coalesce(F.abs(F.round(as_num, scale)) < money_limit(precision, scale), F.lit(False))


def money_limit(precision: int = 10, scale: int = 2) -> Column:
    """``10^(precision - scale)`` typed with the same scale as the values it bounds.

    Comparing a ``decimal(p,2)`` with a ``decimal(38,0)`` widens both to ``decimal(38,0)``, which
    rounds 99999999.99 up to the limit itself; a limit with scale 2 keeps the comparison exact.
    """
    return F.lit(10 ** (precision - scale)).cast(f"decimal({precision + 1},{scale})")


def parses_timestamp(c: ColumnOrName) -> Column:
    return _c(c).try_cast("timestamp_ntz").isNotNull()


def fits_length(c: ColumnOrName, max_length: int) -> Column:
    """``varchar(n)``/``char(n)`` rule: the text without trailing spaces has at most n characters."""
    return F.length(F.rtrim(_c(c))) <= F.lit(max_length)


def pad_char(c: ColumnOrName, width: int) -> Column:
    """Store as ``char(width)``: right-pad with spaces (``''`` becomes ``width`` spaces)."""
    return F.rpad(_c(c), width, " ")


def normalize_zip_prefix(c: ColumnOrName, width: int = 5) -> Column:
    """Trim spaces and left-pad with zeros, so ``'1310'`` and ``'01310'`` are one prefix."""
    c = F.trim(_c(c))
    return F.when(F.length(c) < width, F.lpad(c, width, "0")).otherwise(c)


def _accent_table() -> tuple[str, str]:
    """Lower-case Latin letters (U+00C0 to U+024F) whose canonical decomposition is a base
    letter plus combining marks, paired with that base letter."""
    accented, plain = [], []
    for code in range(0x00C0, 0x0250):
        ch = chr(code)
        if ch != ch.lower():
            continue
        base = unicodedata.normalize("NFD", ch)
        if len(base) > 1 and all(unicodedata.combining(m) for m in base[1:]):
            accented.append(ch)
            plain.append(base[0])
    return "".join(accented), "".join(plain)


_ACCENTED, _PLAIN = _accent_table()


def strip_accents(c: ColumnOrName) -> Column:
    """Unicode decomposition with the combining accents removed, for the lower-case Latin letters."""
    return F.translate(_c(c), _ACCENTED, _PLAIN)


def normalize_city(c: ColumnOrName) -> Column:
    """One spelling per city: accents removed, lower case, text from ``' / '`` on removed,
    spaces trimmed and runs of spaces made one."""
    lowered = strip_accents(F.lower(_c(c)))
    head = F.regexp_replace(lowered, " / .*$", "")
    return F.trim(F.regexp_replace(head, " +", " "))
