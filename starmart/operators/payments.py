"""Payments reduced to one row per order.

An order may be paid in several parts.  Attaching raw payments to item lines would multiply the
lines, so payments are first reduced to order grain: the summed value, the summed installments and
the type of the single largest payment.  All three are ordinary aggregates with constant-size
state, so Spark combines them map-side before the shuffle on ``order_id`` and an order with very
many payments never gathers in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import lenient_cast, strict_cast

# Transient precision for summing raw payment values before the single final rounding.
PAYMENT_SUM_TYPE = "decimal(28,10)"


def dominant(value: Column, payload: Column, *tiebreak: Column) -> Column:
    """``payload`` of the row with the largest ``value``; NULL values rank last but still compete.

    Remaining ties go to the smallest ``tiebreak`` columns (NULLs last).  The payload is returned as
    stored, so a winning row with a NULL payload gives NULL.
    """
    parts: list[Column] = [value.isNull(), -value]
    for t in tiebreak:
        parts.extend([t.isNull(), t])
    return F.min_by(payload, F.struct(*parts))


def payment_rollup(payments: DataFrame, strict: bool = True) -> DataFrame:
    """One row per distinct ``order_id``.

    ``total_payment_value``: exact sum of the non-blank values, rounded once to 2 decimals, NULL when
    no row has a value.  ``total_installments``: sum of the non-blank installments.
    ``dominant_payment_type``: type of the largest single payment; ties go to the lowest
    ``payment_sequential`` read as an integer, then the smallest type text.

    With ``strict`` a malformed number fails the job (under ANSI mode); otherwise it counts as blank.
    """
    cast = strict_cast if strict else lenient_cast
    value = cast("payment_value", PAYMENT_SUM_TYPE)
    return payments.groupBy("order_id").agg(
        F.round(F.sum(value), 2).cast("decimal(20,2)").alias("total_payment_value"),
        F.sum(cast("payment_installments", "int")).cast("bigint").alias("total_installments"),
        dominant(
            value,
            F.col("payment_type"),
            lenient_cast("payment_sequential", "int"),
            F.col("payment_type"),
        ).alias("dominant_payment_type"),
    )
