"""Building blocks on small hand-made rows: key and required-field filters, blank-to-NULL casts,
first row per key, the dominant payment, and the calendar."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from starmart.operators import first_per_key, keep_keyed, payment_rollup, require, typed
from starmart.plans.dimensions import date_spine, dim_date


def test_keep_keyed_drops_null_and_empty_keeps_spaces(spark):
    df = spark.createDataFrame([(None, 1), ("", 2), (" ", 3), ("a", 4), ("a", 5)], "k string, v int")
    assert sorted(r.v for r in keep_keyed(df, "k").collect()) == [3, 4, 5]


def test_require_needs_every_column_present(spark):
    rows = [("1", "2", 1), ("", "2", 2), (None, "2", 3), ("1", " ", 4), ("1", None, 5)]
    df = spark.createDataFrame(rows, "p string, f string, v int")
    assert sorted(r.v for r in require(df, ["p", "f"]).collect()) == [1, 4]


def test_typed_turns_blank_into_null_and_keeps_spaces(spark):
    df = spark.createDataFrame([("", "7", " x "), (None, "", "")], "a string, b string, c string")
    out = typed(df, {"n": ("a", "int"), "m": ("b", "smallint"), "s": ("c", "string")}).collect()
    assert [tuple(r) for r in out] == [(None, 7, " x "), (None, None, None)]


def test_typed_fails_on_malformed_number(spark):
    df = spark.createDataFrame([("12abc",)], "a string")
    with pytest.raises(Exception):
        typed(df, {"n": ("a", "int")}).collect()


def test_first_per_key_orders_nulls_last_and_keeps_whole_row(spark):
    rows = [
        ("k1", "2", "b"),
        ("k1", "1", "a"),
        ("k1", None, "z"),
        ("k1", "1", "a"),  # an exact repeat of the winner
        ("k2", None, "only"),
    ]
    df = spark.createDataFrame(rows, "k string, id string, city string")
    got = {r.k: (r.id, r.city) for r in first_per_key(df, ["k"], ["id", "city"]).collect()}
    assert got == {"k1": ("1", "a"), "k2": (None, "only")}


def test_first_per_key_shuffles_each_column_once(spark):
    df = spark.createDataFrame([("k", "2", "b", "x"), ("k", "1", "a", "y")], "k string, id string, city string, zip string")
    first = first_per_key(df, ["k"], ["id", "city"])
    assert [tuple(r) for r in first.collect()] == [("k", "1", "a", "y")]
    grouped = next(line for line in first._jdf.queryExecution().analyzed().toString().splitlines() if "Aggregate" in line)
    assert re.sub(r"isnull\(\w+#\d+\)", "", grouped).count("city#") == 1


def test_dominant_payment_type_and_totals(spark):
    rows = [
        # largest payment wins; a tie on value goes to the lowest sequence number
        ("A", "1", "credit_card", "1", "10.00"),
        ("A", "3", "boleto", "1", "20.00"),
        ("A", "2", "voucher", "2", "20.00"),
        # a blank value ranks last but still competes
        ("B", "1", "x", "", ""),
        ("B", "2", "y", "3", "5.005"),
        # only blank values: the lowest sequence wins, the total stays NULL
        ("C", "2", "late", "", ""),
        ("C", "1", "early", "", ""),
    ]
    df = spark.createDataFrame(
        rows, "order_id string, payment_sequential string, payment_type string, "
        "payment_installments string, payment_value string"
    )
    got = {r.order_id: tuple(r)[1:] for r in payment_rollup(df).collect()}
    assert got["A"] == (D("50.00"), 4, "voucher")
    assert got["B"] == (D("5.01"), 3, "y")
    assert got["C"] == (None, None, "early")


def test_date_spine_includes_both_ends(spark):
    assert date_spine(spark, "2017-03-01", "2017-03-01").count() == 1
    assert date_spine(spark, "2017-03-02", "2017-03-01").count() == 0
    days = [r.d for r in date_spine(spark, "2016-02-27", "2016-03-01").orderBy("d").collect()]
    assert days == [dt.date(2016, 2, 27), dt.date(2016, 2, 28), dt.date(2016, 2, 29), dt.date(2016, 3, 1)]


def test_calendar_rows_and_edges(spark):
    cal = dim_date(spark)
    assert cal.count() == 1096
    assert cal.select(F.count_distinct("date_sk")).first()[0] == 1096
    first = cal.filter(F.col("date_sk") == 20160101).first()
    assert (first.year, first.quarter, first.month, first.day) == (2016, 1, 1, 1)
    assert (first.month_name, first.day_name, first.day_of_week) == ("January", "Friday", 5)
    assert (first.is_weekend, first.week_of_year) == (False, 53)
    sunday = cal.filter(F.col("date_sk") == 20160103).first()
    assert (sunday.day_of_week, sunday.day_name, sunday.is_weekend) == (0, "Sunday", True)
    last = cal.filter(F.col("date_sk") == 20181231).first()
    assert (last.day_name, last.week_of_year, last.quarter) == ("Monday", 1, 4)
