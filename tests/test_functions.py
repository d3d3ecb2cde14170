"""Column expressions: exact ratios, blanks and strict types, calendar parts, normalisation."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from starmart.functions import (
    date_key,
    day_of_week_sunday0,
    fits_integer,
    fits_length,
    fits_money,
    growth_pct,
    normalize_city,
    normalize_zip_prefix,
    pct,
    round_ratio,
)


def _one(spark, *cols):
    return spark.range(1).select(*cols).collect()[0]


def test_growth_rounds_once(spark):
    cur = F.lit(D("20009999.99")).cast("decimal(20,2)")
    prev = F.lit(D("20000000.00")).cast("decimal(20,2)")
    assert _one(spark, growth_pct(cur, prev))[0] == D("0.0")


def test_ratio_rounds_half_away_from_zero(spark):
    row = _one(
        spark,
        round_ratio(F.lit(1), F.lit(8), 2),  # 0.125
        round_ratio(F.lit(-1), F.lit(8), 2),  # -0.125
        round_ratio(F.lit(1), F.lit(0), 2),
        round_ratio(F.lit(None).cast("int"), F.lit(3), 2),
        pct(F.lit(1), F.lit(3)),
        pct(F.lit(2), F.lit(3)),
    )
    assert tuple(row) == (D("0.13"), D("-0.13"), None, None, D("33.3"), D("66.7"))


def test_growth_with_negative_base(spark):
    row = _one(spark, growth_pct(F.lit(D("-50.00")), F.lit(D("-100.00"))))
    assert row[0] == D("-50.0")


def test_integer_rule(spark):
    values = ["12", "+7", "-3", "1.0", " 1", "1e3", "abc", "32768", "-32768"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(fits_integer("v", "smallint")).collect()]
    assert got == [True, True, True, False, False, False, False, False, True]


def test_money_and_length_rules(spark):
    df = spark.createDataFrame([("99999999.99",), ("99999999.994",), ("99999999.995",), ("NaN",), ("12.5",)], "v string")
    assert [r[0] for r in df.select(fits_money("v")).collect()] == [True, True, False, False, True]
    df = spark.createDataFrame([("SP",), ("SP   ",), ("SPX",), ("",)], "v string")
    assert [r[0] for r in df.select(fits_length("v", 2)).collect()] == [True, True, False, True]


def test_calendar_parts(spark):
    d = F.lit(dt.date(2017, 3, 5))  # a Sunday
    row = _one(spark, date_key(d), day_of_week_sunday0(d))
    assert tuple(row) == (20170305, 0)


def test_zip_prefix(spark):
    df = spark.createDataFrame([("1310",), ("01310",), (" 01310 ",), ("123456",)], "v string")
    assert [r[0] for r in df.select(normalize_zip_prefix("v")).collect()] == ["01310", "01310", "01310", "123456"]


def test_city_normalisation_laws(spark):
    spellings = ["São Paulo", "sao paulo", "SÃO PAULO", "  Sao   Paulo ", "são paulo / sp"]
    df = spark.createDataFrame([(v,) for v in spellings], "v string")
    assert {r[0] for r in df.select(normalize_city("v")).collect()} == {"sao paulo"}


def test_price_band_edges(spark):
    from starmart.plans.analytics import PRICE_BAND_EDGES, band_label, band_number

    prices = ["-1.00", "0.00", "49.99", "50.00", "99.99", "100.00", "199.99", "200.00", "499.99", "500.00", "9999.99"]
    df = spark.createDataFrame([(p,) for p in prices], "p string").select(F.col("p").cast("decimal(10,2)").alias("price"))
    rows = df.select("price", band_number("price", PRICE_BAND_EDGES).alias("band")).select(
        "price", "band", band_label("band", PRICE_BAND_EDGES).alias("label")
    ).collect()
    got = {str(r.price): (r.band, r.label) for r in rows}
    assert got["-1.00"] == (1, "under 50")
    assert got["49.99"] == (1, "under 50")
    assert got["50.00"] == (2, "50 to under 100")
    assert got["99.99"] == (2, "50 to under 100")
    assert got["100.00"] == (3, "100 to under 200")
    assert got["200.00"] == (4, "200 to under 500")
    assert got["499.99"] == (4, "200 to under 500")
    assert got["500.00"] == (5, "500 and over")
    assert got["9999.99"] == (5, "500 and over")


def test_band_of_null_is_null(spark):
    from starmart.plans.analytics import WEIGHT_BAND_EDGES, band_label, band_number

    df = spark.createDataFrame([(None,), (20000,)], "w int").select(band_number("w", WEIGHT_BAND_EDGES).alias("band"))
    rows = sorted(
        (tuple(r) for r in df.select("band", band_label("band", WEIGHT_BAND_EDGES)).collect()),
        key=lambda r: (r[0] is not None, r[0]),
    )
    assert rows == [(None, None), (5, "10000 and over")]
