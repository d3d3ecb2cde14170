"""The warehouse rules on the hand-made golden staging set, with results derived by hand."""

from __future__ import annotations

from decimal import Decimal as D

import pytest

from golden import golden_staging
from starmart.operators import payment_rollup, reconcile
from starmart.plans import reports
from starmart.plans.warehouse import build_star


@pytest.fixture(scope="module")
def staging(spark):
    return golden_staging(spark)


@pytest.fixture(scope="module")
def wh(spark, staging):
    return build_star(staging, spark, fact_key=True)


def test_row_counts(wh):
    counts = {name: df.count() for name, df in wh.tables().items()}
    assert counts == {
        "dim_date": 1096,
        "dim_customer": 2,
        "dim_product": 3,
        "dim_seller": 5,
        "dim_order_status": 3,
        "dim_payment_type": 4,
        "fact_order_items": 8,
    }


def test_reconciliation(staging, wh):
    row = reconcile(staging["order_items"], wh.fact_order_items).collect()[0]
    assert tuple(row) == (12, 8, 4)


def test_customer_keeps_lowest_account_address(wh):
    rows = {r.customer_unique_id: r for r in wh.dim_customer.collect()}
    assert rows["u1"].customer_city == "sao paulo"
    assert rows["u1"].customer_zip_code_prefix == "01310"
    assert [r.customer_sk for r in sorted(rows.values(), key=lambda r: r.customer_unique_id)] == [1, 2]


def test_product_categories(wh):
    rows = {r.product_id: r for r in wh.dim_product.collect()}
    assert rows["p1"].product_category_en == "health_beauty"
    assert rows["p2"].product_category_en is None and rows["p2"].product_weight_g is None
    assert rows["p3"].product_category_pt is None


def test_price_rounds_half_away_from_zero(wh):
    prices = sorted(r.price for r in wh.fact_order_items.select("price").collect())
    assert D("30.00") in prices


def test_payment_rollup(staging):
    rows = {r.order_id: r for r in payment_rollup(staging["order_payments"]).collect()}
    assert (rows["o1"].total_payment_value, rows["o1"].total_installments, rows["o1"].dominant_payment_type) == (
        D("165.00"),
        5,
        "credit_card",
    )
    assert (rows["o2"].total_payment_value, rows["o2"].dominant_payment_type) == (D("213.00"), "boleto")
    assert (rows["o3"].total_payment_value, rows["o3"].total_installments, rows["o3"].dominant_payment_type) == (
        None,
        None,
        "debit_card",
    )
    assert (rows["o5"].total_payment_value, rows["o5"].dominant_payment_type) == (D("1008.00"), "")
    assert "o4" not in rows


def test_payment_value_repeats_per_line(wh):
    fact = wh.fact_order_items
    line_sum = sum(r.payment_value or 0 for r in fact.select("payment_value").collect())
    order_sum = sum(
        r.v or 0 for r in fact.groupBy("order_id").agg({"payment_value": "max"}).withColumnRenamed("max(payment_value)", "v").collect()
    )
    assert line_sum == D("1977.00")
    assert order_sum == D("1386.00")


def test_monthly_revenue_yoy(wh):
    rows = [tuple(r) for r in reports.monthly_revenue_yoy(wh).collect()]
    assert rows == [
        (2016, 10, "October", D("150.00"), 2, 1, None, None),
        (2017, 1, "January", D("0.00"), 1, 1, None, None),
        (2018, 1, "January", D("80.00"), 1, 1, D("0.00"), None),
        (2018, 10, "October", D("200.00"), 3, 1, D("150.00"), D("33.3")),
    ]


def test_top_sellers_per_state(wh):
    rows = [tuple(r) for r in reports.top_sellers_per_state(wh).collect()]
    assert rows == [
        ("SP", 1, "s1", "sao paulo", D("220.00"), 2, 2),
        ("SP", 2, "s2", "campinas", D("50.00"), 1, 1),
        ("SP", 3, "s3", "santos", D("50.00"), 1, 1),
    ]


def test_blank_state_is_ranked_as_two_spaces(spark):
    sellers = [r if r[0] != "s5" else ("s5", "99999", "nowhere", "") for r in golden_staging(spark)["sellers"].collect()]
    wh = build_star(golden_staging(spark, sellers=[tuple(r) for r in sellers]), spark)
    rows = [tuple(r) for r in reports.top_sellers_per_state(wh).collect()]
    assert rows[0][:3] == ("  ", 1, "s5")


def test_repeated_order_multiplies_lines(spark):
    from golden import GOLDEN

    orders = GOLDEN["order_headers"] + [GOLDEN["order_headers"][0]]
    staging = golden_staging(spark, order_headers=orders)
    wh = build_star(staging, spark)
    assert tuple(reconcile(staging["order_items"], wh.fact_order_items).collect()[0]) == (12, 10, 2)


def test_empty_input_gives_calendar_only(spark):
    from starmart.schemas import STAGING_TABLES

    staging = golden_staging(spark, **{t: [] for t in STAGING_TABLES})
    wh = build_star(staging, spark)
    counts = {name: df.count() for name, df in wh.tables().items()}
    assert counts["dim_date"] == 1096
    assert all(v == 0 for k, v in counts.items() if k != "dim_date")
    assert reports.monthly_revenue_yoy(wh).count() == 0
    assert reports.top_sellers_per_state(wh).count() == 0
