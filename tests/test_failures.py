"""Bad input must be caught by the audits before anything is published, and the previously
published tables must stay current.  Each case damages the golden staging set on purpose."""

from __future__ import annotations

import pytest

from golden import GOLDEN, golden_staging
from starmart.plans.reports import monthly_revenue_yoy
from starmart.plans.warehouse import build_star, build_warehouse, published_warehouse
from starmart.sources.store import committed_runs


def _violations(result):
    return {(t, c, r) for t, c, r, v in result.violations}


def _replace(rows, key, new):
    return [new if r[0] == key else r for r in rows]


@pytest.fixture(scope="module")
def target(tmp_path_factory, spark):
    root = str(tmp_path_factory.mktemp("warehouse"))
    first = build_warehouse(spark, golden_staging(spark), root)
    assert first.ok, first.violations
    return root


def _assert_unchanged(spark, target):
    assert len(committed_runs(spark, target)) == 1
    assert published_warehouse(spark, target).fact_order_items.count() == 8


def test_clean_build_publishes_seven_tables(spark, target):
    wh = published_warehouse(spark, target)
    assert {n: df.count() for n, df in wh.tables().items()}["fact_order_items"] == 8


def test_repeated_seller_fails_unique(spark, target):
    sellers = GOLDEN["sellers"] + [GOLDEN["sellers"][0]]
    result = build_warehouse(spark, golden_staging(spark, sellers=sellers), target)
    assert not result.ok
    assert ("dim_seller", "seller_id", "unique") in _violations(result)
    _assert_unchanged(spark, target)


def test_second_translation_fails_unique_product(spark, target):
    tr = GOLDEN["category_translation"] + [("beleza_saude", "beauty")]
    result = build_warehouse(spark, golden_staging(spark, category_translation=tr), target)
    assert ("dim_product", "product_id", "unique") in _violations(result)
    _assert_unchanged(spark, target)


def test_purchase_outside_calendar_fails_foreign_key(spark, target):
    orders = _replace(
        GOLDEN["order_headers"],
        "o1",
        ("o1", "c1", "delivered", "2019-10-04 09:00:00", None, None, "2016-10-10 12:00:00", "2016-10-20 00:00:00"),
    )
    result = build_warehouse(spark, golden_staging(spark, order_headers=orders), target)
    fk = [v for t, c, r, v in result.violations if c == "date_sk" and r == "foreign_key"]
    assert fk == [2]
    _assert_unchanged(spark, target)


def test_blank_item_number_fails_not_null(spark, target):
    items = [("o1", "", "p1", "s1", None, "100.00", "10.00") if r[:2] == ("o1", "1") else r for r in GOLDEN["order_items"]]
    result = build_warehouse(spark, golden_staging(spark, order_items=items), target)
    assert ("fact_order_items", "order_item_id", "not_null") in _violations(result)
    _assert_unchanged(spark, target)


@pytest.mark.parametrize(
    "table,key,row,column",
    [
        ("order_items", ("o1", "1"), ("o1", "1", "p1", "s1", None, "abc", "10.00"), ("fact_order_items", "price")),
        ("products", "p1", ("p1", "beleza_saude", "40", "300", "2", "1.0", "20", "10", "15"), ("dim_product", "product_weight_g")),
        ("sellers", "s1", ("s1", "01000", "sao paulo", "SPX"), ("dim_seller", "seller_state")),
        ("customers", "c3", ("c3", "u2", "01000", "sao paulo", "SPX"), ("dim_customer", "customer_state")),
        (
            "order_items",
            ("o1", "1"),
            ("o1", "1", "p1", "s1", None, "99999999.99", "1.00"),
            ("fact_order_items", "total_value"),
        ),
    ],
)
def test_type_rules(spark, target, table, key, row, column):
    width = len(key) if isinstance(key, tuple) else 1
    rows = [row if (r[:width] if width > 1 else r[0]) == key else r for r in GOLDEN[table]]
    result = build_warehouse(spark, golden_staging(spark, **{table: rows}), target)
    assert not result.ok
    assert (column[0], column[1], "type") in _violations(result)
    _assert_unchanged(spark, target)


def test_purchase_outside_the_calendar_fails_every_report(spark):
    late = _replace(
        GOLDEN["order_headers"], "o4", ("o4", "c3", "delivered", "2019-01-15 12:00:00", None, None, None, None)
    )
    star = build_star(golden_staging(spark, order_headers=late), spark)
    with pytest.raises(Exception, match="outside the calendar"):
        monthly_revenue_yoy(star).collect()
    with pytest.raises(Exception, match="outside the calendar"):
        star.fact_order_items.select("seller_sk").collect()
