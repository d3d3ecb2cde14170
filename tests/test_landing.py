"""Raw CSV landing: exact round trip of awkward text, ragged rows fail the run, reruns replace."""

from __future__ import annotations

import os
from types import SimpleNamespace

import pytest

from starmart.schemas import STAGING_TABLES, staging_schema
from starmart.sources.landing import stage_raw_files, staged_tables
from starmart.sources.staging import write_raw_csv
from starmart.sources.store import committed_runs, load_table, open_current

# Made-up review texts for the test: commas, doubled quotes, LF and CR LF line breaks, emoji,
# accents, a trailing backslash, padding, and NULL next to ''.
AWKWARD_REVIEWS = [
    ("r1", "o1", "5", None, 'great, "really" great', "2017-01-01 00:00:00", "2017-01-02 10:00:00"),
    ("r2", "o2", "1", "", "line one\nline two\r\nline three", "2017-01-01 00:00:00", "2017-01-03 10:00:00"),
    ("r3", "o3", "", "Título", "ends with a backslash \\", "2017-01-01 00:00:00", "2017-01-01 05:00:00"),
    ("r4", "o4", None, "  padded  ", "emoji 😀 and ação", "2017-01-01 00:00:00", "2017-01-01 06:00:00"),
]


def _write_all(spark, csv_dir, reviews=AWKWARD_REVIEWS):
    for t in STAGING_TABLES:
        rows = reviews if t == "order_reviews" else []
        write_raw_csv(spark.createDataFrame(rows, staging_schema(t)), f"{csv_dir}/{t}.csv")


def test_round_trip_is_exact(spark, scratch_dir):
    csv_dir, target = f"{scratch_dir}/csv", f"{scratch_dir}/staging"
    _write_all(spark, csv_dir)
    published = stage_raw_files(spark, csv_dir, target)
    assert published.row_counts["order_reviews"] == 4
    back = staged_tables(spark, target)["order_reviews"].collect()
    assert sorted(tuple(r) for r in back) == sorted(AWKWARD_REVIEWS, key=lambda r: r[0])


def test_rerun_replaces(spark, scratch_dir):
    csv_dir, target = f"{scratch_dir}/csv", f"{scratch_dir}/staging"
    _write_all(spark, csv_dir)
    stage_raw_files(spark, csv_dir, target)
    stage_raw_files(spark, csv_dir, target)
    assert staged_tables(spark, target)["order_reviews"].count() == 4
    assert len(committed_runs(spark, target)) == 2


def test_ragged_row_fails_the_run(spark, scratch_dir):
    csv_dir, target = f"{scratch_dir}/csv", f"{scratch_dir}/staging"
    _write_all(spark, csv_dir)
    stage_raw_files(spark, csv_dir, target)
    folder = f"{csv_dir}/sellers.csv"
    with open(os.path.join(folder, "part-extra.csv"), "w", encoding="utf-8") as fh:
        fh.write("seller_id,seller_zip_code_prefix,seller_city,seller_state\n")
        fh.write("s1,01000,sao paulo,SP,extra\n")
    with pytest.raises(Exception):
        stage_raw_files(spark, csv_dir, target)
    assert len(committed_runs(spark, target)) == 1


def test_full_refresh_runs_steps_in_order(spark, scratch_dir, monkeypatch):
    from golden import golden_staging
    from starmart.plans import refresh

    csv_dir = f"{scratch_dir}/csv"
    staging = golden_staging(spark)
    for t in STAGING_TABLES:
        write_raw_csv(staging[t], f"{csv_dir}/{t}.csv")
    steps = [tuple(r) for r in refresh.full_refresh(spark, csv_dir, f"{scratch_dir}/root").collect()]
    assert steps == [
        ("stage_raw_files", "ok", 9),
        ("build_warehouse", "ok", 7),
        ("load_reconciliation", "ok", 1),
        ("monthly_revenue_yoy", "ok", 4),
        ("top_sellers_per_state", "ok", 3),
    ]
    layout = refresh.RefreshLayout(f"{scratch_dir}/root")
    kept = load_table(spark, layout.result("load_reconciliation"), "load_reconciliation").first()
    assert kept.staging_rows == staging["order_items"].count()

    # Fail each step in turn, on the tables just loaded.
    def fail(*_):
        raise RuntimeError("stopped by the test")

    loaded = SimpleNamespace(ok=True, published=open_current(spark, layout.warehouse))
    monkeypatch.setattr(refresh, "stage_raw_files", lambda *_: open_current(spark, layout.staging))
    monkeypatch.setattr(refresh, "build_warehouse", lambda *_: loaded)
    steps_by_function = [
        (refresh, "stage_raw_files"),
        (refresh, "build_warehouse"),
        (refresh, "reconcile"),
        (refresh.reports, "monthly_revenue_yoy"),
        (refresh.reports, "top_sellers_per_state"),
    ]
    for place, (module, name) in enumerate(steps_by_function):
        with monkeypatch.context() as patch:
            patch.setattr(module, name, fail)
            status = [r.status for r in refresh.full_refresh(spark, csv_dir, layout.root).collect()]
        assert status == ["ok"] * place + ["failed"] + ["skipped"] * (4 - place)


def test_full_refresh_stops_after_a_failed_step(spark, scratch_dir):
    from golden import GOLDEN, golden_staging
    from starmart.plans.refresh import full_refresh

    csv_dir = f"{scratch_dir}/csv"
    # A repeated seller fails the uniqueness audit, so nothing after the build runs.
    staging = golden_staging(spark, sellers=GOLDEN["sellers"] + [GOLDEN["sellers"][0]])
    for t in STAGING_TABLES:
        write_raw_csv(staging[t], f"{csv_dir}/{t}.csv")
    steps = [tuple(r) for r in full_refresh(spark, csv_dir, f"{scratch_dir}/root").collect()]
    assert [s[:2] for s in steps] == [
        ("stage_raw_files", "ok"),
        ("build_warehouse", "failed"),
        ("load_reconciliation", "skipped"),
        ("monthly_revenue_yoy", "skipped"),
        ("top_sellers_per_state", "skipped"),
    ]


def test_line_break_outside_reviews_is_still_staged(spark, scratch_dir):
    csv_dir, target = f"{scratch_dir}/csv", f"{scratch_dir}/staging"
    _write_all(spark, csv_dir)
    # A made-up seller whose city holds a quoted line break.
    sellers = [("s1", "01000", "sao\npaulo", "SP"), ("s2", "02000", "rio", "RJ")]
    write_raw_csv(spark.createDataFrame(sellers, staging_schema("sellers")), f"{csv_dir}/sellers.csv")
    stage_raw_files(spark, csv_dir, target)
    back = sorted(tuple(r) for r in staged_tables(spark, target)["sellers"].collect())
    assert back == sorted(sellers)


def test_quoted_line_break_in_any_table_stays_one_row(spark, scratch_dir):
    csv_dir, target = f"{scratch_dir}/csv", f"{scratch_dir}/staging"
    _write_all(spark, csv_dir)
    # Made up so that each half of the split record would have the right number of fields.
    with open(os.path.join(f"{csv_dir}/category_translation.csv", "part-extra.csv"), "w", encoding="utf-8") as fh:
        fh.write('product_category_name,product_category_name_english\nx,"a\nb,c"\n')
    stage_raw_files(spark, csv_dir, target)
    rows = staged_tables(spark, target)["category_translation"].collect()
    assert [tuple(r) for r in rows] == [("x", "a\nb,c")]
