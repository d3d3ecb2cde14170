"""Streaming jobs: exactly-once ingest across restarts, failed batches commit nothing, and running
aggregates end equal to their batch counterparts whatever the arrival order."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from oracle import diff
from starmart.operators import payment_rollup
from starmart.schemas import staging_schema
from starmart.sources.staging import Staging, write_raw_csv
from starmart.streaming import jobs as S


def _split(df, n=3):
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(n))
    return [df.filter(bucket == i) for i in range(n)]


def test_order_ingest_exactly_once_across_restarts(spark, sf0001, scratch_dir):
    orders = Staging.from_folder(spark, sf0001)["order_headers"]
    landing, table, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/table", f"{scratch_dir}/ckpt"
    for i, part in enumerate(_split(orders)):
        write_raw_csv(part, f"{landing}/arrival={i}")
        S.start_order_ingest(spark, f"{landing}/*", table, ckpt).awaitTermination()
        # A restart with nothing new takes no file twice.
        S.start_order_ingest(spark, f"{landing}/*", table, ckpt).awaitTermination()
    got = [tuple(r) for r in spark.read.parquet(table).collect()]
    assert not diff(got, [tuple(r) for r in orders.collect()])


def test_ragged_file_fails_its_batch(spark, scratch_dir):
    landing, table, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/table", f"{scratch_dir}/ckpt"
    # Made-up order rows for the test.
    good = [("o1", "c1", "delivered", "2017-01-01 10:00:00", None, None, None, "2017-01-10 00:00:00")]
    write_raw_csv(spark.createDataFrame(good, staging_schema("order_headers")), f"{landing}/arrival=0")
    S.start_order_ingest(spark, f"{landing}/*", table, ckpt).awaitTermination()
    os.makedirs(f"{landing}/arrival=1")
    with open(f"{landing}/arrival=1/part-bad.csv", "w", encoding="utf-8") as fh:
        fh.write(",".join(staging_schema("order_headers").fieldNames()) + "\n")
        fh.write("o2,c2,delivered,2017-01-02 10:00:00\n")
    with pytest.raises(Exception):
        S.start_order_ingest(spark, f"{landing}/*", table, ckpt).awaitTermination()
    assert [r.order_id for r in spark.read.parquet(table).collect()] == ["o1"]


def test_payment_rollup_stream_equals_batch(spark, sf001, scratch_dir):
    payments = Staging.from_folder(spark, sf001)["order_payments"]
    landing, out, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    agg = S.payment_rollup_stream(S.parquet_file_stream(spark, f"{landing}/*", "order_payments"))
    for i, part in enumerate(_split(payments)):
        part.write.parquet(f"{landing}/arrival={i}")
        S.start_changelog(agg, out, ckpt).awaitTermination()
    got = [tuple(r) for r in S.current_view(spark, out, ["order_id"]).collect()]
    want = [tuple(r) for r in payment_rollup(payments).collect()]
    assert not diff(got, want)


def test_hourly_counts_ignore_arrival_order(spark, sf001, scratch_dir):
    orders = Staging.from_folder(spark, sf001)["order_headers"]
    landing, out, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    agg = S.hourly_order_counts(S.parquet_file_stream(spark, f"{landing}/*", "order_headers"))
    late_first = orders.orderBy(F.col("order_purchase_timestamp").desc_nulls_last())
    parts = _split(late_first)
    for i, part in enumerate(reversed(parts)):
        part.write.parquet(f"{landing}/arrival={i}")
        S.start_changelog(agg, out, ckpt).awaitTermination()
    got = [tuple(r) for r in S.current_view(spark, out, ["window_start"]).collect()]
    batch = S.hourly_order_counts(orders)
    assert not diff(got, [tuple(r) for r in batch.collect()])


def test_late_windows_drop_late_rows(spark, scratch_dir):
    landing, out, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    schema = staging_schema("order_headers")

    def orders(*times):
        return spark.createDataFrame(
            [(f"o{t}", "c", "delivered", t, None, None, None, "2017-02-01 00:00:00") for t in times], schema
        )

    agg = S.late_order_windows(S.parquet_file_stream(spark, f"{landing}/*", "order_headers"), "1 hour")

    def run():
        w = agg.writeStream.outputMode("append").format("parquet").option("path", out)
        w.option("checkpointLocation", ckpt).trigger(availableNow=True).start().awaitTermination()

    orders("2017-01-01 10:05:00", "2017-01-01 10:40:00").write.parquet(f"{landing}/arrival=0")
    run()
    # Advances the watermark to 12:30, closing the 10:00 window.
    orders("2017-01-01 13:30:00").write.parquet(f"{landing}/arrival=1")
    run()
    # Too late: its window closed.  The next row moves the watermark on again.
    orders("2017-01-01 10:50:00", "2017-01-01 16:00:00").write.parquet(f"{landing}/arrival=2")
    run()
    rows = {str(r.window_start): r.orders_count for r in spark.read.parquet(out).collect()}
    assert rows == {"2017-01-01 10:00:00": 2, "2017-01-01 13:00:00": 1}


def test_compacted_view_equals_full_log(spark, sf001, scratch_dir):
    payments = Staging.from_folder(spark, sf001)["order_payments"]
    landing, out, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    agg = S.payment_rollup_stream(S.parquet_file_stream(spark, f"{landing}/*", "order_payments"))
    parts = _split(payments)
    snapshot = None
    for i, part in enumerate(parts):
        part.write.parquet(f"{landing}/arrival={i}")
        S.start_changelog(agg, out, ckpt).awaitTermination()
        if i == 1:
            snapshot = S.compact_changelog(spark, out, ["order_id"], f"{scratch_dir}/snapshot-1")
    full = [tuple(r) for r in S.current_view(spark, out, ["order_id"]).collect()]
    compacted = [tuple(r) for r in S.current_view(spark, out, ["order_id"], snapshot).collect()]
    assert not diff(compacted, full)
    assert not diff(full, [tuple(r) for r in payment_rollup(payments).collect()])
