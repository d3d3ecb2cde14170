"""Structured Streaming jobs over arriving files.

Sources are folders that files arrive in: raw CSV in the landing dialect (read with the fixed
all-text schema, never inferred) or Parquet.  Every query keeps its progress and state in a
checkpoint folder, so a stopped query resumes where it left off and each file is taken once.

Aggregates that stay current as data arrives run in update mode and are written through
``ChangelogSink``: each micro-batch appends the rows it changed, tagged with its batch id, into
its own partition (rewritten on replay, so a retried batch is idempotent).  The current result is
the newest row per key (``current_view``); the write per batch is proportional to what changed,
not to the size of the result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.functions import is_present, money, round_ratio, utc_instant, wall_clock_lenient, wall_clock_of
from starmart.operators import payment_rollup
from starmart.operators.keys import ensure_checkpoint_dir
from starmart.plans.fact import conform_fact, fact_rows, order_rows
from starmart.plans.reports import DELIVERED, with_calendar
from starmart.schemas import staging_schema
from starmart.sources.staging import CSV_READ_OPTIONS

BATCH_ID = "_batch_id"


# --- sources -----------------------------------------------------------------------------------------


def csv_file_stream(spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw CSV files of ``table`` arriving in ``folder``, with the table's fixed text schema.

    A file with a row of the wrong field count fails its micro-batch (``FAILFAST``), and nothing
    of that batch is committed.  Quoted fields may hold line breaks, so each file is read whole.
    """
    reader = spark.readStream.schema(staging_schema(table)).options(**CSV_READ_OPTIONS)
    reader = reader.option("multiLine", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.csv(folder)


def parquet_file_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Parquet files of staged ``table`` arriving in ``folder``."""
    reader = spark.readStream.schema(staging_schema(table))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


# --- sinks -------------------------------------------------------------------------------------------


class ChangelogSink:
    """``foreachBatch`` writer that appends each batch's changed rows under ``path``."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn(BATCH_ID, F.lit(batch_id).cast("bigint"))
        tagged.write.mode("overwrite").parquet(f"{self.path}/{BATCH_ID}={batch_id}")


def _log(spark: SparkSession, path: str) -> DataFrame:
    # Micro-batch partitions only; compacted snapshots live beside them under "snapshot=".
    return spark.read.option("basePath", path).parquet(f"{path.rstrip('/')}/{BATCH_ID}=*")


def _newest(spark: SparkSession, path: str, keys: Sequence[str], snapshot: str | None) -> DataFrame:
    log = _log(spark, path)
    if snapshot is not None:
        snap = spark.read.parquet(snapshot)
        covered = snap.agg(F.max(BATCH_ID)).scalar()
        log = snap.unionByName(log.filter(F.col(BATCH_ID) > covered))
    value_cols = [c for c in log.columns if c not in keys and c != BATCH_ID]
    newest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in value_cols]), F.col(BATCH_ID)).alias("_row"),
        F.max(BATCH_ID).alias(BATCH_ID),
    )
    return newest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in value_cols], BATCH_ID)


def current_view(spark: SparkSession, path: str, keys: Sequence[str], snapshot: str | None = None) -> DataFrame:
    """The newest row per key among everything a ``ChangelogSink`` wrote.

    With a ``snapshot`` written by ``compact_changelog``, only the micro-batches after the one it
    covers are read next to it, so the cost of a read stays bounded as batches accumulate.
    """
    return _newest(spark, path, keys, snapshot).drop(BATCH_ID)


def compact_changelog(
    spark: SparkSession, path: str, keys: Sequence[str], snapshot: str, previous: str | None = None
) -> str:
    """Fold the change log (and an earlier snapshot) into one snapshot of the newest row per key,
    written to the new folder ``snapshot``; readers pass it to ``current_view``.  Batch folders
    are left in place: a later clean-up may drop those at or below the snapshot's batch id."""
    _newest(spark, path, keys, previous).write.mode("overwrite").parquet(snapshot)
    return snapshot


def start_changelog(
    df: DataFrame, path: str, checkpoint: str, query_name: str | None = None, available_now: bool = True
) -> StreamingQuery:
    """Run an updating aggregate into a ``ChangelogSink`` with its own checkpoint."""
    writer = df.writeStream.outputMode("update").foreachBatch(ChangelogSink(path))
    writer = writer.option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# --- order ingest ------------------------------------------------------------------------------------


def start_order_ingest(
    spark: SparkSession,
    landing: str,
    table_path: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append every row of the order-header files arriving in ``landing`` to the staged table at
    ``table_path`` exactly once.  The file sink commits a batch only when all of it is written,
    and the checkpoint records which files were taken."""
    stream = csv_file_stream(spark, landing, "order_headers", files_per_batch)
    writer = stream.writeStream.format("parquet").option("path", table_path)
    writer = writer.option("checkpointLocation", checkpoint).outputMode("append")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# --- event-time aggregates ------------------------------------------------------------------------------


def _purchase_times(orders: DataFrame) -> DataFrame:
    ts = wall_clock_lenient("order_purchase_timestamp")
    return orders.filter(is_present("order_purchase_timestamp")).select(ts.alias("ts"), "order_status").filter(
        F.col("ts").isNotNull()
    )


def _hour_counts(df: DataFrame, window: Column) -> DataFrame:
    return df.groupBy(window.alias("w")).agg(
        F.count(F.lit(1)).alias("orders_count"),
        F.count_if(F.col("order_status") == "delivered").alias("delivered_count"),
        F.count_if(F.col("order_status") == "canceled").alias("canceled_count"),
    )


def hourly_order_counts(orders: DataFrame) -> DataFrame:
    """Orders per one-hour window of purchase time (wall clock), counting every row whatever its
    arrival order: no watermark, so a late row still updates its window."""
    counted = _hour_counts(_purchase_times(orders), F.window("ts", "1 hour"))
    return counted.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        F.col("orders_count").cast("bigint"),
        F.col("delivered_count").cast("bigint"),
        F.col("canceled_count").cast("bigint"),
    )


def late_order_windows(orders: DataFrame, lateness: str = "2 hours") -> DataFrame:
    """Hourly order counts emitted once the watermark (latest purchase time seen minus
    ``lateness``) passes the end of the window; rows arriving after that are dropped."""
    timed = _purchase_times(orders).withColumn("event", utc_instant(F.col("ts")))
    counted = _hour_counts(timed.withWatermark("event", lateness), F.window("event", "1 hour"))
    return counted.select(
        wall_clock_of(F.col("w.start")).alias("window_start"),
        wall_clock_of(F.col("w.end")).alias("window_end"),
        F.col("orders_count").cast("bigint"),
        F.col("delivered_count").cast("bigint"),
        F.col("canceled_count").cast("bigint"),
    )


# --- keyed running aggregates ---------------------------------------------------------------------------


def payment_rollup_stream(payments: DataFrame) -> DataFrame:
    """Per order: summed payments, summed installments and the type of the largest payment,
    updated as payments arrive.  The state per order is a few constant-size aggregation
    buffers, so the rule for ties and blank values is the batch rule."""
    return payment_rollup(payments, strict=False)


def seller_review_scores(reviews: DataFrame, items: DataFrame) -> DataFrame:
    """Per seller: counted reviews, mean score and low (1 or 2) scores, as reviews arrive.

    A review with a score of exactly '1' to '5' counts once for every distinct seller among the
    lines of its order; reviews of orders without lines count nowhere.  The lines are static.
    """
    sellers = items.select("order_id", "seller_id").distinct()
    scored = reviews.filter(F.col("review_score").isin("1", "2", "3", "4", "5")).select(
        "order_id", F.col("review_score").cast("int").alias("score")
    )
    per = scored.join(sellers, "order_id").groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.sum("score").alias("_score_sum"),
        F.count_if(F.col("score") <= 2).alias("low_scores"),
    )
    return per.select(
        "seller_id",
        F.col("reviews").cast("bigint"),
        round_ratio("_score_sum", "reviews", 2, result_type="decimal(10,2)").alias("avg_score"),
        F.col("low_scores").cast("bigint"),
    )


def delivered_stream_lines(items: DataFrame, staging: Mapping[str, DataFrame], wh) -> DataFrame:
    """Arriving item lines kept by the fact rules, dated, and restricted to delivered orders.

    Every join is stream-static: the order side (orders, customers, payments) and the dimensions
    are static tables; repeated orders or customer rows multiply lines as in the batch build.  The
    order side is put together once, now, and stored: each micro-batch only looks its lines up.
    """
    ensure_checkpoint_dir(items.sparkSession)
    status = wh.dim_order_status.filter(F.col("order_status") == DELIVERED).select("order_status_sk")
    orders = order_rows(staging, wh.dim_customer, wh.dim_order_status, wh.dim_payment_type)
    orders = orders.join(status, "order_status_sk", "left_semi").checkpoint()
    rows = fact_rows(
        {"order_items": items},
        wh.dim_customer,
        wh.dim_product,
        wh.dim_seller,
        wh.dim_order_status,
        wh.dim_payment_type,
        orders=orders,
    )
    return with_calendar(conform_fact(rows).select("date_sk", "order_id", "price"), wh, "year", "month")


def monthly_revenue_sums(lines: DataFrame) -> DataFrame:
    """Running revenue and line count per (year, month)."""
    return lines.groupBy("year", "month").agg(
        money(F.sum("price")).alias("revenue"), F.count(F.lit(1)).cast("bigint").alias("items_sold")
    )


def monthly_order_counts(lines: DataFrame) -> DataFrame:
    """Running exact count of distinct orders per (year, month).

    Streaming has no distinct aggregate, so (year, month, order) is deduplicated first; that
    state is spread over tasks by key hash, and the count per month runs on the first sighting
    of each order only.
    """
    first_seen = lines.select("year", "month", "order_id").dropDuplicates(["year", "month", "order_id"])
    return first_seen.groupBy("year", "month").agg(F.count(F.lit(1)).cast("bigint").alias("orders_count"))


def monthly_revenue_view(sums: DataFrame, orders: DataFrame) -> DataFrame:
    """Join the two running aggregates into the monthly revenue table."""
    return sums.join(orders, ["year", "month"]).select(
        F.col("year").cast("smallint"),
        F.col("month").cast("smallint"),
        F.col("revenue").cast("decimal(20,2)"),
        "items_sold",
        "orders_count",
    )

