"""Who the buyers are: campaign scores, and where each of them lived when."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import is_present, money, normalize_zip_prefix, wall_clock_lenient
from starmart.operators.timeline import with_latest, with_running_sum
from starmart.plans.reports import delivered_lines

SCORES = 5
_VALUE = "decimal(20,2)"
_PERSON = ["customer_unique_id"]
_BLOCK = 100  # values per block: 10,000 amounts of money with cents


def customer_rfm_scores(wh) -> DataFrame:
    """Score each person with delivered purchases from 1 to 5 on recency, frequency and revenue.

    A score is 1 + floor(5 w / n), where w of all n persons are strictly worse, so equal values get
    equal scores.
    """
    lines = delivered_lines(wh).select("customer_sk", "order_id", "date_sk", "price")
    per = lines.groupBy("customer_sk").agg(
        F.max("date_sk").alias("_last"),
        F.count_distinct("order_id").alias("orders_count"),
        money(F.sum("price")).alias("revenue"),
    )
    last = F.to_date(F.col("_last").cast("string"), "yyyyMMdd")
    newest = per.agg(F.max(last)).scalar()
    persons = per.withColumn("recency_days", F.datediff(newest, last).cast("int"))
    better = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("orders_count"),
        "monetary_score": F.col("revenue"),
    }
    bounds = _score_bounds(persons, better).scalar()
    names = wh.dim_customer.select("customer_sk", "customer_unique_id")
    return persons.withColumn("_bounds", bounds).join(names, "customer_sk").select(
        "customer_unique_id",
        "recency_days",
        F.col("orders_count").cast("bigint"),
        "revenue",
        *[_score(name, value).alias(name) for name, value in better.items()],
    )


def _score_bounds(persons: DataFrame, better: dict[str, Column]) -> DataFrame:
    """One row: an array with the smallest value of every score of every measure.

    Persons are counted per distinct value first.  Values are then ranked within blocks, and only
    the blocks, whose number the range of the values bounds, are summed up in one place.
    """
    measures = [F.struct(F.lit(m).alias("measure"), v.cast(_VALUE).alias("value")) for m, v in better.items()]
    counts = persons.select(F.inline(F.array(*measures))).groupBy("measure", "value").count()
    counts = counts.withColumn("block", F.floor(F.col("value") / _BLOCK))
    blocks = counts.groupBy("measure", "block").agg(F.sum("count").alias("_in_block"))
    measure = Window.partitionBy("measure")
    earlier = measure.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        "measure",
        "block",
        F.coalesce(F.sum("_in_block").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_in_block").over(measure).alias("_all"),
    )
    lower = Window.partitionBy("measure", "block").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    ranked = counts.withColumn("_lower", F.coalesce(F.sum("count").over(lower), F.lit(0)))
    worse = F.col("_before") + F.col("_lower")
    score = (F.call_function("div", worse * SCORES, F.col("_all")) + 1).cast("int")
    firsts = ranked.join(blocks, ["measure", "block"]).groupBy("measure", score.alias("score")).agg(
        F.min("value").alias("value")
    )
    return firsts.agg(F.collect_list(F.struct("measure", "score", "value")))


def _score(measure: str, value: Column) -> Column:
    reached = F.filter("_bounds", lambda b: (b["measure"] == measure) & (b["value"] <= value.cast(_VALUE)))
    return F.array_max(F.transform(reached, lambda b: b["score"]))


def customer_address_history(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Address periods of each person: unbroken runs of orders with the same zip prefix.

    City and state are those of the period's first order.  A period ends where the next begins.
    A person with very many orders is worked on day by day.
    """
    accounts = customers.filter(is_present("customer_unique_id")).select(
        "customer_id",
        "customer_unique_id",
        normalize_zip_prefix("customer_zip_code_prefix").alias("zip_prefix"),
        "customer_city",
        "customer_state",
    )
    bought = orders.select("order_id", "customer_id", wall_clock_lenient("order_purchase_timestamp").alias("_at"))
    joined = bought.filter(F.col("_at").isNotNull()).join(accounts, "customer_id")
    dated = joined.withColumn("_day", F.to_date("_at"))
    place = ("zip_prefix", "customer_city", "customer_state")
    in_time = ("_at", "order_id", *place)
    here = F.struct("zip_prefix")
    known = with_latest(dated, "_previous", here, _PERSON, "_day", in_time, before=True)
    moves = known.withColumn("_moved", F.when(F.col("_previous").eqNullSafe(here), 0).otherwise(1))
    # Of repeated rows, the one that starts the period comes first.
    periods = with_running_sum(moves, "period_no", "_moved", _PERSON, "_day", (*in_time, F.desc("_moved")))
    first = F.min(F.struct(*in_time)).alias("_first")
    per = periods.groupBy("customer_unique_id", F.col("period_no").cast("int").alias("period_no")).agg(
        first, F.count(F.lit(1)).alias("orders_count")
    )
    return _with_ends(per).select(
        "customer_unique_id",
        "period_no",
        *[f"_first.{c}" for c in place],
        F.col("_first._at").alias("valid_from"),
        "valid_to",
        "orders_count",
    )


def _with_ends(periods: DataFrame) -> DataFrame:
    """Add ``valid_to``: every period also tells its predecessor when it began."""
    own = F.struct("period_no", "_first", "orders_count", F.lit(None).cast("timestamp_ntz").alias("valid_to"))
    told = F.struct(
        (F.col("period_no") - 1).alias("period_no"),
        F.lit(None).alias("_first"),
        F.lit(None).cast("bigint").alias("orders_count"),
        F.col("_first._at").alias("valid_to"),
    )
    both = periods.select("customer_unique_id", F.inline(F.array(own, told)))
    merged = both.groupBy("customer_unique_id", "period_no").agg(
        *[F.max(c).alias(c) for c in ("_first", "orders_count", "valid_to")]
    )
    return merged.filter("period_no > 0")


def address_at_purchase(lines: DataFrame, periods: DataFrame) -> DataFrame:
    """Add to each line the address period that its buyer was in at ``purchased_at``.

    ``lines`` need ``customer_unique_id`` and ``purchased_at``; ``periods`` are those of
    ``customer_address_history``.  Of periods that start at the same moment the last one holds.  Lines
    from before a person's first period, or of unknown persons, get nulls.  Lines and period starts are
    put on one time line, so no line is compared with more than one period.
    """
    address = ("period_no", "zip_prefix", "customer_city", "customer_state")
    starts = periods.select(
        "customer_unique_id", F.col("valid_from").alias("purchased_at"), F.struct(*address).alias("_start")
    )
    events = lines.withColumn("_line", F.lit(True)).unionByName(
        starts.withColumn("_line", F.lit(False)), allowMissingColumns=True
    )
    events = events.withColumn("_day", F.to_date("purchased_at")).withColumn("_no", F.col("_start.period_no"))
    order = ("purchased_at", "_line", "_no")
    placed = with_latest(events, "_address", F.col("_start"), _PERSON, "_day", order)
    return placed.filter("_line").select(*lines.columns, *[f"_address.{c}" for c in address])
