"""Looking ahead: which new orders will probably be late, and how much each category will sell."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import lenient_cast, wall_clock_lenient
from starmart.operators.keys import ensure_checkpoint_dir
from starmart.plans.dashboard import category_of

# What is known when an order is placed.
ORDER_FEATURES = ["days_promised", "item_lines", "freight", "weight_kg", "sellers", "out_of_state", "on_weekend"]


def orders_at_purchase(staging: Mapping[str, DataFrame]) -> DataFrame:
    """One row per order with a purchase time: ``order_id``, ``purchased_at`` and ``ORDER_FEATURES``.

    Nothing that happens after the purchase is read.  Unknown values are NULL.
    """
    orders = staging["order_headers"].groupBy("order_id").agg(
        F.min(
            F.struct(
                wall_clock_lenient("order_purchase_timestamp").alias("purchased_at"),
                wall_clock_lenient("order_estimated_delivery_date").alias("promised"),
                "customer_id",
            )
        ).alias("o")
    )
    orders = orders.select("order_id", "o.*").where(F.col("purchased_at").isNotNull())
    buyers = staging["customers"].groupBy("customer_id").agg(F.min("customer_state").alias("customer_state"))
    weights = staging["products"].groupBy("product_id").agg(
        F.max(lenient_cast("product_weight_g", "double")).alias("weight")
    )
    places = staging["sellers"].groupBy("seller_id").agg(F.min("seller_state").alias("seller_state"))
    # Sums per order first, so that an order's buyer is looked up once.
    lines = staging["order_items"].join(weights, "product_id", "left").join(places, "seller_id", "left")
    baskets = lines.groupBy("order_id").agg(
        F.count("*").cast("double").alias("item_lines"),
        F.sum(lenient_cast("freight_value", "double")).alias("freight"),
        (F.sum("weight") / 1000).alias("weight_kg"),
        F.approx_count_distinct("seller_id").cast("double").alias("sellers"),
        F.min("seller_state").alias("seller_state"),
    )
    known = orders.join(buyers, "customer_id", "left").join(baskets, "order_id", "left")
    return known.select(
        "order_id",
        "purchased_at",
        F.datediff("promised", "purchased_at").cast("double").alias("days_promised"),
        "item_lines",
        "freight",
        "weight_kg",
        "sellers",
        (F.col("seller_state") != F.col("customer_state")).cast("double").alias("out_of_state"),
        (F.weekday("purchased_at") >= 5).cast("double").alias("on_weekend"),
    )


def late_delivery_prediction(staging: Mapping[str, DataFrame], since: str = "2018-05-01") -> DataFrame:
    """The probability that an order bought on or after ``since`` will arrive late.

    A logistic model learns from orders bought and delivered before that day, so it uses nothing
    that was unknown then.  Missing values count as the mean.  Returns ``order_id`` and
    ``late_probability`` for every order bought since, whatever became of it.  Without both late and
    punctual deliveries to learn from, all orders get the share of late ones (0 without any).
    """
    features = orders_at_purchase(staging)
    delivered = wall_clock_lenient("order_delivered_customer_date")
    promised = wall_clock_lenient("order_estimated_delivery_date")
    outcomes = staging["order_headers"].where(
        (F.col("order_status") == "delivered") & (delivered < since) & promised.isNotNull()
    )
    outcomes = outcomes.groupBy("order_id").agg(
        F.max((F.to_date(delivered) > F.to_date(promised)).cast("double")).alias("late")
    )
    past = features.where(F.col("purchased_at") < since).join(outcomes, "order_id").persist()
    coming = features.where(F.col("purchased_at") >= since)
    try:
        seen = past.agg(F.count("*").alias("n"), F.sum("late").alias("late"), *map(F.count, ORDER_FEATURES)).first()
        if not seen.n or seen.late in (0, seen.n):
            share = float(seen.late / seen.n) if seen.n else 0.0
            return coming.select("order_id", F.lit(share).alias("late_probability"))
        used = [c for c, known in zip(ORDER_FEATURES, seen[2:], strict=True) if known]
        filled = [f"{c}_filled" for c in used]
        steps = [
            Imputer(inputCols=used, outputCols=filled),
            VectorAssembler(inputCols=filled, outputCol="features"),
            LogisticRegression(labelCol="late", regParam=0.002, elasticNetParam=1.0),
        ]
        model = Pipeline(stages=steps).fit(past)
    finally:
        past.unpersist()
    probability = vector_to_array("probability")[1]
    return model.transform(coming).select("order_id", probability.alias("late_probability"))


def category_demand_forecast(
    wh,
    first_week: str = "2018-07-30",
    weeks: int = 4,
    memories: Sequence[float] = (0.05, 0.1, 0.2, 0.4),
    trials: int = 6,
) -> DataFrame:
    """Item lines of each category expected in each of the ``weeks`` from the Monday ``first_week``.

    The forecast is the category's level by exponential smoothing: each week back weighs less by a
    share from ``memories``.  That share is chosen for each category by a backtest, which forecasts
    the ``trials`` spans of equal length before ``first_week`` from what was sold before each.  Only
    lines bought before ``first_week`` are read.  Returns ``category``, ``week_start`` and
    ``predicted_lines`` for categories with such a line.
    """
    start = dt.date.fromisoformat(first_week)
    lines = wh.fact_order_items.where(F.col("date_sk") < int(start.strftime("%Y%m%d")))
    per_day = lines.groupBy("product_sk", "date_sk").agg(F.count("*").alias("n"))
    products = wh.dim_product.select("product_sk", category_of().alias("category"))
    days_back = F.datediff(F.lit(start), F.to_date(F.col("date_sk").cast("string"), "yyyyMMdd"))
    # Weeks are numbered backwards from the forecast: the last one known is 1.
    week = F.ceil(days_back / 7).cast("int")
    weekly = per_day.join(products, "product_sk").groupBy("category", week.alias("week")).agg(
        F.sum("n").alias("n")
    )
    # A row per category and week is little; the sales behind it are read only once.
    ensure_checkpoint_dir(weekly.sparkSession)
    weekly = weekly.checkpoint()
    weekly = weekly.withColumn("oldest", weekly.agg(F.max("week")).scalar())

    # A forecast made at the start of week ``origin`` sees the weeks with a larger number.
    origins = F.explode(F.array(*[F.lit(weeks * k) for k in range(trials + 1)])).alias("origin")
    seen = weekly.select("*", origins).where("week > origin")
    seen = seen.select("*", F.explode(F.array(*map(F.lit, memories))).alias("memory"))
    fading = F.pow(1 - F.col("memory"), F.col("week") - F.col("origin") - 1)
    all_weights = (1 - F.pow(1 - F.col("memory"), F.col("oldest") - F.col("origin"))) / F.col("memory")
    levels = seen.groupBy("category", "origin", "memory").agg(F.sum(fading * F.col("n") / all_weights).alias("level"))
    # Weeks without a line have no row: they add the level itself to the error.
    sold = weekly.select("category", "n", (F.ceil(F.col("week") / weeks) * weeks).cast("int").alias("origin"))
    actual = sold.groupBy("category", "origin").agg(F.collect_list("n").alias("sold"))  # at most ``weeks``
    misses = F.aggregate(
        F.coalesce("sold", F.array().cast("array<bigint>")),
        F.lit(0.0),
        lambda total, n: total + F.abs(F.col("level") - n) - F.col("level"),
    )
    tried = levels.where("origin > 0").join(actual, ["category", "origin"], "left")
    errors = tried.groupBy("category", "memory").agg(F.sum(misses + weeks * F.col("level")).alias("error"))
    final = levels.where("origin = 0").join(errors, ["category", "memory"], "left")
    best = final.groupBy("category").agg(
        F.min(F.struct(F.coalesce("error", F.lit(0.0)), "memory", "level")).alias("best")
    )
    ahead = F.explode(F.array(*[F.lit(start + dt.timedelta(weeks=k)) for k in range(weeks)]))
    return best.select("category", ahead.alias("week_start"), F.col("best.level").alias("predicted_lines"))
