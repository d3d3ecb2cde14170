"""Which products complete a basket: rules over product sets of any size."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators import ensure_checkpoint_dir
from starmart.plans.reports import delivered_lines

MIN_BASKETS = 2
RULES = "antecedent array<string>, consequent string, baskets bigint, confidence double, lift double"


def product_set_rules(wh, min_baskets: int = MIN_BASKETS) -> DataFrame:
    """Rules between the products of delivered orders; an order is one basket, repeated lines count once."""
    lines = delivered_lines(wh).select("order_id", "product_sk").distinct()
    names = wh.dim_product.select("product_sk", "product_id")
    products = lines.join(names, "product_sk")
    return set_rules(products.groupBy("order_id").agg(F.collect_set("product_id").alias("products")), min_baskets)


def set_rules(baskets: DataFrame, min_baskets: int = MIN_BASKETS) -> DataFrame:
    """Each set of products that ``min_baskets`` baskets or more hold gives one rule per product:
    baskets with the others (``antecedent``) also hold that one (``consequent``).

    ``baskets`` has a column ``products`` of different ids.  Frequent sets come from frequent-pattern
    trees, one per group of products, so a popular product is spread over tasks.  Baskets that share k
    products give 2^k sets: raise ``min_baskets`` where large baskets repeat.
    """
    spark = baskets.sparkSession
    ensure_checkpoint_dir(spark)
    baskets = baskets.select("products").checkpoint()
    total = baskets.count()
    if total < min_baskets:
        return spark.createDataFrame([], RULES)
    # Half a basket less than asked for keeps the share clear of rounding.
    growth = FPGrowth(itemsCol="products", minSupport=(min_baskets - 0.5) / total)
    found = growth.fit(baskets).freqItemsets
    sets = found.select(F.array_sort("items").alias("products"), F.col("freq").alias("baskets")).checkpoint()
    rules = sets.filter(F.size("products") > 1).select(
        F.explode("products").alias("consequent"), "products", "baskets"
    )
    rules = rules.withColumn("antecedent", F.array_except("products", F.array("consequent")))
    given = sets.select(F.col("products").alias("antecedent"), F.col("baskets").alias("_given"))
    single = sets.filter(F.size("products") == 1)
    single = single.select(F.col("products")[0].alias("consequent"), F.col("baskets").alias("_alone"))
    confidence = F.col("baskets") / F.col("_given")
    return rules.join(given, "antecedent").join(single, "consequent").select(
        "antecedent",
        "consequent",
        "baskets",
        confidence.alias("confidence"),
        (confidence / (F.col("_alone") / F.lit(total))).alias("lift"),
    )
