"""What customers buy together: frequent sets of products, and groups of products that share baskets.

A basket is what one customer buys on one calendar day.
"""

from __future__ import annotations

from decimal import ROUND_CEILING, Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How much more often than by chance two products must share baskets to count as related, in standard deviations.
LEAST_TIE = 2.0
#: Rounds after which groups count as settled, though single products still change sides.
MAX_ROUNDS = 40


def baskets(sales: DataFrame) -> DataFrame:
    """The different products of each basket, in ascending order; a customer's equal baskets share a row.

    Columns customer_id, items and baskets, the number of days.
    """
    per_day = sales.where("product_id IS NOT NULL").groupBy("customer_id", F.to_date("sale_datetime").alias("day")).agg(
        F.sort_array(F.collect_set("product_id")).alias("items")
    )
    return per_day.groupBy("customer_id", "items").agg(F.count(F.lit(1)).alias("baskets"))


def frequent_product_sets(sales: DataFrame, share: str = "0.01", least: int = 2, smallest: int = 3) -> DataFrame:
    """Sets of ``smallest`` or more products that enough customers buy in one basket.

    A set is frequent when at least ``least`` customers, and at least the given share of all, have a basket
    that contains it.  Sets grow by one product a round.  Only baskets that hold a frequent set are
    looked at again, and each adds the products behind the set's last one, so no set is built
    twice and none without frequent beginnings.  A customer counts once, however many its baskets.
    """
    everyone = sales.select("customer_id").distinct().count()
    need = max(least, int((Decimal(share) * everyone).to_integral_value(ROUND_CEILING)))
    spark = sales.sparkSession
    found = spark.createDataFrame([], "items array<bigint>, customers bigint, baskets bigint")
    held = baskets(sales).where(F.size("items") >= smallest).select(
        "customer_id", "baskets", F.lit([]).cast("array<bigint>").alias("chosen"), F.col("items").alias("rest")
    )
    while True:
        longer = F.transform("rest", lambda x, i: F.struct(
            F.array_append("chosen", x).alias("chosen"), F.slice("rest", i + 2, F.size("rest")).alias("rest")
        ))
        grown = held.select("customer_id", "baskets", F.inline(longer)).checkpoint()
        counts = grown.groupBy("chosen", "customer_id").agg(F.sum("baskets").alias("baskets")).groupBy("chosen").agg(
            F.count(F.lit(1)).alias("customers"), F.sum("baskets").alias("baskets")
        ).where(F.col("customers") >= need).checkpoint()
        if counts.isEmpty():
            break
        found = found.unionByName(counts.where(F.size("chosen") >= smallest).withColumnRenamed("chosen", "items"))
        held = grown.where(F.size("rest") > 0).join(counts.select("chosen"), "chosen", "left_semi").select(*held.columns)
    return found.select(
        F.array_join(F.col("items").cast("array<string>"), ",").alias("product_ids"),
        F.size("items").alias("size"),
        "customers",
        "baskets",
    )


def product_ties(sales: DataFrame) -> DataFrame:
    """Pairs of products (``a`` and ``b``, both ways round) that share baskets more often than by chance.

    ``tie`` is how far the number of shared baskets lies above the number expected of unrelated products,
    in standard deviations.
    """
    held = baskets(sales).checkpoint()
    total = held.agg(F.sum("baskets")).first()[0] or 1
    single = held.select(F.explode("items").alias("a"), "baskets").groupBy("a").agg(F.sum("baskets").alias("n"))
    pairs = (
        held.where(F.size("items") > 1)
        .select(F.posexplode("items").alias("at", "a"), "items", "baskets")
        .select("a", F.explode(F.slice("items", F.col("at") + 2, F.size("items"))).alias("b"), "baskets")
        .groupBy("a", "b")
        .agg(F.sum("baskets").alias("shared"))
    )
    expected = F.col("n") * F.col("m") / F.lit(float(total))
    tied = pairs.join(single, "a").join(single.toDF("b", "m"), "b").withColumn("tie", (F.col("shared") - expected) / F.sqrt(expected))
    tied = tied.where(F.col("tie") > LEAST_TIE).select("a", "b", "tie")
    return tied.unionByName(tied.select(F.col("b").alias("a"), F.col("a").alias("b"), "tie"))


def product_groups(sales: DataFrame) -> DataFrame:
    """Groups of products that tend to share baskets, found by label propagation.

    Every product starts in a group of its own, and joins the group to which its ties are strongest.  In each
    round a different half of the products may move, which keeps pairs from swapping sides for ever.
    Of equally strong groups a product's own wins, then the one with the smallest number.  Ties are
    rounded before they are added and halves are drawn from the ids, so reruns agree.

    Returns each sold product with ``group_id``, the smallest product id of its group, and ``products``, the
    group's size.  A product without ties is a group of its own.
    """
    ties = product_ties(sales).withColumn("tie", F.round("tie", 3).cast("decimal(18,3)")).checkpoint()
    own = ties.select("a", F.col("a").alias("b"), F.lit("0.001").cast("decimal(18,3)").alias("tie")).distinct()
    links = ties.unionByName(own).checkpoint()
    groups = sales.where("product_id IS NOT NULL").select("product_id").distinct().withColumn("label", F.col("product_id")).checkpoint()
    for turn in range(MAX_ROUNDS):
        votes = links.join(groups, F.col("b") == F.col("product_id")).groupBy("a", "label").agg(F.sum("tie").alias("votes"))
        best = votes.groupBy("a").agg(F.max(F.struct("votes", (-F.col("label")).alias("group"))).alias("best"))
        joined = groups.join(best, F.col("a") == F.col("product_id"), "left")
        after = joined.select("product_id", "label", F.coalesce(-F.col("best.group"), "label").alias("next")).checkpoint()
        if after.where("label <> next").isEmpty():
            break
        moves = F.xxhash64("product_id", F.lit(turn)) % 2 == 0
        groups = after.select("product_id", F.when(moves, F.col("next")).otherwise(F.col("label")).alias("label"))
    members = groups.groupBy("label").agg(F.min("product_id").alias("group_id"), F.count(F.lit(1)).alias("products"))
    return groups.join(members, "label").select("product_id", "group_id", "products")
