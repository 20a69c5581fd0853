"""What customers buy besides a product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def _pairs(baskets: DataFrame, block: int) -> DataFrame:
    """``one``, ``other`` and ``customers`` for every two products of each basket, the smaller id first.

    A basket is cut into blocks, and two blocks make one row, so that the pairs of a
    customer who buys most of the catalogue are formed by many tasks.
    """
    last = F.floor((F.size("basket") - 1) / block)
    blocks = F.transform(F.sequence(F.lit(0).cast("long"), last), lambda i: F.slice("basket", (i * block + 1).cast("int"), block))
    several = baskets.where(F.size("basket") > 1).select("customers", blocks.alias("blocks"))
    rows = several.select("customers", "blocks", F.posexplode("blocks").alias("at", "ones"))
    rows = rows.select("customers", "ones", F.explode(F.slice("blocks", F.col("at") + 1, F.size("blocks"))).alias("others"))
    tasks = int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # a given number: small rows, but much work in each
    rows = rows.repartition(tasks).select("customers", F.explode("ones").alias("one"), "others")
    return rows.select("customers", "one", F.explode("others").alias("other")).where("one < other")


def bought_together(orders: DataFrame, products: DataFrame, partners: int = 5, least: int = 2, block: int = 500) -> DataFrame:
    """Up to ``partners`` products for each product of the catalogue that its customers most often buy too.

    Similarity is the share of the customers of either product who bought both; pairs
    with fewer than ``least`` such customers are left out. Equal similarities rank by
    product id. Customers who bought the same products are counted together.
    """
    known = orders.where("customer_id is not null").join(products.select("product_id"), "product_id", "left_semi")
    baskets = known.groupBy("customer_id").agg(F.sort_array(F.collect_set("product_id")).alias("basket"))
    baskets = baskets.groupBy("basket").agg(F.count("*").alias("customers"))
    buyers = baskets.select("customers", F.explode("basket").alias("product")).groupBy("product").agg(F.sum("customers").alias("buyers"))
    common = _pairs(baskets, block).groupBy("one", "other").agg(F.sum("customers").alias("common_customers"))
    common = common.where(F.col("common_customers") >= least)
    for side in ("one", "other"):
        common = common.join(buyers.select(F.col("product").alias(side), F.col("buyers").alias(f"{side}_buyers")), side)
    either = F.col("one_buyers") + F.col("other_buyers") - F.col("common_customers")
    ways = F.array(F.struct(F.col("one").alias("product_id"), F.col("other").alias("other_product_id")),
                   F.struct(F.col("other").alias("product_id"), F.col("one").alias("other_product_id")))
    found = common.select("common_customers", (F.col("common_customers") / either).alias("similarity"), F.inline(ways))
    best = Window.partitionBy("product_id").orderBy(F.desc("similarity"), "other_product_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= partners).select(
        "product_id", "rank", "other_product_id", "common_customers", "similarity")
