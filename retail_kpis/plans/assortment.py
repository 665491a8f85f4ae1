"""Products that stores could add to their range."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_kpis.functions.money import mean, money_sum
from retail_kpis.functions.sqltext import REVENUE_LINES, ratio_sql, with_
from retail_kpis.operators.ordering import dense_row_number

#: Neighbouring places of the products' ranking that are looked at together.
BLOCK = 256


def assortment_gaps(stores: DataFrame, inventory: DataFrame, revenue_lines: DataFrame, most: int = 10) -> DataFrame:
    """For every store, the ``most`` products it does not carry that earn most per store that does.

    Products are ranked once. Counting what a store carries in each block of the ranking shows in which blocks
    its first gaps lie, and only those are compared product by product, so stores never meet the whole catalogue.
    """
    carried = inventory.select("product_id", "store_id").dropDuplicates()
    sold = revenue_lines.groupBy("product_id", "store_id").agg(money_sum("net_revenue").alias("revenue"))
    earning = (carried.join(sold, ["product_id", "store_id"], "left").groupBy("product_id")
               .agg(F.count("*").alias("carrying_stores"), money_sum("revenue").alias("revenue"))
               .select("product_id", "carrying_stores", mean("revenue", "carrying_stores").alias("revenue_per_store"))
               .where("revenue_per_store > 0"))
    ranked = (dense_row_number(earning, [F.desc("revenue_per_store"), F.asc("product_id")], "place", start=0)
              .withColumn("block", F.floor(F.col("place") / BLOCK)).checkpoint())
    blocks = ranked.groupBy("block").agg(F.count("*").alias("products"))
    held = carried.join(ranked.select("product_id", "block"), "product_id").groupBy("store_id", "block").agg(F.count("*").alias("held"))
    last = ranked.select(F.max("block")).scalar()
    free = F.col("products") - F.coalesce("held", F.lit(0))
    earlier = Window.partitionBy("store_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    with_gaps = (stores.select("store_id", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("block"))
                 .join(blocks, "block").join(held, ["store_id", "block"], "left").withColumn("free", free)
                 .withColumn("before", F.coalesce(F.sum("free").over(earlier), F.lit(0)))
                 .where((F.col("free") > 0) & (F.col("before") < most)).select("store_id", "block"))
    gaps = with_gaps.join(ranked, "block").join(carried, ["store_id", "product_id"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("store_id").orderBy("place"))
    return (gaps.withColumn("gap_rank", rank).where(F.col("gap_rank") <= most)
            .select("store_id", "gap_rank", "product_id", "carrying_stores", "revenue_per_store"))


ASSORTMENT_GAPS_SQL = with_(REVENUE_LINES, "carried AS (SELECT DISTINCT product_id, store_id FROM inventory)", f"""earning AS (
    SELECT product_id, count(*) AS carrying_stores, {ratio_sql('coalesce(sum(revenue), 0)', 'count(*)', 1)} AS revenue_per_store
    FROM carried LEFT JOIN (SELECT product_id, store_id, sum(net_revenue) AS revenue FROM revenue_lines GROUP BY ALL)
         USING (product_id, store_id) GROUP BY product_id)""") + """
SELECT s.store_id, row_number() OVER (PARTITION BY s.store_id ORDER BY revenue_per_store DESC, e.product_id) AS gap_rank,
       e.product_id, carrying_stores, revenue_per_store
FROM stores s CROSS JOIN earning e ANTI JOIN carried c ON c.product_id = e.product_id AND c.store_id = s.store_id
WHERE revenue_per_store > 0 QUALIFY gap_rank <= 10"""
