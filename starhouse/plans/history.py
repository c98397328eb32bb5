"""Jobs over the export history of users and products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starhouse import sources
from starhouse.functions.money import money_sum
from starhouse.operators import snapshots
from starhouse.operators.orders import valid_orders
from starhouse.session import stage


def user_snapshot_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users inserted, updated or deleted between consecutive user exports."""
    users = sources.read_user_snapshots(spark, source_dir)
    d = snapshots.snapshot_diff(users, "id", ["name", "phone", "date_of_birth"])
    return d.select("snapshot_at", "id", "change")


USER_SNAPSHOT_DIFF_SQL = """
WITH r AS (SELECT DISTINCT snapshot_at, id, name, phone, date_of_birth FROM user_snapshots
           WHERE id IS NOT NULL),
s AS (SELECT snapshot_at, lag(snapshot_at) OVER (ORDER BY snapshot_at) AS prev
      FROM (SELECT DISTINCT snapshot_at FROM user_snapshots) x),
a AS (SELECT s.snapshot_at AS at, r.* FROM s JOIN r ON r.snapshot_at = s.snapshot_at
      WHERE s.prev IS NOT NULL),
b AS (SELECT s.snapshot_at AS at, r.* FROM s JOIN r ON r.snapshot_at = s.prev)
SELECT coalesce(a.at, b.at) AS snapshot_at, coalesce(a.id, b.id) AS id,
       CASE WHEN b.id IS NULL THEN 'insert' WHEN a.id IS NULL THEN 'delete' ELSE 'update' END
         AS change
FROM a FULL JOIN b ON a.at = b.at AND a.id = b.id
WHERE a.id IS NULL OR b.id IS NULL OR a.name IS DISTINCT FROM b.name
   OR a.phone IS DISTINCT FROM b.phone OR a.date_of_birth IS DISTINCT FROM b.date_of_birth
"""


def product_snapshot_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change feed between consecutive product exports, with old and new values."""
    products = sources.read_product_snapshots(spark, source_dir)
    return snapshots.snapshot_diff(products, "id", ["name", "price"])


PRODUCT_SNAPSHOT_DIFF_SQL = """
WITH r AS (SELECT DISTINCT snapshot_at, id, name, price FROM product_snapshots
           WHERE id IS NOT NULL),
s AS (SELECT snapshot_at, lag(snapshot_at) OVER (ORDER BY snapshot_at) AS prev
      FROM (SELECT DISTINCT snapshot_at FROM product_snapshots) x),
a AS (SELECT s.snapshot_at AS at, r.* FROM s JOIN r ON r.snapshot_at = s.snapshot_at
      WHERE s.prev IS NOT NULL),
b AS (SELECT s.snapshot_at AS at, r.* FROM s JOIN r ON r.snapshot_at = s.prev)
SELECT coalesce(a.at, b.at) AS snapshot_at, coalesce(a.id, b.id) AS id,
       CASE WHEN b.id IS NULL THEN 'insert' WHEN a.id IS NULL THEN 'delete' ELSE 'update' END
         AS change,
       b.name AS old_name, a.name AS new_name, b.price AS old_price, a.price AS new_price
FROM a FULL JOIN b ON a.at = b.at AND a.id = b.id
WHERE a.id IS NULL OR b.id IS NULL OR a.name IS DISTINCT FROM b.name
   OR a.price IS DISTINCT FROM b.price
"""


def product_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price periods: runs of consecutive exports in which a product kept its price."""
    products = sources.read_product_snapshots(spark, source_dir)
    p = snapshots.price_periods(products, "id", "price")
    return p.select(F.col("id").alias("product_id"), "price", "first_seen", "last_seen",
                    "exports")


PRODUCT_PRICE_HISTORY_SQL = """
WITH r AS (SELECT DISTINCT snapshot_at, id, price FROM product_snapshots WHERE id IS NOT NULL),
s AS (SELECT snapshot_at, row_number() OVER (ORDER BY snapshot_at) AS n
      FROM (SELECT DISTINCT snapshot_at FROM product_snapshots) x),
j AS (SELECT r.*, s.n FROM r JOIN s USING (snapshot_at)),
k AS (SELECT *, CASE WHEN lag(n) OVER w IS NULL OR lag(n) OVER w <> n - 1
                          OR lag(price) OVER w IS DISTINCT FROM price THEN 1 ELSE 0 END AS st
      FROM j WINDOW w AS (PARTITION BY id ORDER BY n)),
g AS (SELECT *, sum(st) OVER (PARTITION BY id ORDER BY n ROWS UNBOUNDED PRECEDING) AS run FROM k)
SELECT id AS product_id, any_value(price) AS price, min(snapshot_at) AS first_seen,
       max(snapshot_at) AS last_seen, CAST(count(*) AS INTEGER) AS exports
FROM g GROUP BY id, run
"""


def price_vs_list_price_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Charged unit price against the list price of the latest export before the order."""
    orders = valid_orders(sources.read_shop_orders(spark, source_dir))
    products = (sources.read_product_snapshots(spark, source_dir)
                .where(F.col("id").isNotNull())
                .select("id", "snapshot_at", F.col("price").alias("list_price"))
                .repartition("id").dropDuplicates())
    priced = snapshots.as_of_lookup(orders.select("product_id", "date", "price"), "product_id",
                                    "date", products, "id", ["list_price"])
    priced = priced.where(F.col("list_price").isNotNull())
    return priced.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("price") < F.col("list_price")).alias("orders_below"),
        F.count_if(F.col("price") > F.col("list_price")).alias("orders_above"),
        F.avg(F.try_divide(F.col("price"), F.col("list_price"))).alias("avg_ratio"))


PRICE_VS_LIST_PRICE_DRIFT_SQL = """
WITH v AS (
  SELECT user_id, product_id, amount, discount, price, final_price, date
  FROM shop_orders
  WHERE date >= TIMESTAMP '2020-01-01 00:00:00' AND date < TIMESTAMP '2031-01-01 00:00:00'
  GROUP BY user_id, product_id, amount, discount, price, final_price, date),
p AS (SELECT DISTINCT id, snapshot_at, price AS list_price FROM product_snapshots
      WHERE id IS NOT NULL),
m AS (SELECT v.product_id, v.price, v.date, max(p.snapshot_at) AS at,
             v.user_id, v.amount, v.discount, v.final_price
      FROM v JOIN p ON p.id = v.product_id AND p.snapshot_at <= v.date
      GROUP BY ALL),
q AS (SELECT m.*, p.list_price FROM m JOIN p ON p.id = m.product_id AND p.snapshot_at = m.at)
SELECT product_id, count(*) AS orders, count(*) FILTER (WHERE price < list_price) AS orders_below,
       count(*) FILTER (WHERE price > list_price) AS orders_above,
       avg(CASE WHEN list_price <> 0 THEN price / list_price END) AS avg_ratio
FROM q GROUP BY product_id
"""


def price_change_effect(spark: SparkSession, source_dir: str, days: int = 28) -> DataFrame:
    """Units and revenue of a product in the ``days`` before and after each change of its list price.

    A change is an export whose price differs from that of the latest earlier export
    holding the product; of several prices in one export the lowest counts.  Changes are
    written first, so that the join can split the orders of a hot product.
    """
    prices = (sources.read_product_snapshots(spark, source_dir).where(F.col("id").isNotNull())
              .groupBy(F.col("id").alias("product_id"), F.col("snapshot_at").alias("changed_at"))
              .agg(F.min("price").alias("new_price")))
    before = F.lag("new_price").over(Window.partitionBy("product_id").orderBy("changed_at"))
    changes = stage(prices.withColumn("old_price", before).where("old_price != new_price"), "price-changes")
    span = F.expr(f"INTERVAL {int(days)} DAYS")
    near = (F.col("date") >= F.col("changed_at") - span) & (F.col("date") < F.col("changed_at") + span)
    early = F.col("date") < F.col("changed_at")
    orders = valid_orders(sources.read_shop_orders(spark, source_dir)).select(
        "product_id", "date", "amount", "final_price")
    sales = (orders.join(changes.select("product_id", "changed_at"), "product_id").where(near)
             .groupBy("product_id", "changed_at").agg(*(
                 total.alias(f"{name}_{side}") for side, when in (("before", early), ("after", ~early))
                 for name, total in (("units", F.sum(F.when(when, F.col("amount")))),
                                     ("revenue", money_sum(F.when(when, F.col("final_price"))))))))
    numbers = ["units_before", "revenue_before", "units_after", "revenue_after"]
    return (changes.join(sales, ["product_id", "changed_at"], "left")
            .select("product_id", "changed_at", "old_price", "new_price",
                    *(F.coalesce(c, F.lit(0)).alias(c) for c in numbers)))


PRICE_CHANGE_EFFECT_SQL = """
WITH v AS (
  SELECT DISTINCT user_id, product_id, amount, discount, price, final_price, date FROM shop_orders
  WHERE date >= TIMESTAMP '2020-01-01 00:00:00' AND date < TIMESTAMP '2031-01-01 00:00:00'),
p AS (SELECT id, snapshot_at, min(price) AS price FROM product_snapshots WHERE id IS NOT NULL GROUP BY ALL),
l AS (SELECT *, lag(price) OVER (PARTITION BY id ORDER BY snapshot_at) AS old_price FROM p),
c AS (SELECT id AS product_id, snapshot_at AS changed_at, old_price, price AS new_price
      FROM l WHERE old_price <> price),
j AS (SELECT c.*, v.amount, CAST(v.final_price AS DECIMAL(18,2)) AS paid, v.date < changed_at AS early
      FROM c LEFT JOIN v ON v.product_id = c.product_id
        AND v.date >= changed_at - INTERVAL 28 DAYS AND v.date < changed_at + INTERVAL 28 DAYS)
SELECT product_id, changed_at, old_price, new_price,
       CAST(coalesce(sum(amount) FILTER (WHERE early), 0) AS BIGINT) AS units_before,
       CAST(coalesce(sum(paid) FILTER (WHERE early), 0) AS DOUBLE) AS revenue_before,
       CAST(coalesce(sum(amount) FILTER (WHERE NOT early), 0) AS BIGINT) AS units_after,
       CAST(coalesce(sum(paid) FILTER (WHERE NOT early), 0) AS DOUBLE) AS revenue_after
FROM j GROUP BY ALL
"""
