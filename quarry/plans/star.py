"""Star-schema reporting jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import customers
from quarry.plans.tables import load
from quarry.session import work_dir

REGIONAL_REVENUE_SQL = """
SELECT r_name, CAST(year(o_orderdate) AS BIGINT) AS order_year, count(*) AS n_lines,
       CAST(sum(CAST(l_extendedprice AS DECIMAL(12,2)) * (1 - CAST(l_discount AS DECIMAL(4,2))))
            AS DECIMAL(28,4)) AS revenue
FROM lineitem
JOIN orders ON l_orderkey = o_orderkey
JOIN customer ON o_custkey = c_custkey
JOIN nation ON c_nationkey = n_nationkey
JOIN region ON n_regionkey = r_regionkey
WHERE l_returnflag <> 'R'
GROUP BY 1, 2
"""


def regional_revenue_of(lineitem: DataFrame, orders: DataFrame, customer: DataFrame,
                        nation: DataFrame, region: DataFrame) -> DataFrame:
    """Revenue and line counts by customer region and order year; exact decimal arithmetic.

    The large lineitem-orders join shuffles both sides on the order key after the return-flag
    filter is pushed into the scan; nation and region are tiny and broadcast by size at run time.
    """
    lines = (lineitem.where(F.col("l_returnflag") != "R")
             .select("l_orderkey",
                     (F.col("l_extendedprice").cast("decimal(12,2)")
                      * (F.lit(1) - F.col("l_discount").cast("decimal(4,2)"))).alias("amount")))
    geo = (customer.select("c_custkey", "c_nationkey")
           .join(nation.select("n_nationkey", "n_regionkey"), F.col("c_nationkey") == F.col("n_nationkey"))
           .join(region.select("r_regionkey", "r_name"), F.col("n_regionkey") == F.col("r_regionkey"))
           .select("c_custkey", "r_name"))
    ords = orders.select("o_orderkey", "o_custkey", F.year("o_orderdate").cast("bigint").alias("order_year"))
    return (lines.join(ords, F.col("l_orderkey") == F.col("o_orderkey"))
            .join(geo, F.col("o_custkey") == F.col("c_custkey"))
            .groupBy("r_name", "order_year")
            .agg(F.count(F.lit(1)).alias("n_lines"), F.sum("amount").cast("decimal(28,4)").alias("revenue")))


def regional_revenue(spark: SparkSession, root: str) -> DataFrame:
    t = {n: load(spark, root, n) for n in ("lineitem", "orders", "customer", "nation", "region")}
    return regional_revenue_of(t["lineitem"], t["orders"], t["customer"], t["nation"], t["region"])


SALES_MART_SQL = """
SELECT l_orderkey, l_linenumber, o_orderdate::DATE AS order_date, cn.n_name AS customer_nation,
       sn.n_name AS supplier_nation, p_brand, l_quantity, l_extendedprice * (1 - l_discount) AS net_amount
FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN customer ON o_custkey = c_custkey
JOIN supplier ON l_suppkey = s_suppkey JOIN part ON l_partkey = p_partkey
LEFT JOIN nation cn ON c_nationkey = cn.n_nationkey LEFT JOIN nation sn ON s_nationkey = sn.n_nationkey
"""


def sales_lines(lineitem: DataFrame, orders: DataFrame, customer: DataFrame, supplier: DataFrame, part: DataFrame,
                nation: DataFrame) -> DataFrame:
    """Every order line with its order, customer, supplier and part, and the references it lacks.

    ``missing`` names them; the customer of a missing order is not known and not named.
    """
    def with_nation(table: DataFrame, key: str, name: str) -> DataFrame:
        return table.join(nation.select(F.col("n_nationkey").alias(key), F.col("n_name").alias(name)), key, "left")

    customers = with_nation(customer.select("c_custkey", "c_nationkey"), "c_nationkey", "customer_nation")
    suppliers = with_nation(supplier.select("s_suppkey", "s_nationkey"), "s_nationkey", "supplier_nation")
    ordered_by = (orders.select("o_orderkey", "o_custkey", F.to_date("o_orderdate").alias("order_date"))
                  .join(customers, F.col("o_custkey") == F.col("c_custkey"), "left"))
    joined = (lineitem.join(ordered_by, F.col("l_orderkey") == F.col("o_orderkey"), "left")
              .join(suppliers, F.col("l_suppkey") == F.col("s_suppkey"), "left")
              .join(part.select("p_partkey", "p_brand"), F.col("l_partkey") == F.col("p_partkey"), "left"))
    lacks = {"order": F.col("o_orderkey").isNull(),
             "customer": F.col("o_orderkey").isNotNull() & F.col("c_custkey").isNull(),
             "supplier": F.col("s_suppkey").isNull(), "part": F.col("p_partkey").isNull()}
    missing = F.array_compact(F.array(*[F.when(absent, name) for name, absent in lacks.items()]))
    return joined.select(
        *lineitem.columns, "order_date", "customer_nation", "supplier_nation", "p_brand",
        (F.col("l_extendedprice") * (1 - F.col("l_discount"))).alias("net_amount"), missing.alias("missing"))


def load_sales_mart(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write complete order lines to ``out``/status=sales and the others to ``out``/status=set_aside.

    Both come from one pass over the joins, so each line is in exactly one of them.
    """
    names = ("lineitem", "orders", "customer", "supplier", "part", "nation")
    lines = sales_lines(*(load(spark, root, n) for n in names))
    out = out or work_dir(spark, "sales_mart")
    status = F.when(F.size("missing") == 0, "sales").otherwise("set_aside")
    lines.withColumn("status", status).write.partitionBy("status").parquet(out)
    written = spark.read.schema(f"{lines.schema.toDDL()}, status string").parquet(out)
    return written.where("status = 'sales'").select(
        "l_orderkey", "l_linenumber", "order_date", "customer_nation", "supplier_nation", "p_brand", "l_quantity",
        "net_amount")


CUSTOMER_SCORES_SQL = """
WITH c AS (SELECT c_custkey, max(o_orderdate)::DATE AS last_order_date, count(*) AS n_orders,
                  round(coalesce(sum(o_totalprice::DECIMAL(20, 4)), 0), 2)::DOUBLE AS spent
           FROM customer JOIN orders ON o_custkey = c_custkey GROUP BY 1)
SELECT *, 1 + (5 * (rank() OVER (ORDER BY last_order_date NULLS FIRST) - 1) // count(*) OVER ())::INT AS recency_score,
       1 + (5 * (rank() OVER (ORDER BY n_orders) - 1) // count(*) OVER ())::INT AS frequency_score,
       1 + (5 * (rank() OVER (ORDER BY spent) - 1) // count(*) OVER ())::INT AS spending_score
FROM c
"""


def score_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customers scored 1 to 5 by how recently, how often and for how much they ordered."""
    return customers.scores(load(spark, root, "customer"), load(spark, root, "orders"))
