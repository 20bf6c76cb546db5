"""Scores of customers from their orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.ordered import running_counts
from quarry.session import stored

SCORES = {"recency_score": "last_order_date", "frequency_score": "n_orders", "spending_score": "spent"}


def scores(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """One row for each customer with an order: last order date, orders, money spent, and a score for each.

    A score is the fifth of all these customers that the value falls into: 1 plus the whole part of five times the
    share with a lower value.  Null is lower than any date.  Places come from counts of range partitions, so
    no task sorts all customers.
    """
    spent = F.round(F.sum(F.col("o_totalprice").cast("decimal(20, 4)")), 2).cast("double")
    out = (orders.withColumnRenamed("o_custkey", "c_custkey").join(customers.select("c_custkey"), "c_custkey", "left_semi")
           .groupBy("c_custkey").agg(F.max("o_orderdate").cast("date").alias("last_order_date"), F.count(F.lit(1)).alias("n_orders"),
                                     F.coalesce(spent, F.lit(0.0)).alias("spent")).transform(stored))
    for name, value in SCORES.items():
        placed = running_counts(out.groupBy(value).agg(F.count(F.lit(1)).alias("n")), [], value, "n")
        score = (1 + F.floor(5 * F.col("_below") / F.col("_total"))).cast("int")
        placed = placed.select(F.col(value).alias("_value"), score.alias(name))
        out = out.join(placed, F.col(value).eqNullSafe(F.col("_value"))).drop("_value")
    return out
