"""Agreement between two labellings of the same days, from their contingency table.

The Rand index counts the pairs of days that both labellings put together or both put apart; the
adjusted index corrects it for chance (Hubert and Arabie 1985). Both follow from the counts of
days per pair of clusters, so no pair of days is ever formed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pairs(n: Column) -> Column:
    return n * (n - 1) / 2


def rand_indices(contingency: DataFrame, keys) -> DataFrame:
    """Per key: n_days, rand_index and adjusted_rand_index.

    ``contingency`` has the keys, ``cluster_a``, ``cluster_b`` and ``n_days`` (days in both).
    """
    keys = list(keys)
    contingency = contingency.groupBy(*keys, "cluster_a", "cluster_b").agg(F.sum("n_days").alias("n_days"))
    cells = contingency.groupBy(*keys).agg(
        F.sum("n_days").alias("n"), F.sum(_pairs(F.col("n_days"))).alias("index"))
    rows = contingency.groupBy(*keys, "cluster_a").agg(F.sum("n_days").alias("_a")).groupBy(*keys).agg(
        F.sum(_pairs(F.col("_a"))).alias("sum_a"))
    cols = contingency.groupBy(*keys, "cluster_b").agg(F.sum("n_days").alias("_b")).groupBy(*keys).agg(
        F.sum(_pairs(F.col("_b"))).alias("sum_b"))
    t = cells.join(rows, keys).join(cols, keys)
    total = _pairs(F.col("n"))
    expected = F.col("sum_a") * F.col("sum_b") / total
    top = (F.col("sum_a") + F.col("sum_b")) / 2
    rand = (total + 2 * F.col("index") - F.col("sum_a") - F.col("sum_b")) / total
    adjusted = F.when(top == expected, F.lit(1.0)).otherwise((F.col("index") - expected) / (top - expected))
    return t.select(*keys, F.col("n").cast("long").alias("n_days"), rand.alias("rand_index"),
                    adjusted.alias("adjusted_rand_index"))
