"""Distances between the days of a series: sums per cluster, medoids, silhouettes, member pairs.

The points (z or pc arrays) and the labels of a series are brought together with a cogroup on the
series keys, so both stay in their series partitioning. Inside the task the distance matrix of
the series (365 x 365) is built and reduced at once to per-cluster sums; no pair is ever written
out, except by ``member_pairs`` whose output is the pairs themselves.
Medoids and silhouettes are then plain Spark aggregates over those sums.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, LongType, StructField

from keyday.functions.distances import cluster_sums, pairwise_distances
from keyday.operators.grouped import key_values, schema_with_keys, stack
from keyday.session import ship

TIE_RELATIVE = 1e-9


def _fresh(df: DataFrame, cols) -> DataFrame:
    """Select ``cols`` as new attributes, so two inputs derived from one table can be cogrouped."""
    return df.select(*[F.col(c).alias(c) for c in cols])


def _empty(schema):
    return pd.DataFrame({f.name: pd.Series(dtype=object) for f in schema.fields})


def day_cluster_sums(points: DataFrame, labels: DataFrame, keys, point_col: str = "z",
                     labelling=(), own_only: bool = False) -> DataFrame:
    """For every day and cluster of its series: n_members, sum_distance and whether it is its own.

    ``labels`` has keys, the ``labelling`` columns (for example algorithm), day_of_year, cluster;
    each distinct labelling value is one partition of the series' days.
    """
    keys, labelling = list(keys), list(labelling)
    lab_fields = [f for f in labels.schema.fields if f.name in labelling]
    schema = schema_with_keys(points, keys, [StructField(f.name, f.dataType, True) for f in lab_fields] + [
        StructField("day_of_year", IntegerType(), False),
        StructField("cluster", IntegerType(), False),
        StructField("own", BooleanType(), False),
        StructField("n_members", LongType(), False),
        StructField("sum_distance", DoubleType(), False),
    ])
    names = [f.name for f in schema.fields]

    def sums(lpdf: pd.DataFrame, ppdf: pd.DataFrame) -> pd.DataFrame:
        if lpdf.empty or ppdf.empty:
            return _empty(schema)[names]
        ppdf = ppdf.sort_values("day_of_year", kind="stable")
        days = ppdf["day_of_year"].to_numpy()
        dist = pairwise_distances(stack(ppdf[point_col]))
        index = {d: i for i, d in enumerate(days)}
        frames = []
        groups = lpdf.groupby(labelling, sort=True) if labelling else [((), lpdf)]
        for lab_value, part in groups:
            lab_value = lab_value if isinstance(lab_value, tuple) else (lab_value,)
            part = part[part["day_of_year"].isin(index)]
            rows = np.array([index[d] for d in part["day_of_year"]], dtype=np.int64)
            clusters = np.unique(part["cluster"].to_numpy())
            code = np.searchsorted(clusters, part["cluster"].to_numpy())
            sub = dist[np.ix_(rows, rows)]
            s, n = cluster_sums(sub, code, len(clusters))
            day_col = np.repeat(days[rows], len(clusters))
            clus_col = np.tile(clusters, len(rows))
            own = (np.repeat(code, len(clusters)) == np.tile(np.arange(len(clusters)), len(rows)))
            frame = pd.DataFrame({
                "day_of_year": day_col.astype(np.int32),
                "cluster": clus_col.astype(np.int32),
                "own": own,
                "n_members": np.tile(n, len(rows)).astype(np.int64),
                "sum_distance": s.reshape(-1),
            })
            if own_only:
                frame = frame[frame["own"]]
            for name, value in zip(labelling, lab_value):
                frame[name] = value
            frames.append(frame)
        out = pd.concat(frames, ignore_index=True)
        for k, v in key_values(ppdf, keys).items():
            out[k] = v
        return out[names]

    left = _fresh(labels, keys + labelling + ["day_of_year", "cluster"]).groupBy(*keys)
    right = _fresh(points, keys + ["day_of_year", point_col]).groupBy(*keys)
    ship(points.sparkSession)
    return left.cogroup(right).applyInPandas(sums, schema)


def mean_distances(sums: DataFrame) -> DataFrame:
    return sums.withColumn("mean_distance", F.col("sum_distance") / F.col("n_members"))


def medoids(sums: DataFrame, keys, labelling=()) -> DataFrame:
    """Per cluster: the member day with the lowest mean distance to all members (itself included).

    A tie within 1e-9 relative goes to the earliest day. Also returns the cluster size and the
    lowest mean distance.
    """
    keys, labelling = list(keys), list(labelling)
    own = mean_distances(sums.where("own"))
    agg = own.groupBy(*keys, *labelling, "cluster").agg(
        F.min("mean_distance").alias("mean_distance"),
        F.first("n_members").alias("n_members"),
        F.collect_list(F.struct("mean_distance", "day_of_year")).alias("_c"),
    )
    limit = F.col("mean_distance") * (1 + TIE_RELATIVE)
    day = F.array_min(F.transform(F.filter("_c", lambda c: c["mean_distance"] <= limit),
                                  lambda c: c["day_of_year"]))
    return agg.select(*keys, *labelling, "cluster", day.alias("day_of_year"),
                      "n_members", "mean_distance")


def silhouette_values(sums: DataFrame, keys, labelling=()) -> DataFrame:
    """Per day: its cluster, cohesion a, separation b, silhouette s and the cluster giving b."""
    keys, labelling = list(keys), list(labelling)
    rows = mean_distances(sums)
    per_day = rows.groupBy(*keys, *labelling, "day_of_year").agg(
        F.max(F.when(F.col("own"), F.col("cluster"))).alias("cluster"),
        F.max(F.when(F.col("own"), F.col("n_members"))).alias("_n"),
        F.max(F.when(F.col("own"), F.col("sum_distance"))).alias("_sum"),
        F.min(F.when(~F.col("own"), F.struct("mean_distance", "cluster"))).alias("_near"),
    )
    a = F.when(F.col("_n") > 1, F.col("_sum") / (F.col("_n") - 1)).otherwise(F.lit(0.0))
    b = F.col("_near.mean_distance")
    top = F.greatest(F.col("a"), F.col("b"))
    s = F.when((F.col("_n") > 1) & b.isNotNull() & (top > 0), (F.col("b") - F.col("a")) / top) \
        .otherwise(F.lit(0.0))
    return (per_day.withColumn("a", a).withColumn("b", b)
            .select(*keys, *labelling, "day_of_year", "cluster", "a", "b", s.alias("s"),
                    F.col("_near.cluster").alias("nearest_other_cluster")))


def mean_silhouette(values: DataFrame, keys, labelling=()) -> DataFrame:
    return values.groupBy(*keys, *labelling).agg(F.avg("s").alias("silhouette"))


def member_pairs(points: DataFrame, labels: DataFrame, keys, point_col: str = "z") -> DataFrame:
    """Every pair of distinct member days of each cluster (day_a < day_b) with their distance."""
    keys = list(keys)
    schema = schema_with_keys(points, keys, [
        StructField("cluster", IntegerType(), False),
        StructField("day_a", IntegerType(), False),
        StructField("day_b", IntegerType(), False),
        StructField("distance", DoubleType(), False),
    ])
    names = [f.name for f in schema.fields]

    def pairs(lpdf: pd.DataFrame, ppdf: pd.DataFrame) -> pd.DataFrame:
        if lpdf.empty or ppdf.empty:
            return _empty(schema)[names]
        ppdf = ppdf.sort_values("day_of_year", kind="stable")
        days = ppdf["day_of_year"].to_numpy()
        x = stack(ppdf[point_col])
        label_of = dict(zip(lpdf["day_of_year"], lpdf["cluster"]))
        frames = []
        for c in sorted(set(label_of.values())):
            idx = np.array([i for i, d in enumerate(days) if label_of.get(d) == c], dtype=np.int64)
            if len(idx) < 2:
                continue
            dist = pairwise_distances(x[idx])
            ia, ib = np.triu_indices(len(idx), k=1)
            frames.append(pd.DataFrame({"cluster": np.full(len(ia), c, dtype=np.int32),
                                        "day_a": days[idx][ia].astype(np.int32),
                                        "day_b": days[idx][ib].astype(np.int32),
                                        "distance": dist[ia, ib]}))
        if not frames:
            return _empty(schema)[names]
        out = pd.concat(frames, ignore_index=True)
        for k, v in key_values(ppdf, keys).items():
            out[k] = v
        return out[names]

    left = _fresh(labels, keys + ["day_of_year", "cluster"]).groupBy(*keys)
    right = _fresh(points, keys + ["day_of_year", point_col]).groupBy(*keys)
    ship(points.sparkSession)
    return left.cogroup(right).applyInPandas(pairs, schema)
