"""Clustering of each series' days on their principal-component scores, with model selection.

For every series and candidate cluster count the solvers (k-means, Gaussian mixture, Ward) run
in numpy inside the task that holds the series' 365 rows; Spark spreads the series over the
cluster. k-means and Ward candidates are scored by the mean Euclidean silhouette, mixtures by
the Bayesian information criterion, and the best candidate is marked ``selected`` (a tie goes to
the smaller count). Clusters are numbered 0, 1, ... by their earliest day.

Candidate-level values (score, log-likelihood, BIC, selection) are repeated on each label row,
so one pass over the output serves both label and candidate queries.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DoubleType, IntegerType, LongType, StringType,
                               StructField)

from keyday.constants import CANDIDATE_KS, METHODS, N_INIT, SEED, VARIANCE_SHARE
from keyday.functions.distances import pairwise_distances, silhouette_score
from keyday.functions.kmeans import kmeans
from keyday.functions.labels import n_distinct_rows, renumber_by_first_member
from keyday.functions.mixture import bic, gaussian_mixture, mixture_parameter_count
from keyday.functions.pca import principal_components
from keyday.functions.ward import ward_cuts
from keyday.operators.grouped import key_values, schema_with_keys, stack
from keyday.session import ship

FIT_FIELDS = [
    StructField("algorithm", StringType(), False),
    StructField("k", IntegerType(), False),
    StructField("day_of_year", IntegerType(), False),
    StructField("cluster", IntegerType(), False),
    StructField("n_clusters", IntegerType(), False),
    StructField("score", DoubleType(), True),
    StructField("log_likelihood", DoubleType(), True),
    StructField("n_params", LongType(), True),
    StructField("bic", DoubleType(), True),
    StructField("selected", BooleanType(), False),
]


def check_methods(methods) -> tuple[str, ...]:
    """Refuse unknown method names before any job starts."""
    methods = tuple(methods)
    unknown = [m for m in methods if m not in METHODS]
    if unknown:
        raise ValueError(f"unknown clustering method(s) {unknown}; expected some of {list(METHODS)}")
    if not methods:
        raise ValueError("no clustering method given")
    return methods


def series_candidates(x: np.ndarray, days: np.ndarray, methods, ks, n_init: int, seed: int):
    """All candidates of one series: list of dicts with labels and candidate values."""
    feasible = [k for k in sorted(ks) if 2 <= k <= n_distinct_rows(x)]
    if not feasible:
        return []
    dist = None
    out = []
    for method in methods:
        cands = []
        if method == "kMeans":
            dist = pairwise_distances(x) if dist is None else dist
            for k in feasible:
                labels = renumber_by_first_member(kmeans(x, k, n_init=n_init, seed=seed), days)
                cands.append(dict(k=k, labels=labels, score=silhouette_score(x, labels, dist)))
        elif method == "HAC":
            dist = pairwise_distances(x) if dist is None else dist
            for k, raw in sorted(ward_cuts(x, feasible).items()):
                labels = renumber_by_first_member(raw, days)
                cands.append(dict(k=k, labels=labels, score=silhouette_score(x, labels, dist)))
        elif method == "GMM":
            for k in feasible:
                try:
                    raw, ll = gaussian_mixture(x, k, seed=seed)
                except np.linalg.LinAlgError:
                    continue  # a fit whose covariances stay singular is no candidate
                labels = renumber_by_first_member(raw, days)
                n_params = mixture_parameter_count(k, x.shape[1])
                cands.append(dict(k=k, labels=labels, log_likelihood=ll, n_params=n_params,
                                  bic=bic(ll, n_params, len(x))))
        if not cands:
            continue
        if method == "GMM":
            best = min(cands, key=lambda c: (c["bic"], c["k"]))
        else:
            best = max(cands, key=lambda c: (c["score"], -c["k"]))
        for c in cands:
            c["algorithm"] = method
            c["selected"] = c is best
        out.extend(cands)
    return out


def fit_candidates(scores: DataFrame, keys, methods=METHODS, ks=CANDIDATE_KS, n_init: int = N_INIT,
                   seed: int = SEED, emit: str = "all", methods_col: str | None = None,
                   point_col: str = "pc", variance: float = VARIANCE_SHARE) -> DataFrame:
    """Label rows of every candidate (``emit="all"``) or of the selected one per method (``"selected"``).

    ``scores`` holds one row per series and day with the array ``point_col`` of that day: the
    principal-component scores ``pc``, or the standardised profile ``z``, which is then reduced
    inside the same task (one decomposition per series, shared by all methods), so the series'
    rows are fitted where they already sit. With ``methods_col``, each series is fitted only with
    the methods listed in that array column (the same on all its rows), in the order of ``methods``.
    """
    keys = list(keys)
    methods = check_methods(methods)
    if emit not in ("all", "selected"):
        raise ValueError("emit must be 'all' or 'selected'")
    schema = schema_with_keys(scores, keys, FIT_FIELDS)
    names = [f.name for f in schema.fields]

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("day_of_year", kind="stable")
        days = pdf["day_of_year"].to_numpy()
        x = stack(pdf[point_col])
        if point_col != "pc":
            x = principal_components(x, variance).scores
        wanted = methods
        if methods_col is not None:
            listed = pdf[methods_col].iloc[0]
            asked = set() if listed is None else {str(m) for m in listed}
            wanted = tuple(m for m in methods if m in asked)
        frames = []
        for c in series_candidates(x, days, wanted, ks, n_init, seed):
            if emit == "selected" and not c["selected"]:
                continue
            n = len(days)
            frames.append(pd.DataFrame({
                "algorithm": [c["algorithm"]] * n,
                "k": np.full(n, c["k"], dtype=np.int32),
                "day_of_year": days.astype(np.int32),
                "cluster": c["labels"].astype(np.int32),
                "n_clusters": np.full(n, len(np.unique(c["labels"])), dtype=np.int32),
                "score": np.full(n, c.get("score", np.nan)),
                "log_likelihood": np.full(n, c.get("log_likelihood", np.nan)),
                "n_params": pd.array([c.get("n_params")] * n, dtype="Int64"),
                "bic": np.full(n, c.get("bic", np.nan)),
                "selected": np.full(n, c["selected"]),
            }))
        if not frames:
            return pd.DataFrame({f.name: pd.Series(dtype=object) for f in schema.fields})[names]
        out = pd.concat(frames, ignore_index=True)
        for k, v in key_values(pdf, keys).items():
            out[k] = v
        return out[names]

    ship(scores.sparkSession)
    cols = [*keys, "day_of_year", point_col] + ([methods_col] if methods_col else [])
    return scores.select(*cols).groupBy(*keys).applyInPandas(fit, schema)


def candidate_table(fits: DataFrame, keys) -> DataFrame:
    """One row per series, algorithm and candidate k with its values and selection flag."""
    keys = list(keys)
    return fits.groupBy(*keys, "algorithm", "k").agg(
        F.first("n_clusters").alias("n_clusters"),
        F.first("score").alias("score"),
        F.first("log_likelihood").alias("log_likelihood"),
        F.first("n_params").alias("n_params"),
        F.first("bic").alias("bic"),
        F.first("selected").alias("selected"),
    )


def selected_labels(fits: DataFrame, keys) -> DataFrame:
    """Labels of the selected candidate of each series and algorithm."""
    keys = list(keys)
    return fits.where("selected").select(*keys, "algorithm", "k", "day_of_year", "cluster",
                                         "n_clusters", "score")
