"""Principal component reduction of standardised profiles, one decomposition per series.

Spark groups the days of each series (365 rows) and the decomposition of that small matrix runs
in numpy on the executor holding the group. On input partitioned by series there is no shuffle.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField

from keyday.constants import VARIANCE_SHARE
from keyday.functions.pca import principal_components
from keyday.operators.grouped import key_values, schema_with_keys, stack
from keyday.session import ship


def pca_scores(z_profiles: DataFrame, keys, variance: float = VARIANCE_SHARE) -> DataFrame:
    """Per day, ``pc``: the centred z projected on the kept components (not whitened)."""
    keys = list(keys)
    schema = schema_with_keys(z_profiles, keys, [
        StructField("day_of_year", IntegerType(), False),
        StructField("pc", ArrayType(DoubleType(), False), False),
    ])

    def project(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("day_of_year", kind="stable")
        comp = principal_components(stack(pdf["z"]), variance)
        out = pd.DataFrame({"day_of_year": pdf["day_of_year"].to_numpy(),
                            "pc": list(comp.scores)})
        for k, v in key_values(pdf, keys).items():
            out[k] = v
        return out[[f.name for f in schema.fields]]

    ship(z_profiles.sparkSession)
    return (z_profiles.select(*keys, "day_of_year", "z")
            .groupBy(*keys).applyInPandas(project, schema))


def pca_components(z_profiles: DataFrame, keys, variance: float = VARIANCE_SHARE) -> DataFrame:
    """Per kept component: variance share, cumulative share, number kept and the unit loading."""
    keys = list(keys)
    schema = schema_with_keys(z_profiles, keys, [
        StructField("component", IntegerType(), False),
        StructField("variance_ratio", DoubleType(), False),
        StructField("cumulative_ratio", DoubleType(), False),
        StructField("n_components", IntegerType(), False),
        StructField("loading", ArrayType(DoubleType(), False), False),
    ])

    def decompose(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("day_of_year", kind="stable")
        comp = principal_components(stack(pdf["z"]), variance)
        p = comp.n_components
        out = pd.DataFrame({
            "component": list(range(1, p + 1)),
            "variance_ratio": comp.variance_ratio[:p],
            "cumulative_ratio": comp.cumulative_ratio[:p],
            "n_components": [p] * p,
            "loading": list(comp.loadings),
        })
        for k, v in key_values(pdf, keys).items():
            out[k] = v
        return out[[f.name for f in schema.fields]]

    ship(z_profiles.sparkSession)
    return (z_profiles.select(*keys, "day_of_year", "z")
            .groupBy(*keys).applyInPandas(decompose, schema))
