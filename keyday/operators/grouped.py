"""Helpers for per-series grouped steps run as Arrow-batched pandas functions."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType


def key_fields(df: DataFrame, keys) -> list[StructField]:
    """The schema fields of the key columns, as they are in ``df``."""
    by_name = {f.name: f for f in df.schema.fields}
    return [StructField(k, by_name[k].dataType, True) for k in keys]


def schema_with_keys(df: DataFrame, keys, fields) -> StructType:
    return StructType(key_fields(df, keys) + list(fields))


def stack(values: pd.Series) -> np.ndarray:
    """A column of equal-length arrays as a 2-D float matrix."""
    if len(values) == 0:
        return np.zeros((0, 0))
    return np.vstack([np.asarray(v, dtype=np.float64) for v in values])


def key_values(pdf: pd.DataFrame, keys) -> dict:
    return {k: pdf[k].iloc[0] for k in keys}
