"""What the vector operators share: which vectors take part, and equal vectors as one point."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """True for vectors with only finite components, not all zero."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce(~F.exists(vector, bad) & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(vectors: pd.Series, dtype: type = np.float64) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(dtype)
