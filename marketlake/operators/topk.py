"""Deterministic top-k and ordering helpers.

Reports rank on an already rounded metric; equal metrics are broken by the group key
(ascending, NULL last) so the cut is reproducible. ``orderBy(...).limit(k)`` compiles to
``TakeOrderedAndProject``: each partition keeps its own k best rows, so only k rows per
partition travel to the final merge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def top_k(df: DataFrame, metric: str, keys: Sequence[str], k: int) -> DataFrame:
    """The ``k`` rows with the highest ``metric``; ties go to the smaller key, NULL last."""
    order = [F.col(metric).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in keys]
    return df.orderBy(*order).limit(k)
