"""Extension points for user code that Spark cannot express as columns.

``score_batch_hook`` runs a user's scoring model over Arrow batches of
rows (``mapInPandas``): the model sees pandas frames of a bounded size,
so any Python model can fill analysis columns in bulk and the work is
spread over all partitions. ``group_apply_hook`` runs a user's rule on
each group (``applyInPandas``); use it on grouped series whose size is
bounded (for example one row per tenant and day), never on raw groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def score_batch_hook(
    df: DataFrame, scorer: Callable[[pd.DataFrame], pd.DataFrame], schema: StructType | str
) -> DataFrame:
    """Apply ``scorer`` to every Arrow batch of ``df``; it returns a frame
    with the columns of ``schema``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield scorer(pdf)

    return df.mapInPandas(run, schema)


def group_apply_hook(
    df: DataFrame, keys: Sequence[str], rule: Callable[[pd.DataFrame], pd.DataFrame], schema: StructType | str
) -> DataFrame:
    """Apply ``rule`` to each group of ``df`` by ``keys`` and collect the
    rows it returns."""
    return df.groupBy(*keys).applyInPandas(rule, schema)
