"""Deterministic row keys for derived rows (summaries, SLA rows).

The source stamps derived rows with random UUIDs; a re-run would then
change every key. Here the key is a UUID-shaped digest of the natural key,
so re-running a job reproduces the same ids.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uuid_key(*cols: str | Column) -> Column:
    """8-4-4-4-12 hex id from the SHA-256 of the natural-key columns
    (null parts are kept distinct from empty strings)."""
    parts = [F.coalesce(F.col(c).cast("string") if isinstance(c, str) else c.cast("string"), F.lit("\u0000"))
             for c in cols]
    h = F.sha2(F.concat_ws("\u001f", *parts), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))
