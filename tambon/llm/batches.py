"""Running a function of whole texts over a DataFrame, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type


def with_text_columns(
    frame: DataFrame,
    inputs: list[str],
    added: str,
    compute: Callable[..., list[pa.Array]],
    keep: list[str] | None = None,
) -> DataFrame:
    """`frame` with the columns of the DDL string `added`, which `compute` makes
    from the Arrow arrays of `inputs`.

    `keep` names the columns to return (all by default). An added column
    replaces a column of the same name. Row order and partitions stay; nothing
    is shuffled.
    """
    fields = T._parse_datatype_string(added).fields
    names = {f.name.lower() for f in fields}
    keep = [c for c in (frame.columns if keep is None else keep) if c.lower() not in names]
    out = T.StructType([frame.schema[c] for c in keep] + fields)
    types = [to_arrow_type(f.dataType) for f in fields]
    width = len(keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            made = compute(*(batch.column(width + k) for k in range(len(inputs))))
            columns = [batch.column(k) for k in range(width)] + [a.cast(t) for a, t in zip(made, types, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, names=[f.name for f in out.fields])

    picked = [F.col(f"`{c}`") for c in keep] + [F.col(f"`{c}`").alias(f"_in{k}") for k, c in enumerate(inputs)]
    return frame.select(*picked).mapInArrow(run, out)
