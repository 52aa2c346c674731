"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns the documents that it keeps;
the last returns the packed pieces. Stages are written as Parquet and read
again, so a later one never recomputes an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tambon.llm.decontamination import drop_contaminated
from tambon.llm.language import keep_known_languages
from tambon.llm.near_duplicates import keep_one_of_each_group
from tambon.llm.packing import pack_stage
from tambon.llm.personal_data import mask
from tambon.session import materialize

STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("personal_data", mask),
    ("packing", pack_stage),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Packed sequences from the documents of `folder`."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name)
    return docs
