"""Turn raw documents into a training mix: clean, deduplicated, decontaminated and balanced.

Each stage takes all documents that the stage before it kept. Its result is written as Parquet and
read back, so a lost executor costs at most one stage's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerlens.llm import decontamination, mixing, near_duplicates, quality_rules, repeated_passages
from offerlens.session import run_folder

STAGES = [
    ("quality rules", quality_rules.keep_good_documents),
    ("near duplicates", near_duplicates.drop_near_duplicates),
    ("repeated passages", repeated_passages.remove_repeats),
    ("decontamination", decontamination.drop_contaminated),
    ("language mix", mixing.mix_languages),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        folder = run_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
