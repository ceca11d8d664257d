"""From raw documents to token files: the steps that prepare a training corpus.

STAGES lists the steps in order. Each takes (spark, docs, sf_dir), where docs are
the documents that the step before kept and sf_dir holds the other tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.llm.benchmark_overlap import drop_leaks
from starmart.llm.language_id import keep_identified
from starmart.llm.near_duplicates import drop_near_duplicates
from starmart.llm.source_mix import mix_documents
from starmart.llm.tables import materialize, read
from starmart.llm.token_files import tokenize_documents

STAGES = [
    ("language identification", keep_identified),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_leaks),
    ("source mix", mix_documents),
    ("token files", tokenize_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written before the next."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
