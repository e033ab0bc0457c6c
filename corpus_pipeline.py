"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept, written as Parquet.
All but the last return the columns of ``documents``; the last returns where each
piece of each remaining document lies in the packed sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from factorlake.llm import decontamination, language, lines, packing, simhash
from factorlake.llm.storage import read_columns, saved


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without text in a language that the labelled ones teach."""
    return language.drop_unidentified(docs, os.environ["TOKENIZER_DIR"])


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that an earlier line of the corpus equals or nearly equals."""
    return lines.drop_repeated_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return decontamination.drop_contaminated(docs, read_columns(spark, sf_dir, "benchmark", "item_id", "text"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 2048 tokens."""
    return packing.pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("language_id", known_language),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``{sf_dir}/documents.parquet``."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
