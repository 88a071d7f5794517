"""Prepare a document table for training, stage by stage.

Every stage takes ``(spark, docs, tables_dir)`` and works on all documents the
stage before has kept.  All but the last return documents with the columns
they came with; the last writes token files and returns each document's place
in them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tarmac.llm.leaks import remove_leaks
from tarmac.llm.mixing import draw_mix
from tarmac.llm.near_duplicates import keep_one_of_each
from tarmac.llm.quality import clean_documents
from tarmac.llm.tables import own_dir, saved
from tarmac.llm.token_files import read_token_files, write_token_files


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take out lines common to a source, and documents that fail the rules."""
    return clean_documents(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its shingles."""
    return keep_one_of_each(docs, percent=80)


def decontaminate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take out documents with benchmark passages."""
    return remove_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Draw documents by their sources' weights."""
    return draw_mix(docs)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write token files to the shared folder and list what they hold."""
    folder = own_dir(spark, "tokens")
    write_token_files(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), folder, end_id=2)
    return read_token_files(spark, folder)


STAGES = [
    ("quality rules", quality),
    ("near duplicates", deduplicate),
    ("benchmark decontamination", decontaminate),
    ("source mixing", mix),
    ("token files", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the folder's documents, each written before the next."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
