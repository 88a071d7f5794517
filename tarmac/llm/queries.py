"""Corpus jobs over a folder of tables, with production parameters.

Each function takes ``(spark, tables_dir)``, applies one operator to its whole
table and returns a compact row per document: counts, and digests of texts and
lists that would be too long to compare by eye.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.chat import format_conversations, read_back
from tarmac.llm.leaks import benchmark_hits
from tarmac.llm.licences import licence_notices
from tarmac.llm.mixing import mix_sources
from tarmac.llm.near_duplicates import near_duplicates
from tarmac.llm.passages import remove_repeated_passages
from tarmac.llm.personal_data import personal_data
from tarmac.llm.quality import quality_rules
from tarmac.llm.repeats import remove_repeats
from tarmac.llm.resampling import resample
from tarmac.llm.tables import own_dir, saved
from tarmac.llm.token_files import read_token_files, write_token_files
from tarmac.llm.vector_codes import compress_vectors


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words left per document once passages of 13 words or more that an
    earlier document has are removed."""
    left = remove_repeated_passages(_documents(spark, tables_dir))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that stand in 13-word runs of a benchmark item;
    a twentieth of its words makes a document contaminated."""
    hits = benchmark_hits(_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return hits.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their five-word shingles; the
    smallest id of each group is kept."""
    return near_duplicates(_documents(spark, tables_dir)).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def line_frequency_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts of each document, and whether it passes the rules once
    lines common to its source are set aside."""
    return quality_rules(_documents(spark, tables_dir))


def token_files(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode all documents to token files in the shared folder and read their
    places and checksums back.  ``tokenizer_dir`` defaults to the environment's
    ``TOKENIZER_DIR``; id 2 ends a document."""
    folder = own_dir(spark, "tokens")
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(_documents(spark, tables_dir), tokenizer, folder, end_id=2)
    return read_token_files(spark, folder)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words the training mix takes from each document, with sources weighted
    5, 2, 1 in turn and no document taken more than twice."""
    return mix_sources(_documents(spark, tables_dir))


def chat_round_trip(conversations: DataFrame) -> DataFrame:
    """Format conversations and describe what a reader gets back."""
    turn = F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n")))
    return read_back(format_conversations(conversations)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(turn, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def licence_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices of each document, with their labels."""
    return licence_notices(_documents(spark, tables_dir))


def private_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document: counts by kind, and every span as
    ``kind:begin:end``."""

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["begin"], x["stop"])), ",")

    found = personal_data(_documents(spark, tables_dir))
    kinds = F.col("base.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in ("email", "ip", "card", "phone")]
    return found.select("doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def importance_resampling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents drawn to resemble those labelled good and not toxic, as many
    as their share among all labelled ones."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    good = (F.col("quality") == 1) & (F.col("toxic") == 0)
    wanted = labels.filter("quality IS NOT NULL AND toxic IS NOT NULL").agg(F.avg(good.cast("double"))).first()[0]
    return resample(_documents(spark, tables_dir), labels.filter(good).select("doc_id"), share=wanted or 0.0)


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight-part codes of all vectors, their errors, those of all vectors with
    the same label, and a digest of the codebooks."""
    rows, codebooks = compress_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    rows = saved(rows, "vector-codes")
    labels = saved(rows.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")), "label-errors")
    digest = hashlib.sha256(",".join(str(x) for x in codebooks.reshape(-1)).encode()).hexdigest()
    code = F.array_join(F.transform("codes", lambda x: F.lower(F.lpad(F.hex(x), 2, "0"))), "")
    return rows.join(labels, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes left per document once strings of 400 bytes that occur twice are removed."""
    return remove_repeats(_documents(spark, tables_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("rest", 256).alias("kept_sha256"))
