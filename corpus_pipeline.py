"""Convert raw documents to training tokens: filter, deduplicate, decontaminate, mix and pack.

Each stage consumes the previous stage's output. All stages except the last return the
``documents`` schema and drop any extra columns. Empty input produces empty output. See each
stage's underlying operator for how it handles nulls, duplicate rows and very long texts.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallystar.llm.decontamination import decontaminate
from tallystar.llm.jobs import (
    DEFAULT_MIX_SETTINGS,
    alternating_weights,
    write_and_read_back_tokens,
)
from tallystar.llm.language import filter_by_language, train_language_model
from tallystar.llm.minhash import drop_near_duplicates
from tallystar.llm.mixing import plan_mix
from tallystar.llm.runs import RunFolder
from tallystar.llm.tables import DOCUMENT_COLUMNS, read_corpus_table

INPUT_TABLES = ("documents", "benchmark")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or clearly matches no labelled language."""
    return filter_by_language(docs, train_language_model(docs)).select(
        *DOCUMENT_COLUMNS
    )


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates (80% overlap of five-word shingles), keeping the smallest id per group."""
    return drop_near_duplicates(docs).select(*DOCUMENT_COLUMNS)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table in ``sf_dir``."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return decontaminate(docs, benchmark).select(*DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights. A document sampled twice yields two rows."""
    return (
        plan_mix(docs, alternating_weights, DEFAULT_MIX_SETTINGS)
        .documents()
        .select(*DOCUMENT_COLUMNS)
    )


def pack_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the token files, including duplicates, and return the location of each document's tokens."""
    return write_and_read_back_tokens(docs, output_dir, resume=True)


STAGES = [
    ("language_id", keep_known_languages),
    ("minhash_dedup", keep_first_copies),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_sources),
    ("token_ids", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the token file manifest.

    Writes one Parquet table per stage to ``output_dir`` (by default, a new directory in the shared
    folder), with the token files under ``tokens``. An interrupted run resumes after its last
    completed stage when rerun with the same directory and unchanged inputs.
    """
    docs, benchmark = (read_corpus_table(spark, sf_dir, name) for name in INPUT_TABLES)
    run_folder = RunFolder([docs, benchmark], output_dir)
    for name, stage in STAGES:
        options = {"output_dir": run_folder.path} if stage is pack_tokens else {}
        docs = run_folder.result(name, partial(stage, spark, docs, sf_dir, **options))
    return docs
