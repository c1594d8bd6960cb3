"""Jobs that run each corpus operator on a folder of Parquet tables, one output row per input row.

The outputs are audit records: counts, decisions and digests for verifying a run or comparing it
with another. Call the operators directly to get the texts, spans and files.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.llm import warc
from tallystar.llm.de_bruijn import remove_repeated_passages
from tallystar.llm.decontamination import flag_contamination
from tallystar.llm.embedding_dedup import find_near_duplicate_vectors
from tallystar.llm.files import is_committed
from tallystar.llm.language import train_language_model
from tallystar.llm.minhash import NearCopies, find_near_duplicate_groups
from tallystar.llm.mixing import MixSettings, Source, plan_mix
from tallystar.llm.quality import train_quality_model
from tallystar.llm.suffix_dedup import remove_repeated_bytes
from tallystar.llm.tables import read_corpus_table
from tallystar.llm.token_files import read_tokens, write_tokens
from tallystar.workspace import resolve_output_folder

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1

DEFAULT_MIX_SETTINGS = MixSettings(volume=1.5, max_repeats=2)

# Ordinal grades derived from a label's toxic and quality flags.
TOXIC, JUNK, CLEAN = range(3)


def is_held_out() -> Column:
    """Return a predicate for the deterministic 25% holdout set, excluded from all training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(True))


def alternating_weights(sources: Sequence[Source]) -> list[int]:
    """Return one weight per source, cycling through 3, 1 and 2."""
    return list(islice(cycle([3, 1, 2]), len(sources)))


def write_and_read_back_tokens(
    docs: DataFrame,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Write the token files for ``docs``, then read them back and return one row per document.

    The vocabulary is loaded from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``. With
    ``resume``, the write is skipped if an earlier attempt on the same ``docs`` was committed.
    """
    spark = docs.sparkSession
    tokens_dir = f"{resolve_output_folder(spark, output_dir)}/tokens"
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    if not (resume and is_committed(spark, tokens_dir)):
        write_tokens(docs, tokens_dir, tokenizer_path, END_OF_DOCUMENT)
    checksum = F.crc32("ids").alias("ids_crc32")
    return read_tokens(spark, tokens_dir).select(
        "doc_id", "start", "n_tokens", checksum
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained without the holdout set."""
    docs = read_corpus_table(spark, data_dir, "documents")
    prediction = train_language_model(docs.where(~is_held_out())).identify("text")
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), prediction.alias("found")
    )
    return scored.select("doc_id", "held_out", "found.*")


def token_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tokenize to binary files and return each document's offset, token count and checksum."""
    return write_and_read_back_tokens(
        read_corpus_table(spark, data_dir, "documents"), output_dir
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document for a mix 1.5 times the corpus size."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return plan_mix(docs, alternating_weights, DEFAULT_MIX_SETTINGS).amounts()


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-word passages found in an earlier document."""
    cleaned = remove_repeated_passages(read_corpus_table(spark, data_dir, "documents"))
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    digest = F.sha2(normalized_text, 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected grade and whether it is at least 50% likely to be clean.

    Labels map to toxic, junk or clean, and are ignored if null flags make the grade ambiguous.
    With no usable training labels, nothing is scored and every document is kept.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels").where(~is_held_out())
    non_toxic = F.col("toxic") == 0
    quality = F.col("quality")
    grade = F.when(~non_toxic, TOXIC).when(non_toxic & (quality == 0), JUNK)
    ratings = labels.select(
        "doc_id", grade.when(non_toxic & (quality == 1), CLEAN).alias("grade")
    )
    prediction = train_quality_model(docs, ratings).rate("text", min_grade=CLEAN)
    scored = docs.select("doc_id", prediction.alias("rating")).select(
        "doc_id", "rating.*"
    )
    return scored.withColumn(
        "kept", F.coalesce(F.col("tail_probability") >= 0.5, F.lit(True))
    )


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using four-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(docs, NearCopies(shingle_words=4))


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 200-byte substrings that occur more than once."""
    return remove_repeated_bytes(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return flag_contamination(docs, read_corpus_table(spark, data_dir, "benchmark"))


def page_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write web pages to WARC archives with deduplicated payloads, then read the records back."""
    archive_dir = f"{resolve_output_folder(spark, output_dir)}/archives"
    warc.write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return warc.read_archives(spark, archive_dir).select(
        F.col("fields")[warc.PAGE_FIELD].cast("long").alias("page_id"),
        "payload_bytes",
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        F.col("fields")[warc.ORIGINAL_PAGE_FIELD].cast("long").alias("refers_to"),
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each embedding's near-duplicate matches and group at cosine similarity >= 0.95."""
    return find_near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


JOBS = {
    job.__name__: job
    for job in (
        language_id,
        quality_scores,
        minhash_dedup,
        substring_dedup,
        suffix_dedup,
        embedding_dedup,
        benchmark_leaks,
        source_mix,
        token_ids,
        page_archive,
    )
}
