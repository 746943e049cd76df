"""Queries that run each operator on a corpus directory and reduce large outputs to digests.

The directory contains `documents.parquet`, `pages.parquet` and `benchmark.parquet`. Digests allow
two runs, or two implementations, to be compared without storing the full text.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from candlewick.llm import byte_bpe, secret_scan
from candlewick.llm.decontamination import find_contamination
from candlewick.llm.html_extraction import extract_main_text
from candlewick.llm.language_model import score_documents
from candlewick.llm.line_dedup import remove_repeated_lines
from candlewick.llm.quality import evaluate_quality
from candlewick.llm.simhash import near_duplicate_groups
from candlewick.llm.substring_dedup import remove_repeated_passages
from candlewick.llm.suffix_dedup import remove_repeated_bytes

RANK_FILE = "byte_bpe_50k.tiktoken"


def load(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def load_tokenizer(tokenizer_dir: str | None = None) -> byte_bpe.Tokenizer:
    """Load the tokenizer from `tokenizer_dir`, or from `$TOKENIZER_DIR` by default."""
    return byte_bpe.Tokenizer.from_rank_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def token_digests(round_trip: DataFrame, *extra_columns: str) -> DataFrame:
    """Reduce the output of `byte_bpe.round_trip` to digests, followed by `extra_columns`."""
    digests = _sha256("ids", "ids_sha256"), _sha256("decoded", "decoded_sha256")
    return round_trip.select("doc_id", "n_tokens", *digests, *extra_columns)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return token_digests(byte_bpe.round_trip(load(spark, data_dir), load_tokenizer()))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with lines within one edit of an earlier line removed."""
    cleaned = remove_repeated_lines(load(spark, data_dir))
    return cleaned.select("doc_id", "n_lines", "n_removed", "text")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model trained on six sevenths of the corpus."""
    held_out = crc32(col("doc_id").cast("string")) % 7 == 2
    return score_documents(load(spark, data_dir), held_out)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(
        load(spark, data_dir), shingle_words=3, max_distance=3
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of generic secrets, plus the spans of all secrets."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings, lambda f: concat_ws(":", f["kind"], f["start"], f["stop"])
        )
        return array_join(spans, ",")

    generic_kinds = [rule.kind for rule in secret_scan.GENERIC_RULES]
    return secret_scan.find_secrets(load(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        _sha256(format_spans(filter_by_kind(*generic_kinds)), "base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def quality_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts, whether it is kept, and its failed signals."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    results = evaluate_quality(load(spark, data_dir))
    return results.select(
        "doc_id", *count_columns, "base_failed", "kept", "failed_signals"
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a text digest after removing later duplicates of 20-word sequences."""
    cleaned = remove_repeated_passages(load(spark, data_dir), window=20)
    return cleaned.select(
        "doc_id", "n_words", "n_removed", _sha256("text", "kept_sha256")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length."""
    texts = extract_main_text(load(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the matched item ids."""
    contamination = find_contamination(
        load(spark, data_dir), load(spark, data_dir, "benchmark"), window=13
    )
    item_ids = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    n_items = size("item_ids").cast("long").alias("n_items")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        n_items,
        _sha256(item_ids, "items_sha256"),
        "contaminated",
    )


def deduplicated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest after removing all occurrences of repeated 200-byte sequences."""
    cleaned = remove_repeated_bytes(load(spark, data_dir), length=200)
    n_spans = size("removed").cast("long").alias("n_spans")
    return cleaned.select(
        "doc_id", "n_bytes", "n_removed", n_spans, _sha256("kept", "kept_sha256")
    )


def _sha256(content: Column | str, name: str) -> Column:
    return sha2(content, 256).alias(name)
