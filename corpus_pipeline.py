"""Convert raw documents to token ids: filter, deduplicate, decontaminate and encode.

Each stage takes the Spark session, the previous stage's output and the corpus directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from candlewick.llm import byte_bpe, queries
from candlewick.llm.decontamination import find_contamination
from candlewick.llm.line_dedup import remove_repeated_lines
from candlewick.llm.quality import filter_by_quality
from candlewick.llm.simhash import keep_one_per_group
from candlewick.llm.tables import materialize_to_scratch

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return filter_by_quality(docs.select(COLUMNS))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines and recompute `n_chars`. Rows are kept even if their text becomes empty."""
    deduplicated = remove_repeated_lines(docs.select(COLUMNS))
    return deduplicated.withColumn("n_chars", length("text").cast("long")).select(
        COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group. Documents with no words form a single group."""
    return keep_one_per_group(docs.select(COLUMNS), shingle_words=3, max_distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Documents with no words are kept."""
    benchmark = queries.load(spark, sf_dir, "benchmark")
    annotated = find_contamination(
        docs.select(COLUMNS), benchmark, window=13, min_percent=5
    )
    return annotated.filter(~col("contaminated")).select(COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's packed token `ids`, with digests of the ids and the decoded text."""
    return queries.token_digests(
        byte_bpe.round_trip(docs, queries.load_tokenizer()), "ids"
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each output as Parquet.

    Outputs go to the shared scratch directory, so losing an executor never forces earlier stages
    to rerun. Every stage drops columns other than `COLUMNS`, leaves nulls, duplicate rows and long
    texts to its underlying operator, and returns empty output for empty input.
    """
    docs = queries.load(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_to_scratch(stage(spark, docs, sf_dir), name)
    return docs
