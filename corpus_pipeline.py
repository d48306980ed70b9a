"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize raw documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.llm.columns import WORD_PATTERN
from lendlens.llm.contamination import drop_contaminated
from lendlens.llm.host_rules import QualityRules, apply_quality_rules
from lendlens.llm.line_chunks import remove_repeated_chunks
from lendlens.llm.near_duplicates import drop_near_duplicates
from lendlens.llm.queries import encode_and_verify_pieces
from lendlens.llm.remnants import mark_remnants
from lendlens.llm.tables import BENCHMARK, DOCUMENTS
from lendlens.sources.store import Store

SHINGLE_SIZE = 5
SIMILARITY_PERCENT = 80


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty, short and repetitive documents, and all documents from sources that fail the quality rules.

    Very long texts are evaluated in full.
    """
    return (
        apply_quality_rules(docs.select(DOCUMENTS.columns))
        .where("kept")
        .select(DOCUMENTS.columns)
    )


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line chunks from texts of any length and update ``n_chars``.

    A modified document is dropped if it is now too short for the quality rules, or is the remnant of a near-duplicate
    that the next stage could no longer detect. Null and empty texts pass through unchanged.
    """
    deduped_df = remove_repeated_chunks(
        mark_remnants(docs.select(DOCUMENTS.columns), SHINGLE_SIZE, SIMILARITY_PERCENT)
    )
    is_unchanged = F.col("n_removed_chunks") == 0
    passes_filters = ~F.col("is_remnant") & (
        F.regexp_count("text", F.lit(WORD_PATTERN)) >= QualityRules().min_words
    )
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    return (
        deduped_df.where(is_unchanged | passes_filters)
        .withColumn("n_chars", n_chars)
        .select(DOCUMENTS.columns)
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of near-duplicates that share 80% of their five-word shingles.

    Null and empty texts are kept. Very long texts are compared in full.
    """
    return drop_near_duplicates(
        docs.select(DOCUMENTS.columns), SHINGLE_SIZE, SIMILARITY_PERCENT
    )


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item, regardless of its position or the text length.

    Null and empty texts are kept.
    """
    return drop_contaminated(
        docs.select(DOCUMENTS.columns), BENCHMARK.read(spark, sf_dir)
    )


def sentence_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as piece ids and verify that they decode back to the original.

    Null and empty texts produce no ids. Very long texts are split across tasks, which does not affect their ids.
    """
    return encode_and_verify_pieces(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("sentence_pieces", sentence_pieces),
]


def run(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``. Each stage reads the previous stage's Parquet output.

    Tables are written under ``out``, which defaults to a new subdirectory of the shared directory. Every stage ignores
    extra columns, accepts empty input, and leaves the handling of ties and duplicate rows to its operator.
    """
    store = Store(spark, out)
    docs = DOCUMENTS.read(spark, sf_dir)
    for name, stage in STAGES:
        docs = store.write(name, stage(spark, docs, sf_dir))
    return docs
