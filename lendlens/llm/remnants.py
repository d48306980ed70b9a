"""Detection of near-duplicates that line deduplication would hide.

Removing the chunks that a near-duplicate shares with its source document leaves a remnant that is no longer similar
enough to be detected. The shared chunks identify the source, so the two can be compared before any are removed.
Implemented entirely with DataFrame expressions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlens.llm.columns import (
    WORD_PATTERN,
    document_key,
    let,
    sequence_from_one,
    unpack_struct,
)
from lendlens.llm.line_chunks import get_removable_chunks
from lendlens.llm.staging import checkpoint_and_clean_shuffle
from lendlens.operators.core.joins import lookup, salted_join


def _shingles(text_col: str, width: int) -> Column:
    def hash_shingles(words: Column) -> Column:
        starts = sequence_from_one(F.greatest(F.size(words) - width + 1, F.lit(1)))
        return F.array_distinct(
            F.transform(starts, lambda start: F.xxhash64(F.slice(words, start, width)))
        )

    return let(
        F.regexp_extract_all(F.lower(text_col), F.lit(WORD_PATTERN), 0), hash_shingles
    )


def _find_source_documents(keyed_docs: DataFrame) -> DataFrame:
    """Find the likely source document for each ``key``.

    The source is the different text of comparable length that holds the first occurrence of the largest share of
    the document's chunks, measured in bytes.
    """
    chunks = keyed_docs.select(
        "key",
        F.octet_length("text").alias("size"),
        F.explode(get_removable_chunks(F.col("text")).text),
    )
    fingerprints = checkpoint_and_clean_shuffle(
        chunks.select(
            "key",
            "size",
            F.xxhash64("col").alias("print"),
            F.octet_length("col").alias("bytes"),
        )
    )
    first_occurrences = fingerprints.groupBy("print").agg(
        F.min(F.struct("key", "size")).alias("first"), F.count("*").alias("n")
    )
    shared_chunks = lookup(
        fingerprints,
        checkpoint_and_clean_shuffle(first_occurrences.where("n > 1")),
        ["print"],
        "inner",
    )
    candidates = shared_chunks.where(
        "key.tie != first.key.tie AND size / first.size BETWEEN 0.5 AND 2"
    )
    shared_bytes = candidates.groupBy("key", F.col("first.key").alias("original")).agg(
        F.sum("bytes").alias("bytes")
    )
    return checkpoint_and_clean_shuffle(
        shared_bytes.groupBy("key").agg(
            F.max(F.struct("bytes", "original"))["original"].alias("original")
        )
    )


def mark_remnants(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Add ``is_remnant``, which flags near-duplicates of the source document they share removable chunks with.

    A document is flagged if its word shingles have a Jaccard similarity of at least ``percent`` percent with the
    source's. Full texts are compared without truncation. Null and empty texts are never flagged, nor are exact
    duplicates, which line deduplication handles. Duplicate rows get the same flag, other columns are preserved, and
    empty input returns no rows.
    """
    keyed_docs = docs.select(document_key().alias("key"), F.col("text").cast("string"))
    pairs = _find_source_documents(keyed_docs)
    paired_keys = checkpoint_and_clean_shuffle(
        pairs.select(F.explode(F.array("key", "original")).alias("key")).distinct()
    )
    shingle_sets = lookup(keyed_docs, paired_keys, ["key"], "inner").select(
        "key", _shingles("text", shingle_words).alias("own")
    )
    shingle_sets = checkpoint_and_clean_shuffle(shingle_sets.dropDuplicates(["key"]))
    shingle_pairs = salted_join(
        pairs.join(shingle_sets, "key"),
        shingle_sets.toDF("original", "other"),
        ["original"],
        "inner",
    )
    overlap = F.size(F.array_intersect("own", "other")).cast("long")
    is_similar = (100 + percent) * overlap >= percent * (
        F.size("own").cast("long") + F.size("other")
    )
    remnant_keys = checkpoint_and_clean_shuffle(
        shingle_pairs.where(is_similar).select("key", F.lit(True).alias("mark"))
    )
    rows = docs.select(document_key().alias("key"), F.struct("*").alias("row"))
    return unpack_struct(
        lookup(rows, remnant_keys, ["key"]), "row", is_remnant=F.isnotnull("mark")
    )
