"""Queries that run each corpus operator on the tables in a data directory, returning one row per document or vector."""

import uuid
import zlib
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.llm.arrays import list_offsets
from lendlens.llm.centroids import fit_centroids
from lendlens.llm.contamination import find_contamination
from lendlens.llm.embedding_duplicates import find_embedding_duplicates
from lendlens.llm.host_rules import SIGNALS, apply_quality_rules
from lendlens.llm.line_chunks import remove_repeated_chunks
from lendlens.llm.near_duplicates import find_near_duplicates
from lendlens.llm.pieces import encode_pieces
from lendlens.llm.quality_model import (
    extract_document_features,
    fit_quality_model,
    score_quality,
)
from lendlens.llm.repeats import remove_repeated_windows
from lendlens.llm.sharding import shard_by_bytes
from lendlens.llm.tables import (
    BENCHMARK,
    DOCUMENTS,
    EMBEDDINGS,
    LABELS,
    get_tokenizer_path,
)
from lendlens.llm.token_files import read_token_files, write_token_files
from lendlens.runtime import materialize, get_shared_dir

WORD_TOKENIZER_FILE = "word_bpe_49k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
EOS_ID = 1
NUM_SHARDS = 8


def _compute_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, spans = batch["ids"].flatten().to_numpy().astype("<u4"), list(
            pairwise(list_offsets(batch["ids"]))
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "start": batch["start"],
                "n_tokens": pa.array([end - start for start, end in spans], pa.int64()),
                "ids_crc32": pa.array(
                    [zlib.crc32(ids[start:end]) for start, end in spans], pa.int64()
                ),
            }
        )


def huffman_token_files(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the corpus as Huffman-coded token files, then read back each document's offset, length and checksum.

    Files are written to the new directory ``out``, which defaults to a unique path under the shared directory.
    """
    out = out or f"{get_shared_dir(spark)}/lendlens/tokens/{uuid.uuid4().hex}"
    write_token_files(
        DOCUMENTS.read(spark, data_dir),
        out,
        get_tokenizer_path(WORD_TOKENIZER_FILE),
        EOS_ID,
    )
    return read_token_files(spark, out).mapInArrow(
        _compute_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def line_chunk_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate line chunks across the corpus, returning each cleaned text and how much was removed."""
    return remove_repeated_chunks(DOCUMENTS.read(spark, data_dir, "text"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, in any order."""
    return find_contamination(
        DOCUMENTS.read(spark, data_dir), BENCHMARK.read(spark, data_dir)
    )


def repeated_window_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 20-word windows, returning the number of words removed and a digest of the remaining text."""
    cleaned = remove_repeated_windows(DOCUMENTS.read(spark, data_dir), width=20)
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2("text", 256).alias("kept_sha256"),
        "spans",
    )


def additive_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with an additive model, holding out a third of the labels from training."""
    is_held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)
    )
    features = materialize(extract_document_features(DOCUMENTS.read(spark, data_dir)))
    model = fit_quality_model(
        features, LABELS.read(spark, data_dir).where(~is_held_out)
    )
    return score_quality(features, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def host_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the quality rules on every document, marking it as kept if both it and its host pass."""
    evaluated = apply_quality_rules(DOCUMENTS.read(spark, data_dir), carry=["doc_id"])
    return evaluated.select(
        "doc_id", *SIGNALS, "base_failed", "kept", "host_rate", "host_rejected"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with at least 85% similarity on three-word shingles, and keep the first of each group."""
    return find_near_duplicates(
        DOCUMENTS.read(spark, data_dir), shingle_words=3, percent=85
    )


def encode_and_verify_pieces(docs: DataFrame) -> DataFrame:
    """Return each document's piece ``ids`` and whether they decode back to its text (``round_trip``).

    Null text is treated as empty.
    """
    encoded = encode_pieces(docs, get_tokenizer_path(PIECE_MODEL_FILE))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_pieces"),
        "n_chunks",
        "round_trip",
        "ids",
    )


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with the SentencePiece model and verify that it round-trips."""
    return encode_and_verify_pieces(DOCUMENTS.read(spark, data_dir))


def byte_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to one of eight shards of nearly equal size in bytes."""
    checksum = F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")
    sharded = shard_by_bytes(
        DOCUMENTS.read(spark, data_dir), NUM_SHARDS, carry=["doc_id", checksum]
    )
    # grown_shard is null because only key-based sharding can predict a row's shard after one more shard is added.
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings into connected components at cosine similarity >= 0.95, and keep the first of each."""
    return find_embedding_duplicates(EMBEDDINGS.read(spark, data_dir), min_cosine=0.95)


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the 64-dimensional embeddings to 16 clusters after three iterations, with a digest of each centroid."""
    embeddings = EMBEDDINGS.read(spark, data_dir)
    centroids = fit_centroids(embeddings, dims=64, k=16, rounds=3, scale=64)
    digest = F.sha2(
        F.array_join(F.col("centroid").cast("array<string>"), ","), 256
    ).alias("centroid_sha256")
    clusters = centroids.table(spark).select(
        "cluster", "cluster_inertia", "inertia", digest
    )
    assigned = centroids.assign(embeddings).join(F.broadcast(clusters), "cluster")
    return assigned.select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
