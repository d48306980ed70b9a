"""Read and write a corpus's token ids as Huffman-coded files.

The output directory contains two Parquet tables, so it works on any storage that Spark supports:

``code``      ``(id, bits)``: the code lengths, computed from corpus-wide token counts. This table is written last.
``segments``  one run of consecutive documents per row, sorted by ``doc_id`` across files: the corpus offset
              ``start`` of the first token, the document ids and token counts, the encoded ``payload``, its CRC-32,
              and ``checkpoints``, the bit offset of each block of ``block_tokens`` tokens.
"""

import zlib
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lendlens.llm.arrays import (
    SLICE_BYTES,
    to_list_array,
    sizes_to_offsets,
    slice_text_batches,
)
from lendlens.llm.columns import (
    document_key,
    select_id_and_text,
    get_shuffle_partitions,
)
from lendlens.llm.huffman import CanonicalCode, compute_code_lengths
from lendlens.llm.staging import checkpoint_and_clean_shuffle
from lendlens.llm.text_encoder import TextEncoder
from lendlens.runtime import create_small_df

Batches = Iterator[pa.RecordBatch]

SEGMENT_SCHEMA = (
    "start long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
    "block_tokens long, checkpoints array<long>, payload binary, payload_crc32 long"
)
RAW_SEGMENT_SCHEMA = "part long, start long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, ids binary"


def _tokenize(
    batches: Batches,
    shared: Broadcast,
    end_id: int,
    id_type: np.dtype,
    segment_bytes: int,
) -> Batches:
    # Workers reuse a broadcast value across tasks, so storing the encoder in it preserves the encoder's word cache.
    if "encoder" not in shared.value:
        shared.value["encoder"] = TextEncoder(shared.value["definition"])
    encoder, start = shared.value["encoder"], 0
    for batch in slice_text_batches(batches, segment_bytes):
        ids, offsets = encoder.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        yield pa.record_batch(
            {
                "part": [TaskContext.get().partitionId()],
                "start": [start],
                "n_tokens": [len(ids)],
                "doc_ids": to_list_array(batch["doc_id"], np.array([0, len(batch)])),
                "doc_tokens": [np.diff(offsets) + 1],
                "ids": [zstandard.compress(ids.astype(id_type).tobytes())],
            }
        )
        start += len(ids)


def _iter_rows(batches: Batches) -> Batches:
    return (batch.slice(row, 1) for batch in batches for row in range(len(batch)))


def _decompress_ids(segment: pa.RecordBatch, id_type: np.dtype) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(segment["ids"][0].as_py()), id_type)


def _count_ids(batches: Batches, id_type: np.dtype, n_ids: int) -> Batches:
    counts = np.zeros(n_ids, np.int64)
    for segment in _iter_rows(batches):
        counts += np.bincount(_decompress_ids(segment, id_type), minlength=n_ids)
    yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})


def _encode_segments(
    batches: Batches, plan: Broadcast, id_type: np.dtype, block_tokens: int
) -> Batches:
    lengths, partition_offsets = plan.value
    code = CanonicalCode.from_lengths(lengths)
    for segment in _iter_rows(batches):
        payload, checkpoints = code.encode(
            _decompress_ids(segment, id_type), block_tokens
        )
        yield pa.record_batch(
            {
                "start": [
                    partition_offsets[segment["part"][0].as_py()]
                    + segment["start"][0].as_py()
                ],
                **{
                    name: segment[name]
                    for name in ("n_tokens", "doc_ids", "doc_tokens")
                },
                "block_tokens": [block_tokens],
                "checkpoints": [checkpoints],
                "payload": [payload],
                "payload_crc32": [zlib.crc32(payload)],
            }
        )


def _collect_dense_array(pairs_df: DataFrame) -> np.ndarray:
    """Collect (index, value) rows into a dense array. There is only one row per token id or partition."""
    indices, values = (column.to_numpy() for column in pairs_df.toArrow().columns)
    dense = np.zeros(indices.max(initial=0) + 1, np.int64)
    dense[indices] = values
    return dense


def write_token_files(
    docs_df: DataFrame,
    output_dir: str,
    tokenizer_path: str | Path,
    end_id: int,
    max_bits: int = 18,
    block_tokens: int = 256,
    segment_bytes: int = SLICE_BYTES,
) -> None:
    """Tokenize full texts, append ``end_id`` to each, and write them in ``doc_id`` order to a new ``output_dir``.

    The texts are shuffled once and tokenized once. Only one count per token id and one per partition is collected to
    the driver. A segment holds the tokens for about ``segment_bytes`` of text, or for a single longer document.

    Every row is written, including duplicates. A null or empty text is encoded as just ``end_id``. Null document ids
    sort last, and duplicate ids are ordered by text hash. An empty input produces empty files. Other columns are
    ignored.
    """
    spark = docs_df.sparkSession
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    n_ids = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()) + 1
    id_type = np.min_scalar_type(n_ids - 1)

    sort_keys = [document_key()[field] for field in ("unnamed", "doc_id", "tie")]
    sorted_df = (
        select_id_and_text(docs_df)
        .repartitionByRange(get_shuffle_partitions(docs_df), *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    tokenizer_broadcast = spark.sparkContext.broadcast({"definition": tokenizer_json})
    tokenize = partial(
        _tokenize,
        shared=tokenizer_broadcast,
        end_id=end_id,
        id_type=id_type,
        segment_bytes=segment_bytes,
    )
    raw_segments_df = checkpoint_and_clean_shuffle(
        sorted_df.withColumn("text", F.make_valid_utf8("text")).mapInArrow(
            tokenize, RAW_SEGMENT_SCHEMA
        )
    )

    counts_df = raw_segments_df.select("ids").mapInArrow(
        partial(_count_ids, id_type=id_type, n_ids=n_ids), "id long, n long"
    )
    lengths = compute_code_lengths(
        _collect_dense_array(counts_df.groupBy("id").sum("n")), max_bits
    )
    partition_offsets = sizes_to_offsets(
        _collect_dense_array(raw_segments_df.groupBy("part").sum("n_tokens"))
    )

    plan = spark.sparkContext.broadcast((lengths, partition_offsets))
    segments_df = raw_segments_df.mapInArrow(
        partial(
            _encode_segments, plan=plan, id_type=id_type, block_tokens=block_tokens
        ),
        SEGMENT_SCHEMA,
    )
    # Rows are large, so the writer must check the row group size after every row.
    parquet_options = {
        "parquet.block.size": 8 * 2**20,
        "parquet.page.size.row.check.min": 1,
    }
    segments_df.write.options(**parquet_options).parquet(f"{output_dir}/segments")
    code_rows = [
        (token_id, bits) for token_id, bits in enumerate(lengths.tolist()) if bits
    ]
    create_small_df(spark, code_rows, "id int, bits int").coalesce(1).write.parquet(
        f"{output_dir}/code"
    )


def _decode_segments(
    batches: Batches, lengths: Broadcast, first: int, end: int
) -> Batches:
    code = CanonicalCode.from_lengths(lengths.value)
    for segment in _iter_rows(batches):
        start, block_tokens, payload = (
            segment[name][0].as_py() for name in ("start", "block_tokens", "payload")
        )
        if zlib.crc32(payload) != segment["payload_crc32"][0].as_py():
            raise ValueError(f"The segment that starts at token {start} is damaged.")
        doc_offsets = np.clip(
            sizes_to_offsets(segment["doc_tokens"].flatten().to_numpy()),
            first - start,
            end - start,
        )
        docs_in_range = np.flatnonzero(np.diff(doc_offsets))
        first_block = doc_offsets[0] // block_tokens
        checkpoints = (
            segment["checkpoints"]
            .flatten()
            .to_numpy()[first_block : -(-doc_offsets[-1] // block_tokens)]
        )
        ids = code.decode(payload, checkpoints, block_tokens).ravel()
        yield pa.record_batch(
            {
                "doc_id": segment["doc_ids"].flatten().take(docs_in_range),
                "start": start + doc_offsets[docs_in_range],
                "ids": to_list_array(
                    ids,
                    np.append(doc_offsets[docs_in_range], doc_offsets[-1])
                    - first_block * block_tokens,
                ),
            }
        )


def read_token_files(
    spark: SparkSession, input_dir: str, first: int = 0, end: int = 2**62
) -> DataFrame:
    """Read each document's ``doc_id``, token ``ids`` and ``start``, the offset of those tokens in the corpus.

    Only tokens at offsets in ``[first, end)`` are returned, and only the blocks containing them are decoded.
    A corrupt payload raises an error.
    """
    lengths = spark.sparkContext.broadcast(
        _collect_dense_array(spark.read.parquet(f"{input_dir}/code")).astype(np.uint8)
    )
    segments_df = spark.read.schema(SEGMENT_SCHEMA).parquet(f"{input_dir}/segments")
    overlapping_df = segments_df.where(
        (F.col("start") < end) & (F.col("start") + F.col("n_tokens") > first)
    )
    decode = partial(_decode_segments, lengths=lengths, first=first, end=end)
    return overlapping_df.mapInArrow(decode, "doc_id long, start long, ids array<int>")
