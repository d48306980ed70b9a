"""SentencePiece encoding and decoding, with giant documents spread over many tasks by a max-plus scan."""

import math
from collections.abc import Iterator
from functools import partial
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlens.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    slice_by_bytes,
    slice_text_batches,
)
from lendlens.llm.columns import select_id_and_text
from lendlens.llm.maxplus import MATRICES_SCHEMA, find_best_states
from lendlens.llm.piece_model import PieceModel

Batches = Iterator[pa.RecordBatch]

# A chunk's own characters are ``text[left:right]``; the margins hold the pieces that cross its boundaries.
CHUNKS_SCHEMA = "chain string, doc_id long, text_hash long, step long, text string, left long, right long"
ENCODED_SCHEMA = "doc_id long, ids array<int>, round_trip boolean"
BACKTRACE_SCHEMA = "doc_id long, text_hash long, copies long, step long, ids array<int>"
CHUNKS_PER_BATCH = 128


def _encode_whole_texts(batches: Batches, proto: Broadcast) -> Batches:
    model = None
    for batch in slice_text_batches(batches):
        model = model or PieceModel(proto.value)
        ids = to_list_array(
            *model.encode([model.normalize(text) for text in batch["text"].to_pylist()])
        )
        round_trip = pc.equal(model.decode(ids), batch["text"].fill_null(""))
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "ids": ids, "round_trip": round_trip}
        )


def _split_into_chunks(batches: Batches, proto: Broadcast, chunk_chars: int) -> Batches:
    model = None
    for batch in slice_text_batches(batches):
        model = model or PieceModel(proto.value)
        for row, text in enumerate(map(model.normalize, batch["text"].to_pylist())):
            for starts in batched(
                range(0, max(len(text), 1), chunk_chars), CHUNKS_PER_BATCH
            ):
                lefts = np.minimum(starts, model.longest)
                windows = [
                    text[max(at - model.longest, 0) : at + chunk_chars + model.longest]
                    for at in starts
                ]
                yield pa.record_batch(
                    {
                        **{
                            name: batch[name].take([row] * len(starts))
                            for name in ("chain", "doc_id", "text_hash")
                        },
                        "step": np.array(starts) // chunk_chars,
                        "text": windows,
                        "left": lefts,
                        "right": np.minimum(
                            lefts + chunk_chars, [len(window) for window in windows]
                        ),
                    }
                )


def _compute_transfer_matrices(batches: Batches, proto: Broadcast) -> Batches:
    model = None
    for batch in slice_text_batches(batches):
        model = model or PieceModel(proto.value)
        matrices = [
            model.transfer(row["text"], row["left"], row["right"]).tolist()
            for row in batch.to_pylist()
        ]
        yield batch.select(["chain", "step"]).append_column(
            "matrix", pa.array(matrices)
        )


def _backtrace(batches: Batches, proto: Broadcast) -> Batches:
    """A chunk's pieces are its entry piece and the best way from there up to its exit piece."""
    model = None
    for batch in slice_text_batches(batches):
        model = model or PieceModel(proto.value)
        heads, middles = [], []
        for row in batch.to_pylist():
            text = row["text"]
            start, end = model.states(text, row["left"])[row["entry"]]
            stop, _ = model.states(text, row["right"])[row["exit"]]
            heads.append(model.piece_ids(text[start:end]))
            middles.append(text[end:stop])
        ids, offsets = model.encode(middles)
        sizes = np.array([len(head) for head in heads])
        ids = np.insert(
            ids, np.repeat(offsets[:-1], sizes), list(chain.from_iterable(heads))
        )
        lists = to_list_array(ids, offsets + sizes_to_offsets(sizes))
        yield batch.select(["doc_id", "text_hash", "copies", "step"]).append_column(
            "ids", lists
        )


def encode_pieces(
    docs: DataFrame, model_path: str | Path, chunk_chars: int = 16_384, fan_in: int = 64
) -> DataFrame:
    """Per row: ``doc_id``, the piece ``ids`` of its text, ``n_chunks``, and if they decode to it, ``round_trip``.

    A text of over ``chunk_chars`` characters is cut at fixed distances, wherever they fall. Any task can
    turn a chunk into its matrix of scores between boundary states, the matrices are combined ``fan_in`` at a
    time, and each chunk is then traced back between its two best states on its own. A shorter text is a single
    chunk whose end states are known, so it needs no shuffle. The result does not depend on the chunk size.

    Every row gets a result, repeated ones too, and ids may be null or equal. Null and empty texts have no
    pieces. Where a unigram model scores several segmentations alike, any of them may be chosen. An empty
    table gives no rows. Other columns are ignored.
    """
    definition = Path(model_path).read_bytes()
    if chunk_chars < 2 * PieceModel(definition).longest or fan_in < 2:
        raise ValueError(
            "A chunk must hold two of the longest pieces, and fan_in must be at least 2."
        )
    proto = docs.sparkSession.sparkContext.broadcast(definition)
    docs = select_id_and_text(docs)
    longest = docs.agg(F.max(F.length("text"))).first()[0] or 0
    is_giant = F.coalesce(F.length("text") > chunk_chars, F.lit(False))
    columns = [
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        F.make_valid_utf8("text").alias("text"),
    ]
    whole = (
        docs.where(~is_giant)
        .select(columns)
        .mapInArrow(partial(_encode_whole_texts, proto=proto), ENCODED_SCHEMA)
    )

    giants = (
        docs.where(is_giant)
        .select(columns)
        .withColumn("chain", F.concat_ws(":", "text_hash", "doc_id"))
    )
    cut = giants.mapInArrow(
        partial(_split_into_chunks, proto=proto, chunk_chars=chunk_chars), CHUNKS_SCHEMA
    )
    # Both readers of the chunks must ask for the same rows and columns, or they would not share one shuffle.
    placed = cut.where(F.isnotnull("chain") & F.isnotnull("step")).repartition(
        "chain", "step"
    )
    chunks = placed.groupBy(cut.columns).agg(F.count("*").alias("copies"))
    matrices = chunks.mapInArrow(
        partial(_compute_transfer_matrices, proto=proto), MATRICES_SCHEMA
    )
    states = find_best_states(matrices, math.ceil(longest / chunk_chars), fan_in)
    traced = chunks.join(states, ["chain", "step"]).mapInArrow(
        partial(_backtrace, proto=proto), BACKTRACE_SCHEMA
    )
    joined = traced.groupBy("doc_id", "text_hash", "copies").agg(
        F.flatten(F.sort_array(F.collect_list(F.struct("step", "ids"))).ids).alias(
            "ids"
        ),
        F.count("*").alias("n_chunks"),
    )
    checked = decode_pieces(joined, model_path).withColumn(
        "round_trip", F.xxhash64("text") == F.col("text_hash")
    )
    per_row = checked.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    ).select(*whole.columns, "n_chunks")
    return whole.withColumn("n_chunks", F.lit(1).cast("long")).unionByName(per_row)


def decode_pieces(encoded: DataFrame, model_path: str | Path) -> DataFrame:
    """Add the ``text`` that the column ``ids`` stands for, in place of any column of that name.

    That is the encoded text after the model's normalisation, except that U+2581, the model's own sign for a
    space, comes back as a space. Null ids give a null text, and an id outside the vocabulary raises an error.
    """
    proto = encoded.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())

    @F.arrow_udf("string")
    def decode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = None
        for ids in columns:
            model = model or PieceModel(proto.value)
            sizes = 4 * ids.value_lengths().fill_null(0).to_numpy().astype(np.int64)
            yield pa.concat_arrays(
                [model.decode(some) for some in slice_by_bytes(ids, sizes)]
            )

    return encoded.withColumn("text", decode("ids"))
