"""Deduplication of multi-line passages using content-defined chunking.

Implemented with native DataFrame expressions; no Python runs on the executors.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlens.llm.columns import (
    WORD_PATTERN,
    document_key,
    let,
    sequence_from_one,
    unpack_struct,
)


def _rotate_left(value: Column, bits: int) -> Column:
    return F.shiftleft(value, bits).bitwiseOR(F.shiftrightunsigned(value, 64 - bits))


def split_line_chunks(text: Column, window: int = 2, radius: int = 1) -> Column:
    """Split a text into an array of ``(number, n_lines, text)`` chunks. Joining them with newlines restores the text.

    Each line has a rolling hash, the cyclic polynomial of the last ``window`` line hashes. A chunk ends where
    that hash is a strict local minimum within ``radius`` lines on either side. Boundaries depend only on nearby lines,
    so a passage is split the same way wherever it appears. Chunks average ``2 * radius + 1`` lines, and have more
    than ``radius`` lines unless the whole text is shorter.
    """

    def compute_rolling_hashes(line_hashes: Column) -> Column:
        def hash_window(_: Column, i: Column) -> Column:
            terms = (
                _rotate_left(F.coalesce(F.get(line_hashes, i - lag), F.lit(0)), lag)
                for lag in range(window)
            )
            return reduce(lambda acc, term: acc.bitwiseXOR(term), terms)

        return F.transform(line_hashes, hash_window)

    def find_boundaries(hashes: Column) -> Column:
        def is_boundary(line_number: Column) -> Column:
            neighbours = F.array(
                *(
                    F.get(hashes, line_number - 1 + offset)
                    for offset in range(-radius, radius + 1)
                    if offset
                )
            )
            is_interior = line_number.between(radius + 1, F.size(hashes) - radius - 1)
            return is_interior & (
                F.get(hashes, line_number - 1) < F.array_min(neighbours)
            )

        return F.concat(
            F.array(F.lit(0)),
            F.filter(sequence_from_one(F.size(hashes)), is_boundary),
            F.array(F.size(hashes)),
        )

    def build_chunks(lines: Column, boundaries: Column) -> Column:
        def build_chunk(number: Column) -> Column:
            n_lines = boundaries[number] - boundaries[number - 1]
            content = F.array_join(
                F.slice(lines, boundaries[number - 1] + 1, n_lines), "\n"
            )
            return F.struct(
                number.alias("number"), n_lines.alias("n_lines"), content.alias("text")
            )

        return F.transform(sequence_from_one(F.size(boundaries) - 1), build_chunk)

    def chunk_lines(lines: Column) -> Column:
        rolling_hashes = let(
            F.transform(lines, lambda line: F.xxhash64(line)), compute_rolling_hashes
        )
        return let(
            let(rolling_hashes, find_boundaries),
            lambda boundaries: build_chunks(lines, boundaries),
        )

    return let(F.split(F.coalesce(text, F.lit("")), "\n"), chunk_lines)


def _is_removable(chunk: Column) -> Column:
    return (chunk.n_lines > 1) & chunk.text.rlike(WORD_PATTERN)


def get_removable_chunks(text: Column, window: int = 2, radius: int = 1) -> Column:
    """Return the chunks from ``split_line_chunks`` that are eligible for deduplication."""
    return F.filter(split_line_chunks(text, window, radius), _is_removable)


def _collect_chunk_numbers(locations: DataFrame, output_col: str) -> DataFrame:
    return locations.groupBy(F.col("place.key").alias("key")).agg(
        F.collect_list("place.number").alias(output_col)
    )


def _exclude_numbers(numbers: Column, exclude_col: str) -> Column:
    return F.array_except(numbers, F.coalesce(exclude_col, F.array()))


def _select_chunks(chunks: Column, numbers: Column) -> Column:
    return F.transform(numbers, lambda number: F.element_at(chunks, number))


def remove_repeated_chunks(
    docs: DataFrame, window: int = 2, radius: int = 1, fingerprint_bits: int = 64
) -> DataFrame:
    """Remove every multi-line chunk that already occurs under a smaller ``doc_id`` or earlier in the same text.

    Returns all input columns with the deduplicated ``text``, plus ``n_lines``, ``n_removed_lines`` and
    ``n_removed_chunks``, which replace columns of the same name. See ``split_line_chunks`` for chunk boundaries.

    Chunks with a unique fingerprint are ruled out as duplicates first. The rest are grouped by exact content, so a
    hash collision never removes a chunk. Both aggregations combine map-side and emit only the retained chunk, so
    frequent chunks do not cause skew. The texts are shuffled once.

    Single-line and blank chunks are always kept, and null and empty texts are unchanged. A text that loses every
    chunk becomes empty. Rows with the same id and text are treated as one document and get the same result. Null ids
    sort last, and ties on id are broken by text hash. Very long texts are chunked in full within a single task, which
    emits only the chunks. Empty input returns no rows.
    """
    text = F.col("text").cast("string")
    texts = docs.select(document_key().alias("key"), text).dropDuplicates(["key"])
    all_chunks = split_line_chunks(text, window, radius)
    location = F.struct("key", "chunk.number").alias("place")

    fingerprint = F.shiftrightunsigned(
        F.xxhash64("chunk.text"), 64 - fingerprint_bits
    ).alias("fingerprint")
    removable = texts.select(
        "key", F.explode(F.filter(all_chunks, _is_removable)).alias("chunk")
    )
    by_fingerprint = removable.select(fingerprint, location).groupBy("fingerprint")
    unique_chunks = by_fingerprint.agg(
        F.min("place").alias("place"), F.count("*").alias("n")
    ).where(F.col("n") == 1)
    texts_with_unique = texts.join(
        _collect_chunk_numbers(unique_chunks, "unique"), "key", "left"
    )

    def get_candidate_numbers(chunks: Column) -> Column:
        return _exclude_numbers(F.filter(chunks, _is_removable).number, "unique")

    candidate_chunks = let(
        all_chunks, lambda chunks: _select_chunks(chunks, get_candidate_numbers(chunks))
    )
    candidates = texts_with_unique.select(
        "key", F.explode(candidate_chunks).alias("chunk")
    ).select("chunk.text", location)
    first_occurrences = _collect_chunk_numbers(
        candidates.groupBy("text").agg(F.min("place").alias("place")), "first"
    )

    def drop_duplicate_chunks(chunks: Column) -> Column:
        def count_lines(subset: Column) -> Column:
            return F.aggregate(
                subset.n_lines,
                F.lit(0).cast("long"),
                lambda acc, n_lines: acc + n_lines,
            )

        removed_numbers = _exclude_numbers(get_candidate_numbers(chunks), "first")
        retained_chunks = _select_chunks(
            chunks, F.array_except(chunks.number, removed_numbers)
        )
        return F.struct(
            F.when(text.isNotNull(), F.array_join(retained_chunks.text, "\n")).alias(
                "text"
            ),
            count_lines(chunks).alias("n_lines"),
            count_lines(_select_chunks(chunks, removed_numbers)).alias(
                "n_removed_lines"
            ),
            F.size(removed_numbers).cast("long").alias("n_removed_chunks"),
        )

    deduplicated = texts_with_unique.join(first_occurrences, "key", "left").select(
        "key", F.inline(F.array(let(all_chunks, drop_duplicate_chunks)))
    )
    rows = docs.select(
        document_key().alias("key"), F.struct("*").dropFields("text").alias("row")
    )
    return unpack_struct(
        rows.join(deduplicated, "key"),
        "row",
        **{name: F.col(name) for name in deduplicated.columns[1:]}
    )
