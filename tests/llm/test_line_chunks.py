import re
from itertools import pairwise

import pytest
import xxhash
from pyspark.sql import functions as F

from lendlens.llm.line_chunks import split_line_chunks, remove_repeated_chunks
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_doc_id,
    documents,
    get_executed_plan,
    records,
    words_of,
)


def reference_chunks(text, window=2, radius=1):
    lines = (text or "").split("\n")
    hashes = [xxhash.xxh64_intdigest(line.encode(), seed=42) for line in lines]
    rolling_hashes = []
    for i in range(len(lines)):
        value = 0
        for lag in range(min(window, i + 1)):
            value ^= (hashes[i - lag] << lag | hashes[i - lag] >> 64 - lag) % 2**64
        rolling_hashes.append((value + 2**63) % 2**64)
    boundaries = [
        i + 1
        for i in range(radius, len(lines) - radius - 1)
        if all(
            rolling_hashes[i] < rolling_hashes[j]
            for j in range(i - radius, i + radius + 1)
            if j != i
        )
    ]
    return [
        "\n".join(lines[start:end])
        for start, end in pairwise([0, *boundaries, len(lines)])
    ]


def reference_dedup(texts):
    seen, results = set(), []
    for text in texts:
        kept, removed = [], []
        for chunk in reference_chunks(text):
            (
                removed if chunk in seen and "\n" in chunk and words_of(chunk) else kept
            ).append(chunk)
            seen.add(chunk)
        n_removed_lines = sum(chunk.count("\n") + 1 for chunk in removed)
        results.append(
            (None if text is None else "\n".join(kept), n_removed_lines, len(removed))
        )
    return results


@pytest.fixture(scope="module")
def passage():
    return TextGenerator(3).lines(40)


@pytest.fixture(scope="module")
def texts(passage):
    generator = TextGenerator(4)
    shifted_texts = [
        "\n".join([*generator.lines(shift), *passage, *generator.lines(3)])
        for shift in range(30)
    ]
    shared_line_texts = [
        "\n".join([*generator.lines(4), "All rights reserved.", *generator.lines(4)])
        for _ in range(5)
    ]
    repeated_text = "\n".join(generator.lines(15) * 2)
    long_text = "\n".join(generator.lines(20_000))
    return [
        *shifted_texts,
        *shared_line_texts,
        shifted_texts[7],
        repeated_text,
        long_text,
        "same\n" * 50,
        *["\n \n\t"] * 2,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]


@pytest.mark.parametrize("window, radius", [(2, 1), (4, 3)])
def test_chunk_boundaries_are_local_minima_of_rolling_hash(
    spark, texts, window, radius
):
    chunks = split_line_chunks(F.col("text"), window, radius).text.alias("chunks")
    rows_by_id = collect_by_doc_id(
        documents(spark, enumerate(texts)).select("doc_id", chunks)
    )
    assert [rows_by_id[doc_id]["chunks"] for doc_id in range(len(texts))] == [
        reference_chunks(text, window, radius) for text in texts
    ]


@pytest.mark.parametrize("fingerprint_bits", [64, 3])
def test_removes_only_later_duplicates_despite_fingerprint_collisions(
    spark, texts, passage, fingerprint_bits
):
    result = remove_repeated_chunks(
        documents(spark, enumerate(texts)), fingerprint_bits=fingerprint_bits
    )
    rows_by_id = collect_by_doc_id(result)
    actual = [
        (row["text"], row["n_removed_lines"], row["n_removed_chunks"])
        for _, row in sorted(rows_by_id.items())
    ]
    assert actual == reference_dedup(texts)
    assert rows_by_id[0]["text"] == texts[0]
    assert all(
        rows_by_id[shift]["n_removed_lines"] >= len(passage) - 12
        for shift in range(1, 30)
    )
    assert all(rows_by_id[doc_id]["text"] == texts[doc_id] for doc_id in range(30, 35))
    assert rows_by_id[35]["text"] == ""
    assert rows_by_id[0]["key"] == rows_by_id[0]["dotted.name"] == "extra"
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(result))


def test_texts_are_shuffled_once(spark, texts, tmp_path):
    documents(spark, enumerate(texts[:9])).write.parquet(f"{tmp_path}/docs")
    result = remove_repeated_chunks(spark.read.parquet(f"{tmp_path}/docs"))
    result.collect()
    assert get_executed_plan(result).count("partial_first(text") == 1


def test_handles_duplicate_rows_and_null_or_duplicate_ids(spark):
    rows = [
        (1, "a\nb"),
        (1, "a\nb"),
        (1, "c\nd"),
        (None, "a\nb"),
        (None, "e\nf"),
        (2, "c\nd"),
    ]
    docs = documents(spark, rows).withColumn("N_LINES", F.lit("clash"))
    actual = [
        (row["doc_id"], row["text"], row["n_lines"])
        for row in records(remove_repeated_chunks(docs))
    ]
    expected = [
        (1, "a\nb", 2),
        (1, "a\nb", 2),
        (1, "c\nd", 2),
        (None, "", 2),
        (None, "e\nf", 2),
        (2, "", 2),
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_chunks(documents(spark, [])).collect() == []
