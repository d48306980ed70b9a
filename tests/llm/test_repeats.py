import hashlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lendlens.llm import repeats
from lendlens.llm.count_min import MAX_SLICE_SIZE, CountMinSketch
from lendlens.llm.packing import (
    pack_bits,
    encode_delta_varint,
    unpack_bits,
    decode_delta_varint,
)
from lendlens.llm.queries import repeated_window_dedup
from lendlens.llm.repeats import remove_repeated_windows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_doc_id,
    documents,
    get_executed_plan,
    records,
    words_of,
)


def reference_repeat_removal(texts, width):
    """Yield each text's words and the set of word positions to remove."""
    seen = set()
    for words in map(words_of, texts):
        removed = set()
        for start in range(len(words) - width + 1):
            window = tuple(words[start : start + width])
            if window in seen:
                removed.update(range(start, start + width))
            seen.add(window)
        yield words, removed


def join_remaining_words(words, removed):
    return " ".join(word for i, word in enumerate(words) if i not in removed)


@pytest.mark.parametrize(
    "width, slice_size, most_false",
    [(40_000, 999, 0.03), (2**30, MAX_SLICE_SIZE, 0), (50, 7, 1)],
)
def test_merged_sketches_never_underestimate(width, slice_size, most_false):
    rng = np.random.default_rng(8)
    hashes = rng.integers(0, 2**64, (2, 20_000), np.uint64)
    blocks = [rng.integers(0, 20_000, size) for size in (2000, 0, 2500, 1)]
    sketch = CountMinSketch(width, 2, slice_size)
    slices_by_block = [
        dict(zip(*sketch.parts(*hashes[:, block]), strict=True)) for block in blocks
    ]
    totals = [[] for _ in blocks]
    for slice_id in sorted(set().union(*slices_by_block)):
        senders = [i for i, slices in enumerate(slices_by_block) if slice_id in slices]
        for i, total in zip(
            senders,
            sketch.merged(pa.array([slices_by_block[i][slice_id] for i in senders])),
            strict=True,
        ):
            totals[i].append(total)
    block_estimates = [
        sketch.estimates(*hashes[:, block], pa.array(block_totals, pa.binary()))
        for block, block_totals in zip(blocks, totals)
    ]
    estimates = np.concatenate(block_estimates)
    counts = np.bincount(np.concatenate(blocks))[np.concatenate(blocks)]
    assert (estimates >= np.minimum(counts, 2)).all()
    assert (estimates[counts == 1] == 2).mean() <= most_false


@pytest.mark.parametrize(
    "width, counters_per_byte, partners", [(20, 1.5, 100), (3, 0.001, 100), (3, 1.5, 3)]
)
def test_removal_matches_reference_despite_sketch_collisions(
    spark, monkeypatch, width, counters_per_byte, partners
):
    monkeypatch.setattr(repeats, "MOST_PARTNERS", partners)
    generator = TextGenerator(9)
    passage = generator.prose(60)
    full_window = generator.prose(20)
    partial_window = generator.prose(19)
    texts = [
        f"{generator.prose(generator.randint(0, 40))}\n{passage}\t{generator.prose(9)}"
        for _ in range(40)
    ]
    texts += [
        full_window,
        full_window.replace(" ", " \r\n"),
        full_window.upper(),
        partial_window,
        partial_window,
        "ha " * 70,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    texts += [
        f"{generator.prose(60_000)} {passage}",
        " ".join([generator.prose(25)] * 3),
    ]
    generator.shuffle(texts)
    docs = documents(spark, [(7 * i - 100, text) for i, text in enumerate(texts)])
    rows_by_id = collect_by_doc_id(
        remove_repeated_windows(
            docs, width, counters_per_byte=counters_per_byte, block_bytes=30_000
        )
    )
    for doc_id, (words, removed) in zip(
        sorted(rows_by_id), reference_repeat_removal(texts, width), strict=True
    ):
        row = rows_by_id[doc_id]
        assert (row["n_words"], row["n_removed"], row["text"]) == (
            len(words),
            len(removed),
            join_remaining_words(words, removed),
        )
        assert [
            i for span in row["spans"] for i in range(span["start"], span["end"])
        ] == sorted(removed)


def test_shuffled_row_count_scales_near_linearly_with_block_count(spark, monkeypatch):
    generator = TextGenerator(10)
    original_repartition = repeats._ButterflyExchange.dealt
    shuffled_dfs = []
    passages = [generator.prose(25) for _ in range(300)]
    docs = documents(
        spark, [(i // 2, " ".join(generator.sample(passages, 3))) for i in range(1_500)]
    )
    total_bytes = sum(len(row["text"].encode()) + 8 for row in records(docs))

    def spy_repartition(self, df, partition_col):
        shuffled_dfs.extend(
            [df] if partition_col == "receiver" and "counters" in df.columns else []
        )
        return original_repartition(replace(self, tasks=2), df, partition_col)

    def run_dedup(n_blocks):
        shuffled_dfs.clear()
        rows = remove_repeated_windows(
            docs, block_bytes=total_bytes // n_blocks + 1
        ).collect()
        return sum(df.count() for df in shuffled_dfs), sorted(rows)

    monkeypatch.setattr(repeats, "MOST_PARTNERS", 16)
    monkeypatch.setattr(repeats._ButterflyExchange, "dealt", spy_repartition)
    (baseline_count, expected), (scaled_count, actual) = run_dedup(16), run_dedup(256)
    assert (
        baseline_count == 16 * 16
        and scaled_count <= 2 * 16 * baseline_count
        and actual == expected
    )


def test_handles_duplicate_rows_and_null_or_duplicate_ids(spark):
    rows = [
        (None, "a b c"),
        (5, "a b c"),
        (5, "a b c"),
        (6, "d e f g"),
        (6, "d e f h"),
        (None, None),
    ]
    actual = [
        (row["doc_id"], row["n_removed"])
        for row in records(remove_repeated_windows(documents(spark, rows), 3))
    ]
    assert sorted(actual, key=str) == [
        (5, 0),
        (5, 3),
        (6, 0),
        (6, 3),
        (None, 0),
        (None, 3),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_windows(documents(spark, [])).collect() == []


def test_report_digests_match_reference_on_sample_data(spark, sample_dir):
    texts = (
        pq.read_table(f"{sample_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    rows_by_id = collect_by_doc_id(repeated_window_dedup(spark, sample_dir))
    digests = [
        hashlib.sha256(join_remaining_words(*result).encode()).hexdigest()
        for result in reference_repeat_removal(texts, 20)
    ]
    assert [
        rows_by_id[doc_id]["kept_sha256"] for doc_id in sorted(rows_by_id)
    ] == digests


def test_texts_are_shuffled_once(spark):
    cleaned = remove_repeated_windows(documents(spark, [(1, "a b"), (2, "a b")]), 2)
    cleaned.collect()
    assert get_executed_plan(cleaned).count(
        "ReusedExchange"
    ) == 2 and "ENSURE_REQUIREMENTS" not in get_executed_plan(cleaned)


@given(st.lists(st.lists(st.integers(0, 2**40)).map(sorted)))
@settings(deadline=None)
def test_delta_varint_and_bit_packing_round_trip(rows):
    values = np.array([value for row in rows for value in row], int)
    sizes = np.array(list(map(len, rows)), int)
    offsets = np.append(0, sizes.cumsum())
    assert [
        part.tolist()
        for part in decode_delta_varint(encode_delta_varint(values, offsets))
    ] == [values.tolist(), offsets.tolist()]
    assert (
        unpack_bits(pack_bits(values % 2, offsets), sizes).tolist()
        == (values % 2).tolist()
    )
